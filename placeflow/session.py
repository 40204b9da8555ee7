"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8, app_name: str = "placeflow") -> SparkSession:
    """Return a session with the settings the jobs are written for.

    AQE re-plans joins at runtime (small sides become broadcasts, skewed
    partitions are split), the clock is UTC so timestamps compare the same
    everywhere, streaming state lives in RocksDB (dedup state grows with the
    number of keys and must not sit on the JVM heap), and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that write tables or stream state need it; it must be on storage all
    executors see, so no machine-local default is invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Page extraction runs library code in Python workers.  When the package is
    not already distributed (for example with ``--py-files``), it is zipped on
    the driver and added with ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    listed = ",".join(spark.conf.get(k, "") or "" for k in ("spark.submit.pyFiles", "spark.yarn.dist.pyFiles"))
    if "placeflow" not in listed:
        import os
        import tempfile
        import zipfile

        root = os.path.dirname(os.path.abspath(__file__))
        base = os.path.dirname(root)
        fd, path = tempfile.mkstemp(prefix="placeflow-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, base))
        sc.addPyFile(path)
    _SHIPPED.add(app)
