"""Spreading small inputs, checked lookup broadcasts and rebalanced partitioned writes."""

import contextlib
import glob
import io
import os
import tempfile

from pyspark.sql import functions as F

from placeflow.operators import extract, lookup
from placeflow.sources.sinks import by_source
from placeflow.sources.tables import spread


def test_spread_only_widens_narrow_inputs(spark):
    one = spark.range(100).coalesce(1)
    widened = spread(one, 4)
    assert widened.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in widened.collect()) == list(range(100))
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4) is wide


def test_pages_of_one_layout_are_dealt_out(spark, monkeypatch):
    # Pages made up here; the first of four partitions holds all of the layout's, as captures lie chain by chain.
    block = '<div class="col_2"><div class="store_header">Shop {0}</div><div class="store_address"> </div></div>'
    page = "<html><body>" + block + '<div class="division_header">Town {0}</div>' + block + "</body></html>"
    rows = [(i, "hot" if i < 200 else "other", page.format(i)) for i in range(800)] + [(900, "hot", "")]
    captures = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "response_id long, source string, body string")
    sources = spark.createDataFrame([("hot", "bakery_sections"), ("other", "gas_table")], "source string, layout string")
    found = sorted(tuple(r) for r in extract.extract_section_blocks(captures, sources).collect())
    assert found == [(i, k, town, f"Shop {i}", None) for i in range(200) for k, town in ((0, None), (1, f"Town {i}"))]

    monkeypatch.setattr(extract, "fill_section_header", lambda nodes: nodes.select("response_id", F.spark_partition_id().alias("task")))
    read = extract.section_blocks(extract.of_layout(captures, sources, "bakery_sections")).distinct().groupBy("task").count().collect()
    assert len(read) > 4 and max(r["count"] for r in read) < 60


def test_small_checks_the_base_table_once(spark):
    base = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], ["source", "n"])
    derived = base.where("n > 1").select("source")
    lookup._CHECKED.clear()
    out = lookup.small(derived, max_rows=10, rows_of=base)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        keys = spark.range(1000).withColumn("source", F.concat(F.lit("s"), (F.col("id") % 3).cast("string")))
        keys.join(out, "source").explain()
    assert "BroadcastHashJoin" in plan.getvalue()
    assert len(lookup._CHECKED) == 1 and lookup._CHECKED[base] == {10: True}
    # A second lookup derived from the same table reuses the remembered check.
    lookup.small(base.select("n"), max_rows=10, rows_of=base)
    assert len(lookup._CHECKED) == 1 and lookup._CHECKED[base] == {10: True}
    # Above the bound the side is left for a shuffle join.
    assert lookup.small(derived, max_rows=2, rows_of=base) is derived


def test_rebalanced_write_keeps_rows_and_few_files(spark):
    # One hot source and many small ones, spread over many tasks.
    rows = [("hot", i) for i in range(3000)] + [(f"s{i % 20}", i) for i in range(400)]
    df = spark.createDataFrame(rows, ["source", "n"]).repartition(16)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    by_source(df).write.partitionBy("source").parquet(path)
    back = spark.read.parquet(path)
    assert back.count() == len(rows)
    assert back.groupBy("source").count().where(F.col("source") == "hot").first()["count"] == 3000
    files = glob.glob(os.path.join(path, "source=*", "*.parquet"))
    # Without the rebalance, 16 tasks would each write a file for most of the 21 sources.
    assert len(files) < 16 * 21 / 2
