"""Checks of sizes and counts that stop a run or change its plan."""

import pytest
from pyspark.sql import functions as F

from placeflow.functions.columns import form_signature
from placeflow.operators.lookup import small
from placeflow.operators.quality import QualityCheckFailed, require_counts


def test_counts_out_of_bounds_stop_the_run(spark):
    report = spark.createDataFrame([("a", True), ("b", False), ("c", False)], "source string, passed boolean")
    with pytest.raises(QualityCheckFailed, match="2 sources, b the first"):
        require_counts(report)
    assert require_counts(report.where("passed")).count() == 1


def test_a_lookup_that_outgrew_its_bound_is_not_broadcast(spark, tmp_path):
    def plan():
        return small(spark.read.parquet(str(tmp_path)), max_rows=10)._jdf.queryExecution().logical().toString()

    spark.range(3).write.mode("overwrite").parquet(str(tmp_path))
    assert "broadcast" in plan()
    spark.range(1000).write.mode("append").parquet(str(tmp_path))
    assert "broadcast" not in plan()


def test_a_null_form_value_counts(spark):
    row = spark.range(1).select(form_signature(F.expr("map('k', cast(null as string))")).alias("null"),
                                form_signature(F.expr("map('k', 'None')")).alias("text"), form_signature(F.expr("cast(map() as map<string,string>)")).alias("none")).first()
    assert len({row["null"], row["text"], row["none"]}) == 3
