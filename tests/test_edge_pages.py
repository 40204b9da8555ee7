"""Pages and files that are rare but legal, made up here: nested tables, marks in text, blank fields, files that lack a column."""

import json

import pytest
from pyspark.sql import functions as F

from placeflow.functions.pages import table_rows
from placeflow.plans.ingest import Inputs, ingest_layout
from placeflow.schema import CAPTURES
from placeflow.session import new_run_dir
from placeflow.sources.tables import SchemaMismatch, load_captures


@pytest.fixture()
def ingest(spark):
    """Ingest one page of a layout."""
    sources = "source string, layout string, chain_id string, chain_name string, brand string, countries array<string>, website string, fallback_email string, fallback_phone string"

    def run(layout, stage, body, context=None):
        captures = spark.createDataFrame([(1, "s", stage, "k", "u", body, None)], CAPTURES)
        inp = Inputs(captures, spark.createDataFrame([("s", layout, "1", "S", "S", None, "w", None, None)], sources),
                     spark.createDataFrame([("XX", "XXX", "X")], "alpha_2 string, alpha_3 string, name string"),
                     spark.createDataFrame([("s", stage, "k", context)], "source string, stage string, request_key string, context map<string,string>"))
        return ingest_layout(spark, inp, layout).orderBy("ord").collect()

    return run


def test_rows_of_a_table_in_a_cell_come_once_and_in_order():
    page = "<table><tr><td>a<table><tr><td>b</td></tr><tr><td>c</td></tr></table></td></tr><tr><td>d</td></tr></table><table><tr><td>e</td></tr></table>"
    assert [cells for _, cells, _ in table_rows(page)] == [["abc"], ["b"], ["c"], ["d"], ["e"]]


def test_angle_brackets_in_a_branch_address_stay(ingest):
    row = "<tr class='NormalText'><td>Main</td><td>Town</td><td>Plot &lt;North&gt; Road Email: a@b.example</td><td></td><td>1</td></tr>"
    (place,) = ingest("branch_table", "list", f"<table>{row}</table>")
    assert (place.addr_full, place.email) == ("Plot <North> Road Main", "a@b.example")


def test_a_blank_city_takes_the_requests(ingest):
    body = json.dumps({"atmsAndBranches": [{"id": 1, "city": "", "state": " ", "latitude": "10°12"}, {"id": 2, "city": "Own", "state": None}]})
    found = ingest("bank_api", "branches", body, {"city": "Asked", "state": "State"})
    assert [(p.city, p.state, p.lat) for p in found] == [("Asked", "State", 10.2), ("Own", "State", None)]


def test_a_file_without_a_declared_column_fails_the_load(spark, small_dir):
    path = new_run_dir(spark, "captures")
    whole = load_captures(spark, f"{small_dir}/captures.parquet")
    whole.write.parquet(f"{path}/good")
    assert load_captures(spark, f"{path}/good").count() == whole.count()
    whole.write.parquet(f"{path}/mixed")
    whole.drop("stage").write.mode("append").parquet(f"{path}/mixed")
    with pytest.raises(SchemaMismatch):
        load_captures(spark, f"{path}/mixed")
    whole.withColumn("more", F.lit(1)).write.parquet(f"{path}/more")
    with pytest.raises(SchemaMismatch):
        load_captures(spark, f"{path}/more")


def test_records_leave_before_all_pages_are_read():
    import pyarrow as pa
    from pyspark.sql import types as T

    from placeflow.operators import extract

    schema = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("source", T.StringType()),
                           T.StructField("pos", T.LongType()), T.StructField("name", T.StringType())])
    read = []

    def reader(body):
        read.append(body)
        return None if body == "7" else [(f"{body}-{i}",) for i in range(100)]

    pages = pa.RecordBatch.from_pydict({"response_id": list(range(1000)), "source": ["s"] * 1000, "body": [str(i) for i in range(1000)]})
    found = extract._per_page(schema, reader)(iter([pages]))
    first = next(found)
    assert len(read) < 100 and first.num_rows == extract.GATHERED
    rows = [row for batch in (first, *found) for row in batch.to_pylist()]
    assert len(rows) == 999 * 100 + 1 and rows[-1] == {"response_id": 999, "source": "s", "pos": 99, "name": "999-99"}
    assert rows[700] == {"response_id": 7, "source": "s", "pos": -1, "name": None}
