"""Count bounds and required fields, on places made up here."""

import pytest

from placeflow.operators import quality as Q

BOUNDS = "source string, min_items int, max_items int, required array<string>"
PLACES = "ref string, source string, name string, city string, lat double"


@pytest.fixture()
def bounds(spark):
    rows = [
        ("full", 1, 2, ["name", "city", "name"]),
        ("gaps", 1, 9, ["name", "lat", "no_such_column"]),
        ("empty", 1, 5, ["name"]),
        ("free", 0, 0, []),
        ("unset", 0, 1, None),
    ]
    return spark.createDataFrame(rows, BOUNDS)


@pytest.fixture()
def places(spark):
    rows = [("1", "full", "a", "b", None), ("1", "gaps", None, None, 1.0), ("2", "gaps", "", None, 2.0), ("3", "unbounded", "a", None, None)]
    return spark.createDataFrame(rows, PLACES)


def test_required_fields(places, bounds):
    got = sorted(tuple(r) for r in Q.check_required_fields(places, bounds).collect())
    assert got == [
        ("empty", "name", 0, 0),
        ("full", "city", 1, 0),
        ("full", "name", 1, 0),
        ("gaps", "lat", 2, 0),
        ("gaps", "name", 2, 1),
        ("gaps", "no_such_column", 2, 2),
    ]


def test_quality_report_reads_places_once(places, bounds, tmp_path, capsys):
    places.write.parquet(str(tmp_path / "places"))
    report = Q.source_quality_report(places.sparkSession.read.parquet(str(tmp_path / "places")), bounds)
    report.explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert len(scans) == 1 and "ReadSchema: struct<source:string,name:string,city:string,lat:double>" in scans[0]
    assert {r.source: tuple(r)[1:] for r in report.collect()} == {
        "full": (1, True, [], True),
        "gaps": (2, True, ["name", "no_such_column"], False),
        "empty": (0, False, [], False),
        "free": (0, True, [], True),
        "unset": (0, True, [], True),
    }


def test_counts_out_of_bounds_fail(places, bounds):
    report = Q.check_item_counts(places, bounds)
    with pytest.raises(Q.QualityCheckFailed, match="1 sources, empty the first"):
        Q.require_counts(report)
    good = report.where("passed")
    assert Q.require_counts(good) is good
