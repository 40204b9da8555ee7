"""Redesigned pages and the plan of visits, on pages made up here."""

import math
from datetime import datetime, timedelta

import pytest

from placeflow.functions.html import class_marks
from placeflow.plans.redesigns import detect_layout_changes
from placeflow.schema import CAPTURES


def test_marks_are_those_of_whole_start_tags():
    page = ('<DIV class="b  Ab\n b"><br class=x/><p id=1><!-- <i class="no"> --><script>"<i class=no>"</script>'
            '<a class="first" class="second">1 < 2</a></div class="no"><td class="cut')
    assert class_marks(page) == {"div.b", "div.Ab", "br.x/", "a.first"}
    assert class_marks(None) == class_marks("") == class_marks("<!-- open <i class=no>") == set()


def test_layout_changes(spark):
    def page(day, body, source="fuel"):
        return (0, source, "list", "k", "https://x.example", body, datetime(2026, 1, 1) + timedelta(days=day))

    old, new = '<table class="t old">', '<table class="new t"><tr class="t">'
    rows = [page(0, old)] * 9 + [page(30, new)]  # nine in ten of January's pages
    rows += [page(70 + i, new) for i in range(9)] + [page(80, old)]  # none in February
    rows += [page(0, old, "feed"), page(70, new, "feed"), page(0, old, "once")]
    sources = spark.createDataFrame([("fuel", "fuel_tables"), ("feed", "shoe_feed"), ("once", "gas_table")], "source string, layout string")
    found = detect_layout_changes(spark.createDataFrame(rows, CAPTURES), sources).collect()
    assert {(r.source, str(r.month), r.mark, r.change, r.share_before, r.share_after) for r in found} == {
        ("fuel", "2026-03-01", "table.old", "gone", 0.9, 0.1), ("fuel", "2026-03-01", "table.new", "new", 0.1, 0.9),
        ("fuel", "2026-03-01", "tr.t", "new", 0.1, 0.9)}
    assert detect_layout_changes(spark.createDataFrame([], CAPTURES), sources).count() == 0
