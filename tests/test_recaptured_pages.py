"""Pages captured more than once, in batch and stream, and page bodies that stay where they are."""

import contextlib
import datetime as dt
import io
import re
import tempfile

from test_ingest_pages import inputs

from placeflow.operators import extract as X
from placeflow.plans.ingest import HTML_LAYOUTS, Inputs, ingest_layout, keep_latest, latest_of
from placeflow.schema import CAPTURES
from placeflow.session import new_run_dir
from placeflow.streaming.ingest import append_batch, current_places


def block(name):
    return f'<div class="col_4"><p class="store_header">{name}</p><p class="store_address">1, Road, Town, 5</p></div>'


def test_no_shuffle_carries_page_bodies(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/captures"
    inp = inputs(spark, "bakery_sections", [block("A")])
    inp.captures.write.parquet(path)
    caps = X.of_layout(spark.read.parquet(path), inp.sources, ["bakery_sections"])
    for pages in (X.read_pages_by_layout(caps, {"bakery_sections": HTML_LAYOUTS["bakery_sections"]}), X.read_json_by_layout(caps)):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            keep_latest(pages, latest_of(caps)).explain("formatted")
        shuffles = re.findall(r"\(\d+\) Exchange\n(?:.+\n)+", plan.getvalue())
        assert shuffles and not any(re.search(r"\b(body|text)#", s) for s in shuffles)


def test_stream_follows_the_latest_capture_like_batch_ingest(spark):
    # Page k0 is captured again without store A and with store C; page k1 also names store A.
    inp = inputs(spark, "bakery_sections", [])
    day = lambda n: dt.datetime(2026, 2, n)
    rows = [
        (1, "t1", "list", "k0", "https://www.t.example/0", block("A") + block("B"), day(1)),
        (2, "t1", "list", "k1", "https://www.t.example/1", block("A") + block("D"), day(1)),
        (3, "t1", "list", "k0", "https://www.t.example/0", block("B") + block("C"), day(2)),
    ]
    waves = [spark.createDataFrame(part, CAPTURES) for part in (rows[:2], rows[2:])]
    sink = new_run_dir(spark, "stream-test")
    run = append_batch(spark, inp, sink)
    for epoch, wave in enumerate(waves):
        run(wave, epoch)
    run(waves[1], 1)  # a restart may run the last batch again
    shown = lambda df: sorted((r["name"], r["ref"], r["response_id"]) for r in df.collect())
    streamed = shown(current_places(spark, sink, inp.sources))
    assert [(name, capture) for name, _, capture in streamed] == [("A", 2), ("B", 3), ("C", 3), ("D", 2)]
    whole = Inputs(spark.createDataFrame(rows, CAPTURES), inp.sources, inp.countries)
    assert streamed == shown(ingest_layout(spark, whole, "bakery_sections"))
