"""Joins to small lookup tables with a checked broadcast."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (sources, category codes, country codes, robots rules) are one
# row per chain, code or host rule.  Below this many rows a copy is shipped to
# every task instead of shuffling the large side; above it the join falls back
# to a shuffle join that AQE may still re-plan.
BROADCAST_ROWS = 200_000


_CHECKED: WeakKeyDictionary[DataFrame, dict[int, bool]] = WeakKeyDictionary()


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS, rows_of: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so its cost is bounded no
    matter how large the table turns out to be.  ``rows_of`` names the table
    that bounds ``df``: a lookup that is a filter, a projection or a per-key
    aggregate of one table has at most as many rows as that table, so the
    check runs on the table instead.  The answer holds for as long as that
    DataFrame is in use, so one run counts each lookup table once, and the next
    run, which reads it anew, counts it again.
    """
    basis = df if rows_of is None else rows_of
    known = _CHECKED.setdefault(basis, {})
    if max_rows not in known:
        known[max_rows] = basis.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if known[max_rows] else df
