"""Document fingerprints: the k smallest hashes of a text's five-word shingles.

Fingerprints of parts merge into the fingerprint of the whole.  Two of them
estimate resemblance (shared shingles over all shingles), containment, and the
number of distinct shingles.  A text with at most k shingles is held whole, and
estimates between such texts are exact.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.llm.words import shingles, word_hashes
from placeflow.session import ship_package

SIZE = 256
#: Hashes are kept as 48-bit numbers.
_SPACE = 1 << 48


def encode_sketch(values: np.ndarray) -> str:
    """Sorted 48-bit hashes as text: base64 of six bytes each, high byte first."""
    return base64.b64encode(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode_sketch(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def sketch(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of a text, given its words' hashes."""
    return np.unique(shingles(hashes)[: size + 8] >> np.uint64(16))[:size]


def merge_sketches(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    return np.union1d(a, b)[:size]


def _common_part(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Both sketches up to the largest hash below which each is complete."""
    limit = min([s[-1] for s in (a, b) if len(s) >= size], default=np.uint64(_SPACE))
    return a[a <= limit], b[b <= limit]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles; 1 for two empty texts."""
    a, b = _common_part(a, b, size)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second holds; 1 if the first is empty."""
    a, b = _common_part(a, b, size)
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) * _SPACE / (float(a[-1]) + 1)


def fingerprint(df: DataFrame, text: str) -> Column:
    """A column with the fingerprint of each text; null and empty texts have the empty one."""
    ship_package(df.sparkSession)

    @F.pandas_udf("string")
    def make(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = word_hashes()
        for batch in texts:
            yield pd.Series([encode_sketch(sketch(hashes.of(t))) for t in batch], dtype=object)

    return make(F.col(text).cast("binary"))


def _compared(measure):
    @F.pandas_udf("double")
    def compare(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else measure(decode_sketch(a), decode_sketch(b))
                          for a, b in zip(first, second)], dtype=float)

    return compare


def estimated_resemblance(df: DataFrame, a: str, b: str) -> Column:
    """A column with the estimated resemblance of two fingerprint columns; null if one is null."""
    ship_package(df.sparkSession)
    return _compared(resemblance)(a, b)


def estimated_containment(df: DataFrame, a: str, b: str) -> Column:
    """A column with the estimated containment of the first fingerprint's text in the second's."""
    ship_package(df.sparkSession)
    return _compared(containment)(a, b)


def merged_fingerprints(df: DataFrame, by: str, column: str = "fingerprint") -> DataFrame:
    """(by, fingerprint, distinct_shingles) of all texts of each value of ``by`` together.

    Each task first merges what it reads, so that a value with most of the rows
    sends one sketch per task.  Null fingerprints add nothing; a value with no
    other, like an empty table, gives no row.
    """
    ship_package(df.sparkSession)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict = {}
        for batch in batches:
            for key, value in zip(batch["key"], batch["sketch"]):
                if value is not None:
                    merged[key] = merge_sketches(merged.get(key, np.empty(0, np.uint64)), decode_sketch(value))
        if merged:
            yield pd.DataFrame({"key": list(merged), "sketch": [encode_sketch(s) for s in merged.values()],
                                "distinct_shingles": [distinct_shingles(s) for s in merged.values()]})

    kind = dict(df.dtypes)[by]
    schema = f"key {kind}, sketch string, distinct_shingles double"
    partial = df.select(F.col(by).alias("key"), F.col(column).alias("sketch")).mapInPandas(merge, schema)
    return partial.repartition("key").mapInPandas(merge, schema).toDF(by, column, "distinct_shingles")
