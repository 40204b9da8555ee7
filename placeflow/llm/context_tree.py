"""Score texts with a context tree over bytes, learnt by context-tree weighting.

A byte is eight binary decisions, each made in the context of the bytes before.
Every context of 0 to DEPTH bytes has a Krichevsky-Trofimov estimate for every
decision; the weighting gives each context the odds that it, and not its longer
contexts, explains the training texts, and predictions are mixed by these odds
along the whole path.  As the tree stays fixed once learnt, a byte's code length
depends only on the byte and the DEPTH bytes before it (a "gram"), so every gram
of the corpus is priced once, in groups that share their two latest context
bytes.

Grams and words are looked up in a table of the most frequent ones, of a fixed
largest size, which every task holds.  The rest, however many, are priced by a
join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.staging import nth_largest, row_key, stage
from placeflow.llm.words import mix
from placeflow.session import ship_package

#: Bytes of context.  Up to 6 fit into a gram's 64 bits.
DEPTH = 5
#: Entries of the table that every task holds: 16 bytes each, and an index of 16 to 32 more.
HELD = 1_000_000
#: Ids that a task counts together.
_PENDING = 1_000_000
#: Distinct ids that a task holds before it passes their counts on.
_COUNTED = 2_000_000
#: Texts copied out of a batch at a time.
_COPIED = 100

#: Bytes of text worked on at once; a longer text is worked on alone.
PIECE = 1 << 18

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Any odd number; -1 and 1 aside, its powers take long to repeat.
_BASE = 0x9E3779B97F4A7C15
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(base: int) -> np.ndarray:
    """The first PIECE powers of ``base``, modulo 2**64."""
    factors = np.full(PIECE, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class JoinedTexts:
    """Texts in one array, each after DEPTH zeros and before its end, so that all are worked on at once."""

    def __init__(self, texts: list[bytes], depth: int = DEPTH):
        self.codes = np.frombuffer(b"".join(part for text in texts for part in (bytes(depth), text, b"\0")), np.uint8)
        self.depth, self.sizes = depth, np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.ends = np.cumsum(self.sizes + depth) - 1
        self.zeros = (self.ends - self.sizes - depth + 1)[:, None] + np.arange(depth)

    def grams(self) -> np.ndarray:
        """One gram for each byte and one for each end: the bytes before, then the byte itself; text by text."""
        grams = np.zeros(len(self.codes) - self.depth, np.int64)
        for i in range(self.depth + 1):
            grams <<= 8
            grams |= self.codes[i : i + len(grams)]
        inside = np.ones(len(self.codes), bool)
        inside[self.zeros] = False
        return grams[inside[self.depth :]]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The id of each word, a negative number and so apart from grams, and which text it is in.

        A word is hashed as a polynomial of its bytes.  All are summed up at
        once, as if they started where the array does, and then shifted.
        """
        outside = _SPACE[self.codes]
        outside[self.zeros] = outside[self.ends] = True
        starts = np.flatnonzero(outside[:-1] & ~outside[1:]) + 1
        if not len(starts):
            return np.empty(0, np.int64), starts
        inverse, terms = pow(_BASE, -1, 1 << 64), _LETTERS[self.codes]
        terms[outside] = 0
        shifts = _powers(inverse)[starts % PIECE]
        for begin in range(0, len(terms), PIECE):
            part = terms[begin : begin + PIECE]
            part *= _powers(_BASE)[: len(part)]
            part *= np.uint64(pow(_BASE, begin, 1 << 64))
            shifts[slice(*np.searchsorted(starts, [begin, begin + PIECE]))] *= np.uint64(pow(inverse, begin, 1 << 64))
        hashes = mix(np.add.reduceat(terms, starts) * shifts)
        return (hashes | np.uint64(1 << 63)).view(np.int64), np.searchsorted(self.ends, starts)


def in_pieces(texts: Iterable[bytes]) -> Iterator[JoinedTexts]:
    """The texts in order, some joined at a time."""
    piece, size = [], 0
    for text in texts:
        if piece and size + len(text) > PIECE:
            yield JoinedTexts(piece)
            piece, size = [], 0
        piece.append(text)
        size += len(text) + DEPTH + 1
    if piece:
        yield JoinedTexts(piece)


def _one_by_one(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column, without a second copy of all of them."""
    for at in range(0, len(column), _COPIED):
        yield from column.slice(at, _COPIED).to_pylist()


class _Counter:
    """Counts of 64-bit ids, summed up whenever many have come together."""

    def __init__(self):
        self.ids, self.counts, self.waiting, self.size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

    def add(self, ids: np.ndarray, count: int) -> None:
        self.waiting.append((ids, count))
        self.size += len(ids)
        if self.size > _PENDING:
            self.settle()

    def settle(self) -> None:
        for count in (0, 1):
            if chosen := [ids for ids, c in self.waiting if c == count]:
                ids, counts = np.unique(np.concatenate(chosen), return_counts=True)
                both = np.concatenate([self.ids, ids])
                order = np.argsort(both, kind="stable")  # merges the two sorted parts
                both, counts = both[order], np.concatenate([self.counts, counts * count])[order]
                first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
                self.ids, self.counts = both[first], np.add.reduceat(counts, first)
        self.waiting, self.size = [], 0


    def taken(self) -> Iterator[pa.RecordBatch]:
        """All counts so far, after which it starts afresh."""
        self.settle()
        ids, counts = self.ids, self.counts
        self.__init__()
        for at in range(0, len(ids), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(ids[at : at + 100_000]), pa.array(counts[at : at + 100_000])], ["id", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts (id, n) of grams and words; an id may come several times, so that no task holds all of its ids."""
    counter = _Counter()
    for batch in batches:
        learnt = np.array(batch["learn"].to_pylist(), bool)
        for learn in (False, True):
            for piece in in_pieces(compress(_one_by_one(batch["text"]), learnt == learn)):
                counter.add(piece.grams(), int(learn))
                if learn:
                    counter.add(piece.words()[0], 1)
                if len(counter.ids) > _COUNTED:
                    yield from counter.taken()
    yield from counter.taken()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0: the asymptotic series at x + 8, stepped back."""
    steps = np.log(x)
    for i in range(1, 8):
        steps = steps + np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - steps


class Level:
    """All decisions in contexts of one length, with their estimates and mixing odds."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None):
        """``longer`` is the log probability that each node's longer contexts give the training data."""
        self.nodes, self.zeros, self.ones = nodes, zeros, ones
        own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)
        self.log_weighted = own if longer is None else np.logaddexp(own, longer) - np.log(2)
        self.stop = np.ones(len(nodes)) if longer is None else np.exp(own - np.log(2) - self.log_weighted)
        self.estimate = (ones + 0.5) / (zeros + ones + 1)

    def mixed(self, nodes: np.ndarray, deeper: np.ndarray | float) -> np.ndarray:
        """The probability of a 1 at each of ``nodes``, given what longer contexts predict."""
        at = np.searchsorted(self.nodes, nodes)
        return self.stop[at] * self.estimate[at] + (1 - self.stop[at]) * deeper


def _decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per gram, the eight decisions of its byte: which one (1 to 255, by the bits before), and the bit."""
    byte, order = (grams & 255)[:, None], np.arange(8)
    return (1 << order) | (byte >> (8 - order)), (byte >> (7 - order)) & 1


def _nodes(grams: np.ndarray, which: np.ndarray, length: int) -> np.ndarray:
    """A decision in its context of ``length`` bytes, as one number."""
    return (((grams >> 8) & ((1 << 8 * length) - 1)) << 8)[:, None] | which


def weigh_contexts(grams: np.ndarray, n: np.ndarray, shortest: int, depth: int = DEPTH) -> tuple[np.ndarray, Level]:
    """Predictions for each gram's decisions from contexts of ``shortest`` to ``depth`` bytes, and the shortest level.

    All grams that share a context of ``shortest`` bytes must be there; those
    with n = 0 get predictions without being learnt from.
    """
    which, bits = _decisions(grams)
    levels, longer = [], None
    for length in range(depth, shortest - 1, -1):
        nodes, place = np.unique(_nodes(grams, which, length), return_inverse=True)
        place = place.ravel()
        total, ones = (np.bincount(place, weights.ravel(), len(nodes)) for weights in (np.repeat(n, 8), n[:, None] * bits))
        if levels:
            deep = levels[-1]
            parents = (((deep.nodes >> 8) & ((1 << 8 * length) - 1)) << 8) | (deep.nodes & 255)
            longer = np.bincount(np.searchsorted(nodes, parents), deep.log_weighted, len(nodes))
        levels.append(Level(nodes, total - ones, ones, longer))
    predicted = 0.5
    for length, level in zip(range(depth, shortest - 1, -1), levels):
        predicted = level.mixed(_nodes(grams, which, length), predicted)
    return predicted, levels[-1]


def log10_of(grams: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's byte, from the predictions for its decisions."""
    return np.log10(np.where(_decisions(grams)[1], predicted, 1 - predicted)).sum(1)


def _price_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Predictions from contexts of two bytes and more; the two-byte level's decisions go along as rows of their own."""
    grams = rows["id"].to_numpy()
    predicted, level = weigh_contexts(grams, rows["n"].to_numpy(), 2)
    priced = pd.DataFrame({"id": grams, "n": rows["n"], "predicted": list(predicted)})
    tops = pd.DataFrame({"predicted": [None] * len(level.nodes), "node": level.nodes, "log_weighted": level.log_weighted, "zeros": level.zeros, "ones": level.ones})
    return pd.concat([priced, tops], ignore_index=True)[["id", "n", "predicted", "node", "log_weighted", "zeros", "ones"]].astype({"id": "Int64", "n": "Int64", "node": "Int64"})


def price_grams(counts: DataFrame) -> DataFrame:
    """(id, n, price): log10 of each gram's probability, from all grams (id, n) of the corpus."""
    latest = F.shiftright("id", 8).bitwiseAND(F.lit(0xFFFF))
    schema = "id long, n long, predicted array<double>, node long, log_weighted double, zeros double, ones double"
    parts = stage(counts.groupBy(latest.alias("latest")).applyInPandas(_price_group, schema), "grams")
    # At most 256 x 255 decisions have a context of one byte.
    one = F.col("node").bitwiseAND(F.lit(0xFFFF))
    tops = parts.where("node is not null").groupBy(one.alias("node")).agg(*[F.sum(c).alias(c) for c in ("log_weighted", "zeros", "ones")])
    tops = tops.orderBy("node").toArrow().to_pandas()
    first = Level(*[tops[c].to_numpy() for c in ("node", "zeros", "ones", "log_weighted")])
    nodes, place = np.unique(first.nodes & 255, return_inverse=True)
    root = Level(nodes, *[np.bincount(place, x, len(nodes)) for x in (first.zeros, first.ones, first.log_weighted)])
    shared = counts.sparkSession.sparkContext.broadcast((first, root))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, root = shared.value
        for batch in batches:
            if len(batch):
                grams = batch["id"].to_numpy()
                which = _decisions(grams)[0]
                predicted = first.mixed(_nodes(grams, which, 1), np.stack(batch["predicted"]))
                predicted = root.mixed(_nodes(grams, which, 0), predicted)
                yield pd.DataFrame({"id": grams, "n": batch["n"], "price": log10_of(grams, predicted)})

    return parts.where("id is not null").select("id", "n", "predicted").mapInPandas(finish, "id long, n long, price double")


class PriceTable:
    """Prices by id.  An index of four places per entry finds most at once; entries that share a place are searched for."""

    def __init__(self, ids: np.ndarray, prices: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.prices = ids[order], prices[order]
        self.shift = np.uint64(64 - max(4, int(np.ceil(np.log2(4 * len(ids) + 1)))))
        self.index = np.zeros(1 << (64 - int(self.shift)), np.int32)
        rare_first = np.argsort(counts[order], kind="stable")  # the most frequent entry of a place is written last
        self.index[self._place(self.ids[rare_first])] = rare_first

    def _place(self, ids: np.ndarray) -> np.ndarray:
        return ((ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The price of each id, 0 for those that are not in the table, and where these are."""
        if not len(self.ids):
            return np.zeros(len(ids)), np.arange(len(ids))
        at = self.index.take(self._place(ids)).astype(np.int64)
        wrong = np.flatnonzero(self.ids.take(at) != ids)
        at[wrong] = again = np.minimum(np.searchsorted(self.ids, ids[wrong]), len(self.ids) - 1)
        missing = wrong[self.ids[again] != ids[wrong]]
        prices = self.prices.take(at)
        prices[missing] = 0
        return prices, missing


def _held(prices: DataFrame) -> Broadcast:
    """The most frequent entries, HELD at most, sent to all executors."""
    limit = nth_largest(prices.select(F.col("n").cast("double").alias("n")), "n", HELD + 1)
    rows = (prices if limit is None else prices.where(F.col("n") > limit)).select("id", "price", "n").toArrow().to_pandas()
    table = PriceTable(*[rows[c].to_numpy(kind) for c, kind in (("id", np.int64), ("price", float), ("n", np.int64))])
    return prices.sparkSession.sparkContext.broadcast(table)


LOOKED_UP = pa.struct([("words", pa.int64()), ("known", pa.int64()), ("word_price", pa.float64()), ("gram_price", pa.float64()),
                       ("bytes", pa.int64()), ("others", pa.list_(pa.int64()))])


def _looked_up(texts: JoinedTexts, word_table: PriceTable, gram_table: PriceTable) -> pa.StructArray:
    """Per text: its words, those in the table and their price, the price of its grams, its bytes, and ids in neither table."""
    n = len(texts.sizes)
    words, of_word = texts.words()
    grams, of_gram = texts.grams(), np.repeat(np.arange(n), texts.sizes)
    word_prices, other_words = word_table.find(words)
    gram_prices, other_grams = gram_table.find(grams)
    owners = np.concatenate([of_word[other_words], of_gram[other_grams]])
    others = np.concatenate([words[other_words], grams[other_grams]])[np.argsort(owners, kind="stable")]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=n))]).astype(np.int32)
    n_words = np.bincount(of_word, minlength=n)
    columns = [n_words, n_words - np.bincount(of_word[other_words], minlength=n), np.bincount(of_word, word_prices, n),
               np.add.reduceat(gram_prices, np.cumsum(texts.sizes) - texts.sizes), texts.sizes]
    return pa.StructArray.from_arrays([*map(pa.array, columns), pa.ListArray.from_arrays(offsets, others)], fields=list(LOOKED_UP))


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, held_out).

    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte.  The model learns from texts that are not held out (a null
    counts as not).  Texts are whole, with A-Z lower-cased; null counts as
    empty, and an empty text consists of its end.  ``score`` is log10 of the
    text's probability.  ``base_score`` is that of a word model with one added
    to each count, with the text's end as a word; ``n_tokens`` counts words and
    the end, ``n_known`` those that the training texts hold.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held_out = F.coalesce("held_out", F.lit(False))
    text = F.coalesce("text", F.lit(""))
    # The database's lower() would also change other letters.
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").cast("binary")
    counted = docs.select(lowered.alias("text"), (~held_out).alias("learn")).mapInArrow(_count, "id long, n long")
    counts = stage(counted.groupBy("id").agg(F.sum("n").alias("n")), "counts")
    ends = docs.where(~held_out).count()
    words, kinds = counts.where("id < 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = words + ends
    below = float(np.log10(total + kinds + (ends > 0) + 1))
    end_price = float(np.log10(ends + 1))

    word_prices = counts.where("id < 0").select("id", "n", F.log10(F.col("n") + 1.0).alias("price"))
    gram_prices = stage(price_grams(counts.where("id >= 0")), "prices")
    held_words, held_grams = _held(word_prices), _held(gram_prices)

    @F.arrow_udf("words long, known long, word_price double, gram_price double, bytes long, others array<long>")
    def look_up(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = held_words.value, held_grams.value
        for batch in texts:
            parts = [_looked_up(piece, *tables) for piece in in_pieces(_one_by_one(batch))]
            yield pa.concat_arrays(parts) if parts else pa.array([], LOOKED_UP)

    key = row_key("doc_id", "text")
    found = stage(docs.select("doc_id", held_out.alias("held_out"), key.alias("row_key"), look_up(lowered).alias("f")).select("doc_id", "held_out", "row_key", "f.*"), "found")
    # Rows that repeat hold the same ids, which count for one of them.
    others = found.dropDuplicates(["row_key"]).select("row_key", F.explode("others").alias("id"))
    rest = others.join(word_prices.unionByName(gram_prices).select("id", "price"), "id").groupBy("row_key").agg(
        F.count_if(F.col("id") < 0).alias("more_known"), F.sum(F.when(F.col("id") < 0, F.col("price"))).alias("more_word_price"),
        F.sum(F.when(F.col("id") >= 0, F.col("price"))).alias("more_gram_price"))

    def with_rest(column: str):
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    tokens, score = F.col("words") + 1, with_rest("gram_price")
    return found.drop("others").join(rest, "row_key", "left").select(
        "doc_id", "held_out", tokens.alias("n_tokens"), (with_rest("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (with_rest("word_price") + end_price - tokens * below).alias("base_score"),
        score.alias("score"), (-score * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))
