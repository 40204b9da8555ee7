"""Group spelling variants: words that differ by one letter, and the frequent form behind each.

Every word has a vector that counts its letters by group.  The vectors make a
trie, a level for each group.  One inserted letter raises one count, one deleted
letter lowers one, and a replaced letter does both or neither.  So a depth-first
search that may spend a surplus of one and a deficit of one on its way down
meets every word one edit away; the few words at the leaves are compared letter
by letter.

Spark holds the top of the trie: the first counts are the key that words meet
on, and a word also visits the keys that it can reach within the budget.  Under
each key numpy searches the rest for all words at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.blocks import Columns, compared, in_blocks
from placeflow.llm.staging import stage
from placeflow.session import ship_package

#: Letters counted together, one level of the trie each; all others share the last level.
GROUPS = ("e", "a", "i", "n", "o", "r", "t", "s", "l", "u", "dc", "mp", "gbh")
#: Counts from here on are one; the letters tell such words apart.
MOST = 7
#: Words under one key that are searched in one piece.
BLOCK = 50_000
#: Words of a task counted before they are passed on; bounds its memory.
COUNTED = 200_000
#: Letters compared for all pairs at once; longer words are compared one by one.
_WIDTH = 32

_GROUP_OF = np.full(256, len(GROUPS), np.uint8)
for _level, _letters in enumerate(GROUPS):
    _GROUP_OF[[ord(letter) for letter in _letters]] = _level
_LEVELS = len(GROUPS) + 1
#: Latin-1 letters in lower case for A-Z; anything else separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF in a text, A-Z in lower case, as Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split() if text else []


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts; null and empty texts have no words."""
    ship_package(docs.sparkSession)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def found() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})

        for batch in batches:
            for one in batch[text]:
                counts.update(letter_runs(one))
                if len(counts) > COUNTED:
                    yield found()
                    counts.clear()
        if counts:
            yield found()

    return docs.select(text).mapInPandas(walk, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words as letter counts and as letters, to find those one edit apart."""

    def __init__(self, words: list[str]):
        self.words = [w.encode("latin-1") for w in words]
        self.length = np.array([len(w) for w in self.words], np.int64)
        letters = np.frombuffer(b"".join(self.words), np.uint8)
        of = np.repeat(np.arange(len(words)), self.length)
        counts = np.bincount(of * _LEVELS + _GROUP_OF[letters], minlength=len(words) * _LEVELS)
        self.counts = np.minimum(counts.reshape(-1, _LEVELS), MOST)
        # Letters from the left and from the right, with an empty column to end on.
        place = np.arange(len(letters)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        self.left, self.right = (np.zeros((len(words), _WIDTH + 1), np.uint8) for _ in range(2))
        for side, at in ((self.left, place), (self.right, np.repeat(self.length, self.length) - 1 - place)):
            side[of[at < _WIDTH], at[at < _WIDTH]] = letters[at < _WIDTH]

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` (their places) differ by one inserted, deleted or replaced letter."""
        shorter = np.minimum(self.length[a], self.length[b])
        longer = np.maximum(self.length[a], self.length[b])
        differs = self.left[a] != self.left[b]
        start = np.where(differs.any(1), differs.argmax(1), longer)
        differs = self.right[a] != self.right[b]
        end = np.where(differs.any(1), differs.argmax(1), longer)
        near = (longer - shorter <= 1) & (start < longer) & (start + end >= longer - 1)
        for i in np.flatnonzero(longer > _WIDTH):
            near[i] = _one_edit(self.words[a[i]], self.words[b[i]])
        return near


def _one_edit(a: bytes, b: bytes) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    # The first difference, found by halving; after it the rest must be equal.
    low, high = 0, len(a)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return a[low + (len(a) == len(b)) :] == b[low + 1 :]


class CountTrie:
    """A trie over letter counts, searched for many words at once."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        ordered = counts[self.order]
        starts = np.zeros(len(counts), bool)
        starts[0] = True
        above = np.zeros(len(counts), np.int64)
        self.children = []
        for level in range(_LEVELS):
            starts[1:] |= ordered[1:, level] != ordered[:-1, level]
            node = np.cumsum(starts) - 1
            # Per node above and count (one place up, so that -1 and MOST + 1 are there too): the node below, or -1.
            children = np.full((above[-1] + 1, MOST + 3), -1, np.int64)
            children[above, ordered[:, level] + 1] = node
            self.children.append(children)
            above = node
        self.first = np.append(np.flatnonzero(starts), len(counts))

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word searched for, word in the trie) for all within a surplus and a deficit of one."""
        stack = [(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), 1, 1)]
        while stack:
            level, word, node, surplus, deficit = stack.pop()
            if level == _LEVELS:
                size = self.first[node + 1] - self.first[node]
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield np.repeat(word, size), self.order[np.repeat(self.first[node], size) + within]
                continue
            for step in range(-deficit, surplus + 1):
                below = self.children[level][node, counts[word, level] + 1 + step]
                there = below >= 0
                if there.any():
                    stack.append((level + 1, word[there], below[there], surplus - (step > 0), deficit - (step < 0)))


def _near_words(part: Columns) -> Columns:
    """Per word of two blocks: how many words of the other block are near, and the most frequent one."""
    n, text, block = part["n"], part["node"], part["block"]
    words = Words(text.tolist())
    one_block = part["block_a"][0] == part["block_b"][0]
    here = np.arange(len(n)) if one_block else np.flatnonzero(block == part["block_a"][0])
    others = here if one_block else np.flatnonzero(block != part["block_a"][0])
    found = [np.empty((2, 0), np.int64)]
    if len(here) and len(others):
        for a, b in CountTrie(words.counts[here]).search(words.counts[others]):
            for at in range(0, len(a), BLOCK):
                x, y = others[a[at : at + BLOCK]], here[b[at : at + BLOCK]]
                if one_block:
                    x, y = x[x < y], y[x < y]
                near = words.one_edit(x, y)
                found.append(np.stack([x[near], y[near]]))
    x, y = np.concatenate(found, axis=1)
    word, other = np.concatenate([x, y]), np.concatenate([y, x])
    rank = np.empty(len(n), np.int64)
    rank[sorted(range(len(n)), key=words.words.__getitem__)] = np.arange(len(n))
    order = np.lexsort([rank[other], -n[other], word])
    word, other = word[order], other[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return {"word": text[word[first]], "n_near": np.diff(np.append(first, len(word))), "near": text[other[first]], "near_n": n[other[first]]}


def _visits(words: DataFrame, levels: int) -> DataFrame:
    """(bucket, node, n, is_member): every word under its own key, and as a guest under those it can reach.

    Of two keys only one visits the other.
    """
    steps = [np.zeros(levels, np.int64)]
    for up in range(levels):
        steps.append(np.eye(levels, dtype=np.int64)[up])
        steps.extend(np.eye(levels, dtype=np.int64)[up] - np.eye(levels, dtype=np.int64)[down] for down in range(up + 1, levels))
    place = (MOST + 1) ** np.arange(levels)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                counts = Words(batch["word"].tolist()).counts[:, :levels]
                for step in steps:
                    to = counts + step
                    there = ((to >= 0) & (to <= MOST)).all(1)
                    yield pd.DataFrame({"bucket": (to[there] * place).sum(1), "node": batch["word"][there], "n": batch["n"][there],
                                        "is_member": not step.any()})

    return words.mapInPandas(walk, "bucket long, node string, n long, is_member boolean")


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """The variants among the words of (word, n): (word, form, root, n, n_near, form_n), a row for each word.

    Words are near if one inserted, deleted or replaced letter makes one from
    the other.  ``form`` is the near word with the largest n, the first by code
    points if tied, when that n is at least ``times`` the word's; else null.
    ``root`` follows forms to the last.  Words hold letters up to U+00FF and come
    once each; no words give no rows.
    """
    spark = counts.sparkSession
    ship_package(spark)
    words = stage(counts.select("word", "n"), "words")
    size, most = words.agg(F.count("*"), F.max("n")).first()
    # A level divides the words of a key by about three.
    levels = min(_LEVELS, max(2, math.ceil(math.log(max(size, 1) / 20_000, 3)))) if size else 2
    visits = stage(_visits(words, levels), "word-visits")
    pairs = compared(in_blocks(visits, BLOCK, F.col("is_member")), _near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = stage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``times`` as frequent as the one before, and each round doubles the steps followed.
    steps = max(1, math.ceil(math.log(max(most or 1, 2), times)) + 1)
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
