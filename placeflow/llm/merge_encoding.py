"""BPE encoding and decoding with a backtracking encoder.

The vocabulary file is one of the tokenizers library, with word ends: a text is
normalised, cut into words, and every word is encoded on its own.

Merging by rank has one result for every word, and any start of that result is
the result for the text it covers.  So the encoder reads a word from the left
and takes the longest token that starts there and stays apart from the token
before it when the two are merged.  Where none does, it goes back a token and
tries a shorter one; a boundary that it had to leave is never tried again.  That
gives the exact merges in time that follows the word's length.

Decoding reads tokens out of one long string by a table of offsets.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.session import ship_package

#: Words and pairs of tokens a task remembers before it starts afresh; bounds its memory.
REMEMBERED = 500_000
#: Stands for the end of a word inside tokens; no byte is written with this character.
_END = "\n"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable in Latin-1, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class OffsetTable:
    """Strings kept end to end; a list of their numbers becomes one text by two look-ups a number."""

    def __init__(self, strings: list[str], separator: str):
        parts = [(separator + s).encode() for s in strings]
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        self.skip = len(separator.encode())

    def join(self, numbers: np.ndarray) -> bytes:
        """The strings of these numbers with the separator between them."""
        if not len(numbers):
            return b""
        starts = self.starts[numbers]
        lengths = self.starts[numbers + 1] - starts
        ends = np.cumsum(lengths)
        return self.bytes[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])][self.skip :].tobytes()


class MergeModel(dict):
    """A vocabulary with its merges, and the words encoded so far (word to ids)."""

    def __init__(self, content: str):
        super().__init__()
        data = json.loads(content)
        model, suffix = data["model"], data["model"]["end_of_word_suffix"]
        added = {t["content"]: t["id"] for t in data["added_tokens"]}
        tokens = {(t[: -len(suffix)] + _END if t.endswith(suffix) else t): i for t, i in model["vocab"].items()}
        names = {i: t for t, i in (model["vocab"] | added).items()}
        self.names = OffsetTable([names.get(i, "") for i in range(max(names) + 1)], " ")
        self.added = added
        self.added_in_text = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.characters = dict(enumerate(byte_characters()))
        texts = {i: t for t, i in tokens.items()}
        # Per pair of tokens its rank; per token its two parts and the rank at which they merge.
        self.rank, self.parts = {}, {}
        for rank, (a, b) in enumerate(model["merges"]):
            a, b = (tokens[t[: -len(suffix)] + _END if t.endswith(suffix) else t] for t in (a, b))
            self.rank[a, b] = rank
            self.parts.setdefault(tokens[texts[a] + texts[b]], (a, b, rank))
        # Tokens are found by their ends in a word read backwards, which is where they start.
        self.starts = ahocorasick.Automaton()
        for token, i in tokens.items():
            if i in self.parts or len(token.removesuffix(_END)) == 1:
                self.starts.add_word(token[::-1], (len(token), i))
        self.starts.make_automaton()
        self._apart: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that lie at one side (0: left, 1: right) while this token is built, and the rank at which each is merged away."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.parts:
                return edge
            until, token = self.parts[token][2], self.parts[token][side]

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the text of two tokens gives just these two.

        It doesn't if a pair across their border merges while both its tokens
        are there.  Of equal merges the leftmost goes first.
        """
        known = self._apart.get((a, b))
        if known is None:
            if len(self._apart) > REMEMBERED:
                self._apart.clear()
            across = ((self.rank.get((x, y)), x_until, y_until) for x, x_until in self._edge(a, 1) for y, y_until in self._edge(b, 0))
            known = self._apart[a, b] = not any(rank is not None and rank < x_until and rank <= y_until for rank, x_until, y_until in across)
        return known

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given in the characters that stand for its bytes."""
        text = word + _END
        size, apart = len(text), self._apart
        # Per position, the tokens that start there; the search gives the longest first.
        found: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, token in self.starts.iter(text[::-1]):
            found[size - 1 - end].append(token)
        # Boundaries passed, the next token to try at each, and the tokens between them.
        at, passed, tried, ids, left = 0, [], [], [-1], set()
        choice = 0
        while at < size:
            choices, last = found[at], ids[-1]
            while choice < len(choices):
                length, token = choices[choice]
                choice += 1
                if at + length not in left:
                    known = apart.get((last, token)) if last >= 0 else True
                    if known or (known is None and self.stay_apart(last, token)):
                        passed.append(at)
                        tried.append(choice)
                        ids.append(token)
                        at, choice = at + length, 0
                        break
            else:
                left.add(at)
                at, choice = passed.pop(), tried.pop()
                ids.pop()
        return ids[1:]

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        ids = tuple(self.encode_word(word.encode().decode("latin-1").translate(self.characters)))
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _plain_ids(self, text: str) -> list[int]:
        if not text.isascii():
            # A capital sigma is lower-cased alike everywhere, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return [i for word in self.words.findall(text.lower()) for i in self[word]]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; added tokens written out in it get their own ids."""
        if self.added_in_text is None or not self.added_in_text.search(text):
            return self._plain_ids(text)
        parts = self.added_in_text.split(text)
        return [i for part in parts for i in ([self.added[part]] if part in self.added else self._plain_ids(part))]

    def decode(self, ids) -> str:
        """The tokens of ids, with a space between them."""
        return self.names.join(np.asarray(ids, np.int64)).decode()


@lru_cache(maxsize=1)
def _loaded(content: str) -> MergeModel:
    """The model that a Python worker uses for one task after another."""
    return MergeModel(content)


def _shared(df: DataFrame, model_file: str):
    """Read the file once on this side; tasks get its text, whose size the vocabulary bounds."""
    ship_package(df.sparkSession)
    with open(model_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_merges(df: DataFrame, text: str, model_file: str) -> Column:
    """A column (ids, decoded): a text's token ids, and the text that they decode to.

    Null and empty texts have no ids and decode to the empty text.
    """
    shared = _shared(df, model_file)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _loaded(shared.value)
        for batch in texts:
            ids = [np.array(model.encode(text.as_py() or ""), np.int32) for text in batch]
            decoded = [model.decode(i) for i in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return encode(text)


def decode_merges(df: DataFrame, ids: str, model_file: str) -> Column:
    """A column with the text that each list of ids decodes to; null for null."""
    shared = _shared(df, model_file)

    @F.arrow_udf("string")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _loaded(shared.value)
        for batch in lists:
            yield pa.array([None if i is None else model.decode(i) for i in batch.to_pylist()], pa.string())

    return decode(ids)
