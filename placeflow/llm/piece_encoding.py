"""SentencePiece encoding and decoding with a streaming Viterbi search.

A text is read from left to right.  For every boundary the search keeps the
best last piece, which points back to the boundary before it.  Later pieces can
start only within one piece length of the current position; once the paths from
all boundaries there run through a common one, the ids up to it are final and
are given out.  So memory follows the longest piece, not the text.

Two kinds of vocabulary are read.  With log probabilities as scores (unigram),
the best piece is the one on the most probable path.  With merge ranks as scores
(BPE), a piece may follow another only if merging the two pieces' characters by
rank gives just these two; then one path is left, which is the merge result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.llm.words import word_hashes
from placeflow.session import ship_package

SPACE = "▁"
#: Letters of any script.
_LETTER = r"[^\W\d_²³¹¼-¾]"
#: Words and pairs of pieces a task remembers before it starts afresh; bounds its memory.
REMEMBERED = 500_000


class PieceModel:
    """The vocabulary of a SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        special = {i for i in ids if p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i)}
        self.pieces = {p.id_to_piece(i): i for i in ids if i not in special}
        self.score = [p.get_score(i) for i in ids]
        self.text = [p.id_to_piece(i) for i in ids]
        self.bytes = {int(p.id_to_piece(i)[1:-1], 16): i for i in ids if p.is_byte(i)}
        self.raw = [b"" if p.is_control(i) else self.text[i].encode() for i in ids]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.unknown = p.unk_id()
        self.longest = max(map(len, self.pieces))
        # Every start of a piece, with the id of the piece that it is, or -1.
        self.starts = {piece[:n]: -1 for piece in self.pieces for n in range(1, len(piece))} | self.pieces
        self.by_rank = all(self.score[i] == int(self.score[i]) for i in self.pieces.values())
        self.unknown_score = min(self.score) - 10.0
        # Where no piece goes on after what ends a word, every word's start and end is a boundary of all paths.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        ends_apart = not any(re.search(f"{_LETTER}(?!{_LETTER})[^{SPACE}]", piece) for piece in self.pieces)
        self.words = re.compile((f"{SPACE}*{_LETTER}+|" if ends_apart else "") + f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._follows: dict[int, bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours into pieces, best score first and then from the left, until none is left."""
        parts = list(text)
        while True:
            best = max(((self.score[i], -at) for at in range(len(parts) - 1) if (i := self.pieces.get(parts[at] + parts[at + 1])) is not None), default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, pair: int) -> bool:
        """Whether the pieces (last + 1) * 2^32 + next stay apart when merged by rank; last is -1 at the start."""
        if len(self._follows) > REMEMBERED:
            self._follows.clear()
        last, piece = (pair >> 32) - 1, pair & 0xFFFFFFFF
        parts = [self.text[i] for i in (last, piece) if i >= 0]
        known = self._follows[pair] = self._merged("".join(parts)) == parts
        return known

    def _unknown_ids(self, character: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in character.encode()) if len(self.bytes) == 256 else (self.unknown,)

    def search(self, characters: str) -> Iterator[int]:
        """Ids of a normalised text, given out as soon as no later character can change them."""
        starts, follows, score_of, by_rank = self.starts, self._follows, self.score, self.by_rank
        # Per boundary: the last piece (-1: an unknown character, or the start), the boundary before, the score.
        last, before, scores = {0: -1}, {0: 0}, {0: 0.0}
        size, done, check = len(characters), 0, 4 * self.longest
        for at in range(size):
            if at in last:
                previous = (last[at] + 1) << 32
                for end in range(at + 1, min(at + self.longest, size) + 1):
                    piece = starts.get(characters[at:end])
                    if piece is None:
                        break
                    if piece < 0:
                        continue
                    if by_rank:  # one path leads to a boundary, so the first one found is the one
                        if end in last or not (follows[pair] if (pair := previous | piece) in follows else self._may_follow(pair)):
                            continue
                    else:
                        score = scores[at] + score_of[piece]
                        if end in last and score <= scores[end]:
                            continue
                        scores[end] = score
                    last[end], before[end] = piece, at
                if characters[at] not in self.pieces:
                    score = scores.get(at, 0.0) + self.unknown_score
                    if at + 1 not in last or score > scores.get(at + 1, 0.0):
                        last[at + 1], before[at + 1], scores[at + 1] = -1, at, score
            if at + 1 == size or at + 1 - done >= check:
                common = self._common_boundary(before, at)
                yield from self._between(last, before, done, common, characters)
                if common == size:
                    return
                last, before, scores = ({end: x for end, x in known.items() if end >= common} for known in (last, before, scores))
                check = 4 * self.longest if common > done else check * 2
                done = common

    @staticmethod
    def _common_boundary(before: dict[int, int], at: int) -> int:
        """The last boundary on the paths of all boundaries after ``at``."""
        open_ends = {end for end in before if end > at}
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(before[latest])
        return open_ends.pop()

    def _between(self, last: dict[int, int], before: dict[int, int], start: int, end: int, characters: str) -> Iterator[int]:
        found = []
        while end > start:
            found.append((last[end],) if last[end] >= 0 else self._unknown_ids(characters[before[end]]))
            end = before[end]
        return chain.from_iterable(reversed(found))

    def _search_word(self, characters: str) -> list[int]:
        """What ``search`` finds by rank in a text that fits its window, which is given out at its end."""
        starts, follows, size = self.starts, self._follows, len(characters)
        last: list[int | None] = [-1] + [None] * size
        before = [0] * (size + 1)
        for at in range(size):
            if last[at] is None:
                continue
            previous = (last[at] + 1) << 32
            for end in range(at + 1, size + 1):
                piece = starts.get(characters[at:end])
                if piece is None:
                    break
                if piece >= 0 and last[end] is None and (follows[pair] if (pair := previous | piece) in follows else self._may_follow(pair)):
                    last[end], before[end] = piece, at
            if last[at + 1] is None and characters[at] not in self.pieces:
                last[at + 1], before[at + 1] = -1, at
        found, end = [], size
        while end:
            if last[end] >= 0:
                found.append(last[end])
            else:
                found.extend(reversed(self._unknown_ids(characters[before[end]])))
            end = before[end]
        found.reverse()
        return found

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return self.encode_normal(self.processor.normalize(text))

    def encode_normal(self, normal: str) -> list[int]:
        """The ids of a text that is normalised already."""
        if not self.by_word:
            return list(self.search(normal))
        known, ids = self._words, []
        for word in self.words.findall(normal):
            found = known.get(word)
            if found is None:
                if len(known) > REMEMBERED:
                    known.clear()
                found = tuple(self._search_word(word) if self.by_rank and len(word) <= self.longest else self.search(word))
                if len(word) <= 64:
                    known[word] = found
            ids.extend(found)
        return ids

    def decode(self, ids) -> str:
        """The normalised text that ids stand for, with its space marks."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> PieceModel:
    """The model a Python worker uses for one task after another, with the words it remembers.

    Word hashes left by earlier tasks make room for them.
    """
    word_hashes().clear()
    return PieceModel(model)


def _models(df: DataFrame, model_file: str):
    """Read the model once on this side; tasks get its bytes, whose size the vocabulary bounds."""
    ship_package(df.sparkSession)
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(df: DataFrame, text: str, model_file: str) -> Column:
    """A column (ids, exact): a text's ids, and whether decoding gives its normalised form back.

    Null and empty texts have no ids.
    """
    shared = _models(df, model_file)

    @F.arrow_udf("ids array<int>, exact boolean")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _loaded(shared.value)
        for batch in texts:
            ids, exact = [], []
            for text in batch:
                normal = model.processor.normalize(text.as_py() or "")
                found = model.encode_normal(normal)
                ids.append(np.array(found, np.int32))
                exact.append(model.decode(found) == normal)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return encode(text)


def decode_pieces(df: DataFrame, ids: str, model_file: str) -> Column:
    """A column with the text of each list of ids; null for null.

    Space marks become spaces, and the one that the model puts before every text goes.
    """
    shared = _models(df, model_file)

    @F.pandas_udf("string")
    def decode(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _loaded(shared.value)
        prefix = model.processor.normalize("a").startswith(SPACE)
        for batch in lists:
            texts = [None if i is None else model.decode(i).replace(SPACE, " ") for i in batch]
            yield pd.Series([t[1:] if t and prefix and t[0] == " " else t for t in texts], dtype=object)

    return decode(ids)
