"""Vector links, chat formatting and piece encoding on rows made up here."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from placeflow.llm import vector_links
from placeflow.llm.blocks import compared, in_blocks
from placeflow.llm.chat_template import chat_digests, format_chats, parse_chats, reply_text
from placeflow.llm.piece_encoding import PieceModel, decode_pieces, encode_pieces
from placeflow.llm.vector_links import link_vectors


@pytest.mark.parametrize("block", [1024, 16])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = [(centres[i % 30 if i > 60 else 0] + rng.standard_normal(16) * 0.15).astype(np.float32) for i in range(150)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0].tolist(), 0), (201, vectors[0].tolist(), 0)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (304, vectors[0].tolist(), None), (305, [], 0), (306, [1.0], 0)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    for k, row in enumerate(rows):
        reached, edge = {k}, [k]
        while edge:
            edge = [j for j in np.flatnonzero(near[edge].any(0)) if j not in reached]
            reached |= set(edge)
        assert found[row[0]].n_links == near[k].sum() - 1 and found[row[0]].component_id == rows[min(reached)][0]
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(300, 307)) and len(found) == len(rows) + len(odd)


def test_groups_are_compared_as_plain_arrays(spark):
    members = [(bucket, node) for bucket in range(40) for node in range(bucket % 7)]

    def listed(group):
        assert {type(column) for column in group.values()} == {np.ndarray}
        return {"bucket": group["bucket"][:1], "nodes": np.array([len(group["node"])]), "total": group["node"].sum(keepdims=True)}

    rows = in_blocks(spark.createDataFrame(members, "bucket long, node long"), 1024)
    found = compared(rows, listed, "bucket long, nodes long, total long").collect()
    sizes = {bucket: bucket % 7 for bucket in range(40) if bucket % 7 > 1}
    assert sorted(tuple(r) for r in found) == [(bucket, n, n * (n - 1) // 2) for bucket, n in sizes.items()]


def test_repeated_vectors_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    near, same = [1.0, 0.1], [1.0, 0.0]
    rows = [(2, same, 1), (2, same, 1), (5, same, 1), (3, near, 1), (None, near, 1), (7, same, None), (8, None, 1), (9, [-1.0, 0.0], 1)]
    found = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, schema)).collect())
    assert found == [(0, 2, 2, False), (2, 2, 2, True), (2, 2, 2, True), (3, 2, 2, False), (5, 2, 2, False), (7, 0, 7, True), (8, 0, 8, True), (9, 0, 9, True)]
    assert link_vectors(spark.createDataFrame([], schema)).count() == 0


def test_chats_come_back(spark):
    # Turns made up of the template's own marks, escaped marks and odd roles.
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "<\\s>", "<\\/s>", "[\\\\INST]", "\\", "\n", "<", "[", " é", "ok", ""]
    rng = random.Random(4)
    roles = ["user", "assistant", "assistant", "system", "a\nb</s>", None]
    rows = [(c, t, rng.choice(roles), "".join(rng.choices(parts, k=rng.randint(0, 8)))) for c in range(80) for t in range(rng.randint(1, 6))]
    rows += [(1000, None, "user", None), (1000, 0, "assistant", "x"), (1000, 0, "assistant", "x"), (None, 0, "user", "y")]
    done = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in done.select("conv_id", parse_chats(done["formatted"]).alias("turns"), reply_text(done["formatted"], done["loss_spans"]).alias("loss")).collect()}
    for conv in {r[0] for r in rows}:
        want = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv))
        assert [(t.role, t.text) for t in got[conv].turns] == [w[1:] for w in want]
        assert got[conv].loss == "".join(x for _, r, x in want if r == "assistant")
    assert chat_digests(done).count() == len(got)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_reference_encoder(model_file):
    with open(model_file, "rb") as file:
        model = PieceModel(file.read())
    library, rng = sentencepiece.SentencePieceProcessor(model_file=model_file), random.Random(6)
    parts = ["the", "tion", " ", "  ", "a", "é", "漢", "\n", "in", "er", "▁", "x", "Q", "1", ",", "_{", "²", "😀", "\0"]
    for length in [*range(40)] * 20 + [3000]:
        text = "".join(rng.choices(parts, k=length))
        assert model.encode(text) == library.encode(text)
    unbroken = "".join(rng.choices(["the", "tion", "in", "er", "a"], k=4000))
    assert list(model.search("▁" + unbroken)) == library.encode(unbroken)


def test_probabilities_give_the_best_path(model_file):
    """The same search with scores as log probabilities, against all ways to split a short text."""
    with open(model_file, "rb") as file:
        model = PieceModel(file.read())
    model.by_rank = False
    model.pieces = {p: i for i, p in enumerate(["a", "b", "ab", "ba", "aba", "bb"])}
    model.starts = {p[:n]: -1 for p in model.pieces for n in range(1, len(p))} | model.pieces
    model.score, model.longest = [-2.0, -2.5, -3.1, -3.3, -5.4, -4.0], 3

    def best(text):
        return max((best(text[len(p):]) + model.score[i] for p, i in model.pieces.items() if text.startswith(p)), default=0.0 if not text else -1e9)

    rng = random.Random(8)
    for _ in range(60):
        text = "".join(rng.choices("ab", k=rng.randint(1, 14)))
        assert sum(model.score[i] for i in model.search(text)) == pytest.approx(best(text))


def test_columns_round_trip(spark, model_file):
    texts = [None, "", " ", "plain text", "  two\n\tlines é漢😀", "x" * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = df.select("doc_id", "text", encode_pieces(df, "text", model_file).alias("p")).select("doc_id", "text", "p.*")
    back = coded.select("doc_id", "exact", decode_pieces(coded, "ids", model_file).alias("t")).collect()
    assert Counter((r.doc_id, r.t, r.exact) for r in back) == Counter((i, t or "", True) for i, t in enumerate(texts))
