"""Spelling variants, the prefix tree and BPE against brute force and the tokenizers library, on rows made up here."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from placeflow.llm import prefix_tree as trees
from placeflow.llm import spelling_variants as spelling
from placeflow.llm.merge_encoding import MergeModel, decode_merges, encode_merges

MERGES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(counts, times=10):
    form, near = {}, {w: [x for x in counts if one_edit(w, x)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= times * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block", [100_000, 20])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(11)
    words = {"".join(rng.choices("aeinñzß÷", k=rng.randint(3, 6))) for _ in range(150)}
    long = "".join(rng.choices("abcde", k=5000))
    words |= {long, long[:2500] + long[2501:], long[:-1] + "z", "e" * 30, "e" * 31, "e" * 33, "e" * 34, "x" * 32, "x" * 31 + "y"}
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in words}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert Counter(map(tuple, found)) == Counter(brute_variants(counts))


def test_words_are_counted_over_whole_texts(docs):
    rows = [(1, "Straße ÀB-àb x1Y日é", None, None), (2, None, None, None), (3, "", None, None), (3, "x " * 30_000, None, None)]
    assert {tuple(r) for r in spelling.count_words(docs(rows)).collect()} == {
        ("straße", 1), ("Àb", 1), ("àb", 1), ("x", 30_001), ("y", 1), ("é", 1)}
    none = spelling.count_words(docs([]))
    assert none.count() == 0 and spelling.spelling_variants(none).count() == 0


def brute_tree(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, depth == len(turns)))
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, found = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
        parent = min(members[node[:-1]])[0] if node else None
        ends = ",".join(str(c) for c, ends_here in sorted(members[node]) if ends_here)
        found[min(members[node])[0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node],
              hashlib.sha256(ends.encode()).hexdigest()] += 1
    return found


@pytest.mark.parametrize("run", [10_000, 5])
def test_prefix_tree_matches_brute_force(spark, monkeypatch, run):
    monkeypatch.setattr(trees, "RUN", run)
    rng = random.Random(12)
    # Made-up turns: few different ones, so that many conversations start alike or are equal.
    rows = [(i, [(rng.choice(["user", None]), rng.choice(["a b", "", None, "c"])) for _ in range(rng.randint(0, 5))]) for i in range(120)]
    rows += [(200 + i, [("user", "same")] * 3) for i in range(40)] + [(300, None), (301, [("user", "w " * 9000)] * 60), (302, [("user", "w " * 9000)] * 59)]
    schema = "conv_id long, turns array<struct<role: string, text: string>>, node string"
    found = trees.prefix_tree(spark.createDataFrame([(*r, "x") for r in rows], schema)).collect()
    assert Counter(map(tuple, found)) == brute_tree(rows)
    assert trees.prefix_tree(spark.createDataFrame([], schema)).count() == 0


def test_merges_equal_the_library():
    model, library = MergeModel(open(MERGES, encoding="utf-8").read()), Tokenizer.from_file(MERGES)
    rng = random.Random(13)
    texts = ["", " ", "<|endoftext|>Hi<|startoftext|> x", "ΟΔΟΣ Σ", "İstanbul ß ﬁ ½ Ⅷ", "don't we'll I'M", "a\x1cb\x85c​d", "नमस्ते 日本語 \U0001F600!!", "ab" * 5000]
    texts += ["".join(rng.choices(["a", "b", "aa", "th", "e", "in", "g", " ", "é", "'s", "1", "?!"], k=rng.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert model.encode(text) == ids, text
        assert model.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_merge_columns(docs):
    table = docs([(1, "Hello, world", None, None), (2, None, None, None), (3, "", None, None), (3, "", None, None)])
    found = table.select("doc_id", encode_merges(table, "text", MERGES).alias("p")).select("doc_id", "p.*")
    again = found.withColumn("again", decode_merges(found, "ids", MERGES)).collect()
    assert [r.decoded for r in again] == ["hello</w> ,</w> world</w>", "", "", ""] == [r.again for r in again]
    assert [len(r.ids) for r in again] == [3, 0, 0, 0]
    empty = docs([])
    assert empty.select(encode_merges(empty, "text", MERGES)).count() == 0
