"""Vector search, the Merkle manifest and token alignment against plain versions of themselves.

All texts below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import manifest, packing, token_alignment, vector_search

VECTORS = "vec_id long, embedding array<float>, score string"
DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, total string, row string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# --- vector search ---------------------------------------------------------


def nearest_by_sorting(rows, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    found = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], start=1)]
    return found


@pytest.mark.parametrize("block", [64, 1 << 15])
def test_nearest_equals_sorting_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(7)
    near = draw.normal(size=16).astype(np.float32)
    made = [near + draw.normal(size=16) * spread for spread in draw.choice([0.0, 0.01, 0.5], 700)]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(made)]
    rows += [(1000, []), (1001, [1.0]), (1002, [0.0] * 16), (1003, [-900.5] * 16)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [math.nan] * 16), (2003, [math.inf] * 16), (None, [9.0] * 16)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], VECTORS).repartition(5)
    got = vector_search.nearest(table, table.where("vec_id % 50 = 0"), k=7)
    queries = [i for i, _ in rows if i % 50 == 0]
    assert sorted(map(tuple, got.collect())) == nearest_by_sorting(rows, queries, 7)


def test_nearest_gives_all_when_there_are_fewer(spark):
    table = spark.createDataFrame([(1, [1.0], ""), (2, [0.5], ""), (2, [0.5], "")], VECTORS)
    assert vector_search.nearest(table, table.where("vec_id = 1")).count() == 2
    assert vector_search.nearest(table, table.limit(0)).count() == 0
    assert vector_search.nearest(table.limit(0), table).count() == 0


def test_slices_add_up():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 32, (50, 100))
    columns = [[vector_search._bitmap(values >> b & 1 == 1)] for b in range(5)]
    slices = vector_search.add_slices(columns, 2)
    bits = np.unpackbits(np.stack(slices).view(np.uint8), axis=1, bitorder="little")[:, :100]
    sums = (bits.astype(np.int64) << np.arange(len(slices))[:, None]).sum(axis=0)
    assert (sums == values.sum(axis=0)).all()
    rows = vector_search._bitmap(np.arange(100) % 3 > 0)
    ranked = sorted(sums[np.arange(100) % 3 > 0], reverse=True)
    assert [vector_search.kth_largest(slices, rows, k) for k in (1, 5, 66)] == [ranked[0], ranked[4], ranked[65]]
    for least in (0, ranked[9], 1 << 20):
        found = vector_search.rows_at_least(slices, rows, int(least))
        assert np.bitwise_count(found).sum() == sum(s >= least for s in ranked)


# --- manifest ----------------------------------------------------------------


def tree(nodes):
    """The root, and per node the (left, right) digests beside its path."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append((nodes[run[0] : i], nodes[i + 1 : run[-1] + 1]))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [sha(*nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], paths


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def proofs_by_hand(rows, changed):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf_of(row), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf for *_, leaf, _ in sorted(groups[name])]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    for name, (subroot, paths), upper in zip(names, trees, above, strict=True):
        for (*_, leaf, row), path in zip(sorted(groups[name]), paths, strict=True):
            node = leaf_of((*row[:4], changed(row)))
            for left, right in path + upper:
                node = sha(*left, node, *right)
            proof = sha(*(d for left, right in path + upper for d in left + right))
            yield row[0], leaf, subroot, root, proof, node, node == root


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17, 1], [300, 5] + [1] * 20])
def test_manifest_equals_trees_built_by_hand(spark, sizes):
    draw = random.Random(len(sizes))
    rows = []
    for g, size in enumerate(sizes):
        source = None if g == 1 else f"söurce {g * 7 % 10} {g}"
        ids = [-5, 3, 1 << 40, -(1 << 55), *range(60, 70), *draw.sample(range(1 << 20), 400)][:size]
        rows += [(i * 100 + g, source, "en" if i % 3 else None, i, f"Text É {i}" if i % 5 else None) for i in ids]
    if len(sizes) == 3:  # repeated rows, rows that share an id, and rows without one
        rows += [rows[4], rows[4], (rows[4][0], *rows[5][1:]), (None, rows[4][1], None, None, "a B"), (None, rows[4][1], None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(3)
    got = manifest.prove(table, {"text": F.when(F.col("n_chars") % 2 == 0, F.lower("text")).otherwise(F.col("text"))})
    want = proofs_by_hand(rows, lambda row: row[4].lower() if row[4] and row[3] is not None and row[3] % 2 == 0 else row[4])
    assert Counter(map(tuple, got.collect())) == Counter(want)


# --- token alignment ---------------------------------------------------------


def compared_by_hand(texts, folder):
    tokens = token_alignment.TokenPair(folder)
    links_of, written = [], []
    for a, b in zip(*tokens.encode(texts), strict=True):
        spans = []
        for ids, pieces in ((a, tokens.a_bytes), (b, tokens.b_bytes)):
            ends = np.cumsum([len(pieces[i]) for i in ids]).tolist()
            spans.append(list(zip(ids, [0, *ends], ends, strict=False)))
        common = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, start, end in side if first <= start and end <= last) for side in spans)
            for first, last in zip([0, *common], common, strict=False)
        ]
        links_of.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        written.append((len(a), len(b), len(groups), sha(";".join(groups)) if groups else ""))
    documents = Counter(pair for links in links_of for pair in set(links))
    most = {a: max(n for (other, _), n in documents.items() if other == a) for a, _ in documents}
    for i, (links, (*sizes, digest)) in enumerate(zip(links_of, written, strict=True)):
        best = sum(documents[pair] == most[pair[0]] for pair in links)
        yield i, *sizes, len(links), best, sum(documents[pair] for pair in links), digest


@pytest.mark.parametrize("frequent", [20, 1 << 17])
def test_token_alignment_equals_counting_by_hand(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)  # 20: nearly all pairs are looked up by a join
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", 200)
    texts = [None, "", " ", "a", "aaaaaaa aaaa", "The heron waited.", "Der Fluß  war gefroren\n\n", "<|endoftext|> </s>", "a▁b"]
    texts += ["\x00\x01 naïve 漢字 🙂", "The heron waited. The heron flew.", "x" * 3000, " \n" * 50]
    rows = [(i, t, *["x"] * 2, i, *["y"] * 3) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, DOCS.replace("n_chars long", "n_chars int")).repartition(2)
    got = token_alignment.compare_tokenizers(table, os.environ["TOKENIZER_DIR"]).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [
        (i, a, b, groups, links, best, total, digest)
        for i, a, b, groups, links, best, total, digest in compared_by_hand(texts, os.environ["TOKENIZER_DIR"])
    ]


# --- odd tables --------------------------------------------------------------

OPERATORS = {
    "manifest": lambda d: manifest.prove(d, {"text": F.lower("text")}),
    "token alignment": lambda d: token_alignment.compare_tokenizers(d, os.environ["TOKENIZER_DIR"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_null_columns(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None,) * 8, (None,) * 8, (1, "a b", *[None] * 6), (1, "a b", *[None] * 6), (1, "other", *[None] * 6)]
    assert OPERATORS[name](spark.createDataFrame(rows, DOCS)).count() == 5


def test_very_long_white_space_is_packed(spark):
    table = spark.createDataFrame([(1, " " * 1_000_000 + "a")], "doc_id long, text string")
    pieces = packing.pack(table, os.environ["TOKENIZER_DIR"]).collect()
    assert sum(p.length for p in pieces) == pieces[0].doc_tokens > 900
