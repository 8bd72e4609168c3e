"""Aligning the tokens of two tokenizers over a corpus.

To carry what a model knows about one vocabulary (A) over to another (B), one
needs to know which tokens stand for the same bytes, and how often.  Both
tokenizers cut the same text; where both have a token end, a group of tokens
ends.  Two tokens are linked where their bytes overlap.

Most groups hold one token of each side with equal bytes.  An array from A's
ids to the B ids of equal bytes recognises these links, and their documents are
counted in vectors as long as the vocabulary.  Only other links are shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.corpus import documents
from tunestar.llm.packing import ByteTokenizer, default_tokenizer_dir
from tunestar.session import scratch_path

SLICE_CHARS = 1 << 20
#: Pairs in more than 1 of so many documents' links are sent to every task; there are fewer of them than this.
FREQUENT = 1 << 17

_ALIGNED = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, " \
    "equal array<int>, equal_links array<int>, pairs array<long>, pair_links array<int>"


def _written_ids(n: int, separators: bytes) -> np.ndarray:
    """The digits of every number below ``n`` and each separator after them, filled up with zero bytes."""
    digits = np.array([str(i).encode() for i in range(n)], "S6").view(np.uint8).reshape(n, 6)
    written = np.repeat(digits[:, None, :], len(separators), axis=1)
    ends = (digits != 0).sum(axis=1)
    for s, separator in enumerate(separators):
        written[np.arange(n), s, ends] = separator
    return written


class TokenPair:
    """The two tokenizers in ``folder``, and the groups and links between their tokens."""

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor

        self.a = ByteTokenizer(folder, special=False)
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.a_bytes = self.a.token_bytes()
        self.b_size = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.b_size)]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        by_bytes = {piece: i for i, piece in reversed(list(enumerate(self.b_bytes))) if self.b.is_byte(i)}
        by_bytes |= {piece: i for i, piece in reversed(list(enumerate(self.b_bytes))) if not self.b.is_byte(i)}
        self.equal = np.array([by_bytes.get(piece, -1) for piece in self.a_bytes], np.int64)
        self.a_length = np.array([len(piece) for piece in self.a_bytes], np.int64)
        self.b_length = np.array([len(piece) for piece in self.b_bytes], np.int64)
        self.a_written, self.b_written = _written_ids(len(self.a_bytes), b",|"), _written_ids(self.b_size, b",;")

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of each text after a space; none where their bytes aren't the text's."""
        a = [self.a.encode(" " + text) if text else [] for text in texts]
        b = self.b.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            whole = (" " + text).encode() if text else b""
            if b"".join(map(self.b_bytes.__getitem__, b[i])) != whole or b"".join(map(self.a_bytes.__getitem__, a[i])) != whole:
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Per text the columns of ``_ALIGNED`` after ``row``."""
        a_ids, b_ids = self.encode(texts)
        n_a, n_b = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
        a = np.fromiter(chain.from_iterable(a_ids), np.int64, n_a.sum())
        b = np.fromiter(chain.from_iterable(b_ids), np.int64, n_b.sum())
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        # Per byte of all texts: whether a token of A, of B or of both ends there.
        ends = np.zeros((2, int(a_end[-1]) + 1 if len(a) else 1), bool)
        ends[0, a_end] = ends[1, b_end] = True
        text_end = np.concatenate([[0], a_end])[np.cumsum(n_a)]
        group_end = np.flatnonzero(ends[0] & ends[1])
        link_end = np.flatnonzero(ends[0] | ends[1])
        n_groups = np.diff(np.searchsorted(group_end, text_end, side="right"), prepend=0)
        n_links = np.diff(np.searchsorted(link_end, text_end, side="right"), prepend=0)

        # A link is a stretch between two ends; the tokens that cover it are the first to end there or later.
        linked_a, linked_b = (a[np.searchsorted(a_end, link_end)], b[np.searchsorted(b_end, link_end)]) if len(a) else (a, b)
        of_text = np.repeat(np.arange(len(texts)), n_links)
        pair, times = np.unique(of_text << 32 | linked_a * self.b_size + linked_b, return_counts=True)
        of_text, pair = pair >> 32, pair & ((1 << 32) - 1)
        equal = self.equal[pair // self.b_size] == pair % self.b_size

        def lists(values: np.ndarray, chosen: np.ndarray, kind: pa.DataType) -> pa.Array:
            offsets = np.concatenate([[0], np.cumsum(np.bincount(of_text[chosen], minlength=len(texts)))])
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[chosen], kind))

        return [
            *(pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups, n_links)),
            pa.array(self._digests(a, b, np.searchsorted(group_end, a_end), np.searchsorted(group_end, b_end), n_a, n_b)),
            lists(pair // self.b_size, equal, pa.int32()),
            lists(times, equal, pa.int32()),
            lists(pair, ~equal, pa.int64()),
            lists(times, ~equal, pa.int32()),
        ]

    def _digests(self, a, b, a_group, b_group, n_a, n_b) -> list[str]:
        """SHA-256 per text of its groups, written as A's ids, a bar, and B's ids; the empty string without tokens."""
        a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        written = np.zeros((len(a) + len(b), 6), np.uint8)
        written[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.a_written[a, a_last.astype(int)]
        written[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = self.b_written[b, b_last.astype(int)]
        used = written != 0
        ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        text = written[used].tobytes()
        return [
            hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else ""
            for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)
        ]


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in runs of about SLICE_CHARS characters."""
    rest, chars, n = iter(texts), 0, 0
    for size in [len(text or "") for text in texts]:
        chars, n = chars + size, n + 1
        if chars >= SLICE_CHARS:
            yield list(islice(rest, n))
            chars, n = 0, 0
    if n:
        yield list(rest)


def align_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Per document: numbers of tokens, groups and links, the groups' digest, and its distinct links.

    ``equal`` holds the A ids linked with their B id of equal bytes, ``pairs``
    all other links as A id times B's size plus B id; the columns after them
    count each one's links in the text.  The result is stored, as every count needs it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, row = TokenPair(tokenizer_dir), TaskContext.get().partitionId() << 33
        for batch in batches:
            first = 0
            for texts in _slices(batch["text"].to_pylist()):
                rows = pa.array(np.arange(row, row + len(texts)))
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), rows, *tokens.align(texts)], names=names)
                first, row = first + len(texts), row + len(texts)

    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(column.split()[0] for column in _ALIGNED.split(", "))]
    path = scratch_path(docs.sparkSession, "token-alignment")
    docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, {_ALIGNED}").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def count_equal(aligned: DataFrame, a_size: int) -> np.ndarray:
    """For every A id, the documents that link it with its B id of equal bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(a_size, np.int64)
        for batch in batches:
            seen += np.bincount(batch["equal"].flatten().to_numpy(), minlength=a_size)
        ids = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(ids), pa.array(seen[ids])], names=["a", "n"])

    return _by_id(aligned.select("equal").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")), a_size)


def _by_id(counts: DataFrame, size: int) -> np.ndarray:
    """Rows (id, number), at most ``size`` of them, as a vector."""
    vector = np.zeros(size, np.int64)
    for i, n in counts.collect():
        vector[i] = n
    return vector


def compare_tokenizers(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """How the tokens of both tokenizers fit together, document by document.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is in the most documents of all pairs with its A id), count_sum (the
    documents of each link's pair, summed) and groups_sha256.  Texts that are
    null, empty or not reproduced by both tokenizers have no tokens, so zeros
    and an empty digest.  Repeated rows count as documents of their own.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    tokens = TokenPair(tokenizer_dir)
    a_size, b_size = len(tokens.a_bytes), tokens.b_size
    aligned = align_tokens(docs, tokenizer_dir)

    equal_docs = count_equal(aligned, a_size)
    path = scratch_path(spark, "token-pairs")
    aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    pairs = spark.read.parquet(path)
    most = np.maximum(equal_docs, _by_id(pairs.groupBy(F.expr(f"pair div {b_size}")).agg(F.max("n")), a_size))
    limit = (pairs.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    frequent = pairs.where(F.col("n") > limit).orderBy("pair").toPandas()
    common, common_docs = frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums over equal and frequent pairs, and the pairs left over."""
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)

            def add(of_row: np.ndarray, a: np.ndarray, n: np.ndarray, links: np.ndarray) -> None:
                np.add.at(sums[0], of_row, np.where(n == most[a], links, 0))
                np.add.at(sums[1], of_row, n * links)

            def flat(name: str, links: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                of_row = np.repeat(np.arange(batch.num_rows), batch[name].value_lengths().to_numpy())
                return of_row, batch[name].flatten().to_numpy(), batch[links].flatten().to_numpy().astype(np.int64)

            of_row, a, links = flat("equal", "equal_links")
            add(of_row, a, equal_docs[a], links)
            of_row, pair, links = flat("pairs", "pair_links")
            at = np.minimum(np.searchsorted(common, pair), max(0, len(common) - 1))
            known = common[at] == pair if len(common) else np.zeros(len(pair), bool)
            add(of_row[known], pair[known] // b_size, common_docs[at[known]], links[known])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(of_row[~known], minlength=batch.num_rows))])
            rare = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x[~known], pa.int64())) for x in (pair, links)]
            kept = [batch[name] for name in summary]
            yield pa.record_batch([*kept, pa.array(sums[0]), pa.array(sums[1]), *rare], names=[*summary, "best", "total", "rare", "rare_links"])

    summary = ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(summary).schema)
    path = scratch_path(spark, "token-sums")
    aligned.mapInArrow(settle, f"{kept}, best long, total long, rare array<long>, rare_links array<long>").write.parquet(path)
    settled = spark.read.parquet(path)
    top = spark.createDataFrame(pd.DataFrame({"a": np.arange(a_size), "most": most}))
    others = pairs.where(F.col("n") <= limit).join(F.broadcast(top), F.expr(f"pair div {b_size} = a"))
    rare = (
        settled.select("row", F.explode(F.arrays_zip("rare", "rare_links")).alias("link"))
        .select("row", F.col("link.rare").alias("pair"), F.col("link.rare_links").alias("links"))
        .join(others, "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.expr("n = most"), F.col("links"))).alias("rare_best"), F.sum(F.expr("n * links")).alias("rare_total"))
    )
    return settled.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("total") + F.coalesce("rare_total", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def compare_tokenizers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the two vocabularies in the folder TOKENIZER_DIR over the whole corpus."""
    return compare_tokenizers(documents(spark, source_dir), default_tokenizer_dir())
