"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is stored as bitmaps: one per dimension and bit of the
rounded component, with one bit per vector.  For a query, the slices of all
dimensions are added with bitmap arithmetic, which gives the bit slices of all
rounded scores at once.  Going from the most significant slice downward finds
the k-th best rounded score.  Rounding can move a score by a known amount at
most, so only the vectors within that distance of the boundary need their exact
score, and no better one is ever missed.

Queries are taken in blocks; each block reads all vectors once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.session import scratch_path

SCALE = 1024
LARGEST = 1 << 26  # of a whole component, so that scores fit 64 bits
SLICES = 7  # bits of a rounded component
BLOCK_VECTORS = 1 << 15
BLOCK_QUERIES = 4096


def whole_components(vectors: pa.Array) -> np.ndarray:
    """floor(SCALE * x) of every component, one row per vector; shorter vectors end with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    whole = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    whole[np.arange(whole.shape[1]) < lengths[:, None]] = np.floor(values * SCALE).astype(np.int64)
    return whole


def _rounded(values: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """``values`` as multiples of 2**shift, with the shift that leaves about ``bits`` bits."""
    span = int(values.max(initial=0)) - int(values.min(initial=0))
    shift = max(0, span.bit_length() - bits)
    return (values + (1 << shift >> 1)) >> shift, shift


def add_slices(columns: list[list[np.ndarray]], words: int) -> list[np.ndarray]:
    """Bit slices of the sum of all bitmaps, where those in columns[p] weigh 2**p.

    Three bitmaps of one weight become one of that weight and one of the next.
    """
    total: list[np.ndarray] = []
    carried: list[np.ndarray] = []
    while len(total) < len(columns) or carried:
        here = [*(columns[len(total)] if len(total) < len(columns) else []), *carried]
        stack, carried = np.concatenate([np.zeros((0, words), np.uint64), *here]), []
        while len(stack) > 1:
            n = max(1, len(stack) // 3)
            a, b = stack[:n], stack[n : 2 * n]
            c = stack[2 * n : 3 * n] if len(stack) > 2 else np.zeros_like(a)
            odd = a ^ b
            carried.append(a & b | odd & c)
            stack = np.concatenate([odd ^ c, stack[3 * n :]])
        total.append(stack[0] if len(stack) else np.zeros(words, np.uint64))
    return total


def kth_largest(slices: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest value among ``rows``, from the most significant slice downward; 0 with fewer rows."""
    value, larger = 0, 0
    for place in range(len(slices) - 1, -1, -1):
        high = rows & slices[place]
        n = int(np.bitwise_count(high).sum())
        if larger + n >= k:
            rows, value = high, value | 1 << place
        else:
            rows, larger = rows & ~slices[place], larger + n
    return value


def rows_at_least(slices: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """The ``rows`` whose value is at least ``value``."""
    if value <= 0:
        return rows
    if value >> len(slices):
        return np.zeros_like(rows)
    above, equal = np.zeros_like(rows), rows
    for place in range(len(slices) - 1, -1, -1):
        if value >> place & 1:
            equal = equal & slices[place]
        else:
            above = above | equal & slices[place]
            equal = equal & ~slices[place]
    return above | equal


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


class SlicedBlock:
    """The bit-sliced index of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rounded, self.shift = _rounded(vectors, SLICES)
        self.low = int(rounded.min(initial=0))
        values = (rounded - self.low).T
        self.bits = int(values.max(initial=0)).bit_length()
        plain = np.stack([_bitmap(values >> b & 1 == 1) for b in range(self.bits)]) if self.bits else None
        self.slices = {1: plain, -1: None if plain is None else ~plain}
        self.rows = _bitmap(np.ones(len(ids), bool))
        self.longest = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0)))
        lost = vectors - (rounded << self.shift)
        self.most_lost = float(np.sqrt((lost.astype(float) ** 2).sum(axis=1).max(initial=0)))

    def rounded_scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int, int, float]:
        """(slices, base, shift, error): each score is (slices + base) * 2**shift, give or take ``error``."""
        rounded, shift = _rounded(query, SLICES)
        error = np.linalg.norm((query - (rounded << shift)).astype(float)) * self.longest
        error += np.linalg.norm((rounded << shift).astype(float)) * self.most_lost
        base, rest, place = int(rounded.sum()) * self.low, rounded, 0
        columns: list[list[np.ndarray]] = []
        while rest.any() and self.bits:
            digit = (rest & 1) * (2 - (rest & 3))  # -1, 0 or 1, with as few others than 0 as possible
            for sign in (1, -1):
                dimensions = np.flatnonzero(digit == sign)
                columns += [[] for _ in range(place + self.bits - len(columns))]
                for b in range(self.bits):
                    columns[place + b].append(self.slices[sign][b, dimensions])
                if sign < 0:  # a slice turned over counts up to the largest value
                    base -= len(dimensions) * ((1 << self.bits) - 1) << place
            rest, place = (rest - digit) >> 1, place + 1
        return add_slices(columns, len(self.rows)), base, self.shift + shift, float(error) * (1 + 1e-9) + 1

    def best(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) that hold the k best vectors whose score is ``least`` or more, and some others."""
        rows = self.rows
        own = np.flatnonzero(self.ids == query_id)
        if len(own):
            rows = rows.copy()
            np.bitwise_and.at(rows, own // 64, ~(np.uint64(1) << (own % 64).astype(np.uint64)))
        slices, base, shift, error = self.rounded_scores(query)
        needed = (kth_largest(slices, rows, k) + base << shift) - error
        if least is not None:
            needed = max(needed, least)
        found = rows_at_least(slices, rows, int(np.floor((needed - error) / (1 << shift))) - base)
        at = np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little"))
        return self.ids[at], self.vectors[at] @ query


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[SlicedBlock]:
    """Indexes over about BLOCK_VECTORS vectors each."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK_VECTORS:
            yield _index(waiting)
            waiting = []
    if waiting:
        yield _index(waiting)


def _index(batches: list[pa.RecordBatch]) -> SlicedBlock:
    table = pa.Table.from_batches(batches)
    return SlicedBlock(table["id"].to_numpy(), whole_components(table["vector"]))


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows with an id and a vector of finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST / SCALE))
    return rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for every query.

    Components count as floor(1024 * x), so scores are whole numbers; ties go
    to the smaller id.  A query never finds rows with its own id.  Vectors that
    are null or hold a null, an infinite or undefined number, or one of 65,536
    or more take no part, and neither do rows without an id.  A shorter vector
    counts as if it ended with zeros.  Of queries with one id the smallest
    vector counts.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, key, vector)
    path = scratch_path(spark, "nearest")

    def search(block: list[tuple[int, list[float]]]) -> None:
        ids = [i for i, _ in block]
        wanted = whole_components(pa.array([v for _, v in block], pa.list_(pa.float64())))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
            for index in _blocks(batches):
                shared = min(index.vectors.shape[1], wanted.shape[1])
                if shared < index.vectors.shape[1]:
                    index = SlicedBlock(index.ids, index.vectors[:, :shared])
                for i, query in enumerate(wanted[:, :shared]):
                    near, scores = best[i]
                    more, more_scores = index.best(ids[i], query, k, int(scores[-1]) if len(scores) == k else None)
                    near, scores = np.concatenate([near, more]), np.concatenate([scores, more_scores])
                    top = np.lexsort([near, -scores])[:k]
                    best[i] = near[top], scores[top]
            found = [np.repeat(ids, [len(near) for near, _ in best]), *map(np.concatenate, zip(*best, strict=True))]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

        rows.mapInArrow(scan, "query_id long, vec_id long, score long").write.mode("append").parquet(path)

    block: list[tuple[int, list[float]]] = []
    for row in _usable(queries, key, vector).groupBy("id").agg(F.min("vector").alias("vector")).toLocalIterator():
        block.append((row.id, row.vector))
        if len(block) == BLOCK_QUERIES:
            search(block)
            block = []
    if block:
        search(block)
    else:
        spark.createDataFrame([], "query_id long, vec_id long, score long").write.mode("append").parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
