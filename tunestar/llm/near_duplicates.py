"""Near-duplicate documents by MinHash signatures.

Two texts are linked when their sets of word shingles have a Jaccard
similarity of at least 80 percent; linked documents form components.

1. Texts with equal shingle sets become one node.
2. The nodes are sorted in several orders, each by other MinHash values: an LSH
   forest.  Neighbours whose common prefix has at least five values form a
   region.  A crowded region is sorted anew in many orders by the values that it
   has not used yet, and the common prefix there must be four values longer.
   That goes on as long as it at least halves the pairs to look at, which it
   does for texts that share only boilerplate, but not for copies.
3. In a region, signatures tell which nodes are worth a closer look.
4. Those links join nodes to families.  Within a family the full shingle sets
   decide: starting from one node, all linked nodes are taken out and become
   the next starting points.  So every node meets those still apart from it,
   and a family of copies costs little more than one pass.

A region or family still too large for one task, by its nodes or the length of
their texts, is dealt into blocks, and every two blocks meet in a task of their
own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.components import connected_components
from tunestar.llm.corpus import documents
from tunestar.llm.words import mix, shingle_hashes, sorted_sets, split_words
from tunestar.session import cut_lineage, scratch_path

SHINGLE_WORDS = 5
PERCENT = 80
TREES = 25
DEPTH = 5
WORTH_A_LOOK = 0.64  # share of equal signature bytes; a linked pair stays below it once in 100,000
GROUP_NODES = 4096
GROUP_SHINGLES = 4_000_000
DEEPER = 4  # further values of a common prefix in a crowded region; all orders together lose no more links than before

_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def _sketch(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                text, shingles = sorted_sets(*shingle_hashes(words, shingle_words))
                sizes = np.bincount(text, minlength=words.texts)
                filled = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[filled]
                node = np.zeros(words.texts, np.uint64)
                lowest = np.zeros((len(filled), len(_FACTORS)), np.uint64)
                if len(filled):
                    node[filled] = mix(np.add.reduceat(mix(shingles), starts) + sizes[filled].astype(np.uint64))
                    for k, factor in enumerate(_FACTORS):
                        lowest[:, k] = np.minimum.reduceat(shingles * factor, starts)
                prefix = np.zeros((words.texts, TREES), np.uint64)
                for tree in range(TREES):
                    h = np.full(len(filled), tree + 1, np.uint64)
                    for k in range(DEPTH):
                        h = mix(h * _FACTORS[0] + lowest[:, tree * DEPTH + k])
                    prefix[filled, tree] = h
                marks = np.zeros((words.texts, len(_FACTORS)), np.uint8)
                marks[filled] = mix(lowest).astype(np.uint8)
                flat = pa.array(prefix.reshape(-1).view(np.int64))
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(words.first, words.texts),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(node.view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, TREES, dtype=np.int32), flat),
                        pa.array([m.tobytes() for m in marks], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "node", "prefixes", "marks"],
                )

    return sketch


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by their first column."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch[0].to_numpy()
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(key)]
        if rest and rest[0][0][0] != batch[0][0]:
            yield pa.Table.from_batches(rest)
            rest = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            rest.append(batch.slice(start, end - start))
            if end < len(key):
                yield pa.Table.from_batches(rest)
                rest = []
    if rest:
        yield pa.Table.from_batches(rest)


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``similar`` connects among n members, without testing members already joined."""
    links: list[tuple[int, int]] = []
    apart, queue = np.arange(n), []
    while len(apart):
        if not queue:
            queue, apart = [int(apart[0])], apart[1:]
            continue
        member = queue.pop()
        near = similar(member, apart)
        joined = apart[near].tolist()
        links += [(member, other) for other in joined]
        queue += joined
        apart = apart[~near]
    return links


def _linked(rows: Iterator[tuple[np.ndarray, list[tuple[int, int]]]]) -> Iterator[pa.RecordBatch]:
    """Batches of node pairs from each group's nodes and links."""
    a: list[int] = []
    b: list[int] = []
    for nodes, links in rows:
        a += [nodes[i] for i, _ in links]
        b += [nodes[j] for _, j in links]
        if len(a) >= 10_000:
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
            a, b = [], []
    yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _link_by_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def regions() -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
        for table in _groups(batches):
            marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
            least = WORTH_A_LOOK * marks.shape[1]
            yield (
                table["node"].to_numpy(),
                spanning_links(len(marks), lambda i, rest, m=marks, k=least: (m[rest] == m[i]).sum(axis=1) >= k),
            )

    return _linked(regions())


def _link_by_sets(shingle_words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def members(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per member the size of its set and where it starts; the sets, with shingles numbered from 0."""
        sizes, sets = [], []
        for words in split_words(table["text"]):
            text, shingles = sorted_sets(*shingle_hashes(words, shingle_words))
            sizes.append(np.bincount(text, minlength=words.texts))
            sets.append(shingles)
        size = np.concatenate(sizes)
        return size, np.cumsum(size) - size, np.unique(np.concatenate(sets), return_inverse=True)[1]

    def families(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
        for table in _groups(batches):
            size, start, shingles = members(table)
            chosen = np.zeros(len(shingles) + 1, bool)
            owner = np.repeat(np.arange(len(size)), size)
            kept = [np.arange(len(shingles)), len(size) + 1]  # positions of the sets still apart

            def similar(i: int, rest: np.ndarray) -> np.ndarray:
                if len(rest) < kept[1] // 2:
                    among = np.zeros(len(size), bool)
                    among[rest] = True
                    kept[:] = [np.flatnonzero(among[owner]), len(rest)]
                own = shingles[start[i] : start[i] + size[i]]
                chosen[own] = True
                shared = np.bincount(owner[kept[0]], weights=chosen[shingles[kept[0]]], minlength=len(size))[rest]
                chosen[own] = False
                return 100 * shared >= percent * (size[i] + size[rest] - shared)

            yield table["node"].to_numpy(), spanning_links(len(size), similar)

    return lambda batches: _linked(families(batches))


def _forest(nodes: DataFrame) -> DataFrame:
    """(region, node, n): the nodes of every region of two or more, and their number; deeper where it is crowded."""
    stretches = TREES * DEPTH // DEEPER  # the signature in stretches of DEEPER values
    trees = F.posexplode("prefixes").alias("tree", "region")
    size = F.count(F.lit(1)).alias("n")
    placed = nodes.select("node", trees)
    sizes = cut_lineage(placed.groupBy("tree", "region").agg(size).where("n > 1"))
    crowded = F.col("n") > GROUP_NODES
    settled = placed.join(sizes.where(~crowded), ["tree", "region"]).select("region", "node", "n")
    first, last = F.col("tree") * DEPTH, F.col("tree") * DEPTH + DEPTH - 1
    used = F.sequence(F.floor(first / DEEPER).cast("int"), F.floor(last / DEEPER).cast("int"))
    rest = placed.join(sizes.where(crowded), ["tree", "region"]).select("region", "node", "n", used.alias("used"))
    open_regions = sizes.where(crowded)
    while not open_regions.isEmpty():
        rest = cut_lineage(rest)
        unused = F.array_except(F.sequence(F.lit(0), F.lit(stretches - 1)), "used")
        sorted_anew = (
            rest.join(nodes.select("node", "marks"), "node")
            .select("node", "marks", "used", F.col("region").alias("parent"), F.col("n").alias("among"), F.explode(unused).alias("order"))
            .select(
                "node",
                "parent",
                "among",
                F.array_append("used", F.col("order")).alias("used"),
                F.xxhash64("parent", "order", F.substring("marks", F.col("order") * DEEPER + 1, F.lit(DEEPER))).alias("region"),
            )
        )
        inner = cut_lineage(sorted_anew.groupBy("parent", "among", "region").agg(size).where("n > 1"))
        pairs = F.sum(F.col("n").cast("double") * F.col("n"))
        divided = inner.groupBy("parent", "among").agg(pairs.alias("pairs")).where("2 * pairs <= double(among) * among")
        divided = cut_lineage(divided.select("parent"))
        kept_whole = rest.join(divided.withColumnRenamed("parent", "region"), "region", "left_anti")
        inner = inner.join(divided, "parent", "left_semi").select("region", "n")
        deeper = sorted_anew.select("node", "used", "region").join(inner, "region")
        settled = settled.unionAll(kept_whole.select("region", "node", "n"))
        settled = settled.unionAll(deeper.where(~crowded).select("region", "node", "n"))
        rest = deeper.where(crowded).select("region", "node", "n", "used")
        open_regions = inner.where(crowded)
    return settled


def _dealt(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """(group, node): the groups of ``members``, with a new group for every two of the ``blocks`` of a large one."""
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    numbered = members.select("node", group, F.ceil(blocks).cast("int").alias("blocks"))
    return numbered.select("node", group, own.alias("own"), other.alias("other")).select(
        F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias(group), "node"
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks the document that has it.  A text with fewer words than a shingle is
    one shingle; a null text or one without words is linked with nothing.
    Equal texts are always linked.  Columns other than doc_id and text are
    ignored.
    """
    spark = docs.sparkSession
    key = docs.schema["doc_id"].dataType.simpleString()
    path = scratch_path(spark, "near-duplicates")
    docs.select("doc_id", "text").mapInArrow(
        _sketch(shingle_words), f"doc_id {key}, n_shingles long, node long, prefixes array<long>, marks binary"
    ).write.parquet(path)
    sketches = spark.read.parquet(path)
    filled = sketches.where("n_shingles > 0")
    first = filled.groupBy("node").agg(F.min("doc_id").alias("first"))
    nodes = filled.join(first.withColumnsRenamed({"node": "_node"}), (F.col("node") == F.col("_node")) & (F.col("doc_id") == F.col("first")))

    regions = _dealt(_forest(nodes), "region", F.col("n") / GROUP_NODES)
    likely = (
        regions.join(nodes.select("node", "marks"), "node")
        .select("region", "node", "marks")
        .repartition("region")
        .sortWithinPartitions("region", "node")
        .mapInArrow(_link_by_marks, "a long, b long")
    )

    family = connected_components(likely)
    sizes = (
        family.join(nodes.select("node", "n_shingles"), "node")
        .groupBy("root")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    )
    blocks = F.greatest(F.col("n") / GROUP_NODES, F.col("shingles") / GROUP_SHINGLES)
    dealt = _dealt(family.join(sizes, "root"), "root", blocks).withColumnRenamed("root", "family")
    texts = docs.select("doc_id", "text").join(
        nodes.join(family, "node", "left_semi").select(F.col("doc_id").alias("_first"), "node"),
        F.col("doc_id") == F.col("_first"),
    )
    links = (
        dealt.join(texts, "node")
        .select("family", "node", "text")
        .repartition("family")
        .sortWithinPartitions("family", "node")
        .mapInArrow(_link_by_sets(shingle_words, percent), "a long, b long")
    )

    joined = connected_components(links)
    smallest = joined.join(first, "node").groupBy("root").agg(F.min("first").alias("smallest"))
    linked = joined.join(smallest, "root").select("node", "smallest")
    component = first.join(linked, "node", "left").select("node", F.coalesce("smallest", "first").alias("_component"))
    answer = sketches.select("doc_id", "n_shingles", "node").join(component, "node", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id"))
    return answer.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of near duplicates: the one with the smallest id."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words."""
    return near_duplicates(documents(spark, source_dir), shingle_words=4)
