"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row has a digest.  The digests of a group (a source) form a tree in the
order of their ids, and the groups' roots form the tree above.  Whoever holds
the root can check any single row with the digests beside its path, without
the rest of the data.

A row's leaf is found without sorting the rows.  The ids of a group are merged
into a bitmap whose empty words are left out; a directory counts the bits before
each word.  An id's rank is the count before its word plus the bits below it.
Rank and tree level name a run of up to 16 slots, so each level is one
aggregation, and a group of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm.corpus import documents
from tunestar.operators.ids import assign_dense_ids
from tunestar.session import cut_lineage

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bits of an id that each level of the directory resolves, above the 6 within a word.
DIRECTORY_BITS = (10, 16, 16)
NO_ID = -(1 << 57) - 1  # the word before all others holds the rows without an id


def digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its value; ``-`` when null."""
    written = []
    for field in fields:
        text = field.cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*written), 256)


def _preceding(counts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Add to (grp, word, n): ``before``, the rows of the group in earlier words, and ``total``, all its rows."""
    earlier = (Window.unboundedPreceding, -1)
    if not widths:
        group = Window.partitionBy("grp")
        return counts.withColumns(
            {
                "before": F.coalesce(F.sum("n").over(group.orderBy("word").rowsBetween(*earlier)), F.lit(0)),
                "total": F.sum("n").over(group),
            }
        )
    parted = counts.withColumn("_part", F.shiftright("word", widths[0]))
    parts = parted.groupBy("grp", F.col("_part").alias("word")).agg(F.sum("n").alias("n"))
    above = _preceding(parts, widths[1:]).select("grp", F.col("word").alias("_part"), F.col("before").alias("_above"), "total")
    within = F.sum("n").over(Window.partitionBy("grp", "_part").orderBy("word").rowsBetween(*earlier))
    return (
        parted.withColumn("_within", F.coalesce(within, F.lit(0)))
        .join(above, ["grp", "_part"])
        .withColumn("before", F.col("_above") + F.col("_within"))
        .drop("_part", "_above", "_within")
    )


def with_places(rows: DataFrame) -> DataFrame:
    """Add to (grp, id, digest, ...): ``place``, the row's rank by id in its group, and ``total``, the group's rows.

    Rows without an id come first.  Rows that share an id follow each other by
    digest; only those are sorted, as a bitmap has one bit for them all.
    """
    word = F.coalesce(F.shiftright("id", 6), F.lit(NO_ID))
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = rows.groupBy("grp", word.alias("word")).agg(F.bit_or(bit).alias("bits"), F.count(F.lit(1)).alias("n"))
    words = words.withColumn("single", F.coalesce(F.bit_count("bits"), F.lit(0)) == F.col("n"))
    directory = _preceding(words, DIRECTORY_BITS).drop("n")
    found = rows.withColumn("word", word).join(directory, ["grp", "word"])
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    ranked = found.where("single").withColumn("place", F.col("before") + below)
    order = Window.partitionBy("grp", "word").orderBy("id", "digest")
    shared = found.where("not single").withColumn("place", F.col("before") + F.row_number().over(order) - 1)
    return ranked.unionByName(shared).drop("word", "bits", "single", "before")


def _levels(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, and each group's root with the level that holds it alone.

    ``nodes`` are (grp, place, total, digest) and perhaps more columns, which
    stay with the slots of the first level; ``most`` is the largest total.
    Runs are (grp, run, total, slots, digests): digests holds those of all slots, joined.
    """
    levels: list[DataFrame] = []
    tops: list[DataFrame] = []
    while True:
        inner = [c for c in nodes.columns if c not in ("grp", "total", "place")]
        runs = cut_lineage(
            nodes.groupBy("grp", F.floor(F.col("place") / RUN).alias("run"))
            .agg(F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("place", *inner))).alias("slots"))
            .withColumn("digests", F.array_join(F.transform("slots", lambda s: s["digest"]), ""))
        )
        tops.append(runs.where("total = 1").select("grp", F.col("digests").alias("digest"), F.lit(len(levels)).alias("height")))
        levels.append(runs)
        if most <= 1:
            return levels, reduce(DataFrame.unionAll, tops)
        most = -(-most // RUN)
        nodes = runs.where("total > 1").select(
            "grp", F.col("run").alias("place"), F.ceil(F.col("total") / RUN).alias("total"), F.sha2("digests", 256).alias("digest")
        )


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(slot, path, ...) of every slot of the first level, found from the groups' roots down.

    ``tops`` are (grp, height, path, ...).  A path lists, from the leaf upward,
    the digests left and right of the node in its run; further columns are passed on.
    """
    more = [c for c in tops.columns if c not in ("grp", "height", "path")]
    known = None
    for height in range(len(levels) - 1, -1, -1):
        parents = tops.where(F.col("height") == height).select("grp", F.lit(0).cast("long").alias("run"), "path", *more)
        if known is not None:
            parents = parents.unionAll(known.select("grp", F.col("slot.place").alias("run"), "path", *more))
        at = F.col("_at") * 64
        beside = F.struct(
            F.substring("digests", F.lit(1), at).alias("left"),
            F.substring("digests", at + 65, F.lit(64 * RUN)).alias("right"),
        )
        path = F.when(F.col("total") == 1, F.col("_above")).otherwise(F.concat(F.array(beside), "_above"))
        known = (
            levels[height]
            .join(parents.withColumnRenamed("path", "_above"), ["grp", "run"])
            .select("grp", "total", "digests", "_above", *more, F.posexplode("slots").alias("_at", "slot"))
            .select("grp", "slot", path.alias("path"), *more)
        )
    return known


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def prove(docs: DataFrame, received: Mapping[str, Column], fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check every row of ``docs``, as received, against the manifest of ``docs``.

    ``received`` gives the columns that may have changed on the way.  Returns
    doc_id, leaf, subroot (of the row's source), root, proof_sha256 (of all
    digests beside the path), folded_root (from the row as received) and
    verified.  Null sources form one group, the first.  Rows without a doc_id
    and rows that share one are leaves like others.  No rows give no result.
    """
    original = digest([F.col(c) for c in fields])
    changed = F.lit(False)
    for name, column in received.items():
        changed = changed | ~column.eqNullSafe(F.col(name))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit(":"), F.col("source")), F.lit("")).alias("grp"),
        F.col("doc_id").cast("long").alias("id"),
        original.alias("digest"),
        F.when(changed, digest([received.get(c, F.col(c)) for c in fields])).alias("other"),
    )
    most = docs.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    levels, subroots = _levels(with_places(leaves), most)

    numbered = assign_dense_ids(subroots, ["grp"], id_col="place")
    groups = numbered.count()
    named = numbered.select(
        F.lit("").alias("grp"), "place", F.lit(groups).alias("total"), "digest", F.struct("grp", "height").alias("group")
    )
    above, tops = _levels(named, groups)
    root = tops.first()  # the tree above the groups has one root
    no_path = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    ways = _with_paths(above, tops.select("grp", "height", no_path.alias("path"))).select(
        "slot.group.*", "path", F.col("slot.digest").alias("subroot")
    )
    proofs = _with_paths(levels, ways).select("slot.*", "path", "subroot")
    beside = F.array_join(F.transform("path", lambda b: F.concat(b["left"], b["right"])), "")
    return proofs.select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root.digest if root else None).cast("string").alias("root"),
        F.sha2(beside, 256).alias("proof_sha256"),
        fold(F.coalesce("other", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document after one in five, by a checksum of its id, lost its capital letters on the way."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return prove(
        documents(spark, source_dir),
        {"text": F.when(hit, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))},
    )
