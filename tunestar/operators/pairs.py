"""Co-occurrence counts of item pairs within groups, with heavy groups split.

Counting, for every pair of items, the groups holding both is a self-join
of (group, item) rows on the group.  A group with many items (a listener
who plays most artists, a very long session) would make one join task
produce the square of its size.  Such a group is cut into blocks: the
left side takes one block per item by hash, the right side is repeated
once per block, and each (group, block) task produces at most
``block_size`` x group-size pairs.  Pairs are counted with a partial
(map-side) aggregation before they are shuffled.

Where only each item's best partners are wanted, ``top_partners`` keeps the
pairs inside the tasks and shuffles the (group, item) rows instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.ids import assign_dense_ids
from tunestar.operators.ranking import top_k_per_group
from tunestar.session import cut_lineage


def co_occurrence(
    items: DataFrame, group: list[str], item: str, ordered: bool = True, block_size: int = 1024
) -> DataFrame:
    """(a, b, together) over distinct (group, item) rows, for a != b.

    With ``ordered`` every ordered pair appears; otherwise only a < b.
    """
    sizes = items.groupBy(*group).agg(F.count("*").alias("_n"))
    sized = items.join(sizes, group).withColumn(
        "_blocks", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    )
    left = sized.select(
        *group, F.col(item).alias("a"), F.pmod(F.xxhash64(F.col(item)), F.col("_blocks")).cast("int").alias("_blk")
    )
    right = sized.select(
        *group, F.col(item).alias("b"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_blk")
    )
    pairs = left.join(right, [*group, "_blk"])
    keep = F.col("a") != F.col("b") if ordered else F.col("a") < F.col("b")
    return pairs.where(keep).groupBy("a", "b").agg(F.count("*").alias("together"))


def top_partners(
    items: DataFrame, group: str, item: str, k: int, even_rows: int = 500_000, most_rows: int = 8_000_000
) -> DataFrame:
    """(item, rank, partner, together, item_groups, partner_groups): each item's k partners in the most groups.

    ``items`` has distinct (group, item) rows, ``group`` being a whole number;
    ties go to the smaller partner.  The pairs of a group grow with the square
    of its size, so none leaves its task: items are dealt into blocks, and the
    task of two blocks counts the partners that items of the first have in the
    second.  Each row is sent once per block on either side.  The number of
    blocks grows with the root of the rows from ``even_rows`` on, and no block
    has much more than ``most_rows``.
    """
    items = cut_lineage(items.select(F.col(group).cast("long").alias("group"), F.col(item).alias("item")))
    # Numbers in the order of the items: equal counts are told apart by them.
    # They are stored, as they are joined three times.
    counts = items.groupBy("item").agg(F.count("*").alias("groups"))
    names = cut_lineage(assign_dense_ids(counts, ["item", "groups"], id_col="no"))
    rows = items.count()
    blocks = max(1, math.ceil(math.sqrt(rows / even_rows)), math.ceil(rows / most_rows))
    numbered = cut_lineage(items.join(names, "item").select("group", F.col("no").cast("int").alias("no")))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = F.pmod("no", F.lit(blocks))
    left = numbered.groupBy("no").agg(F.collect_list("group").alias("groups")).select(
        block.alias("block"), every_block.alias("other"), "no", "groups"
    )
    right = numbered.groupBy("group", block.alias("other")).agg(F.collect_list("no").alias("items")).select(
        every_block.alias("block"), "other", "group", "items"
    )

    def count_partners(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best_partners(left, right, k, blocks)

    found = (
        left.groupBy("block", "other")
        .cogroup(right.groupBy("block", "other"))
        .applyInArrow(count_partners, "no int, partner_no int, together bigint")
    )
    best = top_k_per_group(found, ["no"], k, [F.col("together").desc(), F.col("partner_no")])
    own = names.select("no", "item", F.col("groups").alias("item_groups"))
    other = names.select(
        F.col("no").alias("partner_no"), F.col("item").alias("partner"), F.col("groups").alias("partner_groups")
    )
    return best.join(own, "no").join(other, "partner_no").select(
        "item", "rank", "partner", "together", "item_groups", "partner_groups"
    )


def _best_partners(left: pa.Table, right: pa.Table, k: int, blocks: int) -> pa.Table:
    """The k partners of each item of ``left`` (no, groups) among the items of ``right`` (group, items)."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if left.num_rows and right.num_rows:
        right = right.sort_by("group")
        groups = right["group"].to_numpy()
        lists = right["items"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        places = lists.flatten().to_numpy() // blocks  # a block has every blocks-th number
        width, second = int(places.max()) + 1, right["other"][0].as_py()
        for no, members in zip(left["no"].to_pylist(), _arrays(left["groups"]), strict=True):
            at = np.minimum(np.searchsorted(groups, members), len(groups) - 1)
            at = at[groups[at] == members]
            length = sizes[at]
            ends = np.cumsum(length)
            if not len(ends):
                continue
            together = np.bincount(places[np.arange(ends[-1]) + np.repeat(starts[at] - ends + length, length)], minlength=width)
            if no % blocks == second:
                together[no // blocks] = 0
            least = max(1, np.partition(together, -k)[-k]) if k < width else 1
            partners = np.flatnonzero(together >= least)
            partners = partners[np.argsort(-together[partners], kind="stable")[:k]]
            found.append((np.full(len(partners), no), partners * blocks + second, together[partners]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, int)] * 3
    types = {"no": pa.int32(), "partner_no": pa.int32(), "together": pa.int64()}
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(types.items(), columns, strict=True)})


def _arrays(lists: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for chunk in lists.chunks:
        values, ends = chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())
        yield from np.split(values, ends[:-1])
