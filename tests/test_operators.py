"""Dense ids, chunked sequence scans and pair counts."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from tunestar.operators.pairs import co_occurrence, top_partners
from tunestar.operators.sequences import neighbour_values, running_max
from tunestar.session import stored_once


def test_neighbours_across_day_pieces(spark):
    # One key spanning several days, another with a single row.
    rows = [(1, t) for t in (10, 86390, 86400, 86401, 200000, 500000)] + [(2, 5)]
    df = spark.createDataFrame(rows, "k int, ts long").withColumn("c", F.floor(F.col("ts") / 86400))
    prev = {(r.k, r.ts): r.prev_ts for r in neighbour_values(df, "k", "c", ["ts"], ["ts"]).collect()}
    assert prev == {(1, 10): None, (1, 86390): 10, (1, 86400): 86390, (1, 86401): 86400,
                    (1, 200000): 86401, (1, 500000): 200000, (2, 5): None}
    nxt = {(r.k, r.ts): r.next_ts for r in neighbour_values(df, "k", "c", ["ts"], ["ts"], "next", "next_").collect()}
    assert nxt[(1, 10)] == 86390 and nxt[(1, 500000)] is None and nxt[(1, 86401)] == 200000


def test_running_max_carries_over_days(spark):
    rows = [(1, 10, 10), (1, 20, None), (1, 90000, None), (1, 90001, 90001), (1, 200000, None)]
    df = spark.createDataFrame(rows, "k int, ts long, v long").withColumn("c", F.floor(F.col("ts") / 86400))
    got = {r.ts: r.m for r in running_max(df, "k", "c", ["ts"], "v", "m").collect()}
    assert got == {10: 10, 20: 10, 90000: 10, 90001: 90001, 200000: 90001}


def test_pairs_with_split_groups_equal_plain_pairs(spark):
    groups = {"big": [f"i{n}" for n in range(40)], "small": ["i1", "i2", "i50"], "one": ["i7"]}
    rows = [(g, i) for g, items in groups.items() for i in items]
    df = spark.createDataFrame(rows, "g string, item string")
    want = Counter()
    for items in groups.values():
        for a, b in combinations(sorted(items), 2):
            want[(a, b)] += 1
    got = {(r.a, r.b): r.together for r in co_occurrence(df, ["g"], "item", ordered=False, block_size=6).collect()}
    assert got == dict(want)
    ordered = co_occurrence(df, ["g"], "item", ordered=True, block_size=6).count()
    assert ordered == 2 * len(want)


def test_sessions_do_not_depend_on_partition_count(spark, sf001):
    from tunestar.plans import activity
    from tunestar.sources import tables

    ev = tables.listen_events(spark, sf001)
    base = Counter(tuple(r) for r in activity.sessionize_by_gap(ev).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = Counter(tuple(r) for r in activity.sessionize_by_gap(ev).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == again


def test_running_max_before_the_row(spark):
    rows = [(1, 10, 10), (1, 20, 5), (1, 90000, None), (1, 90001, 7)]
    df = spark.createDataFrame(rows, "k int, ts long, v long").withColumn("c", F.floor(F.col("ts") / 86400))
    got = {r.ts: r.m for r in running_max(df, "k", "c", ["ts"], "v", "m", include_current=False).collect()}
    assert got == {10: None, 20: 10, 90000: 10, 90001: 10}


def test_stored_rows_are_deleted_after_use(spark):
    with stored_once(spark.range(10), "numbers") as rows:
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file:"))
        assert os.path.isdir(folder)
        assert rows.count() == 10
    assert not os.path.exists(folder)


def test_top_partners_in_any_number_of_blocks(spark):
    # Group 1 holds every item; groups 50 and 51 hold one item that is nowhere else.
    rows = {(1, f"i{i}") for i in range(40)} | {(g, f"i{g * i % 41}") for g in range(2, 30) for i in range(1, g % 9 + 2)}
    rows |= {(50, "alone"), (51, "alone")}
    groups = {}
    for g, i in rows:
        groups.setdefault(i, set()).add(g)
    want = set()
    for a in groups:
        shared = sorted((-len(groups[a] & groups[b]), b) for b in groups if b != a and groups[a] & groups[b])[:3]
        want |= {(a, rank, b, -n, len(groups[a]), len(groups[b])) for rank, (n, b) in enumerate(shared, 1)}
    df = spark.createDataFrame(sorted(rows), "g long, i string")
    for even_rows in (1, 20, 1000):
        got = top_partners(df, "g", "i", 3, even_rows=even_rows)
        assert {tuple(r) for r in got.collect()} == want
    assert top_partners(df.limit(0), "g", "i", 3).count() == 0


def test_top_partners_shuffle_no_pairs(spark):
    # One group of 3,000 items has 9 million pairs; no step of the plan may hand them on as rows.
    df = spark.range(3000).select(F.lit(1).alias("g"), F.col("id").cast("string").alias("i"))
    got = top_partners(df, "g", "i", 2)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan
    assert got.count() == 6000
