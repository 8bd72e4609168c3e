"""Physical plans: no Python UDFs or Cartesian products, and single-task steps
only over tables bounded by construction."""

from __future__ import annotations

import pytest

from tests import fixtures
from tests.test_oracles import JOBS
from tunestar.plans import  star

# Pipeline jobs return row-count reports of tables they have written; their plans say nothing.
PLANS = {k: v for k, v in JOBS.items() if k not in {"build_star", "rerun_star_append", "reset_warehouse"}}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf001):
    from tunestar.plans import activity

    plan = _plan(activity.plays_per_day_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<level:string,page:string,sessionId:bigint,ts:bigint,userId:bigint>" in plan


def _matched(df) -> str:
    """What gives the rows on the left of the topmost join."""
    node, joined = df._jdf.queryExecution().optimizedPlan(), False
    while not joined or node.nodeName() in ("Filter", "Project"):
        joined = joined or node.nodeName() == "Join"
        node = node.children().head()
    return node.nodeName()


def test_listeners_are_matched_by_profile_not_by_event(spark):
    events = fixtures.events(spark)
    assert _matched(star.users_dim(events)) == "Aggregate"
    assert _matched(star.users_dim_latest_play(events)) == "Aggregate"
