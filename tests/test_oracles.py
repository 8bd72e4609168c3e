"""Each query against its DuckDB statement, over the sf0.01 and odd tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_same_rows, duck_rows
from tunestar import pipeline
from tunestar.plans import activity, analytics, catalog, similarity, star, tracks

SQL_DIR = Path(__file__).resolve().parents[1] / "tunestar" / "plans" / "sql"

JOBS = {
    "build_time_dim": star.build_time_dim,
    "build_artists_dim": star.build_artists_dim,
    "build_songs_dim": star.build_songs_dim,
    "build_users_dim": star.build_users_dim,
    "build_users_dim_latest_play": star.build_users_dim_latest_play,
    "build_artists_dim_one_per_key": star.build_artists_dim_one_per_key,
    "build_songs_dim_one_per_key": star.build_songs_dim_one_per_key,
    "assign_play_ids": star.assign_play_ids,
    "build_star": pipeline.build_star_job,
    "rerun_star_append": pipeline.rerun_star_append_job,
    "reset_warehouse": pipeline.reset_warehouse_job,
    "top_songs": analytics.top_songs_job,
    "top_artists": analytics.top_artists_job,
    "listener_profile": analytics.listener_profile_job,
    "popular_times": analytics.popular_times_job,
    "top_songs_by_region": analytics.top_songs_by_region_job,
    "weekly_song_chart": analytics.weekly_song_chart_job,
    "plays_by_release_decade": analytics.plays_by_release_decade_job,
    "plays_by_artist_location": analytics.plays_by_artist_location_job,
    "page_status_counts": activity.page_status_counts_job,
    "listener_platforms": activity.listener_platforms_job,
    "hourly_activity": activity.hourly_activity_job,
    "plays_per_day": activity.plays_per_day_job,
    "calendar_dim": activity.calendar_dim_job,
    "active_listeners": activity.active_listeners_job,
    "new_vs_returning_listeners": activity.new_vs_returning_listeners_job,
    "listening_time_by_month": activity.listening_time_by_month_job,
    "heavy_listener_hours": activity.heavy_listener_hours_job,
    "session_summary": activity.session_summary_job,
    "sessionize_by_gap": activity.sessionize_by_gap_job,
    "level_history": activity.level_history_job,
    "level_changes_by_month": activity.level_changes_by_month_job,
    "upgrade_funnel": activity.upgrade_funnel_job,
    "churned_listeners": activity.churned_listeners_job,
    "registration_cohorts": activity.registration_cohorts_job,
    "repeat_plays": activity.repeat_plays_job,
    "user_artist_affinity": activity.user_artist_affinity_job,
    "duplicate_events": activity.duplicate_events_job,
    "late_events": activity.late_events_job,
    "match_played_songs": tracks.match_played_songs_job,
    "match_rate_by_day": catalog.match_rate_by_day_job,
    "unmatched_plays": catalog.unmatched_plays_job,
    "catalog_artist_conflicts": catalog.catalog_artist_conflicts_job,
    "catalog_title_homonyms": catalog.catalog_title_homonyms_job,
    "artist_colisteners": similarity.artist_colisteners_job,
    "artist_reach_by_region": analytics.artist_reach_by_region_job,
    "paid_conversion_by_cohort": activity.paid_conversion_by_cohort_job,
    "session_song_pairs": similarity.session_song_pairs_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_oracle_sf001(spark, sf001, name):
    sql_file = SQL_DIR / f"{name}.sql"
    if not sql_file.exists():
        pytest.skip("no statement")
    cols, rows = duck_rows(sf001, sql_file.read_text())
    assert_same_rows(JOBS[name](spark, sf001), cols, rows)


# The odd tables hold plays without a listener: every fact build must stop there.
ODD_FAILS = {"build_star", "rerun_star_append"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_oracle_odd(spark, odd_dir, name):
    sql_file = SQL_DIR / f"{name}.sql"
    if not sql_file.exists():
        pytest.skip("no statement")
    if name in ODD_FAILS:
        with pytest.raises(star.BuildError):
            JOBS[name](spark, odd_dir).collect()
        return
    cols, rows = duck_rows(odd_dir, sql_file.read_text())
    assert_same_rows(JOBS[name](spark, odd_dir), cols, rows)
