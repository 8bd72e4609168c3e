"""Listener activity from the event log: traffic, sessions, levels, churn,
cohorts and daily volumes.

All dates and hours are UTC, derived from epoch-second ``ts`` without the
session time zone.  Per-listener sequences (sessions by inactivity gap,
level versions) use the chunked scans of ``tunestar.operators.sequences``
so a listener with a large share of all events is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from tunestar.functions.text import platform_of
from tunestar.functions.timeparts import (
    epoch_hour_start,
    epoch_to_date,
    epoch_to_timestamp,
    month_start,
    part_day,
    part_month,
    part_week,
    part_weekday,
    part_year,
)
from tunestar.operators.relational import PLAY_PAGE, filter_plays
from tunestar.operators.sequences import day_chunk, neighbour_values, running_max
from tunestar.sources import tables


def _is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


# ---------------------------------------------------------------- traffic


def page_status_counts(events: DataFrame) -> DataFrame:
    """Events, listeners and sessions per (page, method, status, auth)."""
    return events.groupBy("page", "method", "status", "auth").agg(
        F.count("*").alias("events"),
        F.count_distinct("userId").alias("listeners"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def listener_platforms(events: DataFrame) -> DataFrame:
    """Listeners, plays, events and errors per device platform."""
    return (
        events.withColumn("platform", platform_of("userAgent"))
        .groupBy("platform")
        .agg(
            F.count_distinct("userId").alias("listeners"),
            F.count_if(_is_play()).alias("plays"),
            F.count("*").alias("events"),
            F.count_if(F.col("status") == 404).alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Events, sessions, listeners and anonymous events per UTC hour."""
    return (
        events.where(F.col("ts").isNotNull())
        .withColumn("hour_start", epoch_hour_start("ts"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("sessionId").alias("sessions"),
            F.count_distinct("userId").alias("listeners"),
            F.count_if(F.col("userId").isNull()).alias("anonymous_events"),
        )
    )


def plays_per_day(events: DataFrame) -> DataFrame:
    """Plays, listeners, sessions and paid share per UTC day."""
    plays = filter_plays(events).where(F.col("ts").isNotNull())
    return (
        plays.withColumn("play_date", epoch_to_date("ts"))
        .groupBy("play_date")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("userId").alias("listeners"),
            F.count_distinct("userId", "sessionId").alias("sessions"),
            F.count_if(F.col("level") == "paid").alias("_paid"),
        )
        .select("play_date", "plays", "listeners", "sessions", (F.col("_paid") / F.col("plays")).alias("paid_share"))
    )


def calendar_dim(events: DataFrame) -> DataFrame:
    """Every date from the first to the last play, with date parts and plays."""
    plays = filter_plays(events).where(F.col("ts").isNotNull()).withColumn("d", epoch_to_date("ts"))
    per_day = plays.groupBy("d").agg(F.count("*").alias("plays"))
    span = plays.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    dates = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    cal = dates.join(per_day, "d", "left")
    ts = F.col("d").cast("timestamp_ntz")
    return cal.select(
        F.col("d").alias("calendar_date"),
        part_day(ts).alias("day"),
        part_week(ts).alias("week"),
        part_month(ts).alias("month"),
        part_year(ts).alias("year"),
        part_weekday(ts).alias("weekday"),
        part_weekday(ts).isin(0, 6).alias("is_weekend"),
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
    )


def active_listeners(events: DataFrame) -> DataFrame:
    """Daily, 7-day and 30-day active listeners for every date in the span.

    A listener active on date d counts in the rolling window of every date
    from d up to the day before its next active date (at most W-1 days on).
    Those spans never overlap for one listener, so each window count is a
    running sum of +1/-1 marks over the (small) timeline of dates — no
    per-date distinct over many days of rows.
    """
    ud = (
        events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select("userId", epoch_to_date("ts").alias("d"))
        .distinct()
    )
    # At most one row per listener and date: the per-listener window is bounded by the span.
    nxt = ud.withColumn("next_d", F.lead("d").over(Window.partitionBy("userId").orderBy("d")))
    marks = []
    for name, width in (("wau", 7), ("mau", 30)):
        end = F.date_add("d", width - 1)
        end = F.when(F.col("next_d").isNull(), end).otherwise(F.least(end, F.date_sub("next_d", 1)))
        marks.append(nxt.select(F.col("d").alias("at"), F.lit(name).alias("w"), F.lit(1).alias("delta")))
        marks.append(nxt.select(F.date_add(end, 1).alias("at"), F.lit(name).alias("w"), F.lit(-1).alias("delta")))
    marks.append(ud.select(F.col("d").alias("at"), F.lit("dau").alias("w"), F.lit(1).alias("delta")))
    all_marks = marks[0]
    for m in marks[1:]:
        all_marks = all_marks.unionByName(m)
    deltas = all_marks.groupBy("at").pivot("w", ["dau", "wau", "mau"]).agg(F.sum("delta"))
    span = ud.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    dates = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("at"))
    timeline = dates.join(deltas, "at", "left").fillna(0)
    # The timeline has one row per date of the span: a bounded, ordered scan.
    running = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select(
        F.col("at").alias("activity_date"),
        F.col("dau").cast("long").alias("dau"),
        F.sum("wau").over(running).cast("long").alias("wau"),
        F.sum("mau").over(running).cast("long").alias("mau"),
    )


def new_vs_returning_listeners(events: DataFrame) -> DataFrame:
    """Per date, active listeners seen for the first time and returning ones."""
    ud = (
        events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select("userId", epoch_to_date("ts").alias("d"))
        .distinct()
    )
    first = ud.groupBy("userId").agg(F.min("d").alias("first_d"))
    return (
        ud.join(first, "userId")
        .groupBy("d")
        .agg(
            F.count_if(F.col("first_d") == F.col("d")).alias("new_listeners"),
            F.count_if(F.col("first_d") < F.col("d")).alias("returning_listeners"),
        )
        .withColumnRenamed("d", "activity_date")
    )


def listening_time_by_month(events: DataFrame) -> DataFrame:
    """Plays, seconds listened and paid plays per listener and UTC month."""
    plays = filter_plays(events).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return (
        plays.withColumn("month", month_start(epoch_to_date("ts")))
        .groupBy(F.col("userId").alias("user_id"), "month")
        .agg(
            F.count("*").alias("plays"),
            F.sum(F.col("length").cast("double")).alias("seconds"),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
        )
    )


def heavy_listener_hours(events: DataFrame, threshold: int = 40) -> DataFrame:
    """(listener, UTC hour) pairs with more than ``threshold`` plays."""
    plays = filter_plays(events).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return (
        plays.withColumn("hour_start", epoch_hour_start("ts"))
        .groupBy(F.col("userId").alias("user_id"), "hour_start")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("sessionId").alias("sessions"),
            F.sum(F.col("length").cast("double")).alias("seconds"),
        )
        .where(F.col("plays") > threshold)
    )


# ---------------------------------------------------------------- sessions


def session_summary(events: DataFrame) -> DataFrame:
    """One row per app session (userId, sessionId): span, events, plays, seconds, songs."""
    return (
        events.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
        .agg(
            F.min("ts").alias("_lo"),
            F.max("ts").alias("_hi"),
            F.count("*").alias("events"),
            F.count_if(_is_play()).alias("plays"),
            F.coalesce(F.sum(F.when(_is_play(), F.col("length").cast("double"))), F.lit(0.0)).alias("listening_seconds"),
            F.count_distinct("song").alias("distinct_songs"),
        )
        .select(
            "user_id",
            "session_id",
            epoch_to_timestamp("_lo").alias("first_ts"),
            epoch_to_timestamp("_hi").alias("last_ts"),
            "events",
            "plays",
            "listening_seconds",
            "distinct_songs",
        )
    )


def gap_session_starts(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(userId, ts, session_start_ts) for every distinct instant of a listener.

    A session starts at a listener's first instant and at each instant more
    than ``gap_seconds`` after the previous one.
    """
    instants = (
        events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select("userId", F.col("ts").cast("long").alias("ts"))
        .distinct()
        .withColumn("_chunk", day_chunk("ts"))
    )
    with_prev = neighbour_values(instants, "userId", "_chunk", ["ts"], ["ts"])
    starts = with_prev.withColumn(
        "_start", F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_seconds), F.col("ts"))
    )
    return running_max(starts, "userId", "_chunk", ["ts"], "_start", "session_ts").select("userId", "ts", "session_ts")


def sessionize_by_gap(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions derived from inactivity gaps, independent of the app's session ids."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "ts", F.col("ts").cast("long")
    )
    starts = gap_session_starts(rows, gap_seconds)
    tagged = rows.join(starts, ["userId", "ts"])
    return (
        tagged.groupBy(F.col("userId").alias("user_id"), "session_ts")
        .agg(
            F.max("ts").alias("_end"),
            F.count("*").alias("events"),
            F.count_if(_is_play()).alias("plays"),
            F.count_distinct("sessionId").alias("app_sessions"),
        )
        .select(
            "user_id",
            epoch_to_timestamp("session_ts").alias("session_start"),
            epoch_to_timestamp("_end").alias("session_end"),
            "events",
            "plays",
            "app_sessions",
        )
    )


# ---------------------------------------------------------------- subscription level


def level_versions(events: DataFrame) -> DataFrame:
    """Level versions per listener: user_id, level, prev_level, from_ts, to_ts.

    Rows at one instant are ordered by level; a version starts where the
    level differs from the previous row's.
    """
    rows = (
        events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
        .select("userId", F.col("ts").cast("long").alias("ts"), "level")
        .distinct()
        .withColumn("_chunk", day_chunk("ts"))
    )
    with_prev = neighbour_values(rows, "userId", "_chunk", ["ts", "level"], ["level"])
    starts = with_prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    with_next = neighbour_values(
        starts.select("userId", "ts", "level", "prev_level", "_chunk"),
        "userId",
        "_chunk",
        ["ts", "level"],
        ["ts"],
        direction="next",
        prefix="next_",
    )
    return with_next.select(
        F.col("userId").alias("user_id"),
        "level",
        "prev_level",
        F.col("ts").alias("from_ts"),
        F.col("next_ts").alias("to_ts"),
    )


def level_history(events: DataFrame) -> DataFrame:
    """Subscription level versions with validity intervals (SCD type 2)."""
    v = level_versions(events)
    return v.select(
        "user_id",
        "level",
        epoch_to_timestamp("from_ts").alias("valid_from"),
        epoch_to_timestamp("to_ts").alias("valid_to"),
        F.col("to_ts").isNull().alias("is_current"),
    )


def level_changes_by_month(events: DataFrame) -> DataFrame:
    """Upgrades, downgrades and other level changes per UTC month."""
    changes = level_versions(events).where(F.col("prev_level").isNotNull())
    up = (F.col("prev_level") == "free") & (F.col("level") == "paid")
    down = (F.col("prev_level") == "paid") & (F.col("level") == "free")
    return (
        changes.withColumn("month", month_start(epoch_to_date("from_ts")))
        .groupBy("month")
        .agg(
            F.count_if(up).alias("upgrades"),
            F.count_if(down).alias("downgrades"),
            F.count_if(~up & ~down).alias("other_changes"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )


FUNNEL_STEPS = [(1, "NextSong"), (2, "Upgrade"), (3, "Submit Upgrade")]


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Listeners reaching play -> upgrade page -> submitted upgrade, in that order.

    Taking the earliest qualifying instant at each step is optimal, so each
    step is a per-listener minimum over rows at or after the previous
    step's instant: aggregations and joins on one row per listener.
    """
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select("userId", "page", "ts")
    reached = rows.where(F.col("page") == FUNNEL_STEPS[0][1]).groupBy("userId").agg(F.min("ts").alias("t"))
    counts = [reached.select(F.lit(1).alias("step"), F.lit(FUNNEL_STEPS[0][1]).alias("page"), "userId")]
    for step, page in FUNNEL_STEPS[1:]:
        cand = rows.where(F.col("page") == page).join(reached, "userId").where(F.col("ts") >= F.col("t"))
        reached = cand.groupBy("userId").agg(F.min("ts").alias("t"))
        counts.append(reached.select(F.lit(step).alias("step"), F.lit(page).alias("page"), "userId"))
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    per_step = union.groupBy("step", "page").agg(F.count("*").alias("listeners"))
    steps = events.sparkSession.createDataFrame(FUNNEL_STEPS, "step int, page string")
    full = steps.join(per_step, ["step", "page"], "left").fillna(0, subset=["listeners"])
    # Three rows: the step-1 count is read with a window over all of them.
    first = F.max(F.when(F.col("step") == 1, F.col("listeners"))).over(Window.partitionBy())
    return full.select(
        F.col("step").cast("int"),
        "page",
        F.col("listeners").cast("long"),
        F.when(first > 0, F.col("listeners") / first).alias("conversion"),
    )


def churned_listeners(events: DataFrame) -> DataFrame:
    """Listeners who cancelled, with plays and active days before cancelling."""
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    confirm = known.where(F.col("page") == "Cancellation Confirmation")
    churn = confirm.groupBy("userId").agg(F.min("ts").alias("churn_ts"))
    level = (
        confirm.join(churn, "userId")
        .where(F.col("ts") == F.col("churn_ts"))
        .groupBy("userId")
        .agg(F.min("level").alias("level_at_churn"))
    )
    activity = (
        known.join(churn, "userId")
        .groupBy("userId")
        .agg(
            F.count_if(_is_play() & (F.col("ts") < F.col("churn_ts"))).alias("plays_before"),
            F.count_distinct(F.when(F.col("ts") <= F.col("churn_ts"), epoch_to_date("ts"))).alias("active_days"),
        )
    )
    return (
        churn.join(activity, "userId", "left")
        .join(level, "userId", "left")
        .select(
            F.col("userId").alias("user_id"),
            epoch_to_timestamp("churn_ts").alias("churn_time"),
            F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before"),
            F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
            "level_at_churn",
        )
    )


def registration_cohorts(events: DataFrame) -> DataFrame:
    """Share of each registration-month cohort playing in each later month."""
    cohort = (
        events.where(F.col("userId").isNotNull() & F.col("registration").isNotNull())
        .groupBy("userId")
        .agg(F.min("registration").alias("reg"))
        .select("userId", month_start(epoch_to_date(F.col("reg"), unit="ms")).alias("cohort_month"))
    )
    active = (
        filter_plays(events)
        .where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select("userId", month_start(epoch_to_date("ts")).alias("activity_month"))
        .distinct()
        .join(cohort, "userId")
    )
    sizes = active.groupBy("cohort_month").agg(F.count_distinct("userId").alias("cohort_size"))
    return (
        active.groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("listeners"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "activity_month",
            "listeners",
            "cohort_size",
            (F.col("listeners") / F.col("cohort_size")).alias("share"),
        )
    )


# ---------------------------------------------------------------- listeners and songs


def repeat_plays(events: DataFrame) -> DataFrame:
    """Per listener, songs played again within one session."""
    plays = (
        filter_plays(events)
        .where(F.col("userId").isNotNull() & F.col("song").isNotNull())
        .select("userId", "sessionId", "itemInSession", "ts", "song")
        .distinct()
    )
    per_song = (
        plays.groupBy("userId", "sessionId", "song")
        .agg((F.count("*") - 1).alias("r"))
        .where(F.col("r") > 0)
    )
    per_user_song = per_song.groupBy("userId", "song").agg(F.sum("r").alias("r"))
    top = per_user_song.groupBy("userId").agg(F.min(F.struct((-F.col("r")).alias("neg"), F.col("song"))).alias("t"))
    totals = per_song.groupBy("userId").agg(
        F.sum("r").alias("repeats"), F.count_distinct("sessionId").alias("sessions_with_repeat")
    )
    return totals.join(top, "userId").select(
        F.col("userId").alias("user_id"),
        F.col("repeats").cast("long"),
        "sessions_with_repeat",
        F.col("t.song").alias("top_song"),
    )


def user_artist_affinity(events: DataFrame) -> DataFrame:
    """Plays per (listener, artist), the artist's share and rank for the listener."""
    plays = filter_plays(events).where(F.col("userId").isNotNull() & F.col("artist").isNotNull())
    counts = plays.groupBy("userId", "artist").agg(F.count("*").alias("plays"))
    # Rows per listener are bounded by the number of artists, not by plays.
    per_user = Window.partitionBy("userId")
    ranked = Window.partitionBy("userId").orderBy(F.col("plays").desc(), F.col("artist"))
    return counts.select(
        F.col("userId").alias("user_id"),
        "artist",
        "plays",
        (F.col("plays") / F.sum("plays").over(per_user)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("artist_rank"),
    )


# ---------------------------------------------------------------- data quality of the log


EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId", "log_file",
]


def duplicate_events(events: DataFrame) -> DataFrame:
    """Events recorded more than once, identical in all columns."""
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("userId", "sessionId", "itemInSession", "ts", "page", "log_file", "copies")
    )


def late_events(events: DataFrame) -> DataFrame:
    """Per log file: rows, rows arriving after their own UTC day, and the most days late."""
    file_date = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")
    rows = events.select("log_file", file_date.alias("fd"), epoch_to_date("ts").alias("ed"))
    late = F.col("fd") > F.col("ed")
    return rows.groupBy("log_file").agg(
        F.count("*").alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("fd", "ed"))), F.lit(0)).cast("int").alias("max_days_late"),
    )


# ---------------------------------------------------------------- jobs


def _job(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(tables.listen_events(spark, source_dir))

    run.__name__ = fn.__name__ + "_job"
    run.__doc__ = f"{fn.__name__} over the listen_events table in ``source_dir``."
    return run


page_status_counts_job = _job(page_status_counts)
listener_platforms_job = _job(listener_platforms)
hourly_activity_job = _job(hourly_activity)
plays_per_day_job = _job(plays_per_day)
calendar_dim_job = _job(calendar_dim)
active_listeners_job = _job(active_listeners)
new_vs_returning_listeners_job = _job(new_vs_returning_listeners)
listening_time_by_month_job = _job(listening_time_by_month)
heavy_listener_hours_job = _job(heavy_listener_hours)
session_summary_job = _job(session_summary)
sessionize_by_gap_job = _job(sessionize_by_gap)
level_history_job = _job(level_history)
level_changes_by_month_job = _job(level_changes_by_month)
upgrade_funnel_job = _job(upgrade_funnel)
churned_listeners_job = _job(churned_listeners)
registration_cohorts_job = _job(registration_cohorts)
repeat_plays_job = _job(repeat_plays)
user_artist_affinity_job = _job(user_artist_affinity)
duplicate_events_job = _job(duplicate_events)
late_events_job = _job(late_events)




def paid_conversion_by_cohort(events: DataFrame) -> DataFrame:
    """Share of each registration cohort that has been on the paid level by
    the end of each month, for every month from the cohort's to the last.

    Cohorts are as in ``registration_cohorts`` (listeners with a play); a
    listener converts in the month of its first event at level 'paid'.
    Cumulative counts run over a (cohort x month) table, bounded by the
    number of months.
    """
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    cohort = (
        events.where(F.col("userId").isNotNull() & F.col("registration").isNotNull())
        .groupBy("userId")
        .agg(F.min("registration").alias("reg"))
        .select("userId", month_start(epoch_to_date(F.col("reg"), unit="ms")).alias("cohort_month"))
    )
    players = filter_plays(known).select("userId").distinct().join(cohort, "userId")
    first_paid = (
        known.where(F.col("level") == "paid")
        .groupBy("userId")
        .agg(month_start(epoch_to_date(F.min("ts"))).alias("paid_month"))
    )
    members = players.join(first_paid, "userId", "left")
    sizes = members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    # A conversion dated before the cohort's first month counts from that month on.
    converted = (
        members.where(F.col("paid_month").isNotNull())
        .withColumn("paid_month", F.greatest("paid_month", "cohort_month"))
        .groupBy("cohort_month", "paid_month")
        .agg(F.count("*").alias("new_paid"))
    )
    # One value: the last month of the data.
    last_month = known.agg(month_start(epoch_to_date(F.max("ts"))).alias("m")).first()["m"]
    if last_month is None:
        return events.sparkSession.createDataFrame(
            [], "cohort_month date, month date, cohort_size bigint, paid_listeners bigint, paid_share double"
        )
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.col("cohort_month"), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    per_month = grid.join(
        converted.withColumnRenamed("paid_month", "month"), ["cohort_month", "month"], "left"
    ).fillna(0, subset=["new_paid"])
    running = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "cohort_month",
        F.col("month").cast("date").alias("month"),
        "cohort_size",
        F.sum("new_paid").over(running).cast("long").alias("paid_listeners"),
    ).withColumn("paid_share", F.col("paid_listeners") / F.col("cohort_size"))


paid_conversion_by_cohort_job = _job(paid_conversion_by_cohort)
