"""Weekly post counts per member, aligned to the region's calendar.

A region's calendar contains only weeks with at least one post, so a region-wide break does not
cause members to be flagged as lapsed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lead, least, lit, row_number

from muster.functions.dates import date_parts
from muster.keys import MEMBER_KEY
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.plans.fact.attendance import read_attendance
from muster.settings import THRESHOLDS, Thresholds
from muster.sources.scratch import materialize


def count_member_weeks(
    fact: DataFrame, *extra_keys: str, **aggregations: str
) -> DataFrame:
    """Aggregate ``posts`` and ``first_date`` per member and active week, materialized for reuse."""
    group_cols = [*MEMBER_KEY, *extra_keys, *date_parts("week_monday")]
    counts = summarize(
        fact, group_cols, posts="count(*)", first_date="min(bd_date)", **aggregations
    )
    return materialize(counts)


def list_region_weeks(member_weeks: DataFrame) -> DataFrame:
    """Build each region's calendar. ``week_start`` is the region's first workout date that week."""
    return summarize(
        member_weeks, ["region", "week_monday"], week_start="min(first_date)"
    )


def _densify(member_weeks: DataFrame) -> DataFrame:
    """Return one row per member and region week, with the member's weekly post count ``series``.

    The calendar and series arrays have one entry per week regardless of region size. They are
    joined per member and exploded last, so the dense rows are neither shuffled nor sorted.
    """
    calendars = summarize(
        list_region_weeks(member_weeks),
        ["region"],
        calendar="sort_array(collect_list(struct(week_monday, week_start)))",
    )
    members = summarize(
        member_weeks,
        MEMBER_KEY,
        posted="map_from_entries(collect_list(struct(week_monday, posts)))",
    )
    return (
        skew_join(members, calendars, ["region"])
        # The join leaves a large region in a few partitions that look too small for Spark to split.
        .repartition(
            int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *MEMBER_KEY,
        )
        .selectExpr(
            "*",
            "transform(calendar, w -> coalesce(posted[w.week_monday], 0)) AS series",
        )
        .selectExpr(
            *MEMBER_KEY,
            "series",
            "posexplode(calendar.week_start) AS (week_no, week_start)",
        )
    )


def _rolling_sum_sql(weeks: int) -> str:
    """Build SQL for the rolling sum of posts over ``weeks`` weeks, ending at the current row."""
    return " + ".join(
        f"coalesce(get(series, week_no - {lag}), 0)" for lag in range(weeks)
    )


def build_week_grid(fact: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Build the dense member-week grid, with a rolling ``posts_<n>`` for both lapse windows."""
    window_sizes = (thresholds.quiet_weeks, thresholds.watched_weeks)
    return _densify(count_member_weeks(fact)).selectExpr(
        "member_id",
        "week_start",
        "region",
        f"{_rolling_sum_sql(1)} AS posts",
        *(f"{_rolling_sum_sql(weeks)} AS posts_{weeks}" for weeks in window_sizes),
    )


def compute_lapse_history(
    fact: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Count active, lapsed, newly lapsed and returned members per region and week.

    All four states depend only on the weeks since a member's latest post. Each active week is
    projected a few weeks forward, up to the member's next active week, so no dense grid is needed.
    """
    quiet_weeks = thresholds.quiet_weeks
    watched_weeks = thresholds.watched_weeks
    member_weeks = count_member_weeks(fact)
    week_no = row_number().over(Window.partitionBy("region").orderBy("week_monday"))
    calendar = list_region_weeks(member_weeks).withColumn("week_no", week_no)
    next_week = lead("week_no").over(Window.partitionBy(*MEMBER_KEY).orderBy("week_no"))
    active_weeks = skew_join(
        member_weeks, calendar, ["region", "week_monday"]
    ).withColumn("pause", least(next_week - col("week_no"), lit(watched_weeks + 1)))
    gap_counts = summarize(
        active_weeks, ["region", "week_no", "pause"], members="count(*)"
    )
    state_conditions = {
        "active": f"since < pause AND since < {quiet_weeks}",
        "lapsed": f"since < pause AND since >= {quiet_weeks} AND since < {watched_weeks}",
        "newly_lapsed": f"since < pause AND since = {quiet_weeks}",
        "returned": f"since = pause AND since > {quiet_weeks}",
    }
    state_counts = summarize(
        gap_counts.withColumn("since", expr(f"explode(sequence(0, {watched_weeks}))")),
        ["region", expr("week_no + since AS week_no")],
        **{
            state: f"sum(if({condition}, members, 0))"
            for state, condition in state_conditions.items()
        },
    )
    return calendar.join(state_counts, ["region", "week_no"]).select(
        "region", "week_start", *state_conditions
    )


def member_week_grid(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = THRESHOLDS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Count each member's posts in every region week, with rolling two- and four-week sums."""
    return build_week_grid(read_attendance(spark, data_dir, fact_dir), thresholds)


def lapse_history(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = THRESHOLDS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Apply the lapse rule to every past week and count lapsed and returned members."""
    return compute_lapse_history(read_attendance(spark, data_dir, fact_dir), thresholds)
