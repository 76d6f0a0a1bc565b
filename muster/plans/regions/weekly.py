"""Weekly and monthly metrics from the attendance fact table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, lag, when

from muster.functions.dates import date_parts, in_period
from muster.functions.kinds import KIND_FLAGS, KIND_RULES, at_regular_site, is_plain
from muster.operators.grouping import summarize
from muster.operators.joins import join_one_to_one
from muster.operators.partitioning import repartition_by_size
from muster.plans.fact.attendance import read_attendance
from muster.settings import SUMMARY_WEEKS, Period

_CATEGORIES = ("standard", *KIND_RULES)


def roll_up_workouts(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per workout, so recorded counts are not summed once per attendee."""
    workout_cols = [
        "workout_id",
        "region",
        "source",
        "site",
        "bd_date",
        "pax_count",
        "fng_count",
    ]
    return summarize(
        fact,
        [*workout_cols, *KIND_FLAGS, "standard_flag"],
        members="count(*)",
        leaders="count_if(lead_flag)",
    )


def summarize_region_weeks(fact: DataFrame, period: Period) -> DataFrame:
    """Summarize standard and unscheduled workouts per region, for weeks starting in ``period``.

    Newcomers are added to the unique posters, as most have no account yet. The query fails at
    execution time if the member and workout aggregates do not join one-to-one.
    """
    attendance = fact.filter("standard_flag OR blackops_flag").filter(
        in_period(period.whole_weeks())
    )
    week_key = ["region", *date_parts("week_monday")]
    member_stats = summarize(attendance, week_key, members="count(DISTINCT member_id)")
    workout_stats = summarize(
        roll_up_workouts(attendance),
        week_key,
        week_start="min(bd_date)",
        workouts="count(*)",
        pax_count="coalesce(sum(pax_count), 0)",
        fng_count="coalesce(sum(fng_count), 0)",
    )
    joined = join_one_to_one(member_stats, workout_stats, ["region", "week_monday"])
    return joined.filter(in_period(period, "week_start")).selectExpr(
        "region",
        "week_start",
        "workouts",
        "pax_count",
        "fng_count",
        "members + fng_count AS unique_posters",
        "pax_count / workouts AS avg_posts_per_workout",
        "try_divide(pax_count, members + fng_count) AS avg_posts_per_member",
    )


def summarize_category_weeks(fact: DataFrame, period: Period) -> DataFrame:
    """Count workouts and attendees per category and week. A workout can have several categories."""
    stack_args = ", ".join(f"'{category}', {category}_flag" for category in _CATEGORIES)
    workouts = roll_up_workouts(
        fact.filter(in_period(period.whole_weeks()))
    ).selectExpr("*", f"stack({len(_CATEGORIES)}, {stack_args}) AS (category, belongs)")
    totals = summarize(
        workouts.filter("belongs"),
        ["region", "category", *date_parts("week_monday")],
        week_start="min(bd_date)",
        workouts="count(*)",
        pax_count="coalesce(sum(pax_count), 0)",
    )
    return totals.filter(in_period(period, "week_start")).drop("week_monday")


def count_plain_workouts(fact: DataFrame) -> DataFrame:
    """Count plain workouts per region and week, and how many appear only in the roster."""
    return summarize(
        roll_up_workouts(fact).filter(is_plain()),
        ["region", *date_parts("iso_year", "iso_week")],
        workouts="count(*)",
        roster_only="count_if(source = 'roster')",
    )


def summarize_site_months(fact: DataFrame) -> DataFrame:
    """Summarize turnout, newcomers and leaders of standard workouts per regular site and month."""
    site_month_key = ["region", "site", "month_start"]
    attendance = fact.filter("standard_flag").filter(at_regular_site())
    # Aggregate by member and by workout in a single pass; each row has a null for the other id.
    stacked = repartition_by_size(
        attendance.select("*", *date_parts("month_start")), site_month_key
    ).selectExpr(
        *site_month_key,
        "lead_flag",
        "fng_count",
        "stack(2, member_id, NULL, NULL, workout_id) AS (member_id, workout_id)",
    )
    subtotals = summarize(
        stacked,
        [*site_month_key, "member_id", "workout_id"],
        posts="if(member_id IS NULL, 0, count(*))",
        leads="if(member_id IS NULL, 0, count_if(lead_flag))",
        newcomers="if(workout_id IS NULL, 0, max(fng_count))",
    )
    totals = summarize(
        subtotals,
        site_month_key,
        workouts="count(workout_id)",
        posts="sum(posts)",
        members="count(member_id)",
        leaders="count_if(leads > 0)",
        newcomers="sum(newcomers)",
        avg_turnout="sum(posts) / count(workout_id)",
        top_leader_share="try_divide(max(leads), sum(leads))",
    )
    site_window = Window.partitionBy("region", "site").orderBy("month_start")
    is_consecutive = lag("month_start").over(site_window) == add_months(
        "month_start", -1
    )
    posts_change = col("posts") - lag("posts").over(site_window)
    return totals.withColumn("posts_change", when(is_consecutive, posts_change))


def workout_register(
    spark: SparkSession, data_dir: str, fact_dir: str | None = None
) -> DataFrame:
    """Return one row per workout with its kind, recorded counts, and member and leader counts."""
    return roll_up_workouts(read_attendance(spark, data_dir, fact_dir))


def category_weekly(
    spark: SparkSession,
    data_dir: str,
    period: Period = SUMMARY_WEEKS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Count weekly workouts and recorded posts per workout kind, such as study sessions."""
    return summarize_category_weeks(read_attendance(spark, data_dir, fact_dir), period)


def reports_per_week(
    spark: SparkSession, data_dir: str, fact_dir: str | None = None
) -> DataFrame:
    """Count plain workouts per week over the full history, and how many have no report."""
    return count_plain_workouts(read_attendance(spark, data_dir, fact_dir))


def site_month_scorecard(
    spark: SparkSession, data_dir: str, fact_dir: str | None = None
) -> DataFrame:
    """Build a monthly scorecard of turnout, newcomers and leader concentration per regular site."""
    return summarize_site_months(read_attendance(spark, data_dir, fact_dir))
