"""Cohort retention, attendance streaks and time to first lead, computed from the roster."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date

from muster.functions.dates import date_parts, week_monday, in_period
from muster.keys import MEMBER_KEY
from muster.operators.grouping import compute_medians, summarize
from muster.plans.fact.roster import distinct_posts
from muster.settings import PLAUSIBLE_DATES, RUN_DATE, Period
from muster.sources.tables import ROSTER


def compute_cohort_retention(roster: DataFrame, period: Period) -> DataFrame:
    """Compute monthly retention per region and cohort (the month of a member's first post)."""
    members = summarize(
        roster.filter("member_id IS NOT NULL").filter(in_period(period)),
        MEMBER_KEY,
        cohort="min(trunc(bd_date, 'month'))",
        months="collect_set(trunc(bd_date, 'month'))",
    )
    cohort_age_sql = f"int(months_between(DATE '{period.last.replace(day=1)}', cohort))"
    return summarize(
        members.selectExpr(
            "*", f"explode(sequence(0, {cohort_age_sql})) AS months_since"
        ),
        ["region", "cohort", "months_since"],
        cohort_size="count(*)",
        active="count_if(array_contains(months, add_months(cohort, months_since)))",
    ).withColumn("retention", expr("active / cohort_size"))


def find_streaks(roster: DataFrame, run_date: date) -> DataFrame:
    """Summarize each member's streaks of consecutive active weeks before the run date."""
    past_posts = roster.filter("member_id IS NOT NULL").filter(
        col("bd_date") < run_date
    )
    member_weeks = past_posts.select(*MEMBER_KEY, *date_parts("week_monday")).distinct()
    # Gaps and islands: the week's date minus 7 * its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*MEMBER_KEY).orderBy("week_monday")
    )
    streaks = summarize(
        member_weeks.withColumn("streak", unix_date("week_monday") - 7 * row_number),
        [*MEMBER_KEY, "streak"],
        weeks="int(count(*))",
        start="min(week_monday)",
        is_current=F.max("week_monday")
        == week_monday(lit(run_date - timedelta(days=1))),
    )
    return summarize(
        streaks,
        MEMBER_KEY,
        active_weeks="int(sum(weeks))",
        streaks="int(count(*))",
        longest_weeks="max(weeks)",
        longest_start="min(struct(-weeks, start)).start",
        current_weeks="max(if(is_current, weeks, 0))",
    )


def compute_time_to_first_lead(roster: DataFrame, period: Period) -> DataFrame:
    """Compute the median days and posts from a member's first post to first lead, per region."""
    member_days = summarize(
        distinct_posts(roster.filter(in_period(period))),
        [*MEMBER_KEY, "bd_date"],
        posts="count(*)",
        led="bool_or(lead_flag)",
    )
    first_lead = expr("min(if(led, bd_date, NULL))").over(
        Window.partitionBy(*MEMBER_KEY)
    )
    members = summarize(
        member_days.withColumn("first_lead", first_lead),
        [*MEMBER_KEY, "first_lead"],
        wait="bigint(datediff(first_lead, min(bd_date)))",
        run_up="sum(posts * int(bd_date < first_lead))",
    )
    # Unpivot to one series per metric. Members who never led are non-null only in 'all'.
    unpivoted = members.selectExpr(
        "region",
        "stack(3, 'all', 0L, 'wait', wait, 'run_up', run_up) AS (series, value)",
    )
    return summarize(
        compute_medians(unpivoted, ["region", "series"], "value"),
        ["region"],
        members="max(n)",
        leaders="max(if(series = 'wait', n, 0))",
        median_days="max(median) FILTER (WHERE series = 'wait')",
        median_posts="max(median) FILTER (WHERE series = 'run_up')",
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, period: Period = PLAUSIBLE_DATES
) -> DataFrame:
    """Return the share of each monthly cohort of new members that is active in later months."""
    return compute_cohort_retention(ROSTER.read(spark, data_dir), period)


def attendance_streaks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each member's longest and current streak of consecutive weeks with a post."""
    return find_streaks(ROSTER.read(spark, data_dir), run_date)


def first_lead_wait(
    spark: SparkSession, data_dir: str, period: Period = PLAUSIBLE_DATES
) -> DataFrame:
    """Return the median time from first post to first lead for each region."""
    return compute_time_to_first_lead(ROSTER.read(spark, data_dir), period)
