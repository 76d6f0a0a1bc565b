"""Current and historical member home sites, and travel between sites."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from muster.functions.kinds import at_regular_site
from muster.keys import MEMBER_KEY
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.plans.fact.attendance import read_attendance
from muster.plans.fact.home_sites import choose_home_sites, is_home_site_eligible
from muster.settings import HOME_SITE_WEEKS, RUN_DATE, UNKNOWN_SITE
from muster.sources.scratch import materialize


def list_home_sites(fact: DataFrame, run_date: date, home_weeks: int) -> DataFrame:
    """Return each member's home site, with recent post counts there and at all regular sites."""
    recent_site = when(is_home_site_eligible(run_date, home_weeks), col("site")).alias(
        "site"
    )
    home_sites = choose_home_sites(
        summarize(fact, [*MEMBER_KEY, recent_site], posts="count(*)"), MEMBER_KEY
    )
    return home_sites.select(
        "member_id", "region", "home_site", "home_posts", "recent_posts"
    )


def backfill_home_sites(
    fact: DataFrame, end_date: date, weeks: int, home_weeks: int
) -> DataFrame:
    """Compute home sites as of ``end_date`` and the same weekday in the previous ``weeks`` weeks.

    Consecutive weeks with the same home site collapse into one validity interval (SCD Type 2).
    Weekly values stay in arrays until the end, so only one row per member and site is shuffled.
    """
    start_date_sql = f"DATE '{end_date - timedelta(weeks=weeks)}'"
    week_indices = range(weeks + 1)
    # Week 0 ends on the start date. A post counts for ``home_weeks`` weeks, starting with its own.
    posts = fact.withColumn(
        "week", expr(f"int(ceil(datediff(bd_date, {start_date_sql}) / 7))")
    )
    is_eligible = at_regular_site() & col("week").between(1 - home_weeks, weeks)
    rolling_count_exprs = (
        f"sum(int(week > {week - home_weeks} AND week <= {week}))"
        for week in week_indices
    )
    visits = summarize(
        posts,
        [*MEMBER_KEY, when(is_eligible, col("site")).alias("site")],
        posts=f"array({', '.join(rolling_count_exprs)})",
    )
    top_site_exprs = (
        f"min(if(site IS NOT NULL AND posts[{week}] > 0, struct(-posts[{week}] AS n, site), NULL))"
        for week in week_indices
    )
    timelines = summarize(
        visits, MEMBER_KEY, homes=f"array({', '.join(top_site_exprs)}).site"
    )
    # An interval starts at week 0 and whenever the home site differs from the previous week's.
    change_weeks_sql = (
        f"filter(sequence(0, {weeks}), w -> w = 0 OR NOT homes[w] <=> homes[w - 1])"
    )
    return (
        timelines.selectExpr("*", f"{change_weeks_sql} AS moves")
        .selectExpr("*", "posexplode_outer(moves) AS (move, week)")
        .selectExpr(
            "member_id",
            f"{start_date_sql} + 7 * week AS valid_from",
            f"{start_date_sql} + 7 * coalesce(get(moves, move + 1) - 1, {weeks}) AS valid_to",
            "region",
            f"coalesce(homes[week], '{UNKNOWN_SITE}') AS home_site",
        )
    )


def build_travel_matrix(fact: DataFrame, run_date: date, home_weeks: int) -> DataFrame:
    """Count recent posts by home and visited site, with their ``share`` of the home site total."""
    recent_posts = fact.filter(is_home_site_eligible(run_date, home_weeks))
    visits = materialize(
        summarize(recent_posts, [*MEMBER_KEY, "site"], posts="count(*)")
    )
    home_sites = choose_home_sites(visits, MEMBER_KEY)
    home_site_key = ["region", "home_site"]
    matrix = summarize(
        skew_join(visits, home_sites, MEMBER_KEY),
        [*home_site_key, "site"],
        posts="sum(posts)",
        members="count(*)",
    )
    totals = summarize(home_sites, home_site_key, all_posts="sum(recent_posts)")
    return skew_join(matrix, totals, home_site_key).selectExpr(
        *matrix.columns, "posts / all_posts AS share"
    )


def home_site(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    home_weeks: int = HOME_SITE_WEEKS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return each member's most attended regular site in the last ``home_weeks``, or 'unknown'."""
    return list_home_sites(
        read_attendance(spark, data_dir, fact_dir), run_date, home_weeks
    )


def home_site_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    weeks: int = 52,
    home_weeks: int = HOME_SITE_WEEKS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return each member's home site on the past year's weekly run dates, as validity intervals."""
    fact = read_attendance(spark, data_dir, fact_dir)
    return backfill_home_sites(fact, run_date, weeks, home_weeks)


def site_travel_matrix(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    home_weeks: int = HOME_SITE_WEEKS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Count posts by home site and visited site over the last ``home_weeks`` weeks."""
    return build_travel_matrix(
        read_attendance(spark, data_dir, fact_dir), run_date, home_weeks
    )
