"""Lapsed, idle and new members who need follow-up from a site leader."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from muster.functions.dates import date_parts, in_period
from muster.keys import MEMBER_KEY
from muster.operators.grouping import summarize, top_n_per_group
from muster.operators.joins import skew_join
from muster.operators.partitioning import repartition_by_size
from muster.plans.engagement.weeks import list_region_weeks
from muster.plans.fact.attendance import read_visits
from muster.plans.fact.home_sites import with_home_site
from muster.settings import (
    HOME_SITE_WEEKS,
    RUN_DATE,
    THRESHOLDS,
    UNKNOWN_SITE,
    Period,
    Thresholds,
)
from muster.sources.scratch import materialize
from muster.sources.tables import SITE_LEADERS

_MEMBER_COLUMNS = ["member_id", "region", "member", "home_site"]


def _recent_weeks(fact: DataFrame, run_date: date, num_weeks: int) -> DataFrame:
    """Return each member's ``last_lead``, and their latest active ``weeks`` as of ``run_date``.

    A post in the region's last ``num_weeks`` active weeks is also in the member's last
    ``num_weeks``. One extra week is kept because the week containing the run date may not have
    started in the region yet.
    """
    member_cols = [name for name in _MEMBER_COLUMNS if name in fact.columns]
    member_weeks = summarize(
        repartition_by_size(fact, MEMBER_KEY),
        [*member_cols, *date_parts("week_monday")],
        posts="count(*)",
        first_date="min(bd_date)",
        last_lead="max(bd_date) FILTER (WHERE lead_flag)",
    )
    started_week = when(
        col("week_monday") < run_date, struct("week_monday", "posts", "first_date")
    )
    latest_weeks = F.slice(
        sort_array(collect_list(started_week), asc=False), 1, num_weeks + 1
    )
    return summarize(
        member_weeks, member_cols, last_lead="max(last_lead)", weeks=latest_weeks
    )


def flag_lapsed_and_idle_members(
    fact: DataFrame,
    run_date: date,
    thresholds: Thresholds = THRESHOLDS,
    home_sites: DataFrame | None = None,
) -> DataFrame:
    """Return one row per member with a home site, with ``is_lapsed`` and ``is_idle`` flags.

    Each region is evaluated as of its latest week that started before the run date. Lapsed members
    have no posts in the trailing quiet weeks, but at least one in the preceding reminder weeks.
    Idle members are active, but have not led recently, or attend often and have never led. Only the
    window boundaries are joined in; no dense grid is built.

    Pass ``home_sites`` if ``fact`` has no home site column. It is joined per member, not per post.
    """
    histories = materialize(_recent_weeks(fact, run_date, thresholds.watched_weeks))
    if home_sites is not None:
        histories = with_home_site(histories, home_sites)
    member_weeks = histories.selectExpr(
        *_MEMBER_COLUMNS, "last_lead", "inline_outer(weeks)"
    )
    past_weeks = list_region_weeks(member_weeks).filter(col("week_start") < run_date)
    boundaries = summarize(
        top_n_per_group(
            past_weeks, ["region"], [desc("week_monday")], thresholds.watched_weeks
        ),
        ["region"],
        week_start="max(week_start)",
        watched_from="min(week_monday)",
        quiet_from=f"min(week_monday) FILTER (WHERE place <= {thresholds.quiet_weeks})",
        watched_to="max(week_monday)",
    )
    members = summarize(
        skew_join(
            member_weeks.filter(col("home_site") != UNKNOWN_SITE),
            boundaries,
            ["region"],
        ),
        [*_MEMBER_COLUMNS, "week_start"],
        recent_posts="sum(if(week_monday BETWEEN quiet_from AND watched_to, posts, 0))",
        watched_posts="sum(if(week_monday BETWEEN watched_from AND watched_to, posts, 0))",
        last_lead="max(last_lead)",
        days_since_lead=datediff(lit(run_date), F.max("last_lead")),
    )
    is_due_to_lead = f"""CASE WHEN last_lead IS NULL THEN recent_posts > {thresholds.idle_posts}
                           ELSE days_since_lead > {7 * thresholds.idle_weeks} END"""
    return members.selectExpr(
        "*",
        "recent_posts = 0 AND watched_posts > 0 AS is_lapsed",
        f"recent_posts > 0 AND {is_due_to_lead} AS is_idle",
    )


def list_home_site_leaders(site_leaders: DataFrame) -> DataFrame:
    """Return one row per region, ``home_site`` and non-null ``leader_id``."""
    valid_leaders = site_leaders.filter("leader_id IS NOT NULL")
    return valid_leaders.selectExpr(
        "region", "site AS home_site", "leader_id"
    ).distinct()


def find_newcomers(fact: DataFrame, run_date: date, weeks: int = 4) -> DataFrame:
    """Return members whose first post falls in the ``weeks`` weeks before the run date."""
    members = summarize(
        fact.filter(col("bd_date") < run_date),
        _MEMBER_COLUMNS,
        debut="min(struct(bd_date, site IS NULL, site))",
        posts="count(*)",
        came_back="max(bd_date) > min(bd_date)",
    ).selectExpr(
        *_MEMBER_COLUMNS,
        "debut.bd_date AS first_date",
        "debut.site AS first_site",
        "posts",
        "came_back",
    )
    return members.filter(
        in_period(Period(run_date - timedelta(weeks=weeks), run_date), "first_date")
    )


def lapsed_members(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    thresholds: Thresholds = THRESHOLDS,
    home_weeks: int = HOME_SITE_WEEKS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return members with no posts in the last two weeks, but at least one in the previous two."""
    visits = read_visits(spark, data_dir, run_date, home_weeks, fact_dir)
    members = flag_lapsed_and_idle_members(visits, run_date, thresholds)
    return members.filter("is_lapsed").selectExpr(
        *_MEMBER_COLUMNS,
        "week_start",
        f"watched_posts AS posts_{thresholds.watched_weeks}",
    )


def idle_leaders(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    thresholds: Thresholds = THRESHOLDS,
    home_weeks: int = HOME_SITE_WEEKS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return active members who have not led any workout in over four weeks, or have never led."""
    visits = read_visits(spark, data_dir, run_date, home_weeks, fact_dir)
    members = flag_lapsed_and_idle_members(visits, run_date, thresholds)
    return members.filter("is_idle").selectExpr(
        *_MEMBER_COLUMNS,
        f"recent_posts AS posts_{thresholds.quiet_weeks}",
        "last_lead",
        "days_since_lead",
    )


def leader_coverage(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    thresholds: Thresholds = THRESHOLDS,
    home_weeks: int = HOME_SITE_WEEKS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Count lapsed and idle members per home site, and how many have no site leader to notify."""
    site_key = ["region", "home_site"]
    visits = read_visits(spark, data_dir, run_date, home_weeks, fact_dir)
    member_counts = summarize(
        flag_lapsed_and_idle_members(visits, run_date, thresholds),
        site_key,
        members="count(*)",
        lapsed="count_if(is_lapsed)",
        idle="count_if(is_idle)",
    )
    site_leaders = list_home_site_leaders(SITE_LEADERS.read(spark, data_dir))
    return (
        member_counts.join(
            summarize(site_leaders, site_key, leaders="count(*)"), site_key, "left"
        )
        .fillna({"leaders": 0})
        .withColumn("unreached", expr("if(leaders = 0, lapsed + idle, 0)"))
    )


def recent_newcomers(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    home_weeks: int = HOME_SITE_WEEKS,
    fact_dir: str | None = None,
) -> DataFrame:
    """List members first seen in the last four weeks, and whether they returned on a later day."""
    return find_newcomers(
        read_visits(spark, data_dir, run_date, home_weeks, fact_dir), run_date
    )
