"""Attendance fact table: one row per workout and member, from reports with the roster as fallback.

Report text is parsed in the scan stage and is never shuffled with the attendee rows. Names and
corrections are joined on the small member table first, so the attendee rows are shuffled for only
one join. That shuffle is by region, which keeps a workout's rows co-located.
"""

import math
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nth_value, pmod, when, xxhash64

from muster.functions.dates import MONTH_KEY, date_parts
from muster.functions.kinds import KIND_FLAGS, is_standard
from muster.keys import MEMBER_KEY
from muster.operators.grouping import summarize
from muster.operators.joins import is_hot_key, skew_join, scoped_join
from muster.operators.partitioning import estimate_num_partitions
from muster.plans.fact.directories import flatten_accounts, with_site_id
from muster.plans.fact.home_sites import find_home_sites, with_home_site
from muster.plans.fact.reports import explode_tags, with_parsed_text
from muster.plans.fact.roster import fill_from_roster
from muster.plans.fact.stored import StoredFact
from muster.settings import HOME_SITE_WEEKS
from muster.sources.scratch import materialize
from muster.sources.tables import ACCOUNTS, CHANNELS, CORRECTIONS, REPORTS, ROSTER

_DATE_PART_COLUMNS = "day_num iso_year iso_week month_name day_of_week".split()
# With a few dozen months of data, each task writes a few lanes (hash buckets within a month).
_TASKS_PER_LANE = 8


@dataclass(frozen=True)
class FactSources:
    """The five source tables used to build the fact table."""

    reports: DataFrame
    roster: DataFrame
    members: DataFrame
    channels: DataFrame
    corrections: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, pull_dir: str | None = None
    ) -> "FactSources":
        """Read sources from ``data_dir``, taking reports and roster from ``pull_dir`` if given."""
        return cls(
            reports=REPORTS.read(spark, pull_dir or data_dir),
            roster=ROSTER.read(spark, pull_dir or data_dir),
            members=flatten_accounts(ACCOUNTS.read(spark, data_dir)),
            channels=CHANNELS.read(spark, data_dir),
            corrections=CORRECTIONS.read(spark, data_dir),
        )

    def end_of_arrivals(self) -> datetime:
        """Return the exclusive high watermark of report and roster arrival times."""
        arrival_times = self.reports.select("posted_at").union(
            self.roster.select("recorded_at")
        )
        (latest_arrival,) = arrival_times.agg(F.max("posted_at")).first()
        return latest_arrival + timedelta.resolution if latest_arrival else datetime.min


def extract_report_claims(reports: DataFrame, channels: DataFrame) -> DataFrame:
    """Extract attendance claims from report tags, without validating ids or dates."""
    # Never broadcast channels, as the table grows with the data. Only parsed lines are shuffled.
    parsed_reports = with_site_id(with_parsed_text(reports), channels.hint("merge"))
    return explode_tags(parsed_reports).selectExpr(
        "string(backblast_id) AS workout_id",
        "'text' AS source",
        "member_id",
        "region",
        "site",
        "site_id",
        "bd_date",
        "pax_count",
        "fng_count",
        "achievement",
        "points",
        "lead_flag",
        *KIND_FLAGS,
    )


def extract_roster_claims(
    roster: DataFrame, reports: DataFrame, channels: DataFrame
) -> DataFrame:
    """Extract attendance at unreported workouts, with the columns of `extract_report_claims`."""
    return fill_from_roster(roster, reports, channels).selectExpr(
        "*",
        "'roster' AS source",
        "0 AS fng_count",
        "string(NULL) AS achievement",
        "string(NULL) AS points",
        *(f"false AS {flag}" for flag in KIND_FLAGS),
    )


def extract_attendance_claims(
    reports: DataFrame, roster: DataFrame, channels: DataFrame
) -> DataFrame:
    """Union the attendance claims from reports and the roster."""
    roster_claims = extract_roster_claims(roster, reports, channels)
    return extract_report_claims(reports, channels).unionByName(roster_claims)


def with_rejection_reason(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Add the ``member`` name and a rejection ``reason``, which is null for valid rows."""
    member_names = members.selectExpr(*MEMBER_KEY, "member", "true AS listed")
    reason = """CASE WHEN listed IS NULL THEN 'unknown_id'
                     WHEN member IS NULL THEN 'no_name'
                     WHEN bd_date IS NULL THEN 'no_date' END"""
    return (
        skew_join(claims, member_names, MEMBER_KEY)
        .withColumn("reason", expr(reason))
        .drop("listed")
    )


def claims_to_fact_rows(
    claims: DataFrame, members: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Convert claims that have a date and a named member into fact rows.

    A correction sets ``lead_flag`` on every row that matches its region, member name and date.
    """
    named_members = members.filter("member IS NOT NULL").select(*MEMBER_KEY, "member")
    # The set size is bounded by the number of distinct dates, even with duplicate corrections.
    corrected_dates = summarize(
        corrections, ["region", "member"], led_on="collect_set(bd_date)"
    )
    member_lookup = skew_join(named_members, corrected_dates, ["region", "member"])
    valid_claims = scoped_join(
        claims.filter("bd_date IS NOT NULL"), member_lookup, *MEMBER_KEY, "inner"
    )
    return (
        valid_claims.withColumn(
            "lead_flag", expr("lead_flag OR array_contains(led_on, bd_date) IS TRUE")
        )
        .drop("led_on")
        .select(
            "*",
            is_standard().alias("standard_flag"),
            *date_parts(*MONTH_KEY, *_DATE_PART_COLUMNS),
        )
    )


def build_attendance(sources: FactSources) -> DataFrame:
    """Build the fact table without home sites, so the result is independent of the run date."""
    claims = extract_attendance_claims(
        sources.reports, sources.roster, sources.channels
    )
    return claims_to_fact_rows(claims, sources.members, sources.corrections)


def build_fact(
    sources: FactSources, run_date: date, home_weeks: int = HOME_SITE_WEEKS
) -> DataFrame:
    """Build the fact table with ``home_site`` as of ``run_date``. Reports are parsed only once."""
    attendance = materialize(build_attendance(sources))
    return with_home_site(attendance, find_home_sites(attendance, run_date, home_weeks))


def with_report_text(fact: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``report_text``, leaving the rows clustered by month and sorted by site and date.

    Each text is shuffled once rather than once per attendee, and sorts just before its report's
    rows. Unlike a join, this lets a task handle a hash bucket (``lane``) for a few months, so the
    writer produces fewer, larger files. A region that is not a hot key stays in one bucket, where
    a site's recurring attendees compress well.
    """
    num_partitions = max(
        estimate_num_partitions(fact), estimate_num_partitions(reports)
    )
    num_buckets = math.ceil(num_partitions / _TASKS_PER_LANE)
    # Roster rows need no text, so also salt by member to spread large workouts over all buckets.
    salt = expr("xxhash64(workout_id, if(source = 'roster', member_id, ''))")
    is_hot_region = is_hot_key(reports, "region", num_partitions)
    bucket = pmod(xxhash64("region", when(is_hot_region, salt)), lit(num_buckets))
    report_texts = reports.filter("bd_date IS NOT NULL").select(
        expr("string(backblast_id) AS workout_id"),
        "region",
        "site",
        "bd_date",
        *date_parts(*MONTH_KEY),
        "report_text",
    )
    workout_window = Window.partitionBy(
        *MONTH_KEY, "lane", "region", "site", "bd_date", "workout_id"
    )
    text_first_window = workout_window.orderBy("member_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        fact.unionByName(report_texts, allowMissingColumns=True)
        .withColumn("lane", bucket)
        .repartition(num_partitions, *MONTH_KEY, "lane")
        .withColumn("report_text", nth_value("report_text", 1).over(text_first_window))
        .filter("member_id IS NOT NULL")
        .drop("lane")
        # Recompute the date parts here so they can be pruned before the shuffle.
        .withColumns(dict(zip(_DATE_PART_COLUMNS, date_parts(*_DATE_PART_COLUMNS))))
    )


def read_attendance(
    spark: SparkSession, data_dir: str, fact_dir: str | None = None
) -> DataFrame:
    """Read the fact table from ``fact_dir`` as of its latest batch, without home sites.

    If ``fact_dir`` is not given, the table is derived from the sources as part of the query, and
    date filters are pushed down to their scans.
    """
    if fact_dir:
        return (
            StoredFact(spark, fact_dir).attendance().drop("report_text", "first_batch")
        )
    return build_attendance(FactSources.read(spark, data_dir))


def read_visits(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    home_weeks: int,
    fact_dir: str | None,
) -> DataFrame:
    """Read site visits via `read_attendance` and add each member's home site as of ``run_date``."""
    visits = read_attendance(spark, data_dir, fact_dir).select(
        *MEMBER_KEY, "member", "site", "bd_date", *MONTH_KEY, "lead_flag"
    )
    visits = visits if fact_dir else materialize(visits)
    return with_home_site(visits, find_home_sites(visits, run_date, home_weeks))
