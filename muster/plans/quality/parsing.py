"""Report parsing coverage, attendance reconciliation and fuzzy matching of untagged names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, length, lower

from muster.functions.reports import extract_untagged_tokens
from muster.functions.text import strip_region_suffix, normalize_text, strip
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.operators.spelling import match_within_one_edit
from muster.plans.fact.directories import flatten_accounts, with_site_name
from muster.plans.fact.reports import explode_tags, with_parsed_text, with_tags
from muster.sources.scratch import materialize
from muster.sources.tables import ACCOUNTS, CHANNELS, NAMED_POSTS, REPORTS, ROSTER

_SITE_NAME_DAY_KEY = ["region", "site", "bd_date"]
# Shorter tokens in an attendee line are stop words such as "and".
_MIN_NAME_LENGTH = 4


def fuzzy_match_attendee_names(reports: DataFrame, members: DataFrame) -> DataFrame:
    """Match untagged attendee names to the region's members within an edit distance of one.

    ``candidates`` counts the closest matching members; ``member_id`` is null unless there is
    exactly one.
    """
    tokens = with_parsed_text(reports).select(
        "backblast_id",
        "region",
        explode(extract_untagged_tokens("pax_list")).alias("piece"),
    )
    written_names = materialize(
        tokens.filter("length(piece) > 1")
        .select(
            "backblast_id",
            "region",
            lower(strip("piece", also="@_*")).alias("written_name"),
        )
        .filter(length("written_name") >= _MIN_NAME_LENGTH)
        .distinct()
    )
    # Group members by name before matching, so each pair of names is compared only once.
    known_names = summarize(
        members.filter("member IS NOT NULL"),
        ["region", normalize_text(strip_region_suffix("member")).alias("known_name")],
        bearers="count(*)",
        member_id="min(member_id)",
    )
    name_key = ["region", "written_name"]
    matches = match_within_one_edit(
        written_names.select(name_key).distinct(), known_names, "region"
    )
    per_distance = summarize(
        skew_join(matches, known_names, ["region", "known_name"]),
        [*name_key, "distance"],
        candidates="int(sum(bearers))",
        member_id="min(member_id)",
    )
    best_matches = summarize(
        per_distance, name_key, best="min(struct(distance, candidates, member_id))"
    )
    return skew_join(written_names, best_matches, name_key).selectExpr(
        "backblast_id",
        "written_name",
        "best.distance",
        "nvl(best.candidates, 0) AS candidates",
        "if(best.candidates = 1, best.member_id, NULL) AS member_id",
    )


def untagged_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate members for untagged, possibly misspelt, attendee names."""
    members = flatten_accounts(ACCOUNTS.read(spark, data_dir))
    return fuzzy_match_attendee_names(REPORTS.read(spark, data_dir), members)


def report_parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete reports and compare tag counts with head counts, per region and month."""
    return summarize(
        with_tags(with_parsed_text(REPORTS.read(spark, data_dir))),
        ["region", expr("trunc(date(posted_at), 'month') AS posted_month")],
        reports="count(*)",
        no_text="count_if(nvl(report_text, '') = '')",
        no_pax_line="count_if(pax_list IS NULL)",
        no_leader="count_if(NOT arrays_overlap(attendees, leaders))",
        tags_below="count_if(size(attendees) < pax_count)",
        tags_equal="count_if(size(attendees) = pax_count)",
        tags_above="count_if(size(attendees) > pax_count)",
    )


def reconcile_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attendee counts from report tags with those in the database, per site day."""
    posts = NAMED_POSTS.read(spark, data_dir).filter(
        "site IS NOT NULL AND bd_date IS NOT NULL"
    )
    reports = with_tags(with_parsed_text(REPORTS.read(spark, data_dir)))
    recorded = summarize(posts, _SITE_NAME_DAY_KEY, recorded="count(pax)")
    extracted = summarize(
        reports, _SITE_NAME_DAY_KEY, extracted="nullif(sum(size(attendees)), 0)"
    )
    joined = recorded.join(extracted.hint("merge"), _SITE_NAME_DAY_KEY, "left")
    return joined.selectExpr("*", "extracted - recorded AS difference")


def roster_report_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members listed only in the roster or only in reports, for site days present in both.

    Reports take precedence in the fact table, so posts ``found_in`` the roster alone do not count
    towards awards. Tags of the form ``<@id|name>`` are matched on the id.
    """
    reports = REPORTS.read(spark, data_dir)
    posts = ROSTER.read(spark, data_dir).filter("member_id IS NOT NULL")
    roster = with_site_name(posts, CHANNELS.read(spark, data_dir), "inner")
    attendance_key = [*_SITE_NAME_DAY_KEY, "member_id"]
    tags = explode_tags(with_parsed_text(reports)).selectExpr(
        *_SITE_NAME_DAY_KEY,
        "substring_index(member_id, '|', 1) AS member_id",
        "false AS on_roster"
    )
    mismatches = summarize(
        tags.union(roster.selectExpr(*attendance_key, "true AS on_roster")),
        attendance_key,
        found_in="""CASE WHEN every(on_roster) THEN 'roster'
                         WHEN every(NOT on_roster) THEN 'report' END""",
    ).filter("found_in IS NOT NULL")
    roster_days, report_days = (
        df.select(_SITE_NAME_DAY_KEY).distinct() for df in (roster, reports)
    )
    shared_days = roster_days.join(report_days.hint("merge"), _SITE_NAME_DAY_KEY)
    return skew_join(mismatches, shared_days, _SITE_NAME_DAY_KEY, "inner")
