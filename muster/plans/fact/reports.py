"""Parse workout reports to extract labelled fields, workout kinds and tagged members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, explode_outer, expr

from muster.functions.kinds import KIND_FLAGS, KIND_RULES
from muster.functions.reports import (
    field,
    extract_people_line,
    extract_tagged_ids,
    title,
)
from muster.plans.fact.directories import with_site_id
from muster.sources.tables import CHANNELS, REPORTS


def with_parsed_text(reports: DataFrame) -> DataFrame:
    """Add the title, labelled fields and a flag per workout kind. Spark prunes unused columns."""
    field_cols = {
        "title": title("report_text"),
        "pax_list": extract_people_line("report_text", "pax"),
        "q_list": extract_people_line("report_text", "q"),
        "achievement": field("report_text", "achievement"),
        "points": field("report_text", "points"),
    }
    flag_cols = {f"{kind}_flag": rule.matches() for kind, rule in KIND_RULES.items()}
    return reports.withColumns(field_cols).withColumns(flag_cols)


def with_tags(parsed: DataFrame) -> DataFrame:
    """Add the ``attendees`` and ``leaders`` id arrays. Leaders always count as attendees."""
    return parsed.withColumns(
        {
            "attendees": extract_tagged_ids(concat_ws("", "pax_list", "q_list")),
            "leaders": extract_tagged_ids(concat_ws("", "q_list")),
        }
    )


def explode_tags(parsed: DataFrame) -> DataFrame:
    """Return one row per report and tagged ``member_id``, with ``lead_flag``."""
    # With a plain explode, Spark infers a non-empty array filter that would parse each text again.
    return (
        with_tags(parsed)
        .withColumn("member_id", explode_outer("attendees"))
        .filter("member_id IS NOT NULL")
        .withColumn("lead_flag", expr("array_contains(leaders, member_id)"))
        .drop("attendees", "leaders")
    )


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, attendee line, leader line, achievement and points from each report."""
    parsed = with_parsed_text(REPORTS.read(spark, data_dir))
    return parsed.select(
        "backblast_id", "title", "pax_list", "q_list", "achievement", "points"
    )


def classify_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each report's site id and flag its workout kinds from the title and channel."""
    parsed = with_parsed_text(REPORTS.read(spark, data_dir))
    enriched = with_site_id(parsed, CHANNELS.read(spark, data_dir))
    return enriched.select("backblast_id", "region", "site", "site_id", *KIND_FLAGS)


def report_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attendees and leaders tagged in each report, without checking that the ids exist."""
    mentions = explode_tags(with_parsed_text(REPORTS.read(spark, data_dir)))
    return mentions.select(
        "backblast_id", "member_id", "region", "bd_date", "lead_flag"
    )
