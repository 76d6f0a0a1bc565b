"""Jobs that write the attendance fact table, its member and site directories, and rejected rows."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from muster.operators.joins import skew_join
from muster.plans.fact.attendance import (
    FactSources,
    build_attendance,
    build_fact,
    extract_attendance_claims,
    with_rejection_reason,
    with_report_text,
)
from muster.plans.fact.directories import flatten_accounts
from muster.plans.fact.home_sites import find_home_sites
from muster.plans.fact.stored import StoredFact
from muster.settings import HOME_SITE_WEEKS, RUN_DATE
from muster.sources.csv_files import export_csv, read_export
from muster.sources.scratch import materialize, create_scratch_folder
from muster.sources.store import StoredTable, create_empty_df, publish
from muster.sources.tables import ACCOUNTS


def store_fact(
    sources: FactSources,
    output_dir: str,
    run_date: date,
    home_weeks: int = HOME_SITE_WEEKS,
    watermark: datetime | None = None,
) -> StoredFact:
    """Rebuild the fact table and overwrite the stored version.

    Reports are parsed only once: home sites come from the latest months of the newly written rows.
    The next refresh resumes from ``watermark``, which defaults to ``sources.end_of_arrivals()``.
    """
    fact = StoredFact(sources.reports.sparkSession, output_dir)
    batch = fact.next_batch(watermark or sources.end_of_arrivals())
    attendance = with_report_text(build_attendance(sources), sources.reports)
    attendance = attendance.withColumn("first_batch", lit(batch.number))
    with fact.rows.replacing(attendance, batch.label) as written_rows:
        fact.home_sites(batch).replace(
            find_home_sites(written_rows, run_date, home_weeks)
        )
    return fact


def load_or_build_attendance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    fact_dir: str | None,
) -> DataFrame:
    """Read attendance from ``fact_dir`` if given, else rebuild the fact table in ``output_dir``."""
    if fact_dir:
        return StoredFact(spark, fact_dir).attendance()
    return store_fact(
        FactSources.read(spark, data_dir), output_dir, run_date
    ).attendance()


def merge_corrections(table: StoredTable, corrections: DataFrame) -> DataFrame:
    """Set ``lead_flag`` on stored rows matching ``corrections``, and return the updated rows."""
    non_leaders = table.read().filter("NOT lead_flag")
    matched_rows = skew_join(
        non_leaders, corrections, ["region", "member", "bd_date"], "semi"
    )
    updates = materialize(matched_rows.withColumn("lead_flag", lit(True)))
    table.merge(updates)
    return updates


def attendance_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    home_weeks: int = HOME_SITE_WEEKS,
) -> DataFrame:
    """Build and store the attendance fact table, the member directory and the site directory.

    Returns the stored fact table without the report text, points and batch number.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    sources = FactSources.read(spark, data_dir)
    publish(sources.members, output_dir, "member_directory")
    publish(sources.channels, output_dir, "site_directory")
    fact = store_fact(sources, output_dir, run_date, home_weeks)
    return fact.read().drop("points", "report_text", "first_batch")


def member_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the chat accounts as a flat table, with each account's display name."""
    members = flatten_accounts(ACCOUNTS.read(spark, data_dir))
    return publish(
        members, output_dir or create_scratch_folder(spark), "member_directory"
    )


def rejected_attendance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine attendance rows excluded from the fact table, with their rejection reasons."""
    sources = FactSources.read(spark, data_dir)
    claims = extract_attendance_claims(
        sources.reports, sources.roster, sources.channels
    )
    rejected = (
        with_rejection_reason(claims, sources.members)
        .filter("reason IS NOT NULL")
        .select("region", "workout_id", "member_id", "source", "bd_date", "reason")
    )
    return publish(
        rejected, output_dir or create_scratch_folder(spark), "rejected_attendance"
    )


def fact_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply manual leader corrections to the stored fact table and return the updated rows.

    Only those rows are written. If the table does not exist, it is first built without corrections.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    sources = FactSources.read(spark, data_dir)
    table = StoredFact(spark, output_dir).rows
    if not table.exists():
        uncorrected = replace(
            sources, corrections=create_empty_df(spark, sources.corrections.schema)
        )
        store_fact(uncorrected, output_dir, run_date)
    updates = merge_corrections(table, sources.corrections)
    return updates.select(
        "workout_id", "member_id", "region", "member", "bd_date", "lead_flag"
    )


def fact_csv_handoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export the fact table as CSV, including multi-line report text, and read the files back.

    The files are gzipped. A report's rows are adjacent, so its text compresses to about one copy.
    Returns the length and SHA-256 of each text as read back, so recipients can verify their copy.
    """
    sources = FactSources.read(spark, data_dir)
    fact = with_report_text(build_fact(sources, run_date), sources.reports)
    export_dir = export_csv(
        fact, output_dir or create_scratch_folder(spark), "attendance_fact_csv", "gzip"
    )
    return read_export(spark, export_dir, fact.schema).selectExpr(
        "workout_id",
        "member_id",
        "member",
        "site",
        "bd_date",
        "pax_count",
        "lead_flag",
        "length(report_text) AS text_chars",
        "sha2(report_text, 256) AS text_sha256",
    )
