"""Jobs that build and store region-level reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.fact import load_or_build_attendance
from muster.plans.regions.estimates import merge_monthly_sketches, sketch_members
from muster.plans.regions.inventory import combine_regions
from muster.plans.regions.visitors import count_home_and_away
from muster.plans.regions.weekly import summarize_region_weeks
from muster.settings import (
    COMPARISON_YEAR,
    RUN_DATE,
    STUDY_DATES,
    SUMMARY_WEEKS,
    Period,
)
from muster.sources.csv_files import export_csv, read_export
from muster.sources.scratch import create_scratch_folder
from muster.sources.store import publish
from muster.sources.tables import DATABASES, NAMED_POSTS, ROSTER, WORKOUTS


def region_weekly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = SUMMARY_WEEKS,
    run_date: date = RUN_DATE,
    fact_dir: str | None = None,
) -> DataFrame:
    """Store each region's weekly posts, unique posters, newcomers, workouts and averages."""
    output_dir = output_dir or create_scratch_folder(spark)
    fact = load_or_build_attendance(spark, data_dir, output_dir, run_date, fact_dir)
    return publish(
        summarize_region_weeks(fact, period), output_dir, "region_weekly_summary"
    )


def cross_region_post_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = COMPARISON_YEAR,
    run_date: date = RUN_DATE,
    fact_dir: str | None = None,
) -> DataFrame:
    """Export an ISO year's home, away and total post counts per name and kind to CSV."""
    output_dir = output_dir or create_scratch_folder(spark)
    fact = load_or_build_attendance(spark, data_dir, output_dir, run_date, fact_dir)
    counts = count_home_and_away(fact, NAMED_POSTS.read(spark, data_dir), year)
    return read_export(
        spark, export_csv(counts, output_dir, f"post_counts/{year}"), counts.schema
    )


def all_regions_union(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_DATES,
) -> DataFrame:
    """Store the workouts of all regional databases as one table, excluding rows with mistyped dates."""
    workouts = WORKOUTS.read(spark, data_dir)
    databases = DATABASES.read(spark, data_dir)
    combined = combine_regions(workouts, databases, period)
    return publish(combined, output_dir or create_scratch_folder(spark), "all_workouts")


def approx_unique_posters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate unique posters per month, year and all time, for each region and overall.

    One sketch is stored per region and month; all estimates are computed by merging those sketches.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    monthly_sketches = sketch_members(ROSTER.read(spark, data_dir), "month_start")
    stored_sketches = publish(monthly_sketches, output_dir, "poster_sketches")
    return publish(
        merge_monthly_sketches(stored_sketches), output_dir, "unique_posters"
    )
