"""Daily job that records newly earned awards in the ledger, then queues their announcements.

The ledger is written first and contains everything an announcement needs. Announcements are then
built from the ledger rows missing from the outbox, so rerunning after a failure at any point
neither loses an award nor announces it twice.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnotnull,
    lit,
    nvl,
    row_number,
)

from muster.jobs.fact import store_fact
from muster.jobs.outbox import build_messages, build_region_summaries, outbox_table
from muster.plans.awards.achievements import find_earned_achievements
from muster.plans.awards.ledger import (
    AWARD_KEY,
    number_new_awards,
    pivot_ledger,
    unpivot_ledger,
)
from muster.plans.fact.attendance import FactSources, read_attendance
from muster.settings import AWARD_YEAR, LEDGER_YEAR, PLAUSIBLE_DATES, RUN_DATE
from muster.sources import files
from muster.sources.csv_files import export_csv
from muster.sources.scratch import materialize, create_scratch_folder, temporary_folder
from muster.sources.store import StoredTable
from muster.sources.tables import CATALOGUE, read_wide_ledger

_LEDGER_SCHEMA = (
    "year_num int, member_id string, code string, region string, name string, verb string,"
    " award_no int, awarded_on date"
)
_ANNOUNCEMENT_TEMPLATE = (
    "Well done, <@%s>! You have earned *%s* for %s. That is your award #%d this year."
)


def ledger_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the ledger for all years, one row per award. Imported awards populate only the key."""
    location = files.join(output_dir, "award_ledger")
    return StoredTable(
        spark, location, _LEDGER_SCHEMA, ["year_num", *AWARD_KEY], ["year_num"]
    )


def open_ledger(
    spark: SparkSession, data_dir: str, output_dir: str, ledger_year: int
) -> StoredTable:
    """Import the manually maintained ledger under ``ledger_year`` and return the ledger table."""
    ledger = ledger_table(spark, output_dir)
    imported_awards = unpivot_ledger(read_wide_ledger(spark, data_dir))
    ledger.insert(
        imported_awards.withColumn("year_num", lit(ledger_year)).to(ledger.struct())
    )
    return ledger


def _read_ledger_year(ledger: StoredTable, year: int) -> DataFrame:
    return ledger.read().filter(col("year_num") == year)


def find_new_awards(
    fact: DataFrame,
    catalogue: DataFrame,
    ledger: StoredTable,
    year: int,
    run_date: date,
) -> DataFrame:
    """Return ledger rows for awards earned in ``year`` but not yet recorded for that year."""
    new_awards = number_new_awards(
        find_earned_achievements(fact, catalogue, year), _read_ledger_year(ledger, year)
    )
    return new_awards.withColumns({"year_num": lit(year), "awarded_on": lit(run_date)})


def announce_awards(
    fact: DataFrame, ledger: StoredTable, outbox: StoredTable, year: int, run_date: date
) -> DataFrame:
    """Queue unannounced awards and the daily count per region, and return the queued awards."""
    empty_string = lit("")
    message_col = format_string(
        _ANNOUNCEMENT_TEMPLATE,
        "member_id",
        nvl("name", empty_string),
        nvl("verb", empty_string),
        "award_no",
    )
    granted_awards = (
        _read_ledger_year(ledger, year)
        .filter("awarded_on IS NOT NULL")
        .withColumn("message", message_col)
        .selectExpr("*", "member_id || ':' || code AS subject", "1L AS items")
    )
    pending = materialize(
        outbox.absent(build_messages(granted_awards, "award", year, run_date))
    )
    existing = outbox.read().filter(
        (col("kind") == "award") & (col("run_date") == run_date)
    )
    messages = pending.select(existing.columns)
    summaries = build_region_summaries(
        existing.union(messages), fact, "awards", run_date
    )
    outbox.merge(messages.unionByName(summaries))
    return pending.select(*AWARD_KEY, "region", "name", "verb", "award_no", "message")


def grant_awards(
    fact: DataFrame,
    data_dir: str,
    output_dir: str,
    year: int,
    run_date: date,
    ledger_year: int = LEDGER_YEAR,
) -> DataFrame:
    """Record and announce the awards earned in ``fact``, and return the newly announced ones."""
    spark = fact.sparkSession
    ledger = open_ledger(spark, data_dir, output_dir, ledger_year)
    ledger.merge(
        find_new_awards(fact, CATALOGUE.read(spark, data_dir), ledger, year, run_date)
    )
    return announce_awards(
        fact, ledger, outbox_table(spark, output_dir), year, run_date
    )


def awards_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = AWARD_YEAR,
    run_date: date = RUN_DATE,
    ledger_year: int = LEDGER_YEAR,
) -> DataFrame:
    """Rebuild the fact table, then record and announce the year's new awards.

    Nothing is awarded if the rebuild fails. Rerunning on the same data returns no rows. Awards
    reset each year: the manually maintained ledger applies only to ``ledger_year``.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    fact = store_fact(
        FactSources.read(spark, data_dir), output_dir, run_date
    ).attendance()
    return grant_awards(fact, data_dir, output_dir, year, run_date, ledger_year)


def award_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = AWARD_YEAR,
    run_date: date = RUN_DATE,
    ledger_year: int = LEDGER_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Merge new awards into the ledger table and export it as CSV with one column per code.

    The same awards are merged twice to simulate a retry; the second merge is a no-op.
    Returns the year's ledger; ``is_new`` distinguishes pipeline-granted awards from imported ones.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    ledger = open_ledger(spark, data_dir, output_dir, ledger_year)
    fact = read_attendance(spark, data_dir, fact_dir)
    catalogue = CATALOGUE.read(spark, data_dir)
    new_awards = materialize(find_new_awards(fact, catalogue, ledger, year, run_date))
    ledger.insert(new_awards)
    ledger.insert(new_awards)
    year_awards = _read_ledger_year(ledger, year)
    export_csv(pivot_ledger(year_awards), output_dir, f"award_ledger_csv/{year}")
    return year_awards.select(
        *AWARD_KEY,
        isnotnull("awarded_on").alias("is_new"),
        count("*")
        .over(Window.partitionBy("member_id"))
        .cast("int")
        .alias("awards_held"),
    )


def award_ledger_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = range(
        PLAUSIBLE_DATES.first.year, PLAUSIBLE_DATES.last.year + 1
    ),
    run_date: date = RUN_DATE,
    ledger_year: int = LEDGER_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Backfill the ledger table for several years, computing each year's awards independently.

    Each year is a single merge, so an interrupted run is safe to rerun. Announcements are left to
    the next `awards_run` for that year. Returns the full ledger; ``times_held`` is the running
    count of years in which the member held the award code.
    """
    ledger = open_ledger(
        spark, data_dir, output_dir or create_scratch_folder(spark), ledger_year
    )
    fact = read_attendance(spark, data_dir, fact_dir)
    catalogue = CATALOGUE.read(spark, data_dir)
    with temporary_folder(spark) as temp_dir:
        attendance = materialize(fact.filter(col("year_num").isin(*years)), temp_dir)
        for year in years:
            ledger.merge(find_new_awards(attendance, catalogue, ledger, year, run_date))
    return ledger.read().select(
        "year_num",
        *AWARD_KEY,
        isnotnull("awarded_on").alias("is_new"),
        "award_no",
        row_number()
        .over(Window.partitionBy(*AWARD_KEY).orderBy("year_num"))
        .alias("times_held"),
    )
