"""Ingest the sources into a data folder as the Parquet tables that all other jobs read.

Each ingestion writes its tables to a new version, which is published atomically once all are written.
An ingestion can therefore be rerun at any time, and a failed run leaves the previous version in place.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, sha2, struct, to_json, xxhash64

from muster.functions.kinds import in_regional_database
from muster.jobs.fact import store_fact
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.plans.fact.attendance import FactSources
from muster.plans.fact.directories import flatten_accounts
from muster.settings import HOME_SITE_WEEKS, RUN_DATE
from muster.sources import files, tables
from muster.sources.external import Databases, conform, read_chat_export, read_hand_kept
from muster.sources.store import latest_version, new_version, create_empty_df

# A report id packs the region number into the high bits and the source number into this many low bits.
_SOURCE_NO_BITS = 40


def land_databases(
    spark: SparkSession,
    databases: Databases,
    data_dir: str,
    regions: Sequence[str] | None = None,
    table_names: Mapping[str, str] | None = None,
) -> None:
    """Discover the regional databases and union each workout table across them, replacing the last pull.

    ``regions`` limits the pull to those regions. ``table_names`` maps a table name, such as
    ``backblasts``, to its name in the source databases where it differs. Reports are assigned ids
    that are unique across regions and stable across pulls.
    """
    location = tables.landing_folder(data_dir, tables.DATABASES.landing)
    previous = latest_version(spark, location)
    pull_number = int(previous.label.removeprefix("pull-")) + 1 if previous else 1

    def read_previous(source: tables.Source) -> DataFrame:
        return (
            source.read_raw(spark, previous.folder)
            if previous
            else create_empty_df(spark, source.schema)
        )

    with new_version(spark, location, f"pull-{pull_number}") as folder:
        tables.DATABASES.write(databases.databases(spark), folder)
        selected_regions = _select_regions(
            tables.DATABASES.read(spark, folder), regions
        )
        region_numbers = dict(read_previous(tables.REGION_NUMBERS).collect())
        for region in selected_regions:
            region_numbers.setdefault(region, len(region_numbers) + 1)
        region_numbers_df = spark.createDataFrame(
            list(region_numbers.items()), tables.REGION_NUMBERS.schema
        )
        tables.REGION_NUMBERS.write(region_numbers_df.coalesce(1), folder)

        for source in tables.REGIONAL_TABLES:
            source.write(create_empty_df(spark, source.schema), folder)
            remote_table = replace(
                source, name=(table_names or {}).get(source.name, source.name)
            )
            for df in databases.stacked(spark, remote_table, selected_regions):
                if source is tables.REPORTS:
                    df = _assign_global_ids(
                        df, tables.REGION_NUMBERS.read(spark, folder)
                    )
                source.write(df, folder)

        reports = replace(tables.REPORT_REGISTER, name=tables.REPORTS.name).read(
            spark, folder
        )
        previous_register = read_previous(tables.REPORT_REGISTER).select(
            "backblast_id", "first_pull"
        )
        register = reports.drop("first_pull").join(
            previous_register.hint("merge"), "backblast_id", "left"
        )
        tables.REPORT_REGISTER.write(
            register.fillna({"first_pull": pull_number}), folder
        )


def _select_regions(
    databases_df: DataFrame, regions: Sequence[str] | None
) -> list[str]:
    # Collect only the names to the driver, since each database needs its own reader.
    available = {
        row.region for row in databases_df.filter(in_regional_database()).collect()
    }
    if missing := set(regions or ()) - available:
        raise ValueError(f"There is no regional database {', '.join(sorted(missing))}.")
    return sorted(available if regions is None else set(regions))


def _assign_global_ids(reports: DataFrame, region_numbers: DataFrame) -> DataFrame:
    """Assign each report a global id, keeping its source database number as ``source_no``.

    A report with a null or out-of-range number gets a negative id, hashed from its content and its
    row number among exact duplicates. Such an id changes if the report is edited.
    """
    content_cols = [name for name in reports.columns if name != "backblast_id"]
    reports = reports.withColumnRenamed("backblast_id", "source_no")
    in_range = f"source_no BETWEEN 0 AND {2**_SOURCE_NO_BITS - 1}"
    with_packed_ids = skew_join(
        reports.filter(in_range), region_numbers, ["region"]
    ).selectExpr(
        f"shiftleft(region_no, {_SOURCE_NO_BITS}) + source_no AS backblast_id",
        "source_no",
        *content_cols,
    )
    invalid_id_reports = reports.filter(f"source_no IS NULL OR NOT {in_range}")
    duplicate_rank = row_number().over(Window.partitionBy("digest").orderBy("digest"))
    with_hashed_ids = invalid_id_reports.withColumn(
        "digest", sha2(to_json(struct("*")), 256)
    ).select(
        xxhash64("digest", duplicate_rank).bitwiseOR(-(2**63)),
        "source_no",
        *content_cols,
    )
    return with_packed_ids.union(with_hashed_ids)


def pull_regions(
    spark: SparkSession,
    databases: Databases,
    data_dir: str,
    output_dir: str,
    run_date: date = RUN_DATE,
    regions: Sequence[str] | None = None,
    table_names: Mapping[str, str] | None = None,
    home_weeks: int = HOME_SITE_WEEKS,
) -> DataFrame:
    """Ingest the regional databases into ``output_dir``, then build and store the fact table from them.

    Directories and corrections are read from ``data_dir``, which may be the same folder. Returns one
    row per ingested report: its ids, the SHA-256 of its text, the pull that first loaded it, and its
    row count in the fact table.
    """
    land_databases(spark, databases, output_dir, regions, table_names)
    sources = FactSources.read(spark, data_dir, pull_dir=output_dir)
    fact = store_fact(sources, output_dir, run_date, home_weeks).attendance()
    report_id = expr("bigint(workout_id) AS backblast_id")
    counts = summarize(
        fact.filter("source = 'text'"), [report_id], fact_rows="count(*)"
    )
    register = tables.REPORT_REGISTER.read(spark, output_dir)
    return (
        sources.reports.withColumn("text_sha256", sha2("report_text", 256))
        .join(register.hint("merge"), "backblast_id")
        .join(counts.hint("merge"), "backblast_id", "left")
        .selectExpr(
            "region",
            "source_no",
            "backblast_id AS report_id",
            "site",
            "bd_date",
            "pax_count",
            "text_sha256",
            "first_pull",
            "nvl(fact_rows, 0) AS fact_rows",
        )
    )


def land_chat_export(spark: SparkSession, export_dir: str, data_dir: str) -> None:
    """Ingest the directories from the ``members`` and ``channels`` folders of a chat export.

    Accounts are stored both in their original structure and flattened. Entries are deduplicated by
    id across pages, and the result does not depend on page order.
    """
    with new_version(
        spark, tables.landing_folder(data_dir, tables.ACCOUNTS.landing)
    ) as folder:
        for listing, source in (
            ("members", tables.ACCOUNTS),
            ("channels", tables.CHANNELS),
        ):
            entries = read_chat_export(
                spark, files.join(export_dir, listing), source, listing
            )
            deduplicated = summarize(
                entries, ["id"], entry=F.max(struct(*entries.columns))
            )
            source.write(deduplicated.select("entry.*"), folder)
        accounts = tables.ACCOUNTS.read(spark, folder)
        tables.MEMBERS.write(
            flatten_accounts(accounts, "display_name", "status_text"), folder
        )


def land_hand_kept_lists(spark: SparkSession, lists_dir: str, data_dir: str) -> None:
    """Ingest site leaders, award catalogue, corrections and award ledger from ``<table>.csv``."""
    with new_version(
        spark, tables.landing_folder(data_dir, tables.CATALOGUE.landing)
    ) as folder:
        for source in tables.MANUAL_TABLES:
            raw_df = read_hand_kept(spark, files.join(lists_dir, f"{source.name}.csv"))
            target_table = (
                tables.wide_ledger(raw_df.columns)
                if source is tables.WIDE_LEDGER
                else source
            )
            source.write(conform(raw_df, target_table.schema), folder)
