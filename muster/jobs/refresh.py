"""Incrementally refresh the stored fact table from newly arrived reports and roster rows.

Only new reports are parsed, and only the affected site days are recomputed and written. Reads of the
stored fact table are pruned to the months covering those days and the home-site window.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.functions.dates import timestamp_ntz_literal, build_date_filters
from muster.jobs.fact import store_fact
from muster.keys import SITE_DAY_KEY
from muster.operators.joins import clustered_join, skew_join
from muster.operators.partitioning import prevent_large_broadcast
from muster.plans.fact.attendance import (
    FactSources,
    claims_to_fact_rows,
    extract_roster_claims,
    extract_report_claims,
    with_report_text,
)
from muster.plans.fact.home_sites import find_home_sites
from muster.plans.fact.roster import list_reported_days
from muster.plans.fact.stored import FACT_KEY, WORKOUT_KEY, StoredFact
from muster.settings import HOME_SITE_WEEKS, RUN_DATE
from muster.sources.scratch import materialize, create_scratch_folder, temporary_folder

BACKFILL_CUTOFFS = (datetime(2022, 7, 1), datetime(2022, 12, 1), datetime.max)


def refresh_fact(
    sources: FactSources,
    output_dir: str,
    until: datetime,
    run_date: date,
    home_weeks: int = HOME_SITE_WEEKS,
) -> None:
    """Load rows that arrived before ``until``, unless a rebuild or batch already covers that cutoff.

    ``datetime.max`` loads all available data. Changes to the directories and corrections affect only
    the rows of later batches; a full rebuild applies them to all rows.
    """
    fact = StoredFact(sources.reports.sparkSession, output_dir)
    until = sources.end_of_arrivals() if until == datetime.max else until
    last_batch = fact.last_batch()
    batch = fact.next_batch(until)
    if last_batch and until <= last_batch.until:
        return
    snapshot = replace(
        sources,
        reports=sources.reports.filter(col("posted_at") < timestamp_ntz_literal(until)),
        roster=sources.roster.filter(col("recorded_at") < timestamp_ntz_literal(until)),
    )
    if last_batch is None:
        store_fact(snapshot, output_dir, run_date, home_weeks, until)
        return
    existing_rows = fact.rows.read().drop("report_text")
    with temporary_folder(fact.spark) as temp_dir:
        new_rows, stale_keys = _recompute_affected_days(
            snapshot, last_batch.until, existing_rows, temp_dir
        )
        # Only roster rows are ever recomputed, so rows from new reports can skip the join.
        recomputed_roster = new_rows.filter("source = 'roster'")
        upserts = (
            skew_join(recomputed_roster, prevent_large_broadcast(stale_keys), FACT_KEY)
            .unionByName(new_rows.filter("source = 'text'"), allowMissingColumns=True)
            .fillna({"first_batch": batch.number})
        )
        merged = clustered_join(
            existing_rows, stale_keys, FACT_KEY, WORKOUT_KEY, "anti"
        ).unionByName(upserts)
        fact.home_sites(batch).replace(find_home_sites(merged, run_date, home_weeks))
        new_reports = snapshot.reports.filter(
            col("posted_at") >= timestamp_ntz_literal(last_batch.until)
        )
        deletes = skew_join(
            stale_keys, prevent_large_broadcast(recomputed_roster), FACT_KEY, "anti"
        )
        fact.rows.merge(with_report_text(upserts, new_reports), deletes, batch.label)


def _recompute_affected_days(
    snapshot: FactSources, since: datetime, existing_rows: DataFrame, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return fact rows for new reports and affected site days, and the keys of superseded roster rows."""
    new_reports = snapshot.reports.filter(
        col("posted_at") >= timestamp_ntz_literal(since)
    )
    new_roster = snapshot.roster.filter(
        col("recorded_at") >= timestamp_ntz_literal(since)
    )
    reported_days = list_reported_days(new_reports, snapshot.channels)
    affected_days = materialize(
        new_roster.select(SITE_DAY_KEY).union(reported_days).dropna().distinct(),
        temp_dir,
    )
    date_filter, month_filter = build_date_filters(affected_days)
    affected_days = prevent_large_broadcast(affected_days)

    roster = skew_join(
        snapshot.roster.filter(date_filter), affected_days, SITE_DAY_KEY, "semi"
    )
    claims = extract_report_claims(new_reports, snapshot.channels).unionByName(
        extract_roster_claims(
            roster, snapshot.reports.filter(date_filter), snapshot.channels
        )
    )
    new_rows = materialize(
        claims_to_fact_rows(claims, snapshot.members, snapshot.corrections), temp_dir
    )
    existing_roster = existing_rows.filter(
        f"source = 'roster' AND {date_filter} AND {month_filter}"
    )
    stale_keys = skew_join(existing_roster, affected_days, SITE_DAY_KEY, "semi").select(
        *FACT_KEY, "first_batch"
    )
    return new_rows, materialize(stale_keys, temp_dir)


def fact_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    cutoffs: Sequence[datetime] = BACKFILL_CUTOFFS,
    home_weeks: int = HOME_SITE_WEEKS,
) -> DataFrame:
    """Load the fact table in batches by arrival time. Late-arriving reports replace roster rows."""
    output_dir = output_dir or create_scratch_folder(spark)
    sources = FactSources.read(spark, data_dir)
    for cutoff in cutoffs:
        refresh_fact(sources, output_dir, cutoff, run_date, home_weeks)
    return (
        StoredFact(spark, output_dir)
        .read()
        .select(
            "workout_id",
            "member_id",
            "region",
            "source",
            "site",
            "bd_date",
            "pax_count",
            "lead_flag",
            "standard_flag",
            "home_site",
            "first_batch",
        )
    )
