"""Parse leader sign-ups from stored calendar pages and compare them with the actual leaders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    get,
    posexplode,
    regexp_extract,
    regexp_replace,
    trim,
)

from muster.functions.calendar_html import parse_calendar_rows
from muster.functions.text import WHITE_SPACE, null_if_empty
from muster.operators.grouping import summarize
from muster.settings import RUN_DATE
from muster.sources.tables import PAGES, WORKOUTS

_SLOT_KEY = ["region", "site", "slot_date"]
_DATE_COLUMN, _LEADER_COLUMN = 0, 2


def _text(cell: Column) -> Column:
    return trim(regexp_replace(array_join(cell["pieces"], ""), f"{WHITE_SPACE}+", " "))


def _explode_rows(pages: DataFrame) -> DataFrame:
    return pages.select(
        "*", posexplode(parse_calendar_rows("html")).alias("row_index", "cells")
    )


def extract_cells(pages: DataFrame) -> DataFrame:
    """Return one row per calendar cell, with 1-based positions and normalized whitespace."""
    cells = _explode_rows(pages).select(
        "*", posexplode("cells").alias("col_index", "cell")
    )
    return cells.withColumn("cell_text", _text(col("cell"))).selectExpr(
        "page_id",
        "row_index + 1 AS row_no",
        "col_index + 1 AS col_no",
        "cell.is_header",
        "cell_text",
    )


def extract_slots(pages: DataFrame) -> DataFrame:
    """Return the ``signed_up`` leader per site and date, from the latest fetch with that date."""
    date_text = _text(get("cells", _DATE_COLUMN))
    iso_date = regexp_extract(date_text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0)
    slots = _explode_rows(pages).withColumns(
        {
            "site": null_if_empty(
                expr("substring_index(trim(TRAILING '/' FROM url), '/', -1)")
            ),
            "slot_date": iso_date.try_cast("date"),
            "signed_up": null_if_empty(_text(get("cells", _LEADER_COLUMN))),
        }
    )
    latest_signup_expr = (
        "max(struct(fetched_at, page_id, -row_index, signed_up)).signed_up"
    )
    return summarize(
        slots.filter("slot_date IS NOT NULL"), _SLOT_KEY, signed_up=latest_signup_expr
    )


def with_slot_status(
    slots: DataFrame, workouts: DataFrame, run_date: date
) -> DataFrame:
    """Add a ``status`` column: open or booked for upcoming slots, the outcome for past ones."""
    workout_slots = workouts.withColumnRenamed("bd_date", "slot_date")
    held_slots = workout_slots.selectExpr(*_SLOT_KEY, "true AS held").distinct()
    leaders = workout_slots.selectExpr(
        *_SLOT_KEY, "explode(array(trim(q), trim(coq))) AS signed_up", "true AS led"
    )
    is_upcoming = f"slot_date >= DATE '{run_date}'"
    return (
        slots.join(held_slots.hint("merge"), _SLOT_KEY, "left")
        .join(leaders.distinct().hint("merge"), [*_SLOT_KEY, "signed_up"], "left")
        .selectExpr(
            *_SLOT_KEY,
            "signed_up",
            f"""CASE WHEN {is_upcoming} THEN if(signed_up IS NULL, 'open', 'booked')
                     WHEN held IS NULL THEN 'not_held'
                     WHEN signed_up IS NULL THEN 'unplanned'
                     WHEN led THEN 'as_planned'
                     ELSE 'substitute' END AS status""",
        )
    )


def schedule_calendar_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sign-up calendar cells from every stored site page."""
    return extract_cells(PAGES.read(spark, data_dir))


def schedule_vs_actual(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare scheduled leaders with recorded leaders, and flag the slots that are still open."""
    slots = extract_slots(PAGES.read(spark, data_dir))
    return with_slot_status(slots, WORKOUTS.read(spark, data_dir), run_date)
