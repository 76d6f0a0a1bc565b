"""Calendar and ISO week date expressions, independent of the session time zone and locale."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofmonth,
    element_at,
    extract,
    lit,
    split,
    trunc,
    weekofyear,
    year,
)

from muster.settings import Period

_MONTH_NAMES = "January February March April May June July August September October November December"
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
WEDNESDAY, SUNDAY = 3, 7
# Partition columns for large stored tables.
MONTH_KEY = ["year_num", "month_num"]


def week_monday(day: Column | str = "bd_date") -> Column:
    """Return the Monday on or before ``day``, a single sortable key for the ISO year and week."""
    return date_sub(day, F.weekday(day))


def iso_year(day: Column | str = "bd_date") -> Column:
    return extract(lit("YEAROFWEEK"), day)


def iso_day(day: Column | str = "bd_date") -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return extract(lit("DAYOFWEEK_ISO"), day)


def day_name(weekday: Column) -> Column:
    """Return the full English name for an ISO weekday number."""
    return _name_at(weekday, _DAY_NAMES)


def _name_at(position: Column, names: str) -> Column:
    return element_at(split(lit(names), " "), position)


_DATE_PARTS: dict[str, Callable[[str], Column]] = {
    "year_num": year,
    "month_num": F.month,
    "day_num": dayofmonth,
    "month_name": lambda day: _name_at(F.month(day), _MONTH_NAMES),
    "day_of_week": lambda day: day_name(iso_day(day)),
    "iso_year": iso_year,
    "iso_week": weekofyear,
    "iso_day": iso_day,
    "week_monday": week_monday,
    "month_start": lambda day: trunc(day, "month"),
}


def date_parts(*names: str, date_col: str = "bd_date") -> list[Column]:
    """Return the requested date parts of ``date_col``, each aliased to its name."""
    return [_DATE_PARTS[name](date_col).alias(name) for name in names]


def in_period(period: Period, day: str = "bd_date") -> Column:
    """Check whether ``day`` is in ``period``, using a range predicate that can be pushed down."""
    return col(day).between(period.first, period.last)


def build_date_filters(df: DataFrame) -> tuple[str, str]:
    """Build SQL predicates on ``bd_date`` and `MONTH_KEY` to prune scans to the dates in ``df``."""
    dates_df = df.select("bd_date").dropna().distinct()
    # Safe to collect: there is at most one row per calendar day.
    rows = dates_df.selectExpr(
        "string(bd_date)", "100 * year(bd_date) + month(bd_date)"
    ).collect()
    if not rows:
        return "false", "false"
    date_literals = ", ".join(f"DATE '{day}'" for day, _ in rows)
    month_literals = ", ".join(sorted({str(month) for _, month in rows}))
    return (
        f"bd_date IN ({date_literals})",
        f"100 * year_num + month_num IN ({month_literals})",
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, matching the type of the source tables' arrival times."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
