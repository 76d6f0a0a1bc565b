"""Checks for mistyped workout dates and incorrect week keys at year boundaries."""

from pyspark.sql import DataFrame, SparkSession

from muster.functions.dates import date_parts
from muster.sources.tables import REPORTS, ROSTER


def repair_dates(reports: DataFrame, max_delay_days: int = 60) -> DataFrame:
    """Suggest corrections for report dates that are missing or implausible given the posting date.

    Usually only the year is mistyped, so the same day and month are tried in the posting year and
    the previous year. If neither is plausible, fall back to the posting date.
    """

    def is_plausible_sql(date_expr: str) -> str:
        return f"datediff(posted_on, {date_expr}) BETWEEN 0 AND {max_delay_days:d}"

    shifted_date = "add_months(bd_date, 12 * (year(posted_on) - year(bd_date) - back))"
    return (
        reports.selectExpr(
            "backblast_id", "region", "bd_date", "date(posted_at) AS posted_on"
        )
        .filter(f"({is_plausible_sql('bd_date')}) IS NOT TRUE")
        .selectExpr(
            "*",
            f"""array_max(filter(transform(array(0, 1), back -> {shifted_date}),
                                 d -> day(d) = day(bd_date) AND {is_plausible_sql("d")})) AS same_day""",
        )
        .selectExpr(
            "backblast_id",
            "region",
            "bd_date",
            """CASE WHEN bd_date IS NULL THEN 'missing'
                    WHEN bd_date > posted_on THEN 'future'
                    ELSE 'too_old' END AS problem""",
            "coalesce(same_day, posted_on) AS repaired_date",
            "if(same_day IS NULL, 'posted', 'year') AS repair",
        )
    )


def bad_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with a missing or mistyped date and suggest one based on the posting date."""
    return repair_dates(REPORTS.read(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar and ISO parts of each workout date, flagging incorrect legacy week keys.

    Legacy exports pair the ISO week with ``legacy_year``: the calendar year, corrected only for
    week 52 in January. The year is still wrong for week 53 in January and week 1 in December.
    """
    report_dates, roster_dates = (
        t.read(spark, data_dir).select("bd_date") for t in (REPORTS, ROSTER)
    )
    dates = report_dates.union(roster_dates).filter("bd_date IS NOT NULL").distinct()
    return (
        dates.select(
            "bd_date",
            *date_parts(
                "year_num", "month_num", "day_num", "month_name", "day_of_week"
            ),
            *date_parts("iso_year", "iso_week", "iso_day"),
        )
        .selectExpr(
            "*", "year_num - int(iso_week = 52 AND month_num = 1) AS legacy_year"
        )
        .selectExpr("*", "legacy_year != iso_year AS legacy_wrong")
    )
