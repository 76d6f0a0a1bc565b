"""Read and audit the wide-format ledger of announced awards, and number new awards."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc_nulls_last,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    when,
)

from muster.plans.awards.achievements import find_earned_achievements
from muster.plans.fact.attendance import read_attendance
from muster.settings import AWARD_YEAR, LEDGER_YEAR
from muster.sources.tables import AWARDED_SUFFIX, CATALOGUE, read_wide_ledger

AWARD_KEY = ["member_id", "code"]


def held_codes(wide_ledger: DataFrame) -> Column:
    """Return a sorted array of the award codes flagged true in each row of the wide ledger."""
    flag_cols = [name for name in wide_ledger.columns if name.endswith(AWARDED_SUFFIX)]
    code_exprs = [
        when(col(f"`{flag}`"), flag.removesuffix(AWARDED_SUFFIX)) for flag in flag_cols
    ]
    return sort_array(array_compact(array(*code_exprs).cast("array<string>")))


def unpivot_ledger(wide_ledger: DataFrame) -> DataFrame:
    """Unpivot to one row per member and code flagged true in any of the member's rows."""
    return (
        wide_ledger.select("pax_id", explode(held_codes(wide_ledger)))
        .toDF(*AWARD_KEY)
        .distinct()
    )


def pivot_ledger(held_awards: DataFrame) -> DataFrame:
    """Pivot to wide format: one row per member and one column per code held by any member.

    Spark collects the distinct codes to name the columns and fails if they exceed its pivot limit.
    """
    flags = held_awards.selectExpr(
        "member_id AS pax_id", f"code || '{AWARDED_SUFFIX}' AS flag"
    )
    return flags.groupBy("pax_id").pivot("flag").agg(expr("bool_or(true)"))


def _join_earned_and_held(
    earned_awards: DataFrame, held_awards: DataFrame
) -> DataFrame:
    return earned_awards.join(
        held_awards.selectExpr(*AWARD_KEY, "true AS held"), AWARD_KEY, "full"
    )


def number_new_awards(earned_awards: DataFrame, held_awards: DataFrame) -> DataFrame:
    """Return new awards in catalogue order, with ``award_no`` continuing from those held."""
    member_window = Window.partitionBy("member_id").orderBy(
        desc_nulls_last("held"), "list_pos"
    )
    numbered = _join_earned_and_held(earned_awards, held_awards).withColumn(
        "award_no", row_number().over(member_window)
    )
    return numbered.filter("held IS NULL").select(
        *AWARD_KEY, "region", "name", "verb", "award_no"
    )


def award_ledger_audit(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    ledger_year: int = LEDGER_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Reconcile the ledger with attendance, marking each award confirmed, pending or unearned.

    The manually maintained ledger covers ``ledger_year``; in any other year all awards are pending.
    """
    attendance = read_attendance(spark, data_dir, fact_dir)
    earned_awards = find_earned_achievements(
        attendance, CATALOGUE.read(spark, data_dir), year
    )
    held_awards = unpivot_ledger(read_wide_ledger(spark, data_dir)).filter(
        lit(year == ledger_year)
    )
    return _join_earned_and_held(earned_awards, held_awards).selectExpr(
        *AWARD_KEY,
        """CASE WHEN basis IS NULL THEN 'unearned'
                WHEN held THEN 'confirmed'
                ELSE 'pending' END AS status""",
        "basis",
    )
