"""Achievements earned by rule or by report tag, and the dates they were earned."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, row_number

from muster.functions.dates import date_parts
from muster.keys import MEMBER_KEY
from muster.operators.grouping import summarize, with_rank
from muster.operators.joins import skew_join
from muster.operators.partitioning import repartition_by_size
from muster.plans.awards.profiles import (
    NAMED_MEMBER_KEY,
    filter_by_year,
    build_yearly_profile,
)
from muster.plans.awards.rules import BOARD_CODES, RULES, Measure, Rule
from muster.plans.fact.attendance import read_attendance
from muster.settings import AWARD_YEAR, PROGRESS_DATE
from muster.sources.scratch import materialize
from muster.sources.tables import CATALOGUE

_ACHIEVEMENT_KEY = ["member_id", "code", "region"]
_COUNTER_KEY = ["member_id", "region", "counter", "bucket"]


def _explode_rules(rules: Sequence[Rule], measure_exprs: Sequence[str]) -> Column:
    """Generate one row per rule with its ``code``, ``measure`` value and ``threshold``."""
    stack_args = [
        f"'{rule.code}', {expr}, {rule.threshold}"
        for rule, expr in zip(rules, measure_exprs)
    ]
    return F.expr(
        f"stack({len(rules)}, {', '.join(stack_args)}) AS (code, measure, threshold)"
    )


def apply_rules(profiles: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per member and rule that their yearly profile satisfies."""
    rule_columns = _explode_rules(rules, [rule.measure.final for rule in rules])
    return (
        profiles.select("member_id", "region", rule_columns)
        .filter("measure >= threshold")
        .select(*_ACHIEVEMENT_KEY, "measure", "threshold")
    )


def collect_tags(attendance: DataFrame, year: int) -> DataFrame:
    """Return one row per member and achievement named in a report that tags them."""
    tagged = filter_by_year(attendance, year).filter("achievement IS NOT NULL")
    return summarize(
        tagged.withColumnRenamed("achievement", "code"),
        _ACHIEVEMENT_KEY,
        first_date="min(bd_date)",
        tagged_posts="count(*)",
    )


def deduplicate_catalogue(catalogue: DataFrame) -> DataFrame:
    """Deduplicate the catalogue by code, keeping the first listed entry."""
    entries = catalogue.filter("code IS NOT NULL")
    return summarize(
        entries, ["code"], line="min(struct(list_pos, name, verb))"
    ).select("code", "line.*")


def find_earned_achievements(
    attendance: DataFrame, catalogue: DataFrame, year: int
) -> DataFrame:
    """Return the catalogued achievements earned in a year; ``basis`` is 'rule', 'tag' or 'both'."""
    profiles = build_yearly_profile(attendance, year, MEMBER_KEY)
    by_rule = apply_rules(profiles).selectExpr(*_ACHIEVEMENT_KEY, "true AS by_rule")
    by_tag = collect_tags(attendance, year).selectExpr(
        *_ACHIEVEMENT_KEY, "false AS by_rule"
    )
    earned = summarize(
        by_rule.union(by_tag),
        _ACHIEVEMENT_KEY,
        basis="CASE WHEN every(by_rule) THEN 'rule' WHEN any(by_rule) THEN 'both' ELSE 'tag' END",
    )
    return skew_join(earned, deduplicate_catalogue(catalogue), ["code"], "inner")


def _compute_daily_increments(
    attendance: DataFrame, year: int, measures: Sequence[Measure]
) -> DataFrame:
    """Return daily increments (``step``) per member, measure index (``counter``) and ``bucket``."""
    stack_args = [
        f"{index}, string({m.per}), {'struct(site_id)' if m.once_per_site else 'NULL'}, {m.gain}"
        for index, m in enumerate(measures)
    ]
    qualifying_rows = (
        repartition_by_size(filter_by_year(attendance, year), ["member_id"])
        .select("*", *date_parts("week_monday"))
        .selectExpr(
            "member_id",
            "region",
            "bd_date",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (counter, bucket, once_at, gains)",
        )
        .filter("gains")
    )
    return summarize(
        qualifying_rows,
        [*_COUNTER_KEY, "once_at", F.expr("if(once_at IS NULL, bd_date, NULL) AS day")],
        bd_date="min(bd_date)",
        step="if(once_at IS NULL, count(*), 1)",
    )


def compute_progress(
    attendance: DataFrame, run_date: date, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the lowest unearned award per member and measure in progress on ``run_date``.

    Weekly and monthly counts use the run date's week and month, because earlier periods are
    closed. Rows dated after the run date are excluded.
    """
    measures = list(dict.fromkeys(rule.measure for rule in rules))
    increments = _compute_daily_increments(
        attendance.filter(col("bd_date") <= run_date), run_date.year, measures
    )
    current_periods = {
        "week_monday": run_date - timedelta(run_date.weekday()),
        "month_num": run_date.month,
    }
    open_bucket_filters = [
        f"bucket = '{current_periods[m.per]}'" if m.per in current_periods else "true"
        for m in measures
    ]
    counts = summarize(
        summarize(increments, _COUNTER_KEY, total="sum(step)"),
        ["member_id", "region", "counter"],
        best="max(total)",
        running=f"max(total) FILTER (WHERE array({', '.join(open_bucket_filters)})[counter])",
    )

    def build_progress_expr(rule: Rule) -> str:
        thresholds = [
            other.threshold for other in rules if other.measure == rule.measure
        ]
        previous_threshold = max(
            [t for t in thresholds if t < rule.threshold], default=0
        )
        is_next_award = f"best >= {previous_threshold} AND best < {rule.threshold}"
        return f"if(counter = {measures.index(rule.measure)} AND {is_next_award}, running, NULL)"

    return (
        counts.select(
            "*", _explode_rules(rules, [build_progress_expr(rule) for rule in rules])
        )
        .filter("measure IS NOT NULL")
        .selectExpr(
            *_ACHIEVEMENT_KEY, "measure", "threshold", "threshold - measure AS missing"
        )
    )


def compute_earned_dates(
    attendance: DataFrame, year: int, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the date (``earned_on``) each member first satisfied each rule.

    Increments are summed per day and then accumulated. Each is at least 1, so only a counter's
    earliest increments can matter, and Spark drops the rest before computing the running total.
    """
    measures = list(dict.fromkeys(rule.measure for rule in rules))
    increments = _compute_daily_increments(attendance, year, measures)
    date_window = Window.partitionBy(*_COUNTER_KEY).orderBy("bd_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = increments.withColumns(
        {
            "total": F.sum("step").over(running_window),
            "step_no": row_number().over(running_window),
        }
    ).filter(col("step_no") <= max(rule.threshold for rule in rules))
    measure_exprs = [
        f"if(counter = {measures.index(rule.measure)}, total, NULL)" for rule in rules
    ]
    earned = totals.select("*", _explode_rules(rules, measure_exprs)).filter(
        "measure >= threshold"
    )
    return summarize(earned, _ACHIEVEMENT_KEY, earned_on="min(bd_date)")


def automatic_achievements(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return the threshold rules each member satisfied in a year, including lower award tiers."""
    return apply_rules(
        build_yearly_profile(
            read_attendance(spark, data_dir, fact_dir), year, MEMBER_KEY
        )
    )


def award_progress(
    spark: SparkSession,
    data_dir: str,
    run_date: date = PROGRESS_DATE,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return each member's next award and remaining count per active measure on the run date."""
    return compute_progress(read_attendance(spark, data_dir, fact_dir), run_date)


def manual_achievements(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return achievements granted by report tags, flagging whether each is in the catalogue."""
    codes = (
        CATALOGUE.read(spark, data_dir)
        .selectExpr("code", "true AS in_catalogue")
        .distinct()
    )
    tags = skew_join(
        collect_tags(read_attendance(spark, data_dir, fact_dir), year), codes, ["code"]
    )
    return tags.selectExpr(
        *_ACHIEVEMENT_KEY,
        "first_date",
        "tagged_posts",
        "in_catalogue IS TRUE AS in_catalogue",
    )


def achievements_wide(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    codes: Sequence[str] = BOARD_CODES,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return the award board: one row per member with a ``has_<code>`` flag per achievement."""
    attendance = read_attendance(spark, data_dir, fact_dir)
    board_tags = collect_tags(attendance, year).filter(col("code").isin(*codes))
    member_tags = summarize(board_tags, ["member_id"], tags="collect_set(code)")
    rule_conditions = {
        rule.code: f"{rule.measure.final} >= {rule.threshold}" for rule in RULES
    }

    def has_achievement(code: str) -> Column:
        is_tagged = array_contains("tags", code).eqNullSafe(True)
        return (F.expr(rule_conditions.get(code, "false")) | is_tagged).alias(
            f"has_{code}"
        )

    members = skew_join(
        build_yearly_profile(attendance, year), member_tags, ["member_id"]
    )
    return members.select(*NAMED_MEMBER_KEY, *map(has_achievement, codes))


def achievement_earned_dates(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return the date each automatic achievement was earned, ranked earliest first per region."""
    earned_dates = materialize(
        compute_earned_dates(read_attendance(spark, data_dir, fact_dir), year)
    )
    ranked = with_rank(earned_dates, ["region", "code"], "earned_on", "region_rank")
    return ranked.selectExpr(
        *_ACHIEVEMENT_KEY, "earned_on", "int(region_rank) AS region_rank"
    )
