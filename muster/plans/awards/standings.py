"""Points, yearly standings and leaderboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from muster.operators.grouping import summarize, top_n_per_group, with_rank
from muster.operators.joins import skew_join
from muster.plans.awards.profiles import (
    NAMED_MEMBER_KEY,
    filter_by_year,
    build_yearly_profile,
)
from muster.plans.awards.rules import LEADS, POSTS, STUDY_SESSIONS
from muster.plans.fact.attendance import read_attendance
from muster.settings import AWARD_YEAR
from muster.sources.scratch import materialize

# Weight of each metric in the yearly score. A lead also counts as a post.
SCORE_WEIGHTS = {
    "posts": 1,
    "leads": 2,
    "travel_bonus": 1,
    "qsource_weeks": 1,
    "tagged_points": 1,
}

BOARDS = {
    "posts": POSTS.final,
    "leads": LEADS.final,
    "qsource": STUDY_SESSIONS.final,
    "travel": "travel_bonus",
}


def filter_point_rows(fact: DataFrame, year: int) -> DataFrame:
    """Return the year's rows with a points tag, parsed into ``value`` (null if not numeric)."""
    is_numeric = col("points").rlike(r"\A-?[0-9]{1,6}\z")
    point_rows = filter_by_year(fact, year).filter("points IS NOT NULL")
    return point_rows.withColumn(
        "value", when(is_numeric, col("points").try_cast("bigint"))
    )


def score_members(fact: DataFrame, year: int, weights: Mapping[str, int]) -> DataFrame:
    """Compute each member's yearly ``score`` and its component metrics."""
    tagged_points = summarize(
        filter_point_rows(fact, year), ["member_id"], tagged_points="sum(value)"
    )
    metrics = skew_join(
        build_yearly_profile(fact, year), tagged_points, ["member_id"]
    ).selectExpr(
        *NAMED_MEMBER_KEY,
        f"{POSTS.final} AS posts",
        f"{LEADS.final} AS leads",
        "travel_bonus",
        "qsource_weeks",
        "coalesce(tagged_points, 0) AS tagged_points",
    )
    return metrics.withColumn(
        "score", sum(col(metric) * weight for metric, weight in weights.items())
    )


def member_weekly_points(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Sum the points awarded in reports per member and week, with a running total."""
    weekly_points = summarize(
        filter_point_rows(read_attendance(spark, data_dir, fact_dir), year),
        ["member_id", "iso_year", "iso_week"],
        points="coalesce(sum(value), 0)",
        invalid_tags="count_if(value IS NULL)",
    )
    cumulative_window = Window.partitionBy("member_id").orderBy("iso_year", "iso_week")
    return weekly_points.withColumn(
        "points_to_date", F.sum("points").over(cumulative_window)
    )


def yearly_points_standings(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    weights: Mapping[str, int] = SCORE_WEIGHTS,
    fact_dir: str | None = None,
) -> DataFrame:
    """Rank members per region by weighted posts, leads, travel, study weeks and tagged points.

    Tied scores share a ``region_rank``.
    """
    scores = materialize(
        score_members(read_attendance(spark, data_dir, fact_dir), year, weights)
    )
    ranked = with_rank(scores, ["region"], "score", "region_rank", descending=True)
    return ranked.select(*scores.columns, "region_rank")


def region_leaderboard(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    places: int = 10,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return each region's top members of the year for posts, leads, study sessions and travel."""
    stack_args = ", ".join(
        f"'{board}', {score_expr}" for board, score_expr in BOARDS.items()
    )
    scores = build_yearly_profile(
        read_attendance(spark, data_dir, fact_dir), year
    ).selectExpr(
        *NAMED_MEMBER_KEY, f"stack({len(BOARDS)}, {stack_args}) AS (board, score)"
    )
    order_by = [desc("score"), "member_id"]
    top_members = top_n_per_group(
        scores.filter("score > 0"), ["region", "board"], order_by, places
    )
    return top_members.select(
        "region", "board", "place", "member_id", "member", "score"
    )
