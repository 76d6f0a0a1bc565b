"""Leader influence and lineage, derived from workout attendance."""

from pyspark.sql import DataFrame, SparkSession

from muster.functions.dates import in_period
from muster.keys import MEMBER_KEY, POST_KEY
from muster.operators.graphs import page_rank, compute_tree_metrics
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.settings import PLAUSIBLE_DATES, Period
from muster.sources.scratch import materialize
from muster.sources.tables import ROSTER


def rank_influence(
    roster: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank per region on member-to-leader edges weighted by post count."""
    posts = (
        roster.select(*POST_KEY, "leader_id")
        .filter("member_id != leader_id")
        .dropna()
        .distinct()
    )
    edges = summarize(posts, [*MEMBER_KEY, "leader_id"], weight="count(*)")
    edges = materialize(edges.toDF("region", "source", "target", "weight"))
    return page_rank(edges, "region", iterations, damping).withColumnRenamed(
        "node", "member_id"
    )


def build_leader_lineage(roster: DataFrame, period: Period) -> DataFrame:
    """Build a hierarchy in which a member's parent led a workout they attended on their first day.

    A parent must have started strictly earlier, which prevents cycles. Ties go to the lowest leader
    id. Members without a parent are founders (root nodes).
    """
    posts = roster.filter("member_id IS NOT NULL").filter(in_period(period))
    first_meetings = materialize(
        summarize(posts, [*MEMBER_KEY, "leader_id"], met_on="min(bd_date)")
    )
    start_dates = summarize(first_meetings, MEMBER_KEY, debut="min(met_on)").toDF(
        "region", "leader_id", "debut"
    )
    # Order by meeting date, then prefer leaders who started before that date.
    eligible_leader = "if(debut < met_on, leader_id, NULL)"
    parents = summarize(
        skew_join(first_meetings, start_dates, ["region", "leader_id"]),
        MEMBER_KEY,
        parent=f"min(struct(met_on, {eligible_leader} IS NULL, {eligible_leader} AS id)).id",
    )
    return compute_tree_metrics(
        parents.toDF("region", "node", "parent"), "region"
    ).toDF(*MEMBER_KEY, "parent_id", "founder_id", "depth", "descendants")


def leader_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members by who attends the workouts they lead. Scores sum to 1 per region."""
    return rank_influence(ROSTER.read(spark, data_dir))


def leader_lineage(
    spark: SparkSession, data_dir: str, period: Period = PLAUSIBLE_DATES
) -> DataFrame:
    """Return the leader of each member's first workout, traced back to the region's founders."""
    return build_leader_lineage(ROSTER.read(spark, data_dir), period)
