"""Member clustering by co-attendance, and site similarity by shared members."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from muster.keys import MEMBER_KEY, POST_KEY
from muster.operators.graphs import connected_components
from muster.operators.grouping import summarize
from muster.operators.joins import clustered_join, skew_join
from muster.operators.overlap import find_overlapping_sets
from muster.operators.partitioning import NARROW_TASK_FILE_BYTES, repartition_by_size
from muster.sources.scratch import materialize
from muster.sources.tables import ROSTER

_GROUP_KEY = ["region", "party"]


def _group_by_identical_attendance(
    posts: DataFrame, min_shared_workouts: int
) -> DataFrame:
    """Group members with identical attendance into a ``party``, keyed by the lowest member id.

    Members of a group are all companions of each other, so one can represent the rest. This avoids
    a pairwise explosion among members who only attend the same large events. Attendance is compared
    by post count and a 128-bit fingerprint. Members with too few posts to have a companion each get
    their own group.
    """
    fingerprints = summarize(
        posts,
        MEMBER_KEY,
        habit=f"""struct(count(*) AS posts,
                         bit_xor(xxhash64(site_id, bd_date)) AS first_half,
                         bit_xor(xxhash64(bd_date, site_id)) AS second_half,
                         if(count(*) < {min_shared_workouts}, member_id, NULL) AS loner)""",
    )
    groups = summarize(
        fingerprints, ["region", "habit"], party="min(member_id)", party_size="count(*)"
    )
    return skew_join(fingerprints, groups, ["region", "habit"]).selectExpr(
        *MEMBER_KEY, "party", "party_size", "habit.posts"
    )


def find_circles(
    roster: DataFrame,
    min_shared_workouts: int = 5,
    min_share: Fraction = Fraction(1, 3),
) -> DataFrame:
    """Cluster members into circles, the connected components of the companion graph.

    Two members are companions if they attended at least ``min_shared_workouts`` workouts together,
    and those make up at least ``min_share`` of each member's posts.
    """
    posts = repartition_by_size(
        roster.select(POST_KEY).dropna(), MEMBER_KEY, NARROW_TASK_FILE_BYTES
    ).distinct()
    posts = materialize(posts.sortWithinPartitions(*MEMBER_KEY, "site_id"))
    members = materialize(_group_by_identical_attendance(posts, min_shared_workouts))
    representatives = members.filter(
        f"member_id = party AND posts >= {min_shared_workouts}"
    )
    representative_keys = representatives.select(MEMBER_KEY)
    group_posts = clustered_join(
        posts,
        representative_keys,
        MEMBER_KEY,
        MEMBER_KEY,
        "inner",
        NARROW_TASK_FILE_BYTES,
    )
    companion_pairs = materialize(
        find_overlapping_sets(
            materialize(group_posts),
            scope="region",
            owner="member_id",
            element=["site_id", "bd_date"],
            min_share=min_share,
            min_common=min_shared_workouts,
        )
    )

    symmetric_pairs = companion_pairs.selectExpr(
        "region", "stack(2, a, b, b, a) AS (party, member_id)"
    )
    neighbors = skew_join(
        symmetric_pairs, representatives.select(*MEMBER_KEY, "party_size"), MEMBER_KEY
    )
    neighbor_counts = summarize(neighbors, _GROUP_KEY, outside="sum(party_size)")
    edges = companion_pairs.selectExpr(
        "struct(region, a AS id) AS a", "struct(region, b AS id) AS b"
    )
    components = connected_components(edges).selectExpr(
        "node.region", "node.id AS party", "component.id AS component"
    )
    assignments = skew_join(
        skew_join(members, components, _GROUP_KEY), neighbor_counts, _GROUP_KEY
    ).selectExpr(
        *MEMBER_KEY,
        "coalesce(component, party) AS circle_id",
        "party_size - 1 + nvl(outside, 0) AS companions",
    )
    circle_key = ["region", "circle_id"]
    with_sizes = skew_join(
        assignments,
        summarize(assignments, circle_key, circle_size="count(*)"),
        circle_key,
    )
    return with_sizes.select(*MEMBER_KEY, "circle_id", "circle_size", "companions")


def find_similar_sites(
    roster: DataFrame, min_overlap: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find site pairs per region whose member sets have Jaccard similarity >= ``min_overlap``."""
    site_members = materialize(
        roster.select("region", "site_id", "member_id").dropna().distinct()
    )
    pairs = find_overlapping_sets(
        site_members, "region", "site_id", ["member_id"], min_overlap
    )
    meets_threshold = (
        f"common * {min_overlap.denominator} >= either * {min_overlap.numerator}"
    )
    return pairs.filter(meets_threshold).selectExpr(
        "region", "a AS site_a", "b AS site_b", "common / either AS overlap"
    )


def workout_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members who regularly work out together, including single-member circles."""
    return find_circles(ROSTER.read(spark, data_dir))


def approx_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sites attended by largely the same members.

    An approximation would suffice, but members visit so few sites that the exact result is cheaper.
    """
    return find_similar_sites(ROSTER.read(spark, data_dir))
