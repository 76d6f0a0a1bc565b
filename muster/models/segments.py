"""Segment members with k-means on the weekdays they attend and how often they lead."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from muster.functions.dates import in_period
from muster.keys import MEMBER_KEY
from muster.operators.grouping import summarize
from muster.plans.fact.roster import distinct_posts
from muster.settings import AWARD_YEAR, Period
from muster.sources.scratch import materialize, create_scratch_folder
from muster.sources.store import publish
from muster.sources.tables import ROSTER

_MIN_POSTS = 5
_DAY_SHARE_COLUMNS = [f"{day}_share" for day in "mon tue wed thu fri sat sun".split()]
HABIT_FEATURES = [*_DAY_SHARE_COLUMNS, "lead_share"]


def build_habit_features(roster: DataFrame, year: int) -> DataFrame:
    """Compute weekday shares and lead share for members with enough posts in ``year``."""
    return summarize(
        distinct_posts(roster.filter(in_period(Period.calendar_year(year)))),
        MEMBER_KEY,
        posts="count(*)",
        **{
            name: f"avg(int(weekday(bd_date) = {day}))"
            for day, name in enumerate(_DAY_SHARE_COLUMNS)
        },
        lead_share="avg(int(lead_flag))",
    ).filter(col("posts") >= _MIN_POSTS)


def with_segments(features_df: DataFrame, n_segments: int) -> DataFrame:
    """Add ``segment`` by clustering across all regions. ``features_df`` is read several times."""
    if features_df.isEmpty():
        return features_df.withColumn("segment", lit(0))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*HABIT_FEATURES))
    )
    # Only the row solver handles having fewer distinct feature vectors than clusters.
    estimator = KMeans(
        k=n_segments,
        predictionCol="segment",
        maxIter=40,
        tol=1e-3,
        seed=1,
        solver="row",
    )
    return estimator.fit(vectors_df).transform(vectors_df).drop("features")


def member_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = AWARD_YEAR,
    n_segments: int = 5,
) -> DataFrame:
    """Assign each regular member to a segment, and publish each segment's size and centroid."""
    output_dir = output_dir or create_scratch_folder(spark)
    features_df = materialize(build_habit_features(ROSTER.read(spark, data_dir), year))
    members = publish(
        with_segments(features_df, n_segments), output_dir, "member_segments"
    )
    mean_exprs = {name: f"avg({name})" for name in HABIT_FEATURES}
    segment_profiles = summarize(members, ["segment"], members="count(*)", **mean_exprs)
    publish(segment_profiles, output_dir, "models/segments")
    return members.select(*MEMBER_KEY, "posts", "lead_share", "segment")
