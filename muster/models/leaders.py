"""Leader recommendations for filling gaps in a site's sign-up calendar.

A member's score at a site is their expected number of leads there: their time-decayed post count at
the site multiplied by their lead rate there. That rate is their share of leads at the site,
smoothed towards their share across all sites.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from muster.functions.dates import in_period
from muster.keys import MEMBER_KEY
from muster.models.storage import publish_metrics
from muster.operators.grouping import summarize, top_n_per_group
from muster.operators.joins import skew_join
from muster.plans.fact.roster import distinct_posts
from muster.settings import HELD_OUT_WEEKS, Period
from muster.sources.scratch import create_scratch_folder
from muster.sources.store import publish
from muster.sources.tables import ROSTER

_MODEL_NAME = "leader_suggestions"
_SITE_KEY = ["region", "site_id"]
_ACTIVE_DAYS = 56
_HALF_LIFE_DAYS = 60
# Smoothing strength: the prior lead share carries the weight of this many observed posts.
_PRIOR_POSTS = 5
_PRIOR_LEAD_SHARE = 0.1


def compute_decayed_history(roster: DataFrame, cutoff: date) -> DataFrame:
    """Fit the model: time-decayed ``posts`` and ``leads`` per site and member up to ``cutoff``."""
    age_days = f"datediff(DATE '{cutoff}', bd_date)"
    weight = f"pow(0.5, {age_days} / {_HALF_LIFE_DAYS})"
    return summarize(
        distinct_posts(roster.filter(col("bd_date") <= cutoff)),
        [*_SITE_KEY, "member_id"],
        posts=f"sum({weight})",
        leads=f"sum(if(lead_flag, {weight}, 0))",
        active=f"min({age_days}) < {_ACTIVE_DAYS}",
    )


def _smoothed_lead_share(leads: str, posts: str, prior: object) -> str:
    return f"({leads} + {_PRIOR_POSTS} * {prior}) / ({posts} + {_PRIOR_POSTS})"


def _get_active_members(history: DataFrame) -> DataFrame:
    lead_share = f"round({_smoothed_lead_share('sum(leads)', 'sum(posts)', _PRIOR_LEAD_SHARE)}, 9)"
    members = summarize(history, MEMBER_KEY, readiness=lead_share, active="any(active)")
    return members.filter("active").drop("active")


def suggest_leaders(history: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` active members by score for each active site.

    Only members who have posted at a site are scored for it. The members with the region's highest
    smoothed lead share (``readiness``) rank below them as fallbacks, with negative scores, so that
    even a site with few attendees gets a full list.
    """
    members = _get_active_members(history)
    sites = history.filter("active").select(_SITE_KEY).distinct()
    attendees = skew_join(
        skew_join(history, sites, _SITE_KEY, "semi"), members, MEMBER_KEY, "inner"
    )
    expected_leads = (
        f"round(posts * {_smoothed_lead_share('leads', 'posts', 'readiness')}, 9)"
    )
    top_members = top_n_per_group(
        members, ["region"], [desc("readiness"), "member_id"], places
    )
    fallbacks = skew_join(sites, top_members, ["region"])
    candidate_key = [*_SITE_KEY, "member_id"]
    candidates = attendees.selectExpr(
        *candidate_key, f"{expected_leads} AS score"
    ).union(fallbacks.selectExpr(*candidate_key, "readiness - 1 AS score"))
    max_scores = summarize(candidates, candidate_key, score="max(score)")
    ranked = top_n_per_group(
        max_scores, _SITE_KEY, [desc("score"), "member_id"], places
    )
    return ranked.select(*_SITE_KEY, "place", "member_id", "score")


def evaluate_suggestions(
    suggestions: DataFrame, history: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row with the hit count and the number of hits expected from a random baseline.

    A hit is a suggested member who led at the site in ``holdout``.
    """
    members = _get_active_members(history)
    actuals = (
        holdout.filter("member_id = leader_id")
        .select(*_SITE_KEY, "member_id")
        .distinct()
    )
    pool_sizes = summarize(members, ["region"], pool="count(*)")
    site_suggestions = summarize(
        suggestions, _SITE_KEY, suggested="collect_list(member_id)"
    )
    leaders = skew_join(
        skew_join(actuals, members, MEMBER_KEY, "semi"),
        site_suggestions,
        _SITE_KEY,
        "inner",
    )
    return summarize(
        skew_join(leaders, pool_sizes, ["region"]),
        [],
        hits="count_if(array_contains(suggested, member_id))",
        random_hits="nvl(sum(size(suggested) / pool), 0)",
    )


def leader_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HELD_OUT_WEEKS,
    places: int = 3,
) -> DataFrame:
    """Suggest ``places`` likely leaders for each active site, based on posts before ``period``."""
    output_dir = output_dir or create_scratch_folder(spark)
    roster = ROSTER.read(spark, data_dir)
    history = compute_decayed_history(roster, period.first - timedelta(days=1))
    history = publish(history, output_dir, f"models/{_MODEL_NAME}")
    suggestions = publish(suggest_leaders(history, places), output_dir, _MODEL_NAME)
    holdout = roster.filter(in_period(period))
    publish_metrics(
        evaluate_suggestions(suggestions, history, holdout), output_dir, _MODEL_NAME
    )
    return suggestions
