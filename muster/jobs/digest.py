"""Weekly (Sunday) job that builds one digest per site leader, listing members to follow up with."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    size,
    when,
)

from muster.jobs.fact import store_fact
from muster.jobs.outbox import build_messages, build_region_summaries, outbox_table
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.plans.engagement.attention import (
    flag_lapsed_and_idle_members,
    list_home_site_leaders,
)
from muster.plans.fact.attendance import FactSources
from muster.settings import HOME_SITE_WEEKS, RUN_DATE, THRESHOLDS, Thresholds
from muster.sources.scratch import create_scratch_folder
from muster.sources.store import publish
from muster.sources.tables import SITE_LEADERS

_LEADER_KEY = ["region", "leader_id"]
_GREETING = "Hello %s, here is this week's news about the members of your site."
_LAPSED_HEADING = "Not seen lately, and worth a message:"
_IDLE_HEADING = "Coming regularly, and due to lead:"


def _format_section(heading: str, entries_col: str) -> Column:
    return when(size(entries_col) > 0, concat_ws("\n- ", lit(heading), entries_col))


def compose_digests(members: DataFrame, site_leaders: DataFrame) -> DataFrame:
    """Build one digest per home site leader of members flagged by `flag_lapsed_and_idle_members`.

    A leader of several sites gets one digest. A site's members are listed for each of its leaders.
    """
    last_lead_expr = "nvl(days_since_lead || ' days since last Q', 'no Q yet')"
    flagged = members.filter("is_lapsed OR is_idle").selectExpr(
        "region",
        "home_site",
        "member",
        "member_id",
        "is_lapsed",
        f"if(is_lapsed, member, member || ' (' || {last_lead_expr} || ')') AS entry",
    )
    agg_template = "sort_array(collect_list(struct(member, member_id, entry)) FILTER (WHERE {})).entry"
    entries_by_leader = summarize(
        skew_join(
            flagged,
            list_home_site_leaders(site_leaders),
            ["region", "home_site"],
            "inner",
        ),
        _LEADER_KEY,
        lapsed=agg_template.format("is_lapsed"),
        idle=agg_template.format("NOT is_lapsed"),
    )
    leader_names = summarize(site_leaders, _LEADER_KEY, leader_name="min(leader_name)")
    message = concat_ws(
        "\n\n",
        format_string(_GREETING, coalesce("leader_name", lit("site leader"))),
        _format_section(_LAPSED_HEADING, "lapsed"),
        _format_section(_IDLE_HEADING, "idle"),
    )
    return (
        entries_by_leader.join(leader_names, _LEADER_KEY, "left")
        .withColumnRenamed("leader_id", "recipient_id")
        .select(
            "region",
            "recipient_id",
            "leader_name",
            "lapsed",
            "idle",
            message.alias("message"),
        )
    )


def queue_digests(
    fact: DataFrame,
    site_leaders: DataFrame,
    output_dir: str,
    run_date: date,
    thresholds: Thresholds = THRESHOLDS,
    homes: DataFrame | None = None,
) -> DataFrame:
    """Publish the digests and summary for the run date, and queue them in the outbox.

    The summary has one row per leader. A rerun replaces the messages for that run date.
    ``homes`` supplies the home sites if ``fact`` does not include them.
    """
    digests = compose_digests(
        flag_lapsed_and_idle_members(fact, run_date, thresholds, homes), site_leaders
    )
    digests = publish(digests, output_dir, f"digests/{run_date}")
    digests_with_counts = digests.selectExpr(
        "*", "recipient_id AS subject", "bigint(size(lapsed) + size(idle)) AS items"
    )
    leader_summary = digests_with_counts.select(
        "region", "recipient_id", "leader_name", "items"
    )
    publish(leader_summary, output_dir, f"digest_summary/{run_date}")

    messages = build_messages(digests_with_counts, "digest", run_date, run_date)
    summaries = build_region_summaries(messages, fact, "digests", run_date)
    outbox = outbox_table(fact.sparkSession, output_dir)
    existing = outbox.read().filter(
        (col("kind") == "digest") & (col("run_date") == run_date)
    )
    outbox.merge(
        summaries.unionByName(messages.select(summaries.columns)),
        deletes=skew_join(existing, messages, outbox.key, "anti"),
    )
    return digests


def weekly_digest_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    thresholds: Thresholds = THRESHOLDS,
    home_weeks: int = HOME_SITE_WEEKS,
) -> DataFrame:
    """Rebuild the fact table, find lapsed and idle members, and queue a digest per site leader.

    The job aborts if the rebuild fails, so digests are never built from stale data.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    fact = store_fact(
        FactSources.read(spark, data_dir), output_dir, run_date, home_weeks
    )
    leaders = SITE_LEADERS.read(spark, data_dir)
    return queue_digests(
        fact.attendance(), leaders, output_dir, run_date, thresholds, fact.homes()
    )
