"""Home site assignment: the regular site a member attended most in the lookback window."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from muster.functions.kinds import at_regular_site
from muster.keys import MEMBER_KEY
from muster.operators.grouping import summarize
from muster.operators.joins import scoped_join
from muster.settings import UNKNOWN_SITE


def is_home_site_eligible(run_date: date, home_weeks: int) -> Column:
    """Match fact rows at a regular site in the last ``home_weeks`` weeks or after ``run_date``."""
    cutoff_date = run_date - timedelta(weeks=home_weeks)
    # Redundant with the date filter, but enables partition pruning on the stored fact table.
    partition_filter = expr(
        f"100 * year_num + month_num >= {100 * cutoff_date.year + cutoff_date.month}"
    )
    return (col("bd_date") > cutoff_date) & partition_filter & at_regular_site()


def choose_home_sites(visits: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the ``site`` with the most ``posts`` per group, breaking ties by ascending name.

    Rows with a null site are not counted. A group with only such rows is kept as 'unknown'.
    """
    top_site_sql = "min(struct(-posts AS fewest, site)) FILTER (WHERE site IS NOT NULL)"
    return summarize(
        visits,
        group_cols,
        home_site=f"coalesce(({top_site_sql}).site, '{UNKNOWN_SITE}')",
        home_posts=f"coalesce(-({top_site_sql}).fewest, 0)",
        recent_posts="sum(if(site IS NULL, 0, posts))",
    )


def find_home_sites(fact: DataFrame, run_date: date, home_weeks: int) -> DataFrame:
    """Return the ``home_site`` of each member who has one. Only recent rows are read."""
    recent_posts = fact.filter(is_home_site_eligible(run_date, home_weeks))
    visits = summarize(recent_posts, [*MEMBER_KEY, "site"], posts="count(*)")
    return choose_home_sites(visits, MEMBER_KEY).select(*MEMBER_KEY, "home_site")


def with_home_site(df: DataFrame, home_sites: DataFrame) -> DataFrame:
    """Add the member's ``home_site`` from `find_home_sites`, defaulting to 'unknown'."""
    return scoped_join(df, home_sites, *MEMBER_KEY).fillna({"home_site": UNKNOWN_SITE})
