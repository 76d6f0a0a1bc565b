"""The chat workspace's member and channel directories."""

from pyspark.sql import DataFrame

from muster.operators.grouping import summarize
from muster.operators.joins import skew_join


def flatten_accounts(accounts: DataFrame, *extra_fields: str) -> DataFrame:
    """Flatten accounts to one row each, with the chat display name as ``member``.

    Falls back to the real name if the display name is empty, but not if it is null.
    ``extra_fields`` lists additional profile fields to keep.
    """
    return accounts.selectExpr(
        "member_id",
        "region",
        "if(profile.display_name = '', real_name, profile.display_name) AS member",
        "real_name",
        "profile.real_name AS real_name_profile",
        "profile.email AS email",
        "deleted",
        *(f"profile.{field} AS {field}" for field in extra_fields),
    )


def deduplicate_channels_by_name(channels: DataFrame) -> DataFrame:
    """Keep the lowest ``site_id`` per region and channel name to prevent join fan-out."""
    return summarize(channels, ["region", "site"], site_id="min(site_id)")


def with_site_id(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``site_id`` by exact match on region and ``site`` name, or null if unmatched."""
    return skew_join(df, deduplicate_channels_by_name(channels), ["region", "site"])


def with_site_name(df: DataFrame, channels: DataFrame, how: str = "left") -> DataFrame:
    """Add the channel name by joining on region and ``site_id``. Private sites have no name."""
    return skew_join(
        df, channels.select("region", "site_id", "site"), ["region", "site_id"], how
    )
