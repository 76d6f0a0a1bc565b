"""Source table definitions: explicit schemas and mappings to canonical column names.

The data directory stores each table as ``<name>.parquet``, either a file or a folder. Once a table
has been landed there, its latest committed landing is read instead. Each table is a union of all
regions; ``region`` identifies the row's source database or chat workspace.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from muster.sources import files
from muster.sources.store import latest_version


@dataclass(frozen=True)
class Source:
    name: str
    schema: StructType | str
    renames: Mapping[str, str] = field(default_factory=dict)
    arrival: str | None = None
    landing: str | None = None

    def location(self, spark: SparkSession, data_dir: str) -> str:
        latest_landing = self.landing and latest_version(
            spark, landing_folder(data_dir, self.landing)
        )
        return self._within(latest_landing.folder if latest_landing else data_dir)

    def write(self, df: DataFrame, folder: str) -> None:
        """Append ``df`` to this table in the uncommitted landing at ``folder``."""
        df.write.mode("append").parquet(self._within(folder), compression="zstd")

    def read_raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its source column names."""
        return spark.read.schema(self.schema).parquet(self.location(spark, data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with canonical column names."""
        return self.adopt(self.read_raw(spark, data_dir))

    def stream(
        self, spark: SparkSession, feed_dir: str, batch_bytes: int | None
    ) -> DataFrame:
        """Stream the Parquet files that arrive in ``feed_dir``, oldest first.

        Each micro-batch reads up to ``batch_bytes`` but at least one file. None means no limit.
        """
        options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return self.adopt(
            spark.readStream.schema(self.schema).options(**options).parquet(feed_dir)
        )

    def adopt(self, raw_df: DataFrame) -> DataFrame:
        """Rename this table's source columns in ``raw_df`` to their canonical names."""
        return raw_df.withColumnsRenamed(dict(self.renames))

    def _within(self, folder: str) -> str:
        return files.join(folder, f"{self.name}.parquet")


def landing_folder(data_dir: str, landing: str) -> str:
    """Return the root folder for the versions of a group of tables landed together."""
    return files.join(data_dir, "landings", landing)


REPORTS = Source(
    "backblasts",
    "backblast_id bigint, region string, ao string, bd_date date, q string, coq string,"
    " pax_count int, fng_count int, fngs string, backblast string, posted_at timestamp_ntz",
    {"ao": "site", "backblast": "report_text"},
    arrival="posted_at",
    landing="databases",
)
ROSTER = Source(
    "bd_attendance",
    "user_id string, region string, ao_id string, bd_date date, q_user_id string,"
    " recorded_at timestamp_ntz",
    {"user_id": "member_id", "ao_id": "site_id", "q_user_id": "leader_id"},
    arrival="recorded_at",
    landing="databases",
)
NAMED_POSTS = Source(
    "attendance_view",
    "pax string, region string, ao string, bd_date date",
    {"ao": "site"},
    landing="databases",
)
WORKOUTS = Source(
    "beatdown_info",
    "region string, ao string, bd_date date, q string, coq string, pax_count int, fng_count int",
    {"ao": "site"},
    landing="databases",
)
DATABASES = Source(
    "region_dbs", "db_name string", {"db_name": "region"}, landing="databases"
)
ACCOUNTS = Source(
    "member_list",
    "id string, region string, real_name string, deleted boolean,"
    " profile struct<display_name: string, real_name: string, email: string, status_text: string>",
    {"id": "member_id"},
    landing="chat",
)
CHANNELS = Source(
    "channel_list",
    "id string, region string, name string, is_archived boolean",
    {"id": "site_id", "name": "site"},
    landing="chat",
)
SITE_LEADERS = Source(
    "site_qs",
    "ao string, region string, site_q string, user_id string",
    {"ao": "site", "site_q": "leader_name", "user_id": "leader_id"},
    landing="lists",
)
CATALOGUE = Source(
    "achievement_list",
    "list_pos bigint, code string, name string, verb string",
    landing="lists",
)
CORRECTIONS = Source(
    "q_fixes",
    "pax string, region string, bd_date date",
    {"pax": "member"},
    landing="lists",
)
WIDE_LEDGER = Source("awarded_table", "pax_id string", landing="lists")
PAGES = Source(
    "schedule_pages",
    "page_id bigint, region string, url string, fetched_at timestamp_ntz, html string",
)

# Tables present in every regional database, and manually maintained tables.
REGIONAL_TABLES = (REPORTS, ROSTER, NAMED_POSTS, WORKOUTS)
MANUAL_TABLES = (SITE_LEADERS, CATALOGUE, CORRECTIONS, WIDE_LEDGER)

# Tables derived during ingestion: all regions ever extracted, report provenance, flattened accounts.
REGION_NUMBERS = Source(
    "region_numbers", "region string, region_no bigint", landing="databases"
)
REPORT_REGISTER = Source(
    "report_register",
    "backblast_id bigint, source_no bigint, first_pull int",
    landing="databases",
)
MEMBERS = Source(
    "members",
    "member_id string, region string, member string, real_name string, real_name_profile string,"
    " email string, deleted boolean, display_name string, status_text string",
    landing="chat",
)

AWARDED_SUFFIX = "_awarded"


def wide_ledger(columns: Iterable[str]) -> Source:
    """Return the award ledger source with the member ID and a flag per ``<code>_awarded`` column."""
    flags = [
        StructField(name, BooleanType())
        for name in columns
        if name.endswith(AWARDED_SUFFIX)
    ]
    return replace(
        WIDE_LEDGER, schema=StructType([StructField("pax_id", StringType()), *flags])
    )


def read_wide_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-format ledger of announced awards.

    The schema gains a column whenever an award code is first announced, so flag column names are
    inferred from the file while their types are declared explicitly.
    """
    columns = spark.read.parquet(WIDE_LEDGER.location(spark, data_dir)).columns
    return wide_ledger(columns).read(spark, data_dir)
