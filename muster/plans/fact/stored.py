"""Storage layout and schema of the attendance fact table.

There is a single fact table. A rebuild overwrites it; a refresh or a correction merges into it.
Home sites are stored per member and joined at read time, so a change of home site does not rewrite
a member's history.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from muster.functions.dates import MONTH_KEY
from muster.plans.fact.home_sites import with_home_site
from muster.sources import files
from muster.sources.store import StoredTable

# Each workout has one date. Including it in the key allows date filter pushdown through merges.
FACT_KEY = ["workout_id", "member_id", "bd_date"]
WORKOUT_KEY = ["workout_id"]

_ROW_SCHEMA = (
    "workout_id string, member_id string, region string, source string, member string,"
    " site string, site_id string, bd_date date, pax_count int, fng_count int, achievement string,"
    " points string, lead_flag boolean, ruck_flag boolean, qsource_flag boolean,"
    " blackops_flag boolean, forge_flag boolean, standard_flag boolean, year_num int,"
    " month_num int, day_num int, iso_year int, iso_week int, month_name string,"
    " day_of_week string, report_text string, first_batch int"
)
_HOME_SCHEMA = "region string, member_id string, home_site string"
_LABEL_TIME_FORMAT = "%m%dT%H%M%S.%f"


@dataclass(frozen=True)
class Batch:
    """A full or incremental load of all data that arrived before ``until``."""

    number: int
    until: datetime

    @property
    def label(self) -> str:
        return f"batch-{self.number}-until-{self.until.year:04d}{self.until:{_LABEL_TIME_FORMAT}}"

    @classmethod
    def from_label(cls, label: str) -> "Batch":
        _, number, _, until = label.split("-")
        return cls(int(number), datetime.strptime(until, f"%Y{_LABEL_TIME_FORMAT}"))


class StoredFact:
    """The fact table stored in ``folder``. Its ``rows`` include the report text and ``first_batch``.

    A batch writes its home sites under its own label, then writes its rows. That labelled write
    commits the batch, so an interrupted batch is never visible to readers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = files.join(folder, "attendance_fact")
        location = files.join(self._folder, "rows")
        self.rows = StoredTable(
            spark,
            location,
            _ROW_SCHEMA,
            FACT_KEY,
            partition_by=MONTH_KEY,
            cluster_by=WORKOUT_KEY,
        )

    def last_batch(self) -> Batch | None:
        label = self.rows.last_label()
        return Batch.from_label(label) if label else None

    def next_batch(self, until: datetime) -> Batch:
        last = self.last_batch()
        return Batch(last.number + 1 if last else 1, until)

    def home_sites(self, batch: Batch) -> StoredTable:
        location = files.join(self._folder, "home_sites", batch.label)
        return StoredTable(self.spark, location, _HOME_SCHEMA)

    def attendance(self) -> DataFrame:
        """Read the fact rows without home sites. Raise ``FileNotFoundError`` if no table exists."""
        if not self.rows.exists():
            raise FileNotFoundError(f"No fact has been stored in {self._folder}.")
        return self.rows.read()

    def homes(self) -> DataFrame:
        """Read the home sites from the latest batch."""
        return self.home_sites(self.last_batch()).read()

    def read(self) -> DataFrame:
        """Read the fact rows joined with ``home_site`` from the latest batch."""
        return with_home_site(self.attendance(), self.homes()).select(
            *self.rows.struct().fieldNames(), "home_site"
        )
