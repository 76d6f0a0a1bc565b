"""Versioned result tables with atomic writes.

Each write goes to a new numbered folder of plain Parquet and is committed by its ``_SUCCESS``
marker. Files are never overwritten or deleted, so a table stays readable during a write and after
a failed one. Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from muster.operators.grouping import top_n_per_group
from muster.operators.joins import clustered_join, skew_join
from muster.operators.partitioning import (
    repartition_by_size,
    is_broadcastable,
    prevent_large_broadcast,
)
from muster.sources import files

# Compact once this many change sets are active. If they reach this fraction of the snapshot's size,
# rewrite the whole table instead, which keeps the rewrite cost proportional to the changes.
_MAX_CHANGE_SETS = 16
_MAX_CHANGED_SHARE = 0.25
_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|changes|since(?P<first>\d{8}))(?:-(?P<label>.+))?"
)
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_WRITE_OPTIONS = {
    _SUCCESS_MARKER_OPTION: True,
    "compression": "zstd",
    # Keep long repeated values dictionary-encoded, so report text is not stored once per attendee.
    "parquet.dictionary.page.size": 32 << 20,
}


@dataclass(frozen=True)
class Version:
    """A full snapshot, or a change set covering versions ``first`` through ``number``."""

    folder: str
    number: int
    first: int
    is_full: bool
    label: str | None


def _all_versions(spark: SparkSession, location: str) -> Iterator[Version]:
    """Yield all versions, newest first, from a single directory listing."""
    for m in filter(
        None,
        map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            reversed(files.list_names(spark, location)),
        ),
    ):
        number = int(m["number"])
        first = int(m["first"] or m["number"])
        yield Version(
            files.join(location, m[0]), number, first, m["kind"] == "full", m["label"]
        )


def _is_complete(spark: SparkSession, version: Version) -> bool:
    return files.exists(spark, files.join(version.folder, "_SUCCESS"))


def latest_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version under ``location``, or None."""
    return next(
        (v for v in _all_versions(spark, location) if _is_complete(spark, v)), None
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def next_folder(
    spark: SparkSession, location: str, kind: str = "full", label: str | None = None
) -> str:
    """Return the next version folder under ``location``, skipping numbers used by failed writes."""
    number = next((version.number for version in _all_versions(spark, location)), 0) + 1
    return files.join(location, f"{number:08d}-{kind}" + (f"-{label}" if label else ""))


@contextmanager
def new_version(
    spark: SparkSession, location: str, label: str | None = None
) -> Iterator[str]:
    """Yield a new version folder and atomically commit all tables in it if the block succeeds."""
    folder = next_folder(spark, location, label=label)
    yield folder
    files.write_bytes(spark, files.join(folder, "_SUCCESS"), b"")


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table: the latest snapshot with subsequent change sets applied by ``key``.

    A merge writes only changed rows, regardless of table size, and a read opens a bounded number
    of change sets, regardless of table age. A write with a ``label``, such as a batch ID, is
    idempotent: repeating it is a no-op. ``cluster_by`` is a subset of the key shared by small
    groups of adjacent rows, which stay co-located when large change sets are applied.
    """

    spark: SparkSession
    location: str
    schema: StructType | str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the current rows, isolated from later writes. Empty before the first write."""
        active_versions = self._current()
        dfs = [
            self._scan(version.folder) for version in active_versions if version.is_full
        ]
        change_sets = [version for version in active_versions if not version.is_full]
        if change_sets:
            changes = self._scan_changes(change_sets)
            dfs = [self._unchanged(df, changes) for df in dfs]
            if len(change_sets) > 1:
                changes = self._latest(changes)
            dfs.append(changes.filter("NOT _deleted").select(self._columns()))
        if not dfs:
            return create_empty_df(self.spark, self.schema)
        return reduce(DataFrame.unionByName, dfs).select(self._columns())

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table contents with ``df``."""
        if not self.has(label):
            writer = self._typed(df).write.partitionBy(*self.partition_by)
            self._save(writer, "full", label)

    @contextmanager
    def replacing(self, df: DataFrame, label: str | None = None) -> Iterator[DataFrame]:
        """Stage ``df`` as a new snapshot, yield its rows, and commit if the block succeeds."""
        with new_version(self.spark, self.location, label) as folder:
            writer = self._typed(df).write.partitionBy(*self.partition_by)
            writer.options(**_WRITE_OPTIONS).option(
                _SUCCESS_MARKER_OPTION, False
            ).parquet(folder)
            yield self._scan(folder)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        label: str | None = None,
        compact: bool = True,
    ) -> None:
        """Atomically apply ``upserts`` and delete the keys in ``deletes``.

        Keys must be unique across both inputs. For many consecutive merges with no reads in between,
        pass ``compact=False`` and call `compact` once at the end.
        """
        if not self.key:
            raise ValueError(f"The table at {self.location} has no key to merge by.")
        if self.has(label):
            return
        changes = self._typed(upserts).withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.key).to(self.struct())
            changes = changes.union(tombstones.withColumn("_deleted", lit(True)))
        self._save(changes.write, "changes", label)
        if compact:
            self.compact()

    def insert(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` with new keys, leaving existing rows unchanged."""
        self.merge(self.absent(df))

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        # The table grows without bound, so never broadcast it.
        return (
            skew_join(df, self.read().hint("merge"), self.key, "anti")
            if self.exists()
            else df
        )

    def struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def exists(self) -> bool:
        return latest_version(self.spark, self.location) is not None

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and any(
            version.label == label and _is_complete(self.spark, version)
            for version in _all_versions(self.spark, self.location)
        )

    def last_label(self) -> str | None:
        """Return the most recently committed label, or None."""
        versions = _all_versions(self.spark, self.location)
        return next(
            (v.label for v in versions if v.label and _is_complete(self.spark, v)), None
        )

    def superseded(self) -> list[str]:
        """List folders not needed by new readers or restarts, for a retention policy to delete."""
        active_versions = self._current()
        label = self.last_label()
        return sorted(
            version.folder
            for version in _all_versions(self.spark, self.location)
            if active_versions
            and version.number < active_versions[-1].number
            and version not in active_versions
            if label is None or version.label != label
        )

    def _save(self, writer: DataFrameWriter, kind: str, label: str | None) -> None:
        writer.options(**_WRITE_OPTIONS).parquet(
            next_folder(self.spark, self.location, kind, label)
        )

    def _current(self) -> list[Version]:
        """Return active versions, oldest first, skipping compacted ones without accessing them."""
        active_versions = []
        for version in _all_versions(self.spark, self.location):
            is_compacted = (
                active_versions and version.number >= active_versions[0].first
            )
            if not is_compacted and _is_complete(self.spark, version):
                active_versions.insert(0, version)
                if version.is_full:
                    break
        return active_versions

    def compact(self) -> None:
        """Compact change sets or rewrite the table once ``_MAX_CHANGE_SETS`` are active."""
        active_versions = self._current()
        change_sets = [version for version in active_versions if not version.is_full]
        if len(change_sets) < _MAX_CHANGE_SETS:
            return
        change_sizes = [
            files.total_bytes(self.spark, version.folder) for version in change_sets
        ]
        snapshot_size = sum(
            files.total_bytes(self.spark, v.folder)
            for v in active_versions
            if v.is_full
        )
        if sum(change_sizes) >= _MAX_CHANGED_SHARE * snapshot_size:
            self.replace(self.read().hint("rebalance", *self.partition_by))
            return
        # Compact the newer half, plus each preceding change set no larger than all later ones
        # combined. This keeps write amplification logarithmic.
        start_index = len(change_sets) // 2
        while start_index and change_sizes[start_index - 1] <= sum(
            change_sizes[start_index:]
        ):
            start_index -= 1
        compacted = self._latest(self._scan_changes(change_sets[start_index:]))
        self._save(compacted.write, f"since{change_sets[start_index].first:08d}", None)

    def _unchanged(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        if self.cluster_by and not is_broadcastable(changes):
            return clustered_join(df, changes, self.key, self.cluster_by, "anti")
        return skew_join(df, prevent_large_broadcast(changes), self.key, "anti")

    def _latest(self, changes: DataFrame) -> DataFrame:
        changes = (
            repartition_by_size(changes, self.cluster_by)
            if self.cluster_by
            else changes
        )
        latest_changes = top_n_per_group(changes, self.key, [desc("_file")], places=1)
        return latest_changes.select(*self._columns(), "_deleted")

    def _columns(self) -> list[str]:
        return self.struct().fieldNames()

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(self._columns()).to(self.struct())

    def _scan(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def _scan_changes(self, change_sets: list[Version]) -> DataFrame:
        """Read change sets, adding each row's source path as ``_file``. Paths sort by version."""
        schema = StructType(list(self.struct())).add("_deleted", "boolean")
        changes = self.spark.read.schema(schema).parquet(
            *(v.folder for v in change_sets)
        )
        return changes.selectExpr("*", "_metadata.file_path AS _file")


def publish(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Replace the table ``name`` in ``output_dir`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, files.join(output_dir, name), df.schema)
    table.replace(df)
    return table.read()


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest committed version of a table written by `publish`."""
    location = files.join(output_dir, name)
    latest = latest_version(spark, location)
    if latest is None:
        raise FileNotFoundError(f"There is no table at {location}.")
    if not latest.is_full:
        raise ValueError(
            f"The table at {location} has merged changes; open it as a StoredTable."
        )
    return spark.read.parquet(latest.folder)
