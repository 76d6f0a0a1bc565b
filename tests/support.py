"""Test helpers for writing small source tables and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from muster.sources.store import StoredTable

_TEXT = pa.string()
_COUNT = pa.int32()
_FLAG = pa.bool_()
_DAY, _TIME = pa.date32(), pa.timestamp("us")
_PROFILE = pa.struct(
    dict.fromkeys(["display_name", "real_name", "email", "status_text"], _TEXT)
)
_WORKOUT = dict(
    region=_TEXT,
    ao=_TEXT,
    bd_date=_DAY,
    q=_TEXT,
    coq=_TEXT,
    pax_count=_COUNT,
    fng_count=_COUNT,
)
SCHEMAS = {
    "backblasts": dict(
        backblast_id=pa.int64(),
        **_WORKOUT,
        fngs=_TEXT,
        backblast=_TEXT,
        posted_at=_TIME,
    ),
    "bd_attendance": dict(
        user_id=_TEXT,
        region=_TEXT,
        ao_id=_TEXT,
        bd_date=_DAY,
        q_user_id=_TEXT,
        recorded_at=_TIME,
    ),
    "attendance_view": dict(pax=_TEXT, region=_TEXT, ao=_TEXT, bd_date=_DAY),
    "beatdown_info": _WORKOUT,
    "region_dbs": dict(db_name=_TEXT),
    "member_list": dict(
        id=_TEXT, region=_TEXT, real_name=_TEXT, deleted=_FLAG, profile=_PROFILE
    ),
    "channel_list": dict(id=_TEXT, region=_TEXT, name=_TEXT, is_archived=_FLAG),
    "site_qs": dict(ao=_TEXT, region=_TEXT, site_q=_TEXT, user_id=_TEXT),
    "achievement_list": dict(list_pos=pa.int64(), code=_TEXT, name=_TEXT, verb=_TEXT),
    "awarded_table": dict(pax_id=_TEXT),
    "q_fixes": dict(pax=_TEXT, region=_TEXT, bd_date=_DAY),
    "schedule_pages": dict(
        page_id=pa.int64(), region=_TEXT, url=_TEXT, fetched_at=_TIME, html=_TEXT
    ),
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write source table rows to a Parquet file. Omitted fields are null."""
    flag_fields = {
        column: _FLAG for row in rows for column in row if column.endswith("_awarded")
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema({**SCHEMAS[name], **flag_fields})),
        temp_path,
    )
    temp_path.rename(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``data_dir``. Omitted tables are empty."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).fieldNames()
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted on non-float columns so rounding cannot affect the order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_key_mask = [not pa.types.is_floating(dtype) for dtype in table.schema.types]
    return sorted(
        rows,
        key=lambda row: [
            (v is None, v) for v, is_key in zip(row, sort_key_mask) if is_key
        ],
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""

    def get_fields(table: pa.Table) -> list[tuple]:
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert get_fields(result) == get_fields(
        expected
    ), f"{get_fields(result)} != {get_fields(expected)}"
    assert_same_rows(to_sorted_tuples(result), to_sorted_tuples(expected))


class SimulatedInterruption(Exception):
    """Raised to simulate a job being interrupted mid-run."""


@contextmanager
def stopping_at_write(number: int, after: bool = False) -> Iterator[None]:
    """Raise `SimulatedInterruption` before (or ``after``) the block's nth `StoredTable` write."""
    write_counter = count(1)
    original_save = StoredTable._save

    def save_or_interrupt(*args) -> None:
        should_interrupt = next(write_counter) == number
        if after or not should_interrupt:
            original_save(*args)
        if should_interrupt:
            raise SimulatedInterruption

    with patch.object(StoredTable, "_save", save_or_interrupt):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` before execution."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_initial_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans
