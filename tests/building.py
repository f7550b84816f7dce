"""Helpers for building small test inputs. All names, ids and amounts in the tests are synthetic."""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidebook.sources.landed import DROP_FILES, LANDED_TABLES, LandedTable
from tidebook.sources.store import Draft, Store

LOADED_AT = "2025-01-01 00:00:00"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_struct(data_type):
        return {
            field.name: _coerce_value(field_value, field.type)
            for field, field_value in zip(data_type, value)
        }
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    return value


def make_arrow_table(
    schema: str | LandedTable, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. Dates, timestamps and decimals may be given as strings."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(getattr(schema, "schema", schema))
    )
    records = (
        (
            {"loaded_at": LOADED_AT, **row}
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row))
        )
        for row in rows
    )
    return pa.Table.from_pylist(
        [
            {f.name: _coerce_value(row.get(f.name), f.type) for f in arrow_schema}
            for row in records
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str | LandedTable, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from literal rows; see `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        StructType.fromDDL(getattr(schema, "schema", schema)),
    )


def write_input_tables(folder, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write the given rows as landed tables and return the directory. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in LANDED_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table.name, [])), table.path(str(folder))
        )
    return str(folder)


def make_file_rows(
    path: str, arrived_at: str, *lines: Sequence[str | None]
) -> list[tuple]:
    """Build the `drop_files` rows for one file, one row per line."""
    return [
        (path, arrived_at, line_number, list(cells))
        for line_number, cells in enumerate(lines, start=1)
    ]


def make_file_lines_df(spark: SparkSession, *files: list[tuple]) -> DataFrame:
    """Create a `drop_files` DataFrame from the rows of several files."""
    return make_df(spark, DROP_FILES, [line for file in files for line in file])


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values (tuples for multiple columns), converting decimals to floats and dates to strings."""

    def normalize(value):
        return (
            float(value)
            if isinstance(value, Decimal)
            else str(value) if isinstance(value, date) else value
        )

    selected_df = df.select(*columns) if columns else df
    rows = [tuple(map(normalize, row)) for row in selected_df.collect()]
    rows.sort(
        key=lambda row: [
            (value is not None, value if not isinstance(value, list) else str(value))
            for value in row
        ]
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_reads(
    spark: SparkSession, *tables: str
) -> Iterator[dict[str, Accumulator]]:
    """Count the rows Spark reads from the given landed tables or from the given stored tables' data directories."""
    counts = {table: spark.sparkContext.accumulator(0) for table in tables}
    original_read = LandedTable.read
    original_scan = Store.scan

    def with_row_counter(df: DataFrame, table_names: Iterable[str]) -> DataFrame:
        counter = next((counts[name] for name in table_names if name in counts), None)
        return (
            df.where(
                F.udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()()
            )
            if counter
            else df
        )

    def read_landed(table, *args):
        return with_row_counter(original_read(table, *args), [table.name])

    def scan_stored(store, schema, folders):
        return with_row_counter(
            original_scan(store, schema, folders),
            (folder.split("/")[0] for folder in folders),
        )

    with mock.patch.object(LandedTable, "read", read_landed), mock.patch.object(
        Store, "scan", scan_stored
    ):
        yield counts


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def logged_in_as(spark: SparkSession, user: str) -> Iterator[None]:
    """Temporarily set the session's current user, as a multi-user SQL service does."""
    current_user = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.CurrentUserContext"
    ).CURRENT_USER()
    current_user.set(user)
    try:
        yield
    finally:
        current_user.remove()


class SimulatedCrash(RuntimeError):
    """A mid-job failure injected by a test."""


@contextmanager
def crashing_on(table: str, after_writes: int = 0) -> Iterator[None]:
    """Inject and expect a crash on writing `table`, after `after_writes` successful writes, once the data is on disk."""
    original_write = Draft._write
    write_counter = itertools.count()

    def write_then_crash(draft, name, *args):
        result = original_write(draft, name, *args)
        if name == table and next(write_counter) >= after_writes:
            raise SimulatedCrash(name)
        return result

    with mock.patch.object(Draft, "_write", write_then_crash), pytest.raises(
        Exception, match=table
    ):
        yield
