"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count, cycle
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from revlake.domain import CUSTOMERS, FEEDBACKS, SUBSCRIPTIONS, Source
from revlake.sources.warehouse import TableVersion, Warehouse


def _text(source: Source) -> list[tuple[str, pa.DataType]]:
    return [(column, pa.string()) for column in source.columns]


_ORDER_FIELDS = [("row_order", pa.int64())]
_CHANGE_FIELDS = [("change_no", pa.int64()), ("delivered_on", pa.date32())]
_FILE_FIELDS = [("file_id", pa.int64()), ("delivered_on", pa.date32())]
SCHEMAS = {
    "raw_customers": pa.schema(_ORDER_FIELDS + _text(CUSTOMERS)),
    "raw_subscriptions": pa.schema(_ORDER_FIELDS + _text(SUBSCRIPTIONS)),
    "raw_feedbacks": pa.schema(_ORDER_FIELDS + _text(FEEDBACKS)),
    "customer_updates": pa.schema(_CHANGE_FIELDS + _text(CUSTOMERS)),
    "subscription_updates": pa.schema(_CHANGE_FIELDS + _text(SUBSCRIPTIONS)),
    "landing_files": pa.schema(
        _FILE_FIELDS
        + [(name, pa.string()) for name in ("source_name", "file_name", "content")]
    ),
}


class Outage(Exception):
    """A simulated job failure."""


class FlakyWarehouse(Warehouse):
    """A warehouse that fails every other commit while `is_flaky` is set, leaving rows written but uncommitted."""

    is_flaky = False

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._fails_next = defaultdict(lambda: cycle([True, False]))

    def commit(self, name: str, version: TableVersion) -> None:
        if self.is_flaky and next(self._fails_next[name]):
            raise Outage(name)
        super().commit(name, version)


def retry_until_done(job: Callable[[], object]) -> int:
    """Retry `job` after each simulated failure and return the number of retries."""
    for retries in count():
        try:
            job()
            return retries
        except (Outage, StreamingQueryException) as exc:
            if "Outage" not in repr(exc) + str(exc) or retries > 50:
                raise


def sample_dir(scale_factor: str) -> str:
    """The folder of the sample extracts at a scale such as 'sf0.01'. Without them, the test is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample extracts")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an extract from partial rows. The first column defaults to the row number and the others to null."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ],
        schema,
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_extracts(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all six extracts as Parquet, using an empty table for any that are not provided."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet",
            row_group_size=100,
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each extract registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ by `tolerance`."""
    actual_table, expected_table = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual_table) == _column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        matches = all(
            _is_close(left, right, tolerance)
            for left, right in zip(actual_row, expected_row)
        )
        assert matches, f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    tz_naive_rows = (
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(
        tz_naive_rows,
        key=lambda row: (
            _sort_key([v for v in row if not isinstance(v, float)]),
            _sort_key(row),
        ),
    )


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        ("", 0) if value is None else (type(value).__name__, value) for value in row
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
