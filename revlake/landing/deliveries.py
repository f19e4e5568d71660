"""Validation and parsing of delivered files.

Files are processed row by row without a shuffle, and a malformed file gets a status instead of raising an error. The
input has the columns `file_id`, `source_name`, `file_name` and `content`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    transform,
    transform_values,
    when,
)

from revlake import DataError
from revlake.domain import SOURCES, Source
from revlake.functions import csv_text
from revlake.functions.parsing import null_if_marker
from revlake.operators.grouping import union_all

OK = "ok"
MISSING_COLUMNS = "missing_columns"
OVERLONG_RECORD = "overlong_record"

_MAX_FILES_IN_ERROR = 5


class DeliveryError(DataError):
    """Raised when delivered files fail validation."""


def inspect_headers(files: DataFrame) -> DataFrame:
    """Add each file's `header`, `status` and `missing_columns`. Only the header is parsed."""
    content = col("content")
    expected_columns = coalesce(
        *(
            when(col("source_name") == source.name, lit(sorted(source.columns)))
            for source in SOURCES
        )
    )
    files_with_headers = (
        files.withColumn("content", csv_text.strip_byte_order_mark(content))
        .withColumn("header", csv_text.parse_header(content))
        .withColumn("absent", array_except(expected_columns, "header"))
    )
    has_missing_columns = content.isNotNull() & (F.size("absent") > 0)
    status = (
        when(isnull("absent"), "unknown_source")
        .when(content.isNull(), "missing")
        .when(has_missing_columns, MISSING_COLUMNS)
        .when(csv_text.is_header_only(content), "empty")
        .otherwise(OK)
    )
    missing_names = when(has_missing_columns, array_join("absent", ","))
    return files_with_headers.withColumns(
        {"status": status, MISSING_COLUMNS: missing_names}
    ).drop("absent")


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the files whose status is not `ok`, with any missing columns."""
    invalid_files = inspect_headers(files).filter(col("status") != OK)
    return invalid_files.select(
        "file_id", "source_name", "file_name", "status", MISSING_COLUMNS
    )


def require_ok_status(inspected_files: DataFrame, listed_in: str | None = None) -> None:
    """Raise `DeliveryError` unless every file has status `ok`.

    The error counts the invalid files, describes the first few, and refers to the table `listed_in` for the full list.
    """
    invalid_files = inspected_files.filter(col("status") != OK).select(
        "file_id", "status", MISSING_COLUMNS
    )
    sample_rows = invalid_files.orderBy("file_id").take(_MAX_FILES_IN_ERROR)
    if sample_rows:
        details = (
            f"file {row.file_id}: {row.status} {row.missing_columns or ''}".strip()
            for row in sample_rows
        )
        table_hint = f" (all are in the table {listed_in})" if listed_in else ""
        raise DeliveryError(
            f"{invalid_files.count()} files cannot be loaded{table_hint}: {'; '.join(details)}"
        )


def split(files: DataFrame) -> DataFrame:
    """Run `inspect_headers`, then add each `ok` file's data `records` and the count with excess fields, `overlong`."""
    raw_records = when(col("status") == OK, csv_text.split_records(col("content")))
    records = transform(
        F.filter(raw_records, lambda _, index: index > 0), csv_text.split_fields
    )
    overlong_records = F.filter(
        "records", lambda fields: F.size(fields) > F.size("header")
    )
    return (
        inspect_headers(files)
        .withColumn("records", records)
        .withColumn("overlong", array_size(overlong_records))
    )


def find_rejected_files(files: DataFrame, loaded_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the files rejected by a load, each with its `reason`. `loaded_dfs` holds the output of `read`.

    Files are not fully reparsed: an `ok` file that has data but loaded no rows must have a record with too many fields.
    """
    has_record = F.size(csv_text.extract_first_records(col("content"), 2)) > 1
    reason = when(col("status") != OK, col("status")).when(has_record, OVERLONG_RECORD)
    candidate_files = inspect_headers(files).select(
        "file_id",
        "source_name",
        "file_name",
        explode(array(reason)).alias("reason"),
        MISSING_COLUMNS,
    )
    loaded_file_ids = union_all(
        records.filter(col("record_no") == 1).select("file_id")
        for records in loaded_dfs
    )
    return candidate_files.filter(col("reason").isNotNull()).join(
        loaded_file_ids, "file_id", "anti"
    )


def count_lines_and_records(files: DataFrame) -> DataFrame:
    """Compare each `ok` file's data line count with its record count. Blank lines and quoted newlines cause gaps."""
    counts = split(files).filter(col("status") == OK)
    counts = counts.select(
        "file_id",
        (csv_text.line_count(col("content")) - 1).alias("source_row_count"),
        F.size("records").cast("long").alias("record_count"),
        col("overlong").cast("long").alias("overlong_records"),
    )
    return counts.withColumn(
        "counts_match", col("source_row_count") == col("record_count")
    )


def read(files: DataFrame, source: Source) -> DataFrame:
    """Parse a source's accepted files, mapping fields to the source's columns using each file's own header.

    Non-null values in unexpected columns go into the `extra_columns` map, so schema drift from added columns neither
    loses data nor changes the output schema.
    """
    accepted_records = when(col("overlong") == 0, col("records"))
    return _map_fields_to_columns(
        split(_filter_by_source(files, source)), accepted_records, source
    )


def preview_records(files: DataFrame, source: Source, size: int = 5) -> DataFrame:
    """Return the first `size` records of each of a source's `ok` files. Later records are ignored, valid or not."""
    raw_records = when(
        col("status") == OK,
        F.slice(csv_text.extract_first_records(col("content"), size + 1), 2, size),
    )
    return _map_fields_to_columns(
        inspect_headers(_filter_by_source(files, source)),
        transform(raw_records, csv_text.split_fields),
        source,
    )


def _filter_by_source(files: DataFrame, source: Source) -> DataFrame:
    return files.filter(col("source_name") == source.name)


def _map_fields_to_columns(
    files: DataFrame, records: Column, source: Source
) -> DataFrame:
    """Explode `records` into rows, mapping fields to columns by header name. Column indices are resolved per file.

    To exclude a file, set its `records` to null. A filter would be pushed down and cause files to be parsed twice.
    """
    expected_columns = lit(list(source.columns))
    extra_names = array_except("header", expected_columns)

    def get_indices(names: Column) -> Column:
        return transform(
            names, lambda name: array_position("header", name).cast("int") - 1
        )

    def parse_field(index: Column) -> Column:
        return null_if_marker(csv_text.unquote(get("fields", index)))

    index_columns = {
        "places": get_indices(expected_columns),
        "extra_places": map_from_arrays(extra_names, get_indices(extra_names)),
    }
    exploded_df = files.withColumns(index_columns).select(
        "*", posexplode(records).alias("at", "fields")
    )
    extra_values = transform_values("extra_places", lambda _, index: parse_field(index))
    return exploded_df.select(
        "file_id",
        (col("at").cast("long") + 1).alias("record_no"),
        *(
            parse_field(col("places")[i]).alias(column)
            for i, column in enumerate(source.columns)
        ),
        map_filter(extra_values, lambda _, value: value.isNotNull()).alias(
            "extra_columns"
        ),
        "file_name",
    )
