"""Read and write UTF-8 CSV exports with headers: a single file, or a directory of files ordered by name.

Exports of any size are parsed with Spark's CSV reader. Files with line breaks inside quoted fields are not splittable,
so large multiline exports should be delivered as a directory. Line endings may be LF, CRLF or a mix of both.
"""

import csv
import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    lag,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    rlike,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from revlake import DataError
from revlake.domain import NULL_MARKERS
from revlake.functions import csv_text
from revlake.functions.numbers import coalesce_zero
from revlake.functions.parsing import null_if_marker
from revlake.operators.grouping import union_all
from revlake.session import materialize, run_concurrently, with_fixed_splits
from revlake.sources.files import HadoopFileSystem, escape_glob

RECORD_NO = "record_no"

_POSITION_COLUMNS = ("_file", "_split", "_place", "_first_place", "_size", "_before")

# Quotes are escaped by doubling, there is no other escape character, and surrounding whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Split metadata is about 200 bytes per split, including the path, so it can be broadcast for 128 TB in 128 MB splits.
_MAX_BROADCAST_SPLITS = 1_000_000

# Write one file per core for parallel reads, unless that would give each file fewer records than this.
_MIN_RECORDS_PER_FILE = 5_000


class ExportError(DataError):
    """The export cannot be loaded: it is missing, lacks a column or has no records."""


@dataclass(frozen=True)
class _Layout:
    """A group of files with the same header and reader options."""

    header: list[str]
    has_quoted_line_breaks: bool
    has_quoted_final_returns: bool
    paths: list[str]


def write_export(
    df: DataFrame, path: str, sort_column: str, has_fixed_tasks: bool = False
) -> None:
    """Write `df` as a new export, range-partitioned and sorted by `sort_column`, which is dropped from the output.

    Set `has_fixed_tasks` if `df` has the same partitions on every read, as a scan using `with_single_splits` does. If
    those partitions already cover disjoint ranges, the output files are renamed into sort order to avoid a shuffle.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(df.sparkSession, path)
    ranges = (
        _get_disjoint_ranges(df, sort_column)
        if has_fixed_tasks and not fs.exists(path)
        else []
    )
    if not ranges:
        df.orderBy(sort_column).drop(sort_column).write.options(**_DIALECT).csv(path)
        return

    temp_dir = f"{path.rstrip('/')}.{uuid.uuid4().hex}.draft"
    records_per_core = math.ceil(
        sum(partition.records for partition in ranges)
        / spark.sparkContext.defaultParallelism
    )
    writer = df.sortWithinPartitions(sort_column).drop(sort_column).write
    writer.options(
        **_DIALECT, maxRecordsPerFile=max(records_per_core, _MIN_RECORDS_PER_FILE)
    ).csv(temp_dir)
    partition_ranks = {partition.task: rank for rank, partition in enumerate(ranges)}
    for name in fs.names(temp_dir):
        if match := re.match(r"part-(\d+)-", name):
            fs.rename(
                f"{temp_dir}/{name}",
                f"{temp_dir}/range-{partition_ranks.get(int(match[1]), 0):05d}-{name}",
            )
    fs.rename(temp_dir, path)


def _get_disjoint_ranges(df: DataFrame, sort_column: str) -> list[Row]:
    """Return the ID (`task`) and row count (`records`) of each non-empty partition, ordered by `sort_column` range.

    Returns an empty list if any ranges overlap. Values are wrapped in a struct so nulls compare lowest, as in a sort.
    """
    sort_key = struct(sort_column)
    grouped = df.groupBy(spark_partition_id().alias("task"))
    ranges = grouped.agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        count("*").alias("records"),
    )
    overlaps = col("first") < lag("last").over(Window.orderBy("first", "last"))
    ranges = ranges.withColumn("overlaps", overlaps).orderBy("first", "last").collect()
    return [] if any(partition.overlaps for partition in ranges) else ranges


class CsvExport:
    """A validated CSV export. The constructor validates the files and counts their lines in a single scan."""

    def __init__(self, spark: SparkSession, path: str, expected_columns: Sequence[str]):
        self.spark = with_fixed_splits(spark)
        self.path = path.rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self.expected_columns = expected_columns
        if not HadoopFileSystem(spark, self.path).exists(self.path):
            raise ExportError(f"{self.path} does not exist.")

        file_groups = sorted(
            self._describe_files().collect(), key=lambda group: group.paths
        )
        self.line_count = sum(group.lines for group in file_groups)
        self._layouts = run_concurrently(spark, self._layout, file_groups)

        headers = [layout.header for layout in self._layouts] or [[]]
        missing = sorted(
            {
                column
                for column in expected_columns
                for header in headers
                if column not in header
            }
        )
        if missing:
            raise ExportError(f"{self.path} lacks the columns {', '.join(missing)}.")
        if not any(group.has_records for group in file_groups):
            raise ExportError(f"{self.path} has no records.")

    def records(self, null_markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
        """Return the records as string columns mapped by each file's header, with a 1-based `record_no`.

        The record number is the position within the split plus the precomputed row counts of all preceding splits.
        Splits are the same on every read, so records do not need to be shuffled or cached. Empty fields are always
        null. A record with more fields than its header fails the job that reads it.
        """
        markers = ["", *null_markers]
        splits_df = materialize(
            _split_sizes(union_all(self._read(layout) for layout in self._layouts))
        )
        records_df = union_all(self._named(layout, markers) for layout in self._layouts)
        can_broadcast = splits_df.count() <= _MAX_BROADCAST_SPLITS
        joined_df = records_df.join(
            broadcast(splits_df) if can_broadcast else splits_df,
            ["_file", "_split"],
            "left",
        )

        position = col("_place") - col("_first_place") + 1
        modified_error = raise_error(
            concat("_file", lit(" changed while it was being loaded."))
        )
        record_no = when(
            position.between(1, col("_size")), col("_before") + position
        ).otherwise(modified_error)
        return joined_df.select(record_no.alias(RECORD_NO), "*").drop(
            *_POSITION_COLUMNS
        )

    def _lines(self, path: str) -> DataFrame:
        return self.spark.read.text(path, lineSep="\n").select(
            col("value").alias("line"), *_position_columns()
        )

    def _describe_files(self) -> DataFrame:
        """Group non-blank files by layout and return one row per group, including the `paths` to read."""
        line = col("line")
        is_non_blank = _is_non_blank("line")
        bare_cr_count = csv_text.count_occurrences(line, "\r") - line.endswith(
            "\r"
        ).cast("int")
        has_open_quote = csv_text.count_occurrences(line, '"') % 2 == 1
        position_in_first_split = when(
            is_non_blank & (col("_split") == 0), col("_place")
        )
        return (
            self._lines(escape_glob(self.path))
            .groupBy("_file")
            .agg(
                F.sum(1 + bare_cr_count).alias("lines"),
                count_if(is_non_blank).alias("filled_lines"),
                min_by(xxhash64("line"), position_in_first_split).alias("header_hash"),
                bool_or(has_open_quote | (bare_cr_count > 0)).alias(
                    "has_quoted_line_breaks"
                ),
                bool_or(line.endswith('\r"') | line.endswith('\r"\r')).alias(
                    "has_quoted_final_returns"
                ),
            )
            .filter(col("filled_lines") > 0)
            .groupBy(
                "header_hash", "has_quoted_line_breaks", "has_quoted_final_returns"
            )
            .agg(
                F.sum(col("lines") - 1).alias("lines"),
                bool_or(col("filled_lines") > 1).alias("has_records"),
                sort_array(collect_list("_file")).alias("paths"),
            )
        )

    def _layout(self, file_group) -> _Layout:
        paths = [escape_glob(unquote(path)) for path in file_group.paths]
        header_line = (
            self._lines(paths[0])
            .filter(_is_non_blank("line") & (col("_split") == 0))
            .first()
            .line
        )
        header = next(csv.reader([header_line.partition("\r")[0]]))
        return _Layout(
            header,
            file_group.has_quoted_line_breaks,
            file_group.has_quoted_final_returns,
            paths,
        )

    def _read(self, layout: _Layout) -> DataFrame:
        """Read a layout's fields as `_0`, `_1`, etc., with position columns and the raw `_text` of malformed records.

        When the raw text is needed to distinguish a quoted carriage return from a line ending, an extra schema column
        forces a field count mismatch so that Spark populates `_text` for every record.
        """
        names = [
            f"_{index}"
            for index in range(len(layout.header) + layout.has_quoted_final_returns)
        ]
        schema = StructType(
            [StructField(name, StringType()) for name in [*names, "_text"]]
        )
        reader = self.spark.read.schema(schema).options(
            **_DIALECT, columnNameOfCorruptRecord="_text"
        )
        paths = layout.paths if len(self._layouts) > 1 else escape_glob(self.path)
        if not layout.has_quoted_line_breaks:
            return reader.csv(paths).select("*", *_position_columns())
        is_blank_line = col("_text").isNotNull() & ~_is_non_blank(
            concat_ws("", "_0", "_text")
        )
        return (
            reader.csv(paths, multiLine=True, lineSep="\n")
            .filter(~is_blank_line)
            .select("*", *_position_columns())
        )

    def _named(self, layout: _Layout, null_markers: Sequence[str]) -> DataFrame:
        """Read a layout's records with column names from the header, plus position columns."""
        text = btrim("_text", lit("\r\n"))
        num_cols = len(layout.header)
        width = coalesce(
            array_size(csv_text.split_fields(text)),
            lit(num_cols + layout.has_quoted_final_returns),
        )
        ends_with_quoted_cr = coalesce(text.endswith('\r"'), lit(False))

        def clean_field(index: int) -> Column:
            """Strip the CR of a CRLF, which the multiline reader leaves on the last field, and convert null markers."""
            field = col(f"_{index}")
            if layout.has_quoted_line_breaks:
                has_line_ending = (
                    field.endswith("\r")
                    & (col("_width") == index + 1)
                    & ~ends_with_quoted_cr
                )
                field = when(has_line_ending, left(field, length(field) - 1)).otherwise(
                    field
                )
            return null_if_marker(field, null_markers)

        extra_fields_error = raise_error(
            concat("_file", lit(" has a record with more fields than its header."))
        )
        indices = {
            name: i
            for i, name in enumerate(
                _resolve_column_names(layout.header, self.expected_columns)
            )
        }
        names = [
            *self.expected_columns,
            *(name for name in indices if name not in self.expected_columns),
        ]
        df = self._read(layout).withColumn("_width", width)
        return df.select(
            *(clean_field(indices[name]).alias(name) for name in names),
            when(col("_width") > num_cols, extra_fields_error)
            .otherwise(col("_file"))
            .alias("_file"),
            "_split",
            "_place",
        )


def _position_columns() -> list[Column]:
    """Return columns that locate a scanned row: path (`_file`), split offset (`_split`) and row counter (`_place`)."""
    return [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_place"),
    ]


def _is_non_blank(text: str | Column) -> Column:
    return rlike(text, lit(r"[^\x00-\x20]"))


def _split_sizes(df: DataFrame) -> DataFrame:
    """Return each split's first row ID (`_first_place`), row count (`_size`) and preceding row count (`_before`)."""
    splits_df = df.groupBy("_file", "_split").agg(
        count("*").alias("_size"), F.min("_place").alias("_first_place")
    )
    window = Window.orderBy(_natural_sort_key("_file"), "_file", "_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return splits_df.withColumn("_before", coalesce_zero(F.sum("_size").over(window)))


def _natural_sort_key(path_column: str) -> Column:
    """Build a sort key that zero-pads each number in a path to 20 digits, so 'part-9' sorts before 'part-10'."""
    return regexp_replace(
        regexp_replace(path_column, "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20})", "$1"
    )


def _resolve_column_names(
    header: Sequence[str], expected_columns: Sequence[str]
) -> list[str]:
    """Return the header names, appending the position to extra columns with blank or case-insensitively equal names."""
    used_names = {
        "",
        RECORD_NO,
        *_POSITION_COLUMNS,
        *(name.lower() for name in expected_columns),
    }
    names = []
    for position, name in enumerate(header, start=1):
        is_expected = name in expected_columns and name not in names
        names.append(
            name
            if is_expected or name.lower() not in used_names
            else f"{name}_{position}"
        )
        used_names.add(names[-1].lower())
    return names
