"""Bronze layer: raw export records stored as strings, with lineage columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from revlake.domain import Source
from revlake.quality.suites import validate
from revlake.quality.warnings import unknown_categories
from revlake.run import Run
from revlake.session import run_concurrently
from revlake.sources.csv_export import CsvExport
from revlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_ID = "_dag_run_id"


def with_lineage(df: DataFrame, source_file: str | Column, run: Run) -> DataFrame:
    """Add lineage columns for the ingestion timestamp, source file name and run ID."""
    return df.withColumns(
        {
            "_ingested_at": lit(run.started_at),
            "_source_file": lit(source_file),
            RUN_ID: lit(run.run_id),
        }
    )


def quality_table_name(source: Source) -> str:
    """Return the name of the table holding the latest quality report for a source's bronze table."""
    return f"quality_{source.bronze_table}"


def warnings_table(source: Source) -> str:
    """Return the name of the table listing the values that triggered the quality report's domain warnings."""
    return f"warnings_{source.bronze_table}"


def load(
    warehouse: Warehouse,
    source: Source,
    export_path: str,
    run: Run,
    null_markers: Sequence[str] | None = None,
) -> None:
    """Overwrite a source's bronze table with its export. An invalid export raises before anything is written.

    `null_markers` overrides the source's default null markers.
    """
    export = CsvExport(warehouse.spark, export_path, source.columns)
    bronze_df = with_lineage(
        export.records(source.null_markers if null_markers is None else null_markers),
        export.name,
        run,
    )
    version = warehouse.replace(
        source.bronze_table, bronze_df, **run.notes, source_lines=export.line_count
    )
    log.info(
        "%s: %d source lines, %d rows loaded",
        source.bronze_table,
        export.line_count,
        version.rows,
    )


def run_quality_checks(
    warehouse: Warehouse, source: Source, run: Run, is_gated: bool = False
) -> None:
    """Write the quality and unknown-category reports for a stored bronze table, unless they are up to date.

    `is_gated` is recorded in the reports' metadata and indicates whether a failed error-level check stops this run.
    """
    bronze_df = warehouse.read(source.bronze_table)
    bronze_version = warehouse.version(source.bronze_table).number
    report_builders = {
        quality_table_name(source): validate,
        warnings_table(source): unknown_categories,
    }

    def write_report(table: str) -> None:
        if warehouse.notes(table).get("checked") != bronze_version:
            warehouse.replace(
                table,
                report_builders[table](bronze_df, source),
                **run.notes,
                checked=bronze_version,
                is_gated=is_gated,
            )

    run_concurrently(warehouse.spark, write_report, report_builders)
