"""Daily pipeline that builds ten bronze, silver and gold tables from three CSV exports.

Each table records the run that wrote it. Retrying with the same run id skips the tables that run has already
completed, while a new run id rebuilds everything.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame

from revlake.domain import DATE_FORMATS, SOURCES, Source
from revlake.layers import bronze
from revlake.layers.store import (
    SILVER_WARNINGS,
    write_gold,
    write_silver,
    write_warnings,
)
from revlake.layers.tables import (
    CHURN_TABLE,
    FEEDBACK_METRICS_TABLE,
    GOLD_TABLES,
    MRR_TABLE,
    WIDE_TABLE,
    StoredLayers,
)
from revlake.operators.grouping import union_all
from revlake.quality.checks import OnError, enforce_checks, is_failed_error
from revlake.run import Run
from revlake.session import run_concurrently
from revlake.sources.csv_export import RECORD_NO
from revlake.sources.warehouse import Warehouse


def full_refresh(
    source_dir: str,
    warehouse: Warehouse,
    as_of: date | None = None,
    run_id: str | None = None,
    on_error: OnError = OnError.RAISE,
    started_at: datetime | None = None,
    repair_customer_ids: bool = False,
    null_markers: Sequence[str] | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> Run:
    """Load, validate and transform `customers.csv`, `subscriptions.csv` and `feedbacks.csv` from `source_dir`.

    `as_of` defaults to today in UTC. Unless `on_error` is 'report', a failed error check stops the run before any
    silver table is touched. `null_markers` replace the usual spellings of a missing value; an empty field always is
    one. `date_formats` may be mixed within a column.
    """
    on_error = OnError(on_error)
    run = begin_attempt(warehouse, Run.start(as_of, run_id, started_at))
    run_concurrently(
        warehouse.spark,
        lambda source: ingest(
            source_dir, warehouse, source, run, on_error, null_markers
        ),
        SOURCES,
    )
    bronze_dfs = {source: warehouse.read(source.bronze_table) for source in SOURCES}
    transform(bronze_dfs, warehouse, run, RECORD_NO, repair_customer_ids, date_formats)
    return run


def begin_attempt(warehouse: Warehouse, run: Run) -> Run:
    """Write a start marker for a new attempt and return `run` with that attempt number."""
    run_dir = f"{warehouse.root}/_runs/id={quote(run.run_id, safe='')}"
    attempt = 1 + sum(
        name.endswith(".started") for name in warehouse.files.names(run_dir)
    )
    warehouse.files.publish_text(
        f"{run_dir}/{attempt}.started", run.started_at.isoformat()
    )
    return replace(run, attempt=attempt)


def ingest(
    source_dir: str,
    warehouse: Warehouse,
    source: Source,
    run: Run,
    on_error: OnError = OnError.RAISE,
    null_markers: Sequence[str] | None = None,
) -> DataFrame:
    """Check one export, load it into bronze, enforce the quality gate on the stored table and return its report.

    An export that was or would be blocked by the quality gate is reloaded on retry, since it may have been corrected.
    """
    is_gated = OnError(on_error) is OnError.RAISE
    report_table = bronze.quality_table_name(source)

    def fails_quality_gate() -> bool:
        gate_applies = warehouse.exists(report_table) and (
            is_gated or warehouse.notes(report_table).get("is_gated")
        )
        return (
            gate_applies
            and not warehouse.read(report_table).filter(is_failed_error()).isEmpty()
        )

    if not run.wrote(warehouse.notes(source.bronze_table)) or fails_quality_gate():
        bronze.load(
            warehouse, source, f"{source_dir}/{source.export_name}", run, null_markers
        )
    bronze.run_quality_checks(warehouse, source, run, is_gated)
    enforce_checks(warehouse.read(report_table), on_error)
    return warehouse.read(report_table)


def transform(
    bronze_dfs: Mapping[Source, DataFrame],
    warehouse: Warehouse,
    run: Run,
    order_column: str,
    repair_customer_ids: bool = False,
    date_formats: Sequence[str] = DATE_FORMATS,
    warn: bool = True,
) -> None:
    """Build the silver and gold tables from bronze data, using `order_column` to order record versions.

    Every gold table is computed from stored tables, so cleaning and the wide join run only once. If `warn` is set,
    values discarded during cleaning are written to the warnings table.
    """

    def build_silver(source: Source) -> None:
        if not run.wrote(warehouse.notes(source.silver_table)):
            write_silver(
                warehouse,
                source,
                bronze_dfs[source],
                run,
                order_column,
                repair_customer_ids,
                date_formats,
            )

    def build_layers() -> None:
        run_concurrently(warehouse.spark, build_silver, SOURCES)
        build_gold(warehouse, run)

    def build_warnings() -> None:
        if warn and not run.wrote(warehouse.notes(SILVER_WARNINGS)):
            write_warnings(warehouse, bronze_dfs, run, order_column, date_formats)

    run_concurrently(warehouse.spark, lambda job: job(), [build_layers, build_warnings])


def build_gold(warehouse: Warehouse, run: Run, again: bool = False) -> None:
    """Build the gold tables that `run` has not yet written, or rebuild all four if `again` is set."""

    def build_table(name: str) -> None:
        if again or not run.wrote(warehouse.notes(name)):
            write_gold(warehouse, name, GOLD_TABLES[name](StoredLayers(warehouse)), run)

    build_table(WIDE_TABLE)
    run_concurrently(
        warehouse.spark, build_table, [MRR_TABLE, CHURN_TABLE, FEEDBACK_METRICS_TABLE]
    )


def read_warnings(warehouse: Warehouse) -> DataFrame:
    """Return all warnings from the latest run: unknown categories, unparseable dates and discarded scores."""
    return union_all(
        map(warehouse.read, [*map(bronze.warnings_table, SOURCES), SILVER_WARNINGS])
    )
