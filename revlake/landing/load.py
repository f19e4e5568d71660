"""Loading delivered files into the warehouse."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from revlake.domain import SOURCES, Source
from revlake.landing import deliveries
from revlake.layers.bronze import with_lineage
from revlake.run import Run
from revlake.session import run_concurrently
from revlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_FILES_TABLE = "refused_files"
INVALID_FILES_TABLE = "unfit_files"


def delivery_table_name(source: Source) -> str:
    """Return the bronze table name for a source's deliveries, which are stored separately from its full export."""
    return f"bronze_delivered_{source.name}"


def build_bronze_rows(files: DataFrame, source: Source, run: Run) -> DataFrame:
    """Parse a source's accepted files and add lineage columns."""
    return with_lineage(deliveries.read(files, source), col("file_name"), run).drop(
        "file_name"
    )


def validate_files(warehouse: Warehouse, files: DataFrame, run: Run) -> None:
    """Overwrite `unfit_files` with the invalid files (e.g. missing, empty or lacking columns), then raise if any."""
    warehouse.replace(
        INVALID_FILES_TABLE, deliveries.find_invalid_files(files), **run.notes
    )
    deliveries.require_ok_status(
        warehouse.read(INVALID_FILES_TABLE), listed_in=INVALID_FILES_TABLE
    )


def load_deliveries(
    warehouse: Warehouse,
    files: DataFrame,
    run: Run,
    sources: Sequence[Source] = SOURCES,
) -> None:
    """Overwrite each source's bronze delivery table from `files`, and `refused_files` with the rejected files."""

    def load_source(source: Source) -> DataFrame:
        warehouse.replace(
            delivery_table_name(source),
            build_bronze_rows(files, source, run),
            **run.notes,
        )
        return warehouse.read(delivery_table_name(source))

    is_excluded_source = col("source_name").isin(
        [source.name for source in SOURCES if source not in sources]
    )
    in_scope_files = files.filter(~coalesce(is_excluded_source, lit(False)))
    loaded_dfs = run_concurrently(warehouse.spark, load_source, sources)
    warehouse.replace(
        REJECTED_FILES_TABLE,
        deliveries.find_rejected_files(in_scope_files, loaded_dfs),
        **run.notes,
    )
    if rejected_count := warehouse.version(REJECTED_FILES_TABLE).rows:
        log.warning(
            "%d delivered files could not be read; the table %s says why",
            rejected_count,
            REJECTED_FILES_TABLE,
        )
