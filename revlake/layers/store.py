"""Jobs that overwrite silver and gold tables in the warehouse, adding audit timestamps and reporting row counts."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from revlake.domain import CUSTOMERS, DATE_FORMATS, SUBSCRIPTIONS, Source
from revlake.layers import silver
from revlake.layers.bronze import RUN_ID
from revlake.operators.grouping import union_all
from revlake.quality.warnings import count_discarded_values
from revlake.run import Run
from revlake.sources.extracts import ROW_ORDER
from revlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROCESSED_AT = "_processed_at"
GENERATED_AT = "_gold_generated_at"

SILVER_WARNINGS = "warnings_silver"


def write_silver(
    warehouse: Warehouse,
    source: Source,
    bronze_df: DataFrame,
    run: Run,
    order_col: str = ROW_ORDER,
    repair_customer_ids: bool = False,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> dict[str, int]:
    """Overwrite a source's silver table, keeping lineage and extra columns except the run id.

    Returns the job's row counts. Counts of cleaned rows are collected through observations during the write.
    """
    observations = {}
    if source is CUSTOMERS:
        df = silver.customers(
            bronze_df, run.as_of, order_col, date_formats, is_stored=True
        )
    elif source is SUBSCRIPTIONS:
        observations["active_rows"] = Observation()
        df = silver.subscriptions(
            bronze_df, run.as_of, order_col, date_formats, is_stored=True
        )
        df = df.observe(
            observations["active_rows"], count_if("is_active").alias("rows")
        )
    else:
        observations = {
            "no_customer": Observation(),
            "scores_out_of_range": Observation(),
        }
        df = silver.feedbacks(
            bronze_df,
            order_col,
            repair_customer_ids,
            date_formats,
            *observations.values(),
            is_stored=True
        )

    output_df = df.drop(RUN_ID).withColumn(PROCESSED_AT, lit(run.started_at))
    rows_written = warehouse.replace(source.silver_table, output_df, **run.notes).rows
    counts = {"rows_read": bronze_df.count(), "rows_written": rows_written}
    counts |= {
        name: observation.get["rows"] for name, observation in observations.items()
    }
    log.info("%s: %s", source.silver_table, counts)
    return counts


def write_warnings(
    warehouse: Warehouse,
    bronze_dfs: Mapping[Source, DataFrame],
    run: Run,
    order_col: str = ROW_ORDER,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> None:
    """Overwrite the warnings table with the dates and scores discarded by cleaning, and log counts per column."""
    discarded = union_all(
        count_discarded_values(df, source, order_col, date_formats)
        for source, df in bronze_dfs.items()
    )
    if warehouse.replace(
        SILVER_WARNINGS, discarded, **run.notes
    ).rows and log.isEnabledFor(logging.WARNING):
        counts_df = (
            warehouse.read(SILVER_WARNINGS)
            .groupBy("table_name", "column_name", "warning")
            .sum("row_count")
        )
        for row in sorted(counts_df.collect()):
            log.warning("%s.%s: %s in %d rows", *row)


def write_gold(
    warehouse: Warehouse, name: str, df: DataFrame, run: Run
) -> dict[str, int]:
    """Overwrite a gold table and return the job's row count."""
    output_df = df.withColumn(GENERATED_AT, lit(run.started_at))
    counts = {"rows_written": warehouse.replace(name, output_df, **run.notes).rows}
    log.info("%s: %s", name, counts)
    return counts
