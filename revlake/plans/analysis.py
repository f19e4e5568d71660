"""Analysis pipeline that writes all reports from a single snapshot of the stored layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from revlake.layers.tables import StoredLayers
from revlake.operators.grouping import union_all
from revlake.reports.charts import REPORTS, RESHAPED_REPORTS
from revlake.session import run_concurrently
from revlake.sources.warehouse import Warehouse


def save_reports(warehouse: Warehouse) -> DataFrame:
    """Overwrite each report table and return the `row_count` for each `report_name`.

    All query plans are pinned to the current layer versions before any is executed, so a concurrent refresh cannot
    make the reports inconsistent.
    """
    layers = StoredLayers(warehouse)

    def write_reports(reports: dict[str, DataFrame]) -> None:
        run_concurrently(
            warehouse.spark,
            lambda item: warehouse.replace(*item, run_id=layers.run_id),
            reports.items(),
        )

    write_reports(
        {name: build_report(layers) for name, build_report in REPORTS.items()}
    )
    write_reports(
        {
            name: reshape(warehouse.read(base))
            for name, (reshape, base) in RESHAPED_REPORTS.items()
        }
    )
    return union_all(
        warehouse.read(name).agg(
            lit(name).alias("report_name"), count("*").alias("row_count")
        )
        for name in (*REPORTS, *RESHAPED_REPORTS)
    )
