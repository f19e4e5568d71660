"""Streaming ingestion of landing files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revlake.domain import Source
from revlake.landing.deliveries import find_rejected_files
from revlake.landing.load import build_bronze_rows
from revlake.run import Run
from revlake.sources.warehouse import Warehouse
from revlake.streaming.job import StreamJob


class LandingIngest(StreamJob):
    """Appends records from one source's accepted files to bronze, and quarantines rejected files with the reason."""

    def __init__(self, warehouse: Warehouse, source: Source):
        super().__init__(warehouse)
        self.source = source
        self.name = f"bronze_streamed_{source.name}"
        self.refused_table = f"{self.name}_refused"

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.filter(col("source_name") == self.source.name)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        def append_once(table: str, df: DataFrame) -> None:
            if self._lacks(table, batch_id):
                self.warehouse.compact(table)
                self.warehouse.append(table, df, batch_id=batch_id)

        append_once(
            self.name,
            build_bronze_rows(
                batch, self.source, Run.start(run_id=f"stream_batch_{batch_id}")
            ),
        )
        append_once(
            self.refused_table,
            find_rejected_files(batch, [self.warehouse.last_part(self.name)]),
        )
