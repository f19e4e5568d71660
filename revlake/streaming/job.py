"""Shared infrastructure for streaming jobs: file source, checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revlake import DataError
from revlake.operators.grouping import sum_by_keys
from revlake.sources.warehouse import Warehouse

_BEFORE_FIRST_BATCH = -1


def read_inbox(
    spark: SparkSession, inbox_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox_dir`, including those with old modification times."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(inbox_dir)


class StreamJob(ABC):
    """Base class for jobs that maintain the warehouse table `name` and any supporting state tables.

    Spark replays an interrupted batch. Writes are idempotent: each commits its batch id together with its rows, so a
    replay skips the tables already written and completes the rest. The checkpoint is also stored in the warehouse,
    which keeps batch ids and tables in sync.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process `stream` from the checkpoint, either at a trigger interval such as '1 minute' or until drained."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self.apply_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.warehouse.root}/_checkpoints/{self.name}"
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop. Creates empty tables if no data has ever arrived."""
        self.start(stream).awaitTermination()
        if not self.warehouse.exists(self.name):
            empty_df = self.warehouse.spark.createDataFrame([], stream.schema)
            self.apply_batch(self.prepare(empty_df), _BEFORE_FIRST_BATCH)

    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""
        return self.warehouse.read(self.name)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply row-level transformations in the streaming plan, enabling predicate pushdown and column pruning."""
        return df

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of prepared rows to all of the job's tables."""

    def _lacks(self, table: str, batch_id: int) -> bool:
        """Return True if the batch is not yet applied to `table`. Spark only ever replays its latest batch."""
        last_applied = self.warehouse.notes(table).get("batch_id")
        if last_applied is not None and last_applied > batch_id:
            raise DataError(
                f"{table} is at batch {last_applied} and the stream at {batch_id}: its checkpoint is lost."
            )
        return last_applied is None or last_applied < batch_id

    def _added_to(
        self, table: str, deltas: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the additive columns of an aggregate table with `deltas` applied."""
        if self.warehouse.exists(table):
            deltas = deltas.unionByName(
                self.warehouse.read(table).select(deltas.columns)
            )
        return sum_by_keys(deltas, keys)
