"""Gap-based sessionization of each customer's bug reports and complaints into episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from revlake.domain import FEEDBACKS
from revlake.functions.business import is_problem
from revlake.functions.numbers import sum_counts
from revlake.layers.silver import CLEANING
from revlake.operators.grouping import union_all
from revlake.operators.joins import KeyFilter, salted_join
from revlake.operators.sequences import label_islands
from revlake.session import materialize
from revlake.sources.keyed_table import KeyedTable
from revlake.sources.warehouse import Warehouse
from revlake.streaming.job import StreamJob

_COMPLAINT_COLUMNS = ("customer_id", "feedback_id", "created_at")
_EPISODE_KEYS = ("customer_id", "first_date")


class ComplaintEpisodes(StreamJob):
    """Maintains one row per episode from a raw feedback stream. Reports up to `max_gap_days` apart share an episode.

    Spark's session windows close once the watermark passes, but here an arbitrarily late report may merge two episodes.
    The job therefore stores deduplicated reports, and each batch recomputes only the affected episodes. Counts are
    updated incrementally and fully recomputed only when episodes merge. An episode merged into an earlier one is deleted.
    """

    name = "complaint_episodes"

    def __init__(self, warehouse: Warehouse, max_gap_days: int = 7):
        super().__init__(warehouse)
        self.max_gap_days = max_gap_days
        self.episodes = KeyedTable(
            warehouse,
            self.name,
            _EPISODE_KEYS,
            "batch_id",
            isnull("reports"),
            sorted_by_key=True,
        )
        self.reports = KeyedTable(
            warehouse,
            f"{self.name}_reports",
            _COMPLAINT_COLUMNS,
            "created_at",
            sorted_by_key=True,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            CLEANING[FEEDBACKS]
            .changes(df)
            .filter(is_problem())
            .select(*_COMPLAINT_COLUMNS)
            .dropna()
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._lacks(self.reports.name, batch_id):
            self.reports.merge(batch, batch_id=batch_id)
        if self._lacks(self.name, batch_id):
            updates = self._revised_episodes().withColumn(
                "batch_id", lit(batch_id).cast("long")
            )
            self.episodes.merge_unique(updates, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.episodes.read().drop("batch_id")

    def _revised_episodes(self) -> DataFrame:
        customer_filter = self.reports.touched("customer_id")
        affected = materialize(self._reached(customer_filter))
        superseded = affected.filter(
            col("reports").isNotNull() & (col("first_date") != col("island_start"))
        )
        episodes = affected.groupBy(
            "customer_id", col("island_start").alias("first_date")
        ).agg(
            F.max("last_date").alias("last_date"),
            sum_counts("reports").alias("counted"),
            (count("reports") > 1).alias("is_merger"),
        )

        prior_reports = self.reports.history(slice(-1)).withColumn("is_new", lit(False))
        reports = [
            self.reports.last_merge().withColumn("is_new", lit(True)),
            self.reports.touched("feedback_id")(customer_filter(prior_reports)),
            KeyFilter(episodes.filter("is_merger"), "customer_id")(prior_reports),
        ]
        episode_dates = episodes.withColumn(
            "created_at", explode(sequence("first_date", "last_date"))
        )
        episode_reports = (
            salted_join(
                union_all(reports),
                episode_dates,
                ["customer_id", "created_at"],
                "inner",
                spread_by="feedback_id",
            )
            .groupBy(*episodes.columns, "feedback_id")
            .agg(bool_and("is_new").alias("is_new"))
        )
        report_count = when(col("is_merger"), count("*")).otherwise(
            col("counted") + count_if("is_new")
        )
        updates = (
            episode_reports.groupBy(episodes.columns)
            .agg(report_count.alias("reports"))
            .drop("counted", "is_merger")
        )
        return union_all([updates, superseded.select(*_EPISODE_KEYS)])

    def _reached(self, customer_filter: KeyFilter) -> DataFrame:
        """Return the batch's dates (with null `reports`) and the stored episodes that share their `island_start`."""
        day = col("created_at")
        new_days = self.reports.last_merge().select(
            "customer_id", day.alias("first_date"), day.alias("last_date")
        )
        intervals = new_days.distinct().withColumn("reports", lit(None).cast("long"))
        if self.episodes.exists():
            intervals = intervals.unionByName(
                self.episodes.read(customer_filter).drop("batch_id")
            )
        is_affected = bool_or(isnull("reports")).over(
            Window.partitionBy("customer_id", "island_start")
        )
        islands = label_islands(
            intervals, "customer_id", "first_date", "last_date", self.max_gap_days
        )
        return islands.withColumn("is_reached", is_affected).filter("is_reached")
