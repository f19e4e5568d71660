"""Type 2 slowly changing dimension (SCD2) tracking each customer's plan, segment and status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from revlake.domain import CUSTOMERS
from revlake.functions.numbers import coalesce_zero
from revlake.incremental.deliveries import DeliveryJob, with_initial_change_no
from revlake.layers.silver import CLEANING
from revlake.operators.grouping import union_all
from revlake.operators.ranking import keep_last
from revlake.session import materialize
from revlake.sources.keyed_table import KeyedTable
from revlake.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("plan", "segment", "status")

_EXPORT_BLOCK = -(2**63)


def versions(states: DataFrame, block_bits: int = 14) -> DataFrame:
    """Build numbered SCD2 versions from each customer's states in `change_no` order. Input may contain duplicates.

    To handle skew, each customer's changes are partitioned into blocks of 2^`block_bits` change numbers. Consecutive
    duplicate states are removed from the blocks in parallel, and the blocks are then combined using one summary row
    each. If a customer's first state has `kept_versions`, it offsets that customer's version numbers.
    """
    block_states = states.select(
        "customer_id",
        (
            "kept_versions"
            if "kept_versions" in states.columns
            else lit(0).alias("kept_versions")
        ),
        coalesce(shiftright("change_no", block_bits), lit(_EXPORT_BLOCK)).alias(
            "block"
        ),
        "change_no",
        struct(*TRACKED_COLUMNS).alias("state"),
    )
    block_window = Window.partitionBy("customer_id", "block").orderBy("change_no")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    transitions = (
        block_states.withColumn(
            "repeats", lag("state").over(block_window).eqNullSafe(col("state"))
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "place": row_number().over(block_window),
                "next_in_block": lead("change_no").over(block_window),
            }
        )
    )
    block_summaries = transitions.withColumns(
        {
            "size": count("*").over(full_block_window),
            "last_state": last("state").over(full_block_window),
        }
    ).filter(col("place") == 1)

    # A block's first state does not start a new version if the previous block ended in the same state.
    customer_window = Window.partitionBy("customer_id")
    preceding_window = customer_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = customer_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = (
        lag("last_state")
        .over(customer_window.orderBy("block"))
        .eqNullSafe(col("state"))
    )
    first_version_start = when(col("skipped") == 0, col("change_no")).otherwise(
        col("next_in_block")
    )
    version_offset = coalesce_zero(
        F.max("kept_versions").over(customer_window.orderBy("block"))
    )
    block_boundaries = block_summaries.withColumn(
        "skipped", is_continuation.cast("int")
    ).select(
        "customer_id",
        "block",
        "skipped",
        (
            version_offset
            + coalesce_zero(F.sum(col("size") - col("skipped")).over(preceding_window))
        ).alias("earlier_versions"),
        F.min(first_version_start).over(following_window).alias("next_after_block"),
    )

    to_change_no = coalesce("next_in_block", "next_after_block")
    version_starts = transitions.join(
        block_boundaries, ["customer_id", "block"]
    ).filter(col("place") > col("skipped"))
    return version_starts.select(
        "customer_id",
        (col("earlier_versions") + col("place") - col("skipped")).alias("version_no"),
        "state.*",
        col("change_no").alias("from_change_no"),
        to_change_no.alias("to_change_no"),
        to_change_no.isNull().alias("is_current"),
    )


class CustomerHistory(DeliveryJob):
    """Maintains the SCD2 history table and a companion table of every state received.

    No-op states are retained because a late-arriving change just before one can turn it into a new version.
    Each delivery rebuilds the affected customers' history, starting from the version in effect at its earliest change.
    """

    def __init__(self, warehouse: Warehouse, name: str = "customer_history"):
        self.table = KeyedTable(
            warehouse,
            name,
            ["customer_id", "version_no"],
            "revision",
            sorted_by_key=True,
        )
        self.states = KeyedTable(
            warehouse,
            f"{name}_states",
            ["customer_id", "change_no"],
            "change_no",
            sorted_by_key=True,
        )

    def seed(self, customers: DataFrame) -> None:
        """Initialize from the silver customers of a full export, with one current version per customer."""
        self.states.seed(
            with_initial_change_no(customers.select("customer_id", *TRACKED_COLUMNS))
        )
        initial_versions = self.states.read().select(
            "customer_id",
            lit(1).cast("long").alias("version_no"),
            *TRACKED_COLUMNS,
            col("change_no").alias("from_change_no"),
            col("change_no").alias("to_change_no"),
            lit(True).alias("is_current"),
        )
        self.table.seed(initial_versions.withColumn("revision", lit(0)))

    def read(self) -> DataFrame:
        """Return one row per customer and version, with the change numbers that opened and closed it."""
        return self.table.read().drop("revision")

    def _merge(self, delivery: DataFrame, applied_counts: dict[str, int]) -> None:
        self.states.merge(
            CLEANING[CUSTOMERS]
            .changes(delivery)
            .select("customer_id", *TRACKED_COLUMNS, "change_no")
        )
        filter_affected_customers = self.states.touched("customer_id")
        first_change = self.states.last_merge().orderBy("change_no").first()
        min_change_no = lit(first_change and first_change.change_no).cast("long")

        # Each revision rewrites a suffix of a customer's history, so the latest revision covering a change is current.
        starts_before = isnull("from_change_no") | (
            col("from_change_no") < min_change_no
        )
        ends_at_or_after = isnull("to_change_no") | (
            col("to_change_no") >= min_change_no
        )
        candidate_versions = filter_affected_customers(
            self.table.history().filter(starts_before & ends_at_or_after)
        )
        base_states = keep_last(
            candidate_versions, ["customer_id"], "revision"
        ).selectExpr(
            "customer_id",
            *TRACKED_COLUMNS,
            "from_change_no AS change_no",
            "version_no - 1 AS kept_versions",
        )
        states_to_replay = filter_affected_customers(
            self.states.history().filter(col("change_no") >= min_change_no)
        )
        rebuilt_versions = versions(
            materialize(union_all([base_states, states_to_replay]))
        )
        # Adding a state never reduces a customer's version count, so the upsert needs no deletes.
        self.table.merge_unique(
            rebuilt_versions.withColumn("revision", lit(self.table.version().number)),
            applied=applied_counts,
        )
