"""A small batch reads a similar number of rows when the state grows tenfold."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from revlake.domain import DEFAULT_AS_OF
from revlake.incremental.customer_history import CustomerHistory
from revlake.incremental.daily_mrr import DailyMrr
from revlake.layers import silver
from revlake.sources.warehouse import Warehouse
from revlake.streaming.active_mrr import ActiveMrr, union_change_streams
from revlake.streaming.complaint_alerts import ComplaintAlerts
from revlake.streaming.complaint_episodes import ComplaintEpisodes
from revlake.streaming.quality_monitor import QualityMonitor
from tests.support import SCHEMAS, settings

# Use small Parquet pages so that a small state table behaves like a large one.
SMALL_PAGES_CONF = {
    "parquet.page.row.count.limit": "200",
    "spark.sql.shuffle.partitions": "2",
}


class SyntheticExtracts:
    """Extracts with one row per ID in a range. Feedback is skewed: one customer sends a third of it."""

    def __init__(self, spark, id_range, day):
        id_col = col("id").cast("string")
        column_exprs = {
            "row_order": col("id") + day * 10**6,
            "change_no": col("id") + day * 10**6,
            "delivered_on": lit(date(2024, 2, day)),
            "created_at": lit(f"2024-01-0{day}"),
            "type": lit("complaint"),
            "status": lit("active"),
            **dict.fromkeys(["customer_id", "subscription_id", "feedback_id"], id_col),
        }
        for name, schema in SCHEMAS.items():
            columns = (
                column_exprs.get(column, lit(str(day))).alias(column)
                for column in schema.names
            )
            setattr(
                self,
                name,
                spark.range(id_range.start, id_range.stop, 1, 2).select(*columns),
            )
        skewed_id = when(col("feedback_id") % 3 == 0, "0").otherwise(col("customer_id"))
        self.raw_feedbacks = self.raw_feedbacks.withColumn("customer_id", skewed_id)
        self.customers = silver.customers(self.raw_customers, DEFAULT_AS_OF)
        self.subscriptions = silver.subscriptions(self.raw_subscriptions, DEFAULT_AS_OF)


def prepare_second_batch(job, first_df, second_df):
    job.apply_batch(job.prepare(first_df), 0)
    return lambda: job.apply_batch(job.prepare(second_df), 1)


def alerts(warehouse, state, batch):
    return prepare_second_batch(
        ComplaintAlerts(warehouse, state.customers),
        state.raw_feedbacks,
        batch.raw_feedbacks,
    )


def episodes(warehouse, state, batch):
    return prepare_second_batch(
        ComplaintEpisodes(warehouse), state.raw_feedbacks, batch.raw_feedbacks
    )


def quality(warehouse, state, batch):
    return prepare_second_batch(
        QualityMonitor(warehouse),
        state.subscription_updates,
        batch.subscription_updates,
    )


def active_revenue(warehouse, state, batch):
    job = ActiveMrr(warehouse, DEFAULT_AS_OF)
    job.seed(state.customers, state.subscriptions)
    return lambda: job.apply_batch(
        union_change_streams(batch.customer_updates, batch.subscription_updates), 0
    )


def history(warehouse, state, batch):
    job = CustomerHistory(warehouse)
    job.seed(state.customers)
    return lambda: job.catch_up(batch.customer_updates)


def daily_revenue(warehouse, state, batch):
    job = DailyMrr(warehouse)
    job.seed(state.customers, state.subscriptions)
    return lambda: job.publish(batch.customer_updates, batch.subscription_updates)


def measure_input_rows(spark, action):
    """Return the total input rows of all stages run by `action`, from Spark's task metrics."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {
        stage_id
        for job in jobs
        if job
        for stage_id in job.stageIds
        if is_stage_retained(spark, stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def is_stage_retained(spark, stage_id):
    """Return whether the stage is still in the status store. Spark evicts skipped stages first."""
    return spark.sparkContext.statusTracker().getStageInfo(stage_id) is not None


@pytest.mark.parametrize(
    "job", [alerts, episodes, quality, active_revenue, history, daily_revenue]
)
def test_batch_input_rows_do_not_scale_with_state_size(spark, tmp_path, job):
    rows_read = []
    batch = SyntheticExtracts(spark, range(500, 510), day=2)
    with settings(spark, SMALL_PAGES_CONF):
        for size in (4_000, 40_000):
            run_batch = job(
                Warehouse(spark, f"{tmp_path}/{size}"),
                SyntheticExtracts(spark, range(size), day=1),
                batch,
            )
            rows_read.append(measure_input_rows(spark, run_batch))
    assert 0 < rows_read[1] < min(2 * rows_read[0], 10_000)
