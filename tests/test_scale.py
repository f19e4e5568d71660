"""Tests of the query plan properties needed to scale to very large and heavily skewed tables."""

import re
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from revlake.catalog import get_named_queries, get_package_queries
from revlake.domain import CUSTOMERS, FEEDBACKS, SUBSCRIPTIONS
from revlake.layers.store import write_silver
from revlake.layers.tables import MRR_TABLE, WIDE_TABLE, open_layers
from revlake.quality.removals import quarantine_rejected_rows, get_rejected_rows
from revlake.run import Run
from revlake.session import get_shared_dir, with_single_splits
from revlake.sources.csv_export import write_export
from revlake.sources.extracts import read_raw
from tests.support import collect_sorted_rows, settings

QUERIES = get_named_queries()

# Shuffle joins into 16 partitions with auto-broadcast and AQE off, so only the plan itself can mitigate key skew.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write skewed extracts in which a third of the rows share the same customer, date, price and email."""
    data_dir = tmp_path_factory.mktemp("skewed")
    row_id = col("id").cast("string")
    skewed_value = when(col("id") % 3 == 0, "1").otherwise(row_id)
    day = date_add(lit("2021-01-01"), skewed_value.cast("int") % 1000).cast("string")
    values = {
        "created_at": day,
        "start_date": day,
        "end_date": day,
        "status": lit("cancelled"),
    }
    for source in (CUSTOMERS, SUBSCRIPTIONS, FEEDBACKS):
        columns = [
            (values | {source.key: row_id}).get(name, skewed_value).alias(name)
            for name in source.columns
        ]
        df = spark.range(0, 180_000, 1, 8).select(
            col("id").alias("row_order"), *columns
        )
        df.write.parquet(f"{data_dir}/{source.raw_table}.parquet")
    return str(data_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield explain


@pytest.mark.parametrize(
    "name",
    [
        *get_package_queries("reports"),
        *get_package_queries("analytics"),
        *get_package_queries("quality"),
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, odd_dir, plan_of, name):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
        plan_of(QUERIES[name](spark, odd_dir)),
    )


def test_mrr_plan_prunes_unused_columns(spark, odd_dir, plan_of):
    scans = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: (.*)",
        plan_of(open_layers(spark, odd_dir)[MRR_TABLE]),
    )
    scanned_columns = {
        column for _, schema in scans for column in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {
        "row_order",
        "segment",
        "country",
        *SUBSCRIPTIONS.columns,
    } - {"start_date"}
    assert {pushed_filters for pushed_filters, _ in scans} == {"IsNotNull(customer_id)"}


def test_deduplication_reduces_map_side_before_single_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(open_layers(spark, odd_dir).feedbacks)
    assert re.findall("Exchange|Partial", plan) == ["Exchange", "Partial"]


def test_quality_suite_scans_input_once(spark, odd_dir, plan_of):
    assert plan_of(QUERIES["validate_feedbacks"](spark, odd_dir)).count("FileScan") == 1


ROW_LEVEL_JOINS = {
    "wide table": lambda spark, data_dir: open_layers(spark, data_dir)[WIDE_TABLE],
    "rejected rows": lambda spark, data_dir: get_rejected_rows(
        read_raw(spark, data_dir, FEEDBACKS).withColumn(
            "feedback_id", col("customer_id")
        ),
        FEEDBACKS,
    ),
    "repaired ids": QUERIES["normalize_customer_id"],
    "as-of join": QUERIES["feedback_plan_at_time"],
    "trailing feedback": QUERIES["feedback_before_cancellation"],
    "companies": QUERIES["duplicate_accounts"],
}


@pytest.mark.parametrize("join", ROW_LEVEL_JOINS)
def test_hot_key_is_distributed_across_partitions(spark, skewed_dir, join):
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        counts_df = (
            ROW_LEVEL_JOINS[join](spark, skewed_dir)
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes = [row_count for _, row_count in counts_df.collect()]
    assert sum(partition_sizes) == (60_000 if join == "rejected rows" else 180_000)
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


LONG_ROWS, LONG_BYTES = 10_000, 512


@pytest.fixture(scope="module")
def long_feedback(spark):
    """Build feedback with incompressible messages; 1% of rows supersede another and 1% have a null customer ID."""
    row_id = col("id")
    values = {
        "feedback_id": when(row_id % 100 == 50, row_id - 50).otherwise(row_id),
        "customer_id": when(row_id % 100 != 7, row_id),
        "message": concat(
            *(sha2((row_id * 4 + part).cast("string"), 512) for part in range(4))
        ),
    }
    columns = [
        values.get(name, lit(None)).cast("string").alias(name)
        for name in FEEDBACKS.columns
    ]
    return spark.range(0, LONG_ROWS, 1, 4).select(row_id.alias("row_order"), *columns)


def measure_shuffle_bytes(spark, action):
    """Return the size in bytes of the shuffle files written by `action`, with auto-broadcast and AQE disabled."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def iter_shuffle_file_sizes():
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                yield path, path.stat().st_size

    existing_files = dict(iter_shuffle_file_sizes())
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        action()
    return sum(
        size for path, size in iter_shuffle_file_sizes() if path not in existing_files
    )


def test_quarantine_does_not_shuffle_records_with_unique_keys(
    spark, warehouse, long_feedback
):
    assert (
        measure_shuffle_bytes(
            spark, lambda: quarantine_rejected_rows(warehouse, long_feedback, FEEDBACKS)
        )
        < 0.2 * LONG_ROWS * LONG_BYTES
    )
    expected = [(start, "superseded", start + 50) for start in range(0, LONG_ROWS, 100)]
    expected += [(start + 7, "no_customer", None) for start in range(0, LONG_ROWS, 100)]
    assert collect_sorted_rows(
        warehouse.read("quarantine_feedbacks"), "row_order", "reason", "superseded_by"
    ) == sorted(expected)


def test_silver_does_not_shuffle_records_with_unique_keys(
    spark, warehouse, long_feedback
):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: write_silver(warehouse, FEEDBACKS, long_feedback, Run.start())
    )
    assert shuffle_bytes < 0.2 * LONG_ROWS * LONG_BYTES
    stored_df = warehouse.read(FEEDBACKS.silver_table)
    expected_df = long_feedback.where("row_order % 100 NOT IN (0, 7)")
    assert collect_sorted_rows(
        stored_df, "feedback_id", "message"
    ) == collect_sorted_rows(expected_df, "feedback_id", "message")


def test_export_does_not_shuffle_presorted_table(spark, tmp_path, long_feedback):
    long_feedback.write.parquet(f"{tmp_path}/table")
    df = with_single_splits(spark).read.parquet(f"{tmp_path}/table")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: write_export(
            df, f"{tmp_path}/x.csv", "row_order", has_fixed_tasks=True
        ),
    )
    assert shuffle_bytes < LONG_ROWS


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
