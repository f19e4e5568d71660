"""Named queries over the delivered files in a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from revlake.domain import FEEDBACKS, SOURCES, SUBSCRIPTIONS
from revlake.landing import deliveries
from revlake.landing.load import delivery_table_name, load_deliveries
from revlake.operators.grouping import union_all
from revlake.run import Run
from revlake.sources.extracts import read_landing_files
from revlake.sources.warehouse import Warehouse


def check_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file has arrived, has its source's required columns and contains data."""
    inspected_files = deliveries.inspect_headers(read_landing_files(spark, data_dir))
    return inspected_files.select("file_id", "source_name", "status", "missing_columns")


def source_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each `ok` file's line count with its parsed record count."""
    return deliveries.count_lines_and_records(read_landing_files(spark, data_dir))


def csv_scan(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the delivered feedback files using each file's own header, and record any rejected files."""
    warehouse = Warehouse.at(spark, destination)
    files = read_landing_files(spark, data_dir).filter(
        col("source_name") == FEEDBACKS.name
    )
    load_deliveries(warehouse, files, Run.start(), [FEEDBACKS])
    return warehouse.read(delivery_table_name(FEEDBACKS)).select(
        "file_id", "record_no", *FEEDBACKS.columns
    )


def csv_extra_columns(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load all delivered files and return the values of columns that are not in the source schema."""
    warehouse = Warehouse.at(spark, destination)
    load_deliveries(warehouse, read_landing_files(spark, data_dir), Run.start())
    records = union_all(
        warehouse.read(delivery_table_name(source)).withColumn(
            "source_name", lit(source.name)
        )
        for source in SOURCES
    )
    extra_values = records.select(
        "*", explode("extra_columns").alias("column_name", "cell_value")
    )
    return extra_values.select(
        "file_id", "record_no", "column_name", "source_name", "cell_value"
    )


def csv_head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five IDs of each subscription file, which identify the billing system it came from."""
    sample = deliveries.preview_records(
        read_landing_files(spark, data_dir), SUBSCRIPTIONS
    )
    return sample.select("file_id", "record_no", "subscription_id")
