"""Readers for a directory of Parquet extracts: raw exports, subsequent updates and landing files.

Business columns are strings, as they would be when read from CSV. Explicit schemas avoid a schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession

from revlake.domain import CUSTOMERS, SOURCES, SUBSCRIPTIONS, Source
from revlake.session import run_concurrently
from revlake.sources.csv_export import RECORD_NO
from revlake.sources.warehouse import Warehouse

ROW_ORDER = "row_order"
LANDING_SCHEMA = "file_id bigint, delivered_on date, source_name string, file_name string, content string"

_UPDATE_TABLES = {CUSTOMERS: "customer_updates", SUBSCRIPTIONS: "subscription_updates"}


def _string_columns_ddl(source: Source) -> str:
    return ", ".join(f"{column} string" for column in source.columns)


def raw_schema(source: Source) -> str:
    """Return the DDL schema of a raw export. `row_order` is the row's position; higher values are later versions."""
    return f"{ROW_ORDER} bigint, {_string_columns_ddl(source)}"


def updates_schema(source: Source) -> str:
    """Return the DDL schema of an updates table: full-row updates with a change sequence number and delivery date."""
    return f"change_no bigint, delivered_on date, {_string_columns_ddl(source)}"


def read_raw(
    spark: SparkSession, data_dir: str, source: Source, as_stored: bool = False
) -> DataFrame:
    """Read all record versions from a source's export, or from its bronze table if `data_dir` is a warehouse.

    Set `as_stored` to use the files' actual schema instead of the declared one.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(source.bronze_table):
        bronze_df = (
            warehouse.read(source.bronze_table)
            .drop(ROW_ORDER)
            .withColumnRenamed(RECORD_NO, ROW_ORDER)
        )
        return bronze_df if as_stored else bronze_df.select(ROW_ORDER, *source.columns)
    reader = spark.read if as_stored else spark.read.schema(raw_schema(source))
    return reader.parquet(f"{data_dir}/{source.raw_table}.parquet")


def read_exports(spark: SparkSession, data_dir: str) -> dict[Source, DataFrame]:
    """Read all three exports with their stored schemas, including any lineage and extra columns."""
    return dict(
        zip(
            SOURCES,
            run_concurrently(
                spark, lambda source: read_raw(spark, data_dir, source, True), SOURCES
            ),
        )
    )


def read_updates(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read the customer or subscription updates made since the export."""
    return spark.read.schema(updates_schema(source)).parquet(
        f"{data_dir}/{_UPDATE_TABLES[source]}.parquet"
    )


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files delivered by branch offices, one row per file."""
    return spark.read.schema(LANDING_SCHEMA).parquet(
        f"{data_dir}/landing_files.parquet"
    )
