"""Helpers for reading a corpus, materializing intermediate tables, and joining results back to their documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from revlake.functions import unique_column_names
from revlake.session import scratch_path
from revlake.sources.files import escape_glob

# Clean up shuffle files after each query, send small Arrow batches to Python, and compress tables with zstd.
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.parquet.compression.codec": "zstd",
}

# A function that writes a DataFrame under a label and reads it back.
Store = Callable[[DataFrame, str], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce executor disk and memory usage."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_SETTINGS}
    try:
        for key, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and read it back, so executor loss cannot change or lose the data.

    Unlike a checkpoint, the resulting table has size statistics and supports column pruning.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a `store` function for temporary tables, backed by a new directory that is deleted on exit."""
    temp_dir = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "passing"))
    try:
        yield lambda df, label: _write_and_reload(df, f"{temp_dir.toString()}/{label}")
    finally:
        temp_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(temp_dir, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with frugally(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def row_hash() -> Column:
    """Hash `doc_id` and `text` to distinguish documents with duplicate or null ids. Duplicate rows share a hash."""
    return xxhash64(
        col("doc_id").cast("long"), coalesce(col("text").cast("string"), lit(""))
    )


def without(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` against `exclusions` on `doc_id` and `row_hash`, preserving all columns of `docs`."""
    id_col, hash_col = unique_column_names(docs, "doc_id", "row_hash")
    excluded_keys = exclusions.select(
        col("doc_id").alias(id_col), col("row_hash").alias(hash_col)
    )
    return docs.join(
        excluded_keys,
        (row_hash() == col(hash_col)) & col("doc_id").eqNullSafe(col(id_col)),
        "anti",
    )


def sample_labelled(docs: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Sample up to `max_ids` labelled ids by hash and return their texts with the columns of `labels`.

    `labels` must have one narrow row per `doc_id`. The limit keeps the sample small enough to broadcast.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull())
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return select_texts(docs).join(broadcast(sampled_labels), "doc_id")
