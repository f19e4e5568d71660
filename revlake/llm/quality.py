"""Perplexity-based quality filtering, using a language model trained on trusted text.

Perplexity varies with how well a language is represented in the trusted text, so thresholds are set per language.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log, struct

from revlake.llm.kneser_ney import KneserNeyModel, perplexities
from revlake.llm.tables import row_hash, sample_labelled, store, select_texts
from revlake.operators.joins import salted_join

# Bin width of the log-perplexity histogram used to compute quantiles over all documents. Binning limits each
# language's window partition to a few thousand rows, regardless of its document count.
_BIN_WIDTH = 0.002


def sample_trusted_texts(
    docs: DataFrame, labels: DataFrame, max_trusted: int = 5_000
) -> DataFrame:
    """Return the distinct texts of up to `max_trusted` documents whose non-null `quality` labels are all 1."""
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
        .select("doc_id")
    )
    return sample_labelled(docs, trusted_ids, max_trusted).select("text").distinct()


def classify_quality(
    docs: DataFrame, model: KneserNeyModel, keep_share: float = 0.85
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `keep` for each row in `docs`.

    Each language's threshold is the `keep_share` quantile of its perplexities, overestimated by at most 0.2%. All
    documents tied at the threshold are kept. A null `lang` is treated as its own language. Null or empty text is
    scored as a single end token: it has a perplexity, but is excluded from the quantile and is not kept. Long texts
    are not truncated. Null ids, duplicate ids and duplicate rows get no special handling. Other columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("The share to keep must be above 0 and at most 1.")
    scored = store(
        perplexities(select_texts(docs, "lang", row_hash().alias("row_hash")), model),
        "perplexities",
    )
    scored = scored.withColumn("language", struct("lang"))
    has_words = col("n_tokens") > 1

    histogram = (
        scored.filter(has_words)
        .groupBy("language", floor(log("perplexity") / _BIN_WIDTH).alias("bin"))
        .agg(count("*").alias("documents"), F.max("perplexity").alias("highest"))
    )
    lang_window = Window.partitionBy("language")
    cumulative_share = F.sum("documents").over(lang_window.orderBy("bin")) / F.sum(
        "documents"
    ).over(lang_window)
    tail_bins = histogram.withColumn("share", cumulative_share).filter(
        col("share") >= keep_share
    )
    thresholds = store(
        tail_bins.groupBy("language").agg(F.min("highest").alias("threshold")),
        "quality-thresholds",
    )

    should_keep = has_words & (col("perplexity") <= col("threshold"))
    joined = salted_join(scored, thresholds, ["language"], spread_by="row_hash")
    return joined.select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        should_keep.alias("keep"),
    )
