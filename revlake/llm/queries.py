"""Named queries over a corpus directory. Each applies one operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from revlake.llm import mixing, sharding
from revlake.llm.decontamination import find_contamination
from revlake.llm.html_text import extract_main_text
from revlake.llm.jaccard.filters import SimilarityConfig
from revlake.llm.kneser_ney import train_kneser_ney
from revlake.llm.lm_scoring import score_texts, train_language_model
from revlake.llm.quality import classify_quality, sample_trusted_texts
from revlake.llm.secret_scan import DETECTORS, scan_secrets
from revlake.llm.tables import read_table
from revlake.llm.toxicity import fit_toxicity, score_toxicity
from revlake.session import scratch_path

SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One third are `held_out`, and their labels are not used for training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, using a trigram model trained on documents labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(
        docs,
        train_kneser_ney(
            sample_trusted_texts(docs, read_table(spark, data_dir, "labels"))
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a model trained on the corpus, with one seventh `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 7)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size. `slot` is its position within the shard."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    slot_map = sharding.rebalance(
        docs, sharding.SlotMapStore(spark, scratch_path(spark, "slot-maps")), SHARDS
    )
    docs = docs.withColumns(
        {"size": sharding.stored_size(), "text_crc32": crc32(coalesce("text", lit("")))}
    )
    return sharding.assign_shards(docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with round-robin source weights of 1, 2 and 3 and at most three epochs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    targets = mixing.with_targets(
        mixing.with_cycling_weights(mixing.source_sizes(docs), SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    docs_with_copies = mixing.with_copies(docs, targets)
    return docs_with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the strong (standalone) findings."""
    strong_kinds = [detector.kind for detector in DETECTORS if detector.is_strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, returning one row per (document, item) pair."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("row_hash")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))
