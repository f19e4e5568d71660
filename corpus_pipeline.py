"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a session, the previous stage's output and the corpus directory. Its result is written to shared
storage and read back by the next stage. All stages preserve their input columns, regardless of name, and return empty
output for empty input. See the individual operators for how nulls, ties and duplicate rows are handled.

    python corpus_pipeline.py CORPUS_DIR NEW_OUTPUT_DIR [--work-dir DIR]
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from revlake.llm import mixing, sharding
from revlake.llm.decontamination import decontaminate
from revlake.llm.jaccard.join import drop_near_duplicates
from revlake.llm.queries import SHARDS, SOURCE_WEIGHTS
from revlake.llm.tables import frugally, read_table
from revlake.llm.toxicity import drop_toxic, fit_toxicity
from revlake.session import build_session, scratch_path
from revlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon fitted on the `labels` table. Documents with no words are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the first document in each group.

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Documents with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, preserving the total word count. Upsampling yields duplicate rows."""
    sources = mixing.with_cycling_weights(mixing.source_sizes(docs), SOURCE_WEIGHTS)
    return mixing.mix_corpus(docs, mixing.with_targets(sources))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `virtual_slot`, a `shard` and a `position` within that shard."""
    slot_map = sharding.rebalance(
        docs, sharding.SlotMapStore(spark, scratch_path(spark, "slot-maps")), SHARDS
    )
    return sharding.assign_shards(docs, slot_map)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build the training mix from the `documents` table: filter, deduplicate, decontaminate, mix and shard.

    Each stage is checkpointed to a table under `work_dir`, which defaults to a new directory in the session's shared
    storage. Rerunning with the same `sf_dir` and `work_dir` resumes after the last completed stage. Use a new
    `work_dir` if the corpus files have changed.
    """
    warehouse = Warehouse.at(spark, work_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_path = str(sf_dir)
    for name, stage in STAGES:
        if warehouse.notes(name).get("made_from") != input_path:
            with frugally(spark):
                warehouse.replace(
                    name, stage(spark, docs, sf_dir), made_from=input_path
                )
        (output_part,) = warehouse.version(name).parts
        log.info("%s: %d rows", name, output_part.rows)
        docs = warehouse.read(name)
        input_path = output_part.folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into a sharded training mix."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("shards", help="the new folder to write the shards to")
    parser.add_argument(
        "--work-dir",
        help="where to keep each stage's result, so that a stopped run can go on",
    )
    options = parser.parse_args()
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    sharding.write_shards(
        run(build_session(), options.corpus, options.work_dir), options.shards
    )
