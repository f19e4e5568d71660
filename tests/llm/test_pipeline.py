"""Tests for the corpus pipeline using injected test cases. The insults are synthetic test data."""

from random import Random

import pytest

import corpus_pipeline
from revlake.llm.tables import read_table, store
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import Outage, assert_tables_equal


def write_corpus(spark, data_dir, doc_rows, benchmark_rows):
    with_clashing_columns(documents(spark, doc_rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_exactly_its_injected_documents(spark, tmp_path):
    rng = Random(11)
    clean_texts = [generate_text(rng, 200) for _ in range(60)]
    benchmark_text = generate_text(rng, 20)
    injected_texts = {
        200: f"{generate_text(rng, 30)} you 1diot, you m0ron",
        201: clean_texts[0],
        202: apply_random_edits(rng, clean_texts[1], 2),
        203: f"{generate_text(rng, 900)} {benchmark_text} {generate_text(rng, 50)}",
    }
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in [*enumerate(clean_texts, 100), *injected_texts.items()]
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows + make_edge_case_rows(), [(0, benchmark_text)]
    )

    docs_df = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    columns, input_rows = docs_df.columns, docs_df.collect()
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, data_dir), name)
        stage_outputs[name] = docs_df.collect()

    for name, removed_ids in {
        "toxicity": {200},
        "near_duplicates": {201, 202},
        "decontamination": {203},
    }.items():
        assert {
            row.doc_id for row in set(input_rows) - set(stage_outputs[name])
        } == removed_ids
        input_rows = stage_outputs[name]
    assert set(stage_outputs["mixing"]) <= set(input_rows) and len(
        stage_outputs["mixing"]
    ) > len(set(stage_outputs["mixing"]))
    assert len({(row.shard, row.position) for row in stage_outputs["sharding"]}) == len(
        stage_outputs["mixing"]
    )


def test_failed_run_resumes_after_last_completed_stage_unless_corpus_differs(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def passthrough(spark, docs_df, sf_dir):
            started_stages.append(name)
            if started_stages == ["first", "second"]:
                raise Outage
            return docs_df

        return name, passthrough

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    data_dir = write_corpus(spark, tmp_path / "one", make_edge_case_rows(), [])
    work_dir = f"{tmp_path}/work"
    with pytest.raises(Outage):
        corpus_pipeline.run(spark, data_dir, work_dir)
    assert_tables_equal(
        corpus_pipeline.run(spark, data_dir, work_dir),
        read_table(spark, data_dir, "documents"),
    )
    assert started_stages == ["first", "second", "second"]

    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path / "other", [], []), work_dir
    ).isEmpty()
    assert started_stages[3:] == ["first", "second"]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result_df.isEmpty() and result_df.columns[-3:] == [
        "virtual_slot",
        "shard",
        "position",
    ]
