import math
from collections import Counter
from random import Random

import pytest

from revlake.llm import mixing, queries
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, tokenize
from tests.support import assert_tables_equal, sample_dir, settings


def compute_targets(docs_df):
    return mixing.with_targets(
        mixing.with_cycling_weights(mixing.source_sizes(docs_df), (1, 2, 3))
    )


def assert_near_targets(rows):
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        sampling_rate = (
            source_rows[0].target / source_rows[0].source_size
            if source_rows[0].source_size
            else 0
        )
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        } and sampling_rate <= 3
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = [("B", 1000), ("a", 100), ("b", 10), ("é", 0), (None, 890)]
    sources_df = mixing.with_cycling_weights(
        spark.createDataFrame(sizes, "source string, source_size long"), (1, 2, 3)
    )
    actual = {
        row.source: (row.weight, row.target)
        for row in mixing.with_targets(sources_df).collect()
    }
    uncapped_targets = pytest.approx(1670 / 3), pytest.approx(3340 / 3)
    assert actual == {
        "B": (1, uncapped_targets[0]),
        "a": (2, 300),
        "b": (3, 30),
        "é": (1, 0),
        None: (2, uncapped_targets[1]),
    }


def test_sampling_depends_on_seed_not_physical_plan(spark, monkeypatch):
    rng = Random(7)
    rows = [
        (n, generate_text(rng, int(rng.paretovariate(1))), "en", rng.choice("aaaabcd"))
        for n in range(2000)
    ]
    docs_df = documents(spark, rows)
    targets_df = compute_targets(docs_df)
    sampled_rows = mixing.with_copies(docs_df, targets_df).collect()
    assert_near_targets(sampled_rows)
    assert set(mixing.with_copies(docs_df, targets_df, seed=1).collect()) != set(
        sampled_rows
    )

    monkeypatch.setattr(mixing, "_MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        copy_counts = Counter(
            map(tuple, mixing.mix_corpus(docs_df.repartition(5), targets_df).collect())
        )
    assert copy_counts == Counter({row[:4]: row.copies for row in sampled_rows})


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    targets_df = compute_targets(odd_docs)
    sampled_rows = mixing.with_copies(odd_docs, targets_df).collect()
    assert sorted(row.size for row in sampled_rows) == sorted(
        len(tokenize(row[1])) for row in make_edge_case_rows()
    )
    assert_near_targets(sampled_rows)
    mixed_rows = mixing.mix_corpus(odd_docs, targets_df).collect()
    assert len(mixed_rows) == sum(row.copies for row in sampled_rows) and set(
        mixed_rows
    ) <= set(odd_docs.collect())

    empty_targets_df = compute_targets(no_docs)
    assert_tables_equal(mixing.mix_corpus(no_docs, empty_targets_df), no_docs)
    assert mixing.mix_corpus(odd_docs, empty_targets_df).isEmpty()


def test_source_mix_targets_sum_to_total_word_count(spark):
    rows = queries.source_mix(spark, sample_dir("sf0.01")).collect()
    assert_near_targets(rows)
    assert all(row.taken == row.copies * row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
