import re
from random import Random

import pytest

from revlake.llm import decontamination, queries
from revlake.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    run_reference_sql,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, collect_sorted_rows, sample_dir


def benchmark(spark, rows):
    return with_clashing_columns(
        documents(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return set(zip(*(words[start:] for start in range(5))))


@pytest.mark.parametrize("broadcast_limit, percent", [(10**6, 80), (0, 50)])
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, broadcast_limit, percent
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_ENTRIES", broadcast_limit)
    rng = Random(2)
    items = [
        generate_text(rng, length)
        for length in (5, 6, 9, 14, 19, 20, 35, 36, 70, 150, 400)
    ]
    texts = []
    for item in items * 12:
        words = apply_random_edits(
            rng, item, rng.randrange(len(item) // 150 + 2)
        ).split()
        passage = rng.choice([" ", " | ", ",\n"]).join(
            words[rng.randrange(len(words) // 4 + 1) :]
        )
        texts.append(
            f"{generate_text(rng, rng.randrange(300))} {passage.upper()} {generate_text(rng, rng.randrange(2))}"
        )

    overlaps = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(map(shingles, items))
    ]
    expected = [row for row in overlaps if 100 * row[3] >= percent * row[2]]
    actual = find_contamination(
        documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(items)),
        percent=percent,
    )
    assert (
        collect_sorted_rows(
            actual, "doc_id", "item_id", "item_shingles", "shared_shingles"
        )
        == expected
    )
    assert 20 < len(expected) < len(texts)


def test_handles_edge_case_rows_and_containment_at_threshold(spark, odd_docs):
    texts = [row[1] for row in make_edge_case_rows()]
    suffix = " ".join(texts[-1].split()[-8:])
    items = [
        (1, texts[5]),
        (1, texts[5]),
        (None, texts[8]),
        (2, f"{suffix} more"),
        (3, None),
        (4, ""),
        (5, "One"),
    ]
    actual = find_contamination(odd_docs, benchmark(spark, items))
    assert collect_sorted_rows(actual, "doc_id", "item_id", "containment") == [
        (None, None, 1),
        (-7, 2, 0.8),
        (6, 1, 1),
    ]

    clean_docs = odd_docs.filter(
        ~odd_docs.text.isin(texts[5], texts[8], texts[-1]) | odd_docs.text.isNull()
    )
    assert_tables_equal(decontaminate(odd_docs, benchmark(spark, items)), clean_docs)


def test_empty_tables(spark, odd_docs, no_docs):
    assert_tables_equal(decontaminate(odd_docs, benchmark(spark, [])), odd_docs)
    assert_tables_equal(
        decontaminate(no_docs, benchmark(spark, [(1, "a b c d e f")])), no_docs
    )


def test_benchmark_leaks_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_tables_equal(
        queries.benchmark_leaks(spark, data_dir),
        run_reference_sql("benchmark_leaks", data_dir),
    )
