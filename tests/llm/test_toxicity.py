"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from revlake.llm import queries
from revlake.llm.lexicon import LexiconMatcher, fold
from revlake.llm.tables import read_table
from revlake.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, collect_sorted_rows, sample_dir


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "disguised",
    [
        "LOSER",
        "l0s3r",
        "1o$er",
        "lоѕеr",
        "ｌｏｓｅｒ",
        "𝐥𝐨𝐬𝐞𝐫",
        "lo\u200bser",
        "@loser!!",
        "loser$$$",
        "(loser)",
    ],
)
def test_fold_normalizes_obfuscated_spellings(disguised):
    assert fold(disguised) == fold("loser")


def test_fold_preserves_numbers_and_accents():
    assert fold("455, $5 and Père") == "455 5 and père"


@given(st.lists(st.sampled_from(["a", "b", "ab", "c"]), max_size=12))
def test_lexicon_matcher_agrees_with_naive_search(words):
    weights = {("a",): 1.0, ("a", "b"): 10.0, ("b", "b"): 100.0}
    allowed_phrase = ("c", "a")

    def find_offsets(phrase):
        return [
            start
            for start in range(len(words))
            if tuple(words[start : start + len(phrase)]) == phrase
        ]

    expected = sum(
        weight * len(find_offsets(term)) for term, weight in weights.items()
    ) - len(find_offsets(allowed_phrase))
    matcher = LexiconMatcher(
        {" ".join(term): weight for term, weight in weights.items()},
        [" ".join(allowed_phrase)],
    )
    assert matcher.weigh(" ".join(words)) == expected


def test_default_model_accounts_for_document_length_and_allowlist(spark):
    filler = generate_text(Random(1), 3000)
    texts = [
        "You 1d10t!",
        "An idiot-proof, idiotic plan",
        f"{filler} idiot",
        f"{filler} {'m0ron ' * 40}",
    ]
    scores_df = score_toxicity(documents(spark, enumerate(texts)), ToxicityModel.of())
    assert collect_sorted_rows(scores_df, "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    rng = Random(2)
    duplicated_text = f"a rare harmless sentence grobnak {generate_text(rng, 20, 300)}"
    toxic_texts = [
        f"{generate_text(rng, 15, 300)} Grobnak {generate_text(rng, 15, 300)}"
        for _ in range(30)
    ]
    toxic_texts += [f"{duplicated_text} {i}" for i in range(20)]
    texts = toxic_texts + [f"{generate_text(rng, 30, 300)} jerk" for _ in range(300)]
    model = fit_toxicity(
        documents(spark, enumerate(texts)),
        labels(spark, [(n, int(n < 50)) for n in range(350)]),
    )
    unseen_df = documents(
        spark, enumerate(["what a gr0bnak", "a rare harmless sentence", "jerk"])
    )
    assert collect_sorted_rows(
        score_toxicity(unseen_df, model), "doc_id", "predicted"
    ) == [(0, 1), (1, 0), (2, 0)]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    toxic_df = with_clashing_columns(
        documents(spark, [(None, "idiot"), (6, "moron"), (9, "scum, scum")])
    )
    labels_df = labels(
        spark, [(1, 0), (2, None), (4, 0), (9, 1), (9, 0), (None, 1), (99, 1), (-7, 0)]
    )
    model = fit_toxicity(odd_docs.union(toxic_df), labels_df)
    assert_tables_equal(drop_toxic(odd_docs.union(toxic_df), model), odd_docs)
    scores = [
        score
        for (score,) in collect_sorted_rows(score_toxicity(odd_docs, model), "score")
    ]
    assert (
        len(scores) == len(make_edge_case_rows())
        and 0 < min(scores) == max(scores) < THRESHOLD
    )

    assert (
        fit_toxicity(no_docs, labels_df)
        == fit_toxicity(odd_docs, labels(spark, []))
        == ToxicityModel.of()
    )
    assert score_toxicity(no_docs, model).isEmpty()


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = labeled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_tables_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, data_dir),
    )
