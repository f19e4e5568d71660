"""Model tests: holdout accuracy, data leakage, and degenerate inputs."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, date_add, lit, when

from revlake.domain import FEEDBACK_TYPES
from revlake.functions.business import has_paid_service
from revlake.functions.dates import closed_months
from revlake.layers.tables import open_layers
from revlake.models import (
    churn,
    clusters,
    feedback_type,
    forecast,
    queries,
    score_estimation,
)
from revlake.models.publishing import load_model
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    sample_dir,
    write_extracts,
)


@pytest.fixture(scope="module")
def layers(spark):
    return open_layers(spark, sample_dir("sf0.001"))


def with_altered_future(subscriptions, cutoff):
    """Keep paid subscriptions started by `cutoff`, and cancel those still running on the following day."""
    runs_past_cutoff = coalesce(col("end_date") > cutoff, lit(True))
    end_date = when(runs_past_cutoff, date_add(lit(cutoff), 1)).otherwise(
        col("end_date")
    )
    started_df = subscriptions.where(has_paid_service() & (col("start_date") <= cutoff))
    return started_df.withColumns(
        {"end_date": end_date, "status": lit("cancelled"), "is_active": lit(False)}
    )


def test_churn_model_meets_auc_and_calibration_thresholds(spark, warehouse):
    scores = queries.churn_prediction(
        spark, sample_dir("sf0.1"), destination=warehouse.root
    ).toPandas()
    n_pos = scores.churned.sum()
    n_neg = (~scores.churned).sum()
    auc = (
        scores.churn_probability.rank()[scores.churned].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert scores.customer_id.is_unique
    assert auc >= 0.62
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.05
    )
    assert warehouse.read(
        "churn_prediction_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)


def test_churn_population_is_known_customers_paying_at_cutoff(spark, odd_dir):
    odd_layers = open_layers(spark, odd_dir)
    paid_df = odd_layers.subscriptions.where("mrr > 0 AND start_date IS NOT NULL").join(
        odd_layers.customers, "customer_id", "semi"
    )

    def is_in_service(row, day):
        if row.end_date is None:
            return row.status == "active" and row.start_date <= day
        return (
            row.status in ("active", "cancelled")
            and row.start_date <= day < row.end_date
        )

    def get_paying_customers(day):
        return {row.customer_id for row in paid_df.collect() if is_in_service(row, day)}

    retained = get_paying_customers(date(2024, 1, 20))
    expected = sorted(
        (customer, customer not in retained)
        for customer in get_paying_customers(date(2023, 7, 20))
    )
    assert (
        collect_sorted_rows(
            queries.churn_prediction(spark, odd_dir), "customer_id", "churned"
        )
        == expected
    )


def test_churn_probabilities_ignore_data_after_cutoff(layers):
    cutoff = date(2023, 7, 20)

    def train_and_score(*history):
        return churn.score(
            churn.train(*history, cutoff), churn.examples(*history, [cutoff])
        ).drop("churned")

    altered_df = train_and_score(
        layers.customers.withColumns({"status": lit("churned"), "plan": lit("other")}),
        with_altered_future(layers.subscriptions, cutoff),
        layers.feedbacks.where(col("created_at") <= cutoff),
    )
    assert_tables_equal(
        altered_df,
        train_and_score(layers.customers, layers.subscriptions, layers.feedbacks),
    )


def test_saved_model_classifies_feedback_types(spark, warehouse):
    scores = queries.feedback_type_classifier(
        spark, sample_dir("sf0.01"), destination=warehouse.root
    ).toPandas()
    labelled = scores[scores.type.isin(FEEDBACK_TYPES)]
    assert (labelled.type == labelled.predicted_type).mean() >= 0.8
    reported_counts = dict(
        collect_sorted_rows(warehouse.read("feedback_types_quality"), "type", "items")
    )
    assert reported_counts == labelled.type.value_counts().to_dict()

    # Synthetic messages; the last has its only informative tokens at the end of a very long text.
    messages = [
        "não grava, trava ao salvar",
        "NÃO GRAVA, TRAVA AO SALVAR",
        "zzz " * 50_000 + "trava ao salvar",
    ]
    df = spark.createDataFrame(
        [("F", "none", message) for message in messages],
        ["feedback_id", "type", "message"],
    )
    lower_row, upper_row, long_row = feedback_type.score(
        load_model(warehouse, "feedback_types"), df
    ).collect()
    assert lower_row == upper_row
    assert lower_row.predicted_type == long_row.predicted_type == "bug"


def test_estimated_scores_beat_mean_baseline(spark, warehouse):
    scores = queries.nps_score_estimation(
        spark, sample_dir("sf0.01"), destination=warehouse.root
    ).toPandas()
    holdout = scores[scores.role == "test"]
    train_mean = scores[scores.role == "train"].nps_score.mean()
    rmse = np.sqrt(((holdout.nps_score - holdout.estimated_score) ** 2).mean())
    baseline_rmse = np.sqrt(((holdout.nps_score - train_mean) ** 2).mean())
    assert rmse <= 0.85 * baseline_rmse
    assert warehouse.read("estimated_scores_quality").first() == pytest.approx(
        (len(holdout), rmse, baseline_rmse)
    )


def test_estimated_scores_ignore_test_labels(layers):
    original_df = score_estimation.assign_splits(
        layers.feedbacks, layers.customers, date(2023, 10, 1)
    )
    altered_df = original_df.withColumn(
        "nps_score", when(col("role") == "train", col("nps_score")).otherwise(0)
    )
    estimates = [
        score_estimation.score(score_estimation.train(df), df)
        for df in (original_df, altered_df)
    ]
    assert_tables_equal(*(df.drop("nps_score") for df in estimates))


def test_clusters_are_compact_and_converged(spark, warehouse):
    result = queries.customer_clusters(
        spark, sample_dir("sf0.01"), destination=warehouse.root
    ).toPandas()
    points = np.column_stack(
        [
            np.log1p(result.active_mrr),
            np.log1p(result.feedback_count),
            result.negative_share,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.cluster_id]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).sum()
    scaler, kmeans = load_model(warehouse, "customer_clusters").stages
    assert (len(scaler.mean), len(kmeans.clusterCenters())) == (3, 5)


@pytest.mark.parametrize(
    "amounts", [[0.0, 79.0], [0.0, 79.0, 289.0], [0.0, 79.0, 79.01, 79.02, 1e6]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, amounts):
    rows = [
        (str(i), amount, 0, 0.0) for i, amount in enumerate([*amounts, *[0.0] * 500])
    ]
    features_df = spark.createDataFrame(
        rows, ["customer_id", *clusters.FEATURE_COLUMNS]
    )
    assignments = set(
        collect_sorted_rows(
            clusters.score(clusters.train(features_df), features_df),
            "active_mrr",
            "cluster_id",
        )
    )
    assert sorted(cluster for _, cluster in assignments) == list(range(len(amounts)))


def test_customers_with_identical_features_share_one_cluster(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path, raw_customers=[{"customer_id": "A"}, {"customer_id": "B"}]
    )
    assert collect_sorted_rows(queries.customer_clusters(spark, data_dir)) == [
        ("A", 0, 0, 0, 0),
        ("B", 0, 0, 0, 0),
    ]


def test_forecast_meets_mape_threshold(spark, warehouse):
    forecasts = queries.mrr_forecast(
        spark, sample_dir("sf0.01"), destination=warehouse.root
    ).toPandas()
    mape = (
        (forecasts.forecast_mrr - forecasts.actual_mrr).abs() / forecasts.actual_mrr
    ).mean()
    assert len(forecasts) == 18
    assert mape <= 0.08
    assert warehouse.read(
        "mrr_forecast_quality"
    ).toPandas().error_pct.mean() == pytest.approx(mape * 100)


def test_forecast_ignores_subscription_changes_after_cutoff(layers):
    altered_df = with_altered_future(layers.subscriptions, date(2023, 6, 30))
    forecasts = [
        forecast.backtest(df, closed_months(layers.as_of, 6))
        for df in (altered_df, layers.subscriptions)
    ]
    assert_tables_equal(*(df.drop("actual_mrr") for df in forecasts))


def test_extracts_seeded_themes_without_greetings(spark, tmp_path):
    # Synthetic messages: starter customers mostly complain about the price, the others about a report.
    rng, customers, feedbacks = Random(8), [], []
    for i in range(300):
        plan, status = ("starter", "churned") if i < 150 else ("growth", "active")
        customers.append({"customer_id": str(i), "plan": plan, "status": status})
        (complaint,) = rng.choices(
            ["o preço é alto", "relatório lento"],
            [4, 1] if plan == "starter" else [1, 4],
        )
        for kind, text in (("complaint", complaint), ("praise", "equipe ótima")):
            record = {"feedback_id": f"{kind}{i}", "customer_id": str(i), "type": kind}
            feedbacks.append(
                record
                | {
                    "message": f"{rng.choice(['Bom dia,', 'Prezados:'])} {text}. Obrigado!"
                }
            )

    themes_df = queries.complaint_topics(
        spark,
        write_extracts(tmp_path, raw_customers=customers, raw_feedbacks=feedbacks),
    )
    assert set(collect_sorted_rows(themes_df, "theme")) == {
        ("preço alto",),
        ("relatório lento",),
    }
    assert collect_sorted_rows(
        themes_df.where("position = 1 AND lift > 1.3"), "dimension_value", "theme"
    ) == [
        ("active", "relatório lento"),
        ("churned", "preço alto"),
        ("growth", "relatório lento"),
        ("starter", "preço alto"),
    ]


def get_ranked_themes(spark, data_dir, complaints, support_messages=()):
    """Return (theme, report count) pairs in rank order, using a separate customer for each synthetic message."""
    messages = [("complaint", text) for text in complaints] + [
        ("support", text) for text in support_messages
    ]
    customers = [
        {"customer_id": str(i), "plan": ["starter", "growth"][i % 2]}
        for i in range(len(messages))
    ]
    rows = [
        dict(feedback_id=str(i), customer_id=str(i), type=kind, message=text)
        for i, (kind, text) in enumerate(messages)
    ]
    themes_df = queries.complaint_topics(
        spark, write_extracts(data_dir, raw_customers=customers, raw_feedbacks=rows)
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            themes_df.where("dimension = 'status'"), "position", "theme", "reports"
        )
    ]


@pytest.mark.parametrize(
    "others", [[], ["preço alto"] * 400], ids=["only complaints", "also in support"]
)
def test_most_frequent_theme_ranks_first_when_uniform_across_groups(
    spark, tmp_path, others
):
    complaints = ["preço alto"] * 320 + ["relatório lento"] * 80
    assert get_ranked_themes(spark, tmp_path, complaints, others) == [
        ("preço alto", 320),
        ("relatório lento", 80),
    ]


def test_themes_count_all_complaints_and_preserve_repeated_words(spark, tmp_path):
    complaints = (
        ["erro após erro"] * 900 + ["boleto vencido"] * 2 + ["inédito", "", None]
    )
    assert get_ranked_themes(spark, tmp_path, complaints) == [
        ("erro após erro", 900),
        ("unassigned", 3),
        ("boleto vencido", 2),
    ]


def test_rare_value_of_high_cardinality_feature_affects_estimate(spark):
    scores = [(f"channel {i}", 5.0) for i in range(1200)] * 2 + [("rare", 10.0)]
    train_df = spark.createDataFrame(
        scores, "channel string, nps_score double"
    ).withColumns(
        {
            name: lit("train")
            for name in (
                "feedback_id",
                "role",
                "type",
                "sentiment",
                "resolved",
                "plan",
                "segment",
            )
        }
    )
    estimates_df = score_estimation.score(score_estimation.train(train_df), train_df)
    (_, common_score), (_, rare_score) = collect_sorted_rows(
        estimates_df.groupBy("nps_score").max("estimated_score")
    )
    assert rare_score > common_score + 1


OUTPUT_CONSTRAINTS = {
    queries.churn_prediction: "churn_probability BETWEEN 0 AND 1",
    queries.feedback_type_classifier: f"confidence BETWEEN 0 AND 1 AND predicted_type IN {FEEDBACK_TYPES}",
    queries.nps_score_estimation: "estimated_score BETWEEN 0 AND 10",
    queries.customer_clusters: "cluster_id BETWEEN 0 AND 4",
    queries.mrr_forecast: "forecast_mrr BETWEEN 0 AND 1e12 AND actual_mrr >= 0",
    queries.complaint_topics: "share_pct BETWEEN 0 AND 100",
}


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", OUTPUT_CONSTRAINTS, ids=lambda query: query.__name__)
def test_degenerate_input_produces_valid_output(spark, request, query, data):
    result = query(spark, request.getfixturevalue(data))
    assert result.where(f"({OUTPUT_CONSTRAINTS[query]}) IS NOT TRUE").isEmpty()
