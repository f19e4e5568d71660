"""Behavioural customer segmentation: k-means on revenue, feedback volume and share of negative feedback."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, log1p

from revlake.analytics.revenue import compute_active_mrr
from revlake.functions.numbers import ratio
from revlake.session import materialize, run_concurrently

FEATURE_COLUMNS = ("active_mrr", "feedback_count", "negative_share")

_SEEDS = [range(start, start + 3) for start in range(0, 12, 3)]


def build_customer_features(
    customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """Compute the three clustering features for every customer, filling missing values with 0."""
    revenue = compute_active_mrr(subscriptions)
    feedback_stats = feedbacks.groupBy("customer_id").agg(
        count("*").alias("feedback_count"),
        ratio(count_if(col("sentiment") == "negative"), count("*")).alias(
            "negative_share"
        ),
    )
    customer_ids = customers.select("customer_id")
    return (
        customer_ids.join(revenue, "customer_id", "left")
        .join(feedback_stats, "customer_id", "left")
        .fillna(0)
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    feature_array = array(
        log1p("active_mrr"), log1p("feedback_count"), "negative_share"
    )
    return features.withColumn("point", array_to_vector(feature_array))


def train(features: DataFrame, num_clusters: int = 5) -> PipelineModel | None:
    """Fit the scaler and k-means model, or return None if there are fewer than two distinct feature vectors.

    Many customers share a feature vector, so k-means runs on the distinct vectors, weighted by customer count.
    It only finds a local optimum, so the best of several seeds is kept. If that model has an empty cluster, training
    is retried with new seeds and more initialization steps.
    """
    distinct_features = materialize(
        features.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("customers"))
    )
    expected_clusters = min(num_clusters, distinct_features.count())
    if expected_clusters < 2:
        return None
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        _with_feature_vector(features)
    )
    scaled_features = scaler.transform(_with_feature_vector(distinct_features))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=max(2, seed),
            maxIter=50,
            tol=5e-3,
            solver="row",
        )
        return (
            kmeans.setWeightCol("customers")
            .setPredictionCol("cluster_id")
            .fit(scaled_features)
        )

    for seeds in _SEEDS:
        best_model = min(
            run_concurrently(features.sparkSession, fit_kmeans, seeds),
            key=lambda model: model.summary.trainingCost,
        )
        if (
            sum(size > 0 for size in best_model.summary.clusterSizes)
            == expected_clusters
        ):
            break
    return PipelineModel([scaler, best_model])


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each customer's features and the `cluster_id` of the nearest centroid."""
    return model.transform(_with_feature_vector(features)).select(
        "customer_id", *FEATURE_COLUMNS, "cluster_id"
    )
