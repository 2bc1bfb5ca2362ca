"""K-means segmentation of apps by audience and sales."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.metrics import KEY, parse_whole_number
from tallydiff.plans.workspace import materialize

_FEATURE_TO_METRIC = {
    "log_orders": "order_num",
    "log_users": "dau",
    "log_buyers": "deal_user_cnt",
}
# Features are log-scaled, so the fit converges once every centroid's metrics move by under 0.5%.
_CONVERGENCE_TOLERANCE = 0.005


def segment_apps(
    snapshot: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each app's features, ln(1 + mean) of its three metrics, and its k-means ``segment``.

    Only rows whose metrics are all numeric are used. The centroids are fitted on all apps.
    """
    valid_df = snapshot.select(
        KEY, *(parse_whole_number(m).alias(m) for m in _FEATURE_TO_METRIC.values())
    ).dropna()
    log_means = valid_df.groupBy(KEY).agg(
        *(F.log1p(F.avg(m)).alias(feature) for feature, m in _FEATURE_TO_METRIC.items())
    )
    features_df = materialize(log_means, "app-points")
    if len(features_df.select(*_FEATURE_TO_METRIC).distinct().take(2)) < 2:
        # There is nothing to cluster, and Spark's k-means fails with a single centroid.
        return features_df.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(_FEATURE_TO_METRIC), outputCol="features"
    ).transform(features_df)
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        predictionCol="segment",
        maxIter=200,
        tol=_CONVERGENCE_TOLERANCE,
    )
    return k_means.fit(vectors).transform(vectors).drop("features")
