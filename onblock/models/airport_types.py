"""Cluster airports by their distribution of delay causes."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, try_divide

from onblock.functions.measures import total_cause_minutes
from onblock.models.training import with_feature_vector
from onblock.operators.skew import count_copies
from onblock.schemas import CAUSE_MINUTE_COLUMNS, CAUSES
from onblock.sources.scratch import materialize

_SHARE_COLUMNS = [f"{cause}_share" for cause in CAUSES]
_MAX_FIT_ATTEMPTS = 20


def compute_cause_shares(facts_df: DataFrame) -> DataFrame:
    """Compute each cause's share of delay minutes per airport, excluding airports with none."""
    totals = [
        F.sum(greatest(column, lit(0.0))).alias(column)
        for column in CAUSE_MINUTE_COLUMNS
    ]
    shares = [
        try_divide(column, total_cause_minutes()).alias(share_column)
        for column, share_column in zip(
            CAUSE_MINUTE_COLUMNS, _SHARE_COLUMNS, strict=True
        )
    ]
    airports_df = facts_df.groupBy("airport").agg(*totals)
    return airports_df.filter(total_cause_minutes() > 0).select("airport", *shares)


def _fit_kmeans(points_df: DataFrame, types: int, seed: int) -> KMeansModel:
    """Fit k-means on distinct weighted points, retrying if too few clusters are non-empty."""
    expected_k = min(types, points_df.count())
    kmeans = KMeans(
        k=types, weightCol="copies", predictionCol="cluster", maxIter=100, tol=1e-3
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        # k-means|| favours distant points and can pick too few centroids; random init cannot.
        init_mode = "random" if attempt else "k-means||"
        model = kmeans.setSeed(seed + attempt).setInitMode(init_mode).fit(points_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_k:
            return model
    raise RuntimeError(
        f"K-means did not find {expected_k} types of airport in {_MAX_FIT_ATTEMPTS} starts."
    )


def cluster_airports(facts_df: DataFrame, types: int, seed: int) -> DataFrame:
    """Return each airport's delay cause shares and its k-means `cluster` assignment."""
    airports_df = materialize(compute_cause_shares(facts_df))
    if airports_df.isEmpty():
        return airports_df.withColumn("cluster", lit(0))
    points_df = materialize(count_copies(airports_df.select(*_SHARE_COLUMNS)))
    model = _fit_kmeans(with_feature_vector(points_df, _SHARE_COLUMNS), types, seed)
    return model.transform(with_feature_vector(airports_df, _SHARE_COLUMNS)).drop(
        "features"
    )
