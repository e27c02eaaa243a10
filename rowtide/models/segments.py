"""User segmentation by view, add-to-cart and purchase counts."""

from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.events import type_counts
from rowtide.operators.ingest import assign_ids
from rowtide.operators.skew import lookup_join
from rowtide.scratch import materialize

_COUNT_COLUMNS = ("n_views", "n_carts", "n_purchases")
_NUM_CANDIDATE_MODELS = 3
_MAX_INIT_ATTEMPTS = 20


def user_segments(rows: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Return each user's event counts and k-means ``segment``, numbered from least to most active.

    Features are scaled as ``ln(1 + count)`` so a few very active accounts do not dominate the
    clusters. The model is fitted on distinct count triples weighted by their number of users, since
    there are far fewer triples than users.
    """
    users = materialize(rows.groupBy("user_id").agg(*type_counts()), "users")
    points = materialize(
        users.groupBy(*_COUNT_COLUMNS).agg(F.count("*").alias("n_users")), "points"
    )
    if points.count() <= segments:
        labels = assign_ids(points.drop("n_users"), _COUNT_COLUMNS, 0, "segment")
        labelled = lookup_join(users, labels, _COUNT_COLUMNS)
    else:
        model = _fit_best_kmeans(_with_features(points), segments, seed)
        cluster_activity = [centroid.sum() for centroid in model.clusterCenters()]
        sorted_clusters = sorted(range(segments), key=cluster_activity.__getitem__)
        segment = F.array_position(F.lit(sorted_clusters), F.col("prediction")) - 1
        labelled = model.transform(_with_features(users)).withColumn("segment", segment)
    return labelled.select("user_id", *_COUNT_COLUMNS, F.col("segment").cast("int"))


def _with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, _COUNT_COLUMNS)))
    )


def _fit_best_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty cluster.

    A single initialisation can converge on outliers or leave a cluster empty.
    """
    kmeans = KMeans(k=segments, weightCol="n_users", maxIter=50, tol=1e-2)
    models = (
        kmeans.setSeed(seed + attempt).fit(points)
        for attempt in range(_MAX_INIT_ATTEMPTS)
    )
    valid_models = (
        model
        for model in models
        if sum(map(bool, model.summary.clusterSizes)) == segments
    )
    candidates = list(islice(valid_models, _NUM_CANDIDATE_MODELS))
    if not candidates:
        raise RuntimeError(
            f"Found no {segments} non-empty segments in {_MAX_INIT_ATTEMPTS} starts"
        )
    return min(candidates, key=lambda model: model.summary.trainingCost)
