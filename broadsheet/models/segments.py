"""K-means segmentation of clients by portfolio size and diversity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.models.features import SIZE_COLUMNS, client_business
from broadsheet.sources.reader import Sources
from broadsheet.sources.scratch import materialize
from broadsheet.sources.snapshots import SnapshotTable, Version


def _compute_scaling_stats(features: DataFrame) -> list[dict]:
    """Compute the mean and standard deviation (zero if constant) of each log-transformed size column."""
    stats_df = features.selectExpr(
        *(
            f"""struct(coalesce(avg(log1p({name})), 0) AS mean,
                       IF(min({name}) < max({name}), stddev_pop(log1p({name})), 0) AS spread)"""
            for name in SIZE_COLUMNS
        )
    )
    return [stats.asDict() for stats in stats_df.first()]


def _scaled_feature_exprs(scaling_stats: list[dict]) -> list[str]:
    return [
        (
            f"(log1p({name}) - {stats['mean']!r}D) / {stats['spread']!r}D"
            if stats["spread"]
            else "0D"
        )
        for name, stats in zip(SIZE_COLUMNS, scaling_stats)
    ]


def assign_segments(features: DataFrame, model_version: Version) -> DataFrame:
    """Assign each ``client_business`` row the 1-based ``segment`` of its nearest stored centroid."""
    feature_exprs = _scaled_feature_exprs(model_version.notes["scaling"])
    scaled_df = features.selectExpr(
        "*", *(f"{sql} AS x{i}" for i, sql in enumerate(feature_exprs))
    )
    distance_exprs = (
        " + ".join(f"pow(x{i} - {coord!r}D, 2)" for i, coord in enumerate(centroid))
        for centroid in model_version.notes["means"]
    )
    distances_df = scaled_df.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS distances"
    )
    segment_expr = (
        "CAST(array_position(distances, array_min(distances)) AS INT) AS segment"
    )
    return distances_df.selectExpr("client_id", *SIZE_COLUMNS, segment_expr)


def train_segmentation_model(
    sources: Sources, target: SnapshotTable, num_segments: int = 8, seed: int = 42
) -> Version:
    """Publish every client's segment. The version's notes store the ``scaling`` statistics and centroids (``means``).

    Segments are numbered in ascending order of portfolio size.
    """
    features = materialize(
        client_business(sources).selectExpr("client_id", *SIZE_COLUMNS),
        "client_business",
    )
    scaling_stats = _compute_scaling_stats(features)
    centroids = [[0.0] * len(SIZE_COLUMNS)]
    if any(stats["spread"] for stats in scaling_stats):
        feature_vector = array_to_vector(
            F.expr(f"array({', '.join(_scaled_feature_exprs(scaling_stats))})")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01).fit(
            features.select(feature_vector.alias("features"))
        )
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=sum
        )
    with target.draft() as draft:
        draft.notes.update(scaling=scaling_stats, means=centroids)
        draft.write(assign_segments(features, draft))
    return draft
