"""Cluster accounts into segments by their distribution of spend across categories."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from ledgerloom.functions.money import safe_divide, total
from ledgerloom.operators.lookups import Lookup
from ledgerloom.session import materialize, materialize_with_metrics

# A poor k-means initialization can leave a cluster empty; retry with a different seed.
_NUM_RESTARTS = 3
_MAX_ITERATIONS = 50


class Segmentation(NamedTuple):
    """The result of :func:`segment_accounts`.

    ``accounts`` has account_id, total_spend, segment and the distance to the segment's centroid.
    ``segments`` has each segment's ``size`` and its ``centre``, a map from category to mean share.
    """

    accounts: DataFrame
    segments: DataFrame


def segment_accounts(
    spend: DataFrame, num_segments: int = 5, seed: int = 0
) -> Segmentation:
    """Cluster accounts with k-means on each category's share of their spend."""
    profiles, categories = _build_spend_profiles(spend)
    if categories:
        assignments = _cluster_profiles(profiles, num_segments, seed)
    else:
        assignments = profiles.withColumn("segment", lit(0))

    mean_shares = array(*(avg(get("shares", i)) for i in range(len(categories))))
    centroids = Lookup(
        assignments.groupBy("segment").agg(
            count("*").alias("size"), mean_shares.cast("array<double>").alias("centre")
        )
    )
    squared_diffs = zip_with(
        "shares", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    centroid_map = map_from_arrays(lit(categories).cast("array<string>"), "centre")
    return Segmentation(
        assignments.join(centroids.joinable, "segment").select(
            "account_id", "total_spend", "segment", distance.alias("distance")
        ),
        centroids.rows.withColumn("centre", centroid_map),
    )


def _build_spend_profiles(spend: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return per-account ``total_spend`` and ``shares``, and the categories in ``shares`` order."""
    category_totals, metrics = materialize_with_metrics(
        spend.groupBy("account_id", "category").agg(total("spend").alias("spend")),
        categories=collect_set("category"),
    )
    categories = sorted(metrics["categories"])
    shares = transform(
        lit(categories).cast("array<string>"),
        lambda category: coalesce(
            safe_divide(try_element_at("by_category", category), col("total_spend")),
            lit(0.0),
        ),
    )
    profiles = (
        category_totals.groupBy("account_id")
        .agg(
            total("spend").alias("total_spend"),
            map_from_entries(collect_list(struct("category", "spend"))).alias(
                "by_category"
            ),
        )
        .select("account_id", "total_spend", shares.alias("shares"))
    )
    # k-means initialization samples by row position, so sort to make seeded runs reproducible.
    return materialize(profiles.sortWithinPartitions("account_id")), categories


def _cluster_profiles(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    features = profiles.withColumn("features", array_to_vector(col("shares")))
    for attempt in range(_NUM_RESTARTS):
        model = KMeans(
            k=num_segments,
            seed=seed + attempt,
            maxIter=_MAX_ITERATIONS,
            predictionCol="segment",
        ).fit(features)
        if all(model.summary.clusterSizes):
            break
    return model.transform(features)
