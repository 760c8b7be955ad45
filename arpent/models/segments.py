"""Market segmentation: cluster postal codes by price level, floor area and sales volume."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.operators.quantiles import aggregate_with_median, aggregate_with_quantiles
from arpent.scratch import materialize

# Price must be the first feature because it determines the segment numbering.
_FEATURES = ("prix_m2_median", "surface_mediane", "nb_transactions")
_CODES_PER_PARTITION = 2000


def build_market_profiles(sales: DataFrame) -> DataFrame:
    """Compute the sale count, median price and median area per postal code from ``filter_priced_sales`` output."""
    sales_with_code = sales.filter("code_postal IS NOT NULL")
    areas = aggregate_with_quantiles(
        sales_with_code,
        ["code_postal"],
        "surface_reelle_bati",
        {"surface_mediane": 0.5},
    )
    return aggregate_with_median(sales_with_code, ["code_postal"]).join(
        areas, "code_postal"
    )


def segment_markets(
    profiles: DataFrame, num_segments: int = 6, first_steps: int = 100
) -> DataFrame:
    """Add a ``segment`` label using k-means on standardized log features, numbered from 1 by ascending price.

    Runs Spark's k-means for up to ``first_steps`` iterations, then refines the result until no cluster is empty
    and at most 0.1% of postal codes are closer to another cluster's centroid.
    """
    profiles = materialize(profiles)
    num_codes, num_distinct_points = profiles.selectExpr(
        "count(*)", f"count(DISTINCT {', '.join(_FEATURES)})"
    ).first()
    if min(num_segments, num_distinct_points) < 2:
        return profiles.withColumn("segment", F.lit(1))
    # K-means initialization depends on partitioning, so partition by data size for the same result on any cluster.
    num_partitions = math.ceil(num_codes / _CODES_PER_PARTITION)
    points = (
        _with_standardized_features(profiles)
        .repartition(num_partitions, "code_postal")
        .sortWithinPartitions("code_postal")
    )
    num_segments = min(num_segments, points.select("point").distinct().count())
    kmeans = KMeans(k=max(num_segments, 2), seed=0, maxIter=first_steps, tol=1e-3)
    model = kmeans.fit(points.select(array_to_vector(F.col("point")).alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroid_expr = f"array({', '.join(f'avg(point[{axis}])' for axis in range(len(_FEATURES)))}) AS mean"
    while True:
        clustered = points.withColumn("own", _nearest_centroid(centroids))
        stats = clustered.groupBy("own.cluster").agg(
            *exprs(centroid_expr, "max(struct(own.distance, point)) AS farthest")
        )
        clusters = sorted(stats.collect())
        centroids = [cluster.mean for cluster in clusters]
        if len(clusters) < num_segments:
            centroids.append(max(cluster.farthest for cluster in clusters).point)
        elif (
            clustered.filter(
                F.col("own.cluster") != _nearest_centroid(centroids)["cluster"]
            ).count()
            <= num_codes / 1000
        ):
            clusters_by_price = sorted(range(num_segments), key=centroids.__getitem__)
            segment = F.array_position(
                F.lit(clusters_by_price), F.col("own.cluster")
            ).cast("int")
            return clustered.select(*profiles.columns, segment.alias("segment"))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the squared ``distance`` and ``cluster`` index of the centroid nearest to ``point``."""
    distances = (
        " + ".join(
            f"pow(point[{axis}] - ({coord!r}D), 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    candidates = (
        f"struct({distance} AS distance, {cluster} AS cluster)"
        for cluster, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _with_standardized_features(profiles: DataFrame) -> DataFrame:
    moments = profiles.selectExpr(
        *(f"array(avg(ln({name})), stddev_pop(ln({name})))" for name in _FEATURES)
    ).first()
    standardized = [
        (F.ln(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, moments)
    ]
    return profiles.withColumn("point", F.array(*standardized))
