"""Cluster the origins of unrecorded drives into regions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deadhead.operators.audit import Audit
from deadhead.operators.lookups import filter_geocoded_cities
from deadhead.operators.scope import ALL_WEEKS, Scope
from deadhead.sources.tables import Source
from deadhead.workspace import materialize

_CENTER_COLUMNS = ("center_latitude", "center_longitude")


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def gap_hotspots(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_WEEKS,
    max_regions: int = 12,
    max_steps: int = 500,
) -> DataFrame:
    """Cluster gap origin cities into at most ``max_regions`` regions to show where drives go unrecorded.

    Runs k-means on latitude and longitude as planar coordinates, weighting each city by its gap count.
    Raises `ConvergenceError` unless it converges in fewer than ``max_steps`` iterations.
    """
    audit = Audit.of(spark, source, scope)
    gap_counts = audit.gaps.groupBy(F.col("end_city").alias("cty_code")).agg(
        F.count("*").alias("gap_count")
    )
    cities = materialize(
        gap_counts.join(filter_geocoded_cities(audit.tables["city"]), "cty_code")
    )
    cities = cities.withColumn("point", F.array("cty_latitude", "cty_longitude"))
    centers = F.lit(_fit_cluster_centers(cities, max_regions, max_steps)).cast(
        "array<array<double>>"
    )
    distances = F.transform(
        centers,
        lambda center: F.hypot(
            center[0] - F.col("cty_latitude"), center[1] - F.col("cty_longitude")
        ),
    )
    nearest_index = (F.array_position(distances, F.array_min(distances)) - 1).cast(
        "int"
    )
    coordinates = (
        F.get(centers, "region_no")[axis].alias(name)
        for axis, name in enumerate(_CENTER_COLUMNS)
    )
    return cities.withColumn("region_no", nearest_index).select(
        "cty_code", "gap_count", "region_no", *coordinates
    )


def _fit_cluster_centers(
    cities: DataFrame, max_regions: int, max_steps: int
) -> list[list[float]]:
    """Return the sorted k-means centers, or the distinct points if there are at most ``max_regions`` of them."""
    points = cities.select("point").distinct().take(max_regions + 1)
    if len(points) <= max_regions:
        return sorted(point for (point,) in points)
    k_means = KMeans(
        k=max_regions, weightCol="gap_count", maxIter=max_steps, tol=1e-3, seed=1
    )
    model = k_means.fit(cities.withColumn("features", array_to_vector("point")))
    if model.summary.numIter >= max_steps:
        raise ConvergenceError(
            f"The {max_regions} regions did not settle in {max_steps} steps"
        )
    return sorted(center.tolist() for center in model.clusterCenters())
