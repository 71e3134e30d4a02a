"""Service regions from demand: stations clustered by position, weighted by their trip ends."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.trips import both_ends, end_fields

#: Length of a degree of longitude in degrees of latitude, at 56 degrees north.
LONGITUDE_SCALE = 0.56
#: Random starts tried until every region has a station.
STARTS = 20


def station_demand(trips: DataFrame) -> DataFrame:
    """Mean position and number of trip ends per station; ends without an id or a finite position are left out."""
    finite = lambda c: F.abs(c) < float("inf")
    ends = both_ends(trips, end_fields("station_id", "latitude", "longitude"), required=["station_id"])
    ends = ends.where(finite(F.col("latitude")) & finite(F.col("longitude")))
    return ends.groupBy("station_id").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"), F.count("*").alias("trip_ends"))


def compact_regions(stations: DataFrame, regions: int, longitude_scale: float = LONGITUDE_SCALE) -> DataFrame:
    """``stations`` with a ``region`` from 1: each station is in the region whose weighted centre is nearest.

    ``stations`` is a stored table of :func:`station_demand`. With fewer
    positions than regions, some regions stay empty.
    """
    points = stations.withColumn("east", F.col("longitude") * longitude_scale)
    positions = points.select("latitude", "east").distinct().limit(regions).count()
    if positions < 2:
        return stations.withColumn("region", F.lit(1))
    points = VectorAssembler(inputCols=["latitude", "east"], outputCol="position").transform(points)
    # Without a tolerance, the centres move until no station changes its region.
    means = KMeans(k=positions, featuresCol="position", weightCol="trip_ends", tol=0.0, maxIter=500)
    for seed in range(STARTS):
        model = means.setSeed(seed).fit(points)
        if len(model.summary.clusterSizes) == positions and all(model.summary.clusterSizes):
            return model.transform(points).select(*stations.columns, (F.col("prediction") + 1).alias("region"))
    raise RuntimeError(f"no division into {positions} regions found")
