"""Approximate network statistics in bounded memory.

Heavy OD pairs come from Spark's frequent-items sketch, which keeps a bounded
number of counters per task and merges them. Distinct OD pairs per week use
its HyperLogLog++ aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import calendar as cal

# A sketch with room for m pairs, three quarters of its table, overestimates by at most 3.5 / (m / 0.75) of all rows.
_ERROR_PER_COUNTER = 3.5 * 0.75


def heavy_od_pairs(trips: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Directed station pairs travelled by at least ``support`` of all trips, with estimates.

    Every pair at or above ``support * N`` is returned; none below
    ``(support - error) * N``; estimates are at most ``error * N`` above the
    exact count (N: trips with both ids). The trips are read once.
    """
    ends = F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    pair = F.concat_ws(" ", "start_station_id", "end_station_id")
    most = math.ceil(1 / (support - error))
    counters = max(most, math.ceil(_ERROR_PER_COUNTER / error))
    found = trips.where(ends).agg(F.count("*").alias("n"), F.call_function("approx_top_k", pair, F.lit(most), F.lit(counters)).alias("pairs"))
    ids = F.split("pair.item", " ")
    return (
        found.select("n", F.explode("pairs").alias("pair"))
        .where(F.col("pair.count") >= support * F.col("n"))
        .select(
            ids[0].cast("long").alias("start_station_id"),
            ids[1].cast("long").alias("end_station_id"),
            F.col("pair.count").alias("trips_estimate"),
        )
    )


def weekly_distinct_od_pairs(trips: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct directed station pairs per ISO week (HyperLogLog++, relative error ``rsd``)."""
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(cal.iso_year("started_at").alias("iso_year"), cal.iso_week("started_at").alias("iso_week"))
        .agg(
            F.approx_count_distinct(F.struct("start_station_id", "end_station_id"), rsd)
            .cast("double")
            .alias("distinct_pairs")
        )
    )
