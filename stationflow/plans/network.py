"""Approximate network statistics: heavy OD pairs in one bounded-memory pass
and distinct OD pairs per week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import sketches
from stationflow.sources import read_trips


def approx_heavy_od_pairs(spark: SparkSession, tables: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Directed pairs carrying at least ``support`` of all trips, with approximate counts."""
    return sketches.heavy_od_pairs(read_trips(spark, tables), support, error)


def approx_weekly_distinct_od_pairs(spark: SparkSession, tables: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct directed pairs travelled per ISO week."""
    return sketches.weekly_distinct_od_pairs(read_trips(spark, tables), rsd)
