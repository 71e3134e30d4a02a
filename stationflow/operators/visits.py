"""Van visit plans joined to the station lookup: named stops, stop counts
and the ordered stop lists that form a routing request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.dimension import checked_broadcast


def enrich_visits(visits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every visit line whose station is in the lookup, with its name and position.

    Null or unknown stations drop out; a repeated stop stays a separate line.
    """
    dim = lookup.select("station_id", "station_name", "latitude", "longitude")
    return visits.where(F.col("station_id").isNotNull()).join(checked_broadcast(dim), "station_id", "inner").select(
        "plan_id", "seq", "service_date", "region", "t", "station_id", "station_name", "latitude", "longitude"
    )


def stops_per_hour(visits: DataFrame, docking_stations: DataFrame) -> DataFrame:
    """Stops per plan hour after unknown stations drop out: lines and distinct stations."""
    known = docking_stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    lines = visits.join(checked_broadcast(known), "station_id", "left_semi")
    return lines.groupBy("plan_id", "t").agg(
        F.count(F.lit(1)).alias("stops"), F.count_distinct("station_id").alias("distinct_stops")
    )


def stop_lists(visits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per plan hour: stop ids and names in line order (repeats kept), the
    ``;``-joined ``lon,lat`` points of a routing request, and the last stop."""
    dim = lookup.select("station_id", "station_name", "coordinates")
    lines = visits.where(F.col("station_id").isNotNull()).join(checked_broadcast(dim), "station_id", "inner")
    grouped = lines.groupBy("plan_id", "t").agg(
        F.array_sort(F.collect_list(F.struct("seq", "station_id", "station_name", "coordinates"))).alias("_lines")
    )
    return grouped.select(
        "plan_id",
        "t",
        F.transform("_lines", lambda x: x["station_id"]).alias("station_ids"),
        F.transform("_lines", lambda x: x["station_name"]).alias("station_names"),
        F.array_join(F.transform("_lines", lambda x: x["coordinates"]), ";").alias("points"),
        F.element_at("_lines", -1)["station_id"].alias("last_stop"),
    )
