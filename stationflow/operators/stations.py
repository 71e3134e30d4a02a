"""Station dimension: the routing lookup, the dictionary derived from trips,
and the defects that split a station (spelling variants, relocations)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.coords import parse_position, position_key, position_parses, round_coord
from stationflow.functions.ordering import global_position
from stationflow.operators.trips import both_ends, end_fields


def station_lookup(docking_stations: DataFrame) -> DataFrame:
    """One name and position per station id.

    Of several rows for an id, a row whose ``"lon,lat"`` parses wins, then the
    smallest name (code-point order), then the smallest coordinates text.
    A min over a struct keeps this a map-side-combined aggregation.
    """
    best = (
        docking_stations.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.min(
                F.struct(
                    (~F.coalesce(position_parses("coordinates"), F.lit(False))).alias("unparsed"),
                    F.col("station_name").alias("station_name"),
                    F.col("coordinates").alias("coordinates"),
                )
            ).alias("best")
        )
    )
    lat, lon = parse_position("best.coordinates")
    return best.select(
        "station_id",
        F.col("best.station_name").alias("station_name"),
        F.col("best.coordinates").alias("coordinates"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


def station_dictionary(trips: DataFrame) -> DataFrame:
    """Distinct (rounded ``lon,lat`` text, start station id, start name) with trip counts.

    Only start ends count, as in the routing lookup file. Trips are grouped
    on the numeric rounded position first and the text is formatted once per
    group: the text is a one-to-one function of the rounded value, and the
    formatting never runs per trip.
    """
    counted = (
        trips.where(
            F.col("start_station_id").isNotNull()
            & F.col("start_station_name").isNotNull()
            & F.col("start_station_latitude").isNotNull()
            & F.col("start_station_longitude").isNotNull()
        )
        .groupBy(
            round_coord("start_station_longitude").alias("_lon"),
            round_coord("start_station_latitude").alias("_lat"),
            F.col("start_station_id").alias("station_id"),
            F.col("start_station_name").alias("station_name"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.select(
        position_key("_lon", "_lat").alias("coordinates"), "station_id", "station_name", "count"
    )


def numbered_dictionary(dictionary: DataFrame) -> DataFrame:
    """Dictionary entries numbered 0..n-1 by coordinates text, id, name; ``n`` on every row."""
    return global_position(
        dictionary, ["coordinates", "station_id", "station_name"], name="i", start=0, total_name="n"
    )


def station_name_variants(trips: DataFrame) -> DataFrame:
    """Station ids recorded under two or more names, with trip ends per name.

    Names are compared exactly. ``names`` is in code-point order and
    ``trips`` is aligned with it.
    """
    ends = both_ends(trips, end_fields("station_id", "station_name"), required=["station_id", "station_name"])
    per_name = ends.groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("trips"))
    grouped = (
        per_name.groupBy("station_id")
        .agg(F.array_sort(F.collect_list(F.struct("station_name", "trips"))).alias("v"))
        .where(F.size("v") >= 2)
    )
    return grouped.select(
        "station_id",
        F.transform("v", lambda x: x["station_name"]).alias("names"),
        F.transform("v", lambda x: x["trips"]).alias("trips"),
    )


def station_relocations(trips: DataFrame) -> DataFrame:
    """Stations seen at two or more rounded locations, with use counts and time span per location."""
    ends = both_ends(
        trips,
        end_fields("station_id", "latitude", "longitude", "ts", rounded=True),
        required=["station_id", "latitude", "longitude", "ts"],
    )
    per_loc = ends.groupBy("station_id", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("trip_ends"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    moved = per_loc.groupBy("station_id").agg(F.count(F.lit(1)).alias("_locations")).where(F.col("_locations") >= 2)
    return per_loc.join(moved.select("station_id"), "station_id", "left_semi")


def split_regions(regions: DataFrame) -> DataFrame:
    """Each region with its distinct station ids ascending and their number."""
    return (
        regions.where(F.col("region").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("region")
        .agg(F.array_sort(F.collect_set("station_id")).alias("station_ids"))
        .withColumn("n_stations", F.size("station_ids"))
    )


def order_regions(regions: DataFrame) -> DataFrame:
    """The region map numbered 1.. by region, then station id."""
    return global_position(regions.select("region", "station_id"), ["region", "station_id"], name="position")
