"""Popularity of stations and journeys.

Counts are row counts of trips, so a repeated row counts each time; a row
with a null in a report's keys is left out of that report. Rankings order by
count descending and break ties by the keys ascending, so they are total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import calendar as cal
from stationflow.functions.coords import position_key, round_coord
from stationflow.functions.ordering import global_position, top_k_per_group
from stationflow.operators.trips import both_ends, end_fields

PATH_KEYS = [
    "start_station_id",
    "end_station_id",
    "start_station_name",
    "end_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
]
OD_KEYS = ["start_station_id", "end_station_id"]


def _not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def count_by(df: DataFrame, keys: Sequence[str], name: str = "trips") -> DataFrame:
    """Rows per distinct key, rows with a null key left out."""
    return df.where(_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rank_by_count(counts: DataFrame, keys: Sequence[str], count: str = "trips", name: str = "rank",
                  start: int = 1) -> DataFrame:
    """Number rows by ``count`` descending, ties by ``keys`` ascending."""
    return global_position(counts, [F.col(count).desc()] + [F.col(k).asc() for k in keys], name=name, start=start)


def path_counts(trips: DataFrame, rounded: bool = False) -> DataFrame:
    """Trips per path: both ids, both names and both positions (as given, or rounded)."""
    if rounded:
        trips = trips.select(
            *OD_KEYS,
            "start_station_name",
            "end_station_name",
            *[round_coord(c).alias(c) for c in PATH_KEYS[4:]],
        )
    return count_by(trips, PATH_KEYS)


def od_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips per directed station pair, self-loops included: the weighted OD graph."""
    return count_by(trips, [*by, *OD_KEYS])


def start_hotspots(trips: DataFrame) -> DataFrame:
    """Departures per start station id and recorded name."""
    return count_by(
        trips.select(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name")),
        ["station_id", "station_name"],
    )


def destination_hotspots(trips: DataFrame) -> DataFrame:
    """Arrivals per end station id and recorded name."""
    return count_by(
        trips.select(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("station_name")),
        ["station_id", "station_name"],
    )


def hour_hotspots(trips: DataFrame, hour: int, numeric_position: bool = False) -> DataFrame:
    """Pickups starting in ``hour`` and drops ending in it, per station, name and rounded position.

    Days are not filtered: the hour is pooled over the frame given.
    ``coordinates`` is the rounded ``lon,lat`` text, formatted once per group
    after counting; with ``numeric_position`` the rounded latitude and
    longitude are kept as well.
    """
    fields = end_fields("station_id", "station_name", "hour")
    fields["latitude"] = (round_coord("start_station_latitude"), round_coord("end_station_latitude"))
    fields["longitude"] = (round_coord("start_station_longitude"), round_coord("end_station_longitude"))
    ends = both_ends(
        trips.where((cal.hour_of_day("started_at") == hour) | (cal.hour_of_day("ended_at") == hour)),
        fields,
        required=["station_id", "station_name", "latitude", "longitude"],
    ).where(F.col("hour") == hour)
    out = ends.withColumn("side", F.when(F.col("side") == "departure", "pickup").otherwise("drop"))
    counts = out.groupBy("side", "station_id", "station_name", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("trips")
    )
    counts = counts.withColumn("coordinates", position_key("longitude", "latitude"))
    keys = ["station_id", "station_name", "coordinates"] + (["latitude", "longitude"] if numeric_position else [])
    return counts.select("side", *keys, "trips")


def top_per_side(hotspots: DataFrame, k: int, tie_keys: Sequence[str], skip: int = 0) -> DataFrame:
    """The ``k`` busiest groups of each side, ranked 1..k (all of them if fewer).

    ``skip`` leaves out the busiest ``skip`` groups first (ranks then run
    ``skip+1..skip+k``), for tours that exclude the busiest station.
    """
    order = [F.col("trips").desc()] + [F.col(c).asc() for c in tie_keys]
    top = top_k_per_group(hotspots, ["side"], order, k + skip).where(F.col("rank") > skip)
    return top.withColumn("rank", F.col("rank").cast("int"))


def daily_start_counts(trips: DataFrame) -> DataFrame:
    """Departures per calendar date and start station."""
    return count_by(
        trips.select(F.to_date("started_at").alias("trip_date"), F.col("start_station_id").alias("station_id")),
        ["trip_date", "station_id"],
    )


def daily_od_counts(trips: DataFrame) -> DataFrame:
    """Trips per calendar date and directed station pair."""
    return count_by(trips.select(F.to_date("started_at").alias("trip_date"), *OD_KEYS), ["trip_date", *OD_KEYS])


def popularity_reports(trips: DataFrame, reports: Sequence[str], rounded: bool, start: int = 1) -> DataFrame:
    """Several popularity reports from one scan and one aggregation.

    Each trip yields one row per report ('path', 'od', 'start',
    'destination'), with the columns outside that report's keys null; all
    reports are counted by a single ``groupBy`` and ranked within their report.
    """
    lat_lon = PATH_KEYS[4:]
    pos = {c: (round_coord(c) if rounded else F.col(c)) for c in lat_lon}
    out_names = [
        "start_station_id",
        "end_station_id",
        "start_station_name",
        "end_station_name",
        "start_latitude",
        "start_longitude",
        "end_latitude",
        "end_longitude",
    ]
    sources = {
        "start_station_id": F.col("start_station_id"),
        "end_station_id": F.col("end_station_id"),
        "start_station_name": F.col("start_station_name"),
        "end_station_name": F.col("end_station_name"),
        "start_latitude": pos["start_station_latitude"],
        "start_longitude": pos["start_station_longitude"],
        "end_latitude": pos["end_station_latitude"],
        "end_longitude": pos["end_station_longitude"],
    }
    report_keys = {
        "path": out_names,
        "od": ["start_station_id", "end_station_id"],
        "start": ["start_station_id", "start_station_name"],
        "destination": ["end_station_id", "end_station_name"],
    }
    types = {
        "start_station_id": "bigint",
        "end_station_id": "bigint",
        "start_station_name": "string",
        "end_station_name": "string",
    }
    structs = []
    for report in reports:
        keys = report_keys[report]
        complete = F.lit(True)
        for k in keys:
            complete = complete & sources[k].isNotNull()
        fields = [F.lit(report).alias("report"), complete.alias("_complete")]
        for name in out_names:
            value = sources[name] if name in keys else F.lit(None).cast(types.get(name, "double"))
            fields.append(value.alias(name))
        structs.append(F.struct(*fields))
    rows = trips.select(F.inline(F.array(*structs))).where(F.col("_complete")).drop("_complete")
    counts = rows.groupBy("report", *out_names).agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc()] + [F.col(c).asc_nulls_first() for c in out_names]
    return global_position(counts, order, name="rank", start=start, groups=["report"])
