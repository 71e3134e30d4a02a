"""Popularity jobs: busiest paths, OD pairs and stations, for the whole
history, one period, one hour, or every day and week at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.constants import DEFAULT_DAY, DEFAULT_HOUR, DEFAULT_WEEK, HOTSPOT_COUNT
from stationflow.functions import calendar as cal
from stationflow.functions.ordering import global_position, top_k_per_group
from stationflow.operators import demand
from stationflow.operators.trips import filter_day, filter_week
from stationflow.session import run_dir
from stationflow.sinks.exports import write_indexed, write_reports
from stationflow.sinks.files import stored
from stationflow.sources import read_trips

REPORT_COLUMNS = [
    "report",
    "rank",
    "start_station_id",
    "end_station_id",
    "start_station_name",
    "end_station_name",
    "start_latitude",
    "start_longitude",
    "end_latitude",
    "end_longitude",
    "trips",
]
KEYS = {
    "path": REPORT_COLUMNS[2:10],
    "od": ["start_station_id", "end_station_id"],
    "start": ["start_station_id", "start_station_name"],
    "destination": ["end_station_id", "end_station_name"],
}


def path_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per origin-destination path (ids, names, positions as given) over the whole history."""
    return demand.path_counts(read_trips(spark, tables))


def od_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The weighted OD graph: trips per directed station pair, ranked by trips."""
    counts = demand.od_counts(read_trips(spark, tables))
    return demand.rank_by_count(counts, demand.OD_KEYS).select(*demand.OD_KEYS, "trips", "rank")


def start_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Start stations by id and recorded name, ranked by departures."""
    counts = demand.start_hotspots(read_trips(spark, tables))
    return demand.rank_by_count(counts, ["station_id", "station_name"]).select(
        "station_id", "station_name", "trips", "rank"
    )


def destination_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Destination stations by id and recorded name, ranked by arrivals."""
    counts = demand.destination_hotspots(read_trips(spark, tables))
    return demand.rank_by_count(counts, ["station_id", "station_name"]).select(
        "station_id", "station_name", "trips", "rank"
    )


def hour_hotspots(spark: SparkSession, tables: str, hour: int = DEFAULT_HOUR) -> DataFrame:
    """Pickups and drops per station in one hour of the day, all days pooled."""
    return demand.hour_hotspots(read_trips(spark, tables), hour).select(
        "side", "station_id", "station_name", "coordinates", "trips"
    )


def top_hotspots(spark: SparkSession, tables: str, hour: int = DEFAULT_HOUR, k: int = HOTSPOT_COUNT,
                 skip: int = 0) -> DataFrame:
    """The k busiest pickup and drop stations of one hour of the day (after ``skip`` busiest)."""
    spots = demand.hour_hotspots(read_trips(spark, tables), hour)
    top = demand.top_per_side(spots, k, ["station_id", "station_name", "coordinates"], skip)
    return top.select("side", "rank", "station_id", "station_name", "coordinates", "trips")


def daily_top_start_stations(spark: SparkSession, tables: str, k: int = HOTSPOT_COUNT) -> DataFrame:
    """The k busiest start stations of every calendar day, all days in one job."""
    counts = demand.daily_start_counts(read_trips(spark, tables))
    top = top_k_per_group(counts, ["trip_date"], [F.col("trips").desc(), F.col("station_id").asc()], k)
    return top.select("trip_date", F.col("rank").cast("int"), "station_id", "trips")


def daily_od_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per directed station pair for every calendar day."""
    return demand.daily_od_counts(read_trips(spark, tables))


def weekly_top_od_pairs(spark: SparkSession, tables: str, k: int = HOTSPOT_COUNT) -> DataFrame:
    """The k most travelled directed station pairs of every ISO week."""
    trips = read_trips(spark, tables).select(
        cal.iso_year("started_at").alias("iso_year"),
        cal.iso_week("started_at").alias("iso_week"),
        *demand.OD_KEYS,
    )
    counts = demand.od_counts(trips, by=["iso_year", "iso_week"])
    order = [F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()]
    top = top_k_per_group(counts, ["iso_year", "iso_week"], order, k)
    return top.select("iso_year", "iso_week", F.col("rank").cast("int"), *demand.OD_KEYS, "trips")


def _write_period_reports(reports: DataFrame, out_dir: str, suffix: str) -> None:
    """Four reports in key order and three ranked ones (paths, start, destination)."""
    names = {"path": "paths", "od": "od_pairs", "start": "start_hotspots", "destination": "destination_hotspots"}
    files = {}
    for report, keys in KEYS.items():
        part = reports.where(F.col("report") == report).select(*keys, "trips", "rank")
        files[names[report]] = part.orderBy(*keys).drop("rank")
        if report != "od":
            files[f"{names[report]}_sorted"] = part.orderBy("rank").drop("rank")
    write_reports(files, out_dir, suffix)


def period_popularity_reports(spark: SparkSession, tables: str, week: int = DEFAULT_WEEK, year: int | None = None,
                              out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Path, OD, start and destination popularity of one ISO week, ranked, with the planner's CSV files."""
    trips = filter_week(read_trips(spark, tables), week, year)
    reports = demand.popularity_reports(trips, ["path", "od", "start", "destination"], rounded=True, start=1)
    reports = reports.select(*REPORT_COLUMNS)
    if write:
        reports = stored(reports, "popularity_rows")
        _write_period_reports(reports, out_dir or run_dir(spark, "period_popularity_reports"), f"week{week}")
    return reports


def day_popularity_reports(spark: SparkSession, tables: str, day: int = DEFAULT_DAY, out_dir: str | None = None,
                           write: bool = True) -> DataFrame:
    """Path, OD, start and destination popularity of one day of the month, ranked, with the CSV files."""
    trips = filter_day(read_trips(spark, tables), day)
    reports = demand.popularity_reports(trips, ["path", "od", "start", "destination"], rounded=True, start=1)
    reports = reports.select(*REPORT_COLUMNS)
    if write:
        reports = stored(reports, "popularity_rows")
        _write_period_reports(reports, out_dir or run_dir(spark, "day_popularity_reports"), f"day{day}")
    return reports


WHOLE_HISTORY_COLUMNS = [
    "report",
    "rank",
    "start_station_id",
    "end_station_id",
    "start_station_name",
    "end_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
    "trips",
]


def popularity_report(spark: SparkSession, tables: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Busiest paths, start and destination stations over the whole history, ranked from 0.

    Writes each report twice with a leading 0-based index: in key order and
    by trips.
    """
    trips = read_trips(spark, tables)
    reports = demand.popularity_reports(trips, ["path", "start", "destination"], rounded=False, start=0)
    renamed = reports.select(
        *[
            F.col(a).alias(b)
            for a, b in zip(REPORT_COLUMNS, WHOLE_HISTORY_COLUMNS)
        ]
    )
    if write:
        renamed = stored(renamed, "popularity_rows")
        target = out_dir or run_dir(spark, "popularity_report")
        keys = {"path": WHOLE_HISTORY_COLUMNS[2:10], "start": KEYS["start"], "destination": KEYS["destination"]}
        for report, cols in keys.items():
            part = renamed.where(F.col("report") == report).select(*cols, "trips", "rank")
            by_key = global_position(part, cols, name="key_position", start=0)
            write_indexed(by_key.select("key_position", *cols, "trips"), f"{target}/{report}_counts", ["key_position"])
            write_indexed(part.select("rank", *cols, "trips"), f"{target}/{report}_counts_sorted", ["rank"])
    return renamed


# DuckDB statements of the same results, over the input tables as views.
TRIPS_PER_PATH_SQL = """
SELECT start_station_id, end_station_id, start_station_name, end_station_name,
       start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude,
       count(*) AS trips
FROM trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_name IS NOT NULL
  AND end_station_name IS NOT NULL AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
  AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
GROUP BY ALL
"""

RANKED_OD_PAIRS_SQL = """
SELECT start_station_id, end_station_id, count(*) AS trips,
       row_number() OVER (ORDER BY count(*) DESC, start_station_id, end_station_id) AS rank
FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
"""

RANKED_START_STATIONS_SQL = """
SELECT start_station_id AS station_id, start_station_name AS station_name, count(*) AS trips,
       row_number() OVER (ORDER BY count(*) DESC, start_station_id, start_station_name) AS rank
FROM trips WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
GROUP BY start_station_id, start_station_name
"""

RANKED_DESTINATIONS_SQL = """
SELECT end_station_id AS station_id, end_station_name AS station_name, count(*) AS trips,
       row_number() OVER (ORDER BY count(*) DESC, end_station_id, end_station_name) AS rank
FROM trips WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY end_station_id, end_station_name
"""

_COORD = "regexp_replace(regexp_replace(CAST(CAST(round({x}, 5) AS DECIMAL(18,5)) AS VARCHAR), '0+$', ''), '\\.$', '.0')"
_HOUR_ENDS = """
WITH ends AS (
  SELECT 'pickup' AS side, start_station_id AS station_id, start_station_name AS station_name,
         {sc} || ',' || {sa} AS coordinates, round(start_station_latitude, 5) AS latitude,
         round(start_station_longitude, 5) AS longitude, hour(started_at) AS h
  FROM trips
  UNION ALL
  SELECT 'drop', end_station_id, end_station_name, {ec} || ',' || {ea},
         round(end_station_latitude, 5), round(end_station_longitude, 5), hour(ended_at)
  FROM trips
), counted AS (
  SELECT side, station_id, station_name, coordinates, count(*) AS trips
  FROM ends WHERE h = 16 AND station_id IS NOT NULL AND station_name IS NOT NULL AND coordinates IS NOT NULL
  GROUP BY ALL
)
""".format(
    sc=_COORD.format(x="start_station_longitude"),
    sa=_COORD.format(x="start_station_latitude"),
    ec=_COORD.format(x="end_station_longitude"),
    ea=_COORD.format(x="end_station_latitude"),
)

HOUR_HOTSPOTS_SQL = _HOUR_ENDS + "SELECT * FROM counted"

TOP_HOUR_HOTSPOTS_SQL = _HOUR_ENDS + """
SELECT side, CAST(rank AS INT) AS rank, station_id, station_name, coordinates, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY side ORDER BY trips DESC, station_id, station_name, coordinates) AS rank
  FROM counted) WHERE rank <= 10
"""

DAILY_TOP_START_STATIONS_SQL = """
SELECT trip_date, CAST(rank AS INT) AS rank, station_id, trips FROM (
  SELECT CAST(started_at AS DATE) AS trip_date, start_station_id AS station_id, count(*) AS trips,
         row_number() OVER (PARTITION BY CAST(started_at AS DATE) ORDER BY count(*) DESC, start_station_id) AS rank
  FROM trips WHERE start_station_id IS NOT NULL GROUP BY CAST(started_at AS DATE), start_station_id)
WHERE rank <= 10
"""

DAILY_OD_COUNTS_SQL = """
SELECT CAST(started_at AS DATE) AS trip_date, start_station_id, end_station_id, count(*) AS trips
FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
"""

WEEKLY_TOP_OD_PAIRS_SQL = """
SELECT iso_year, iso_week, CAST(rank AS INT) AS rank, start_station_id, end_station_id, trips FROM (
  SELECT CAST(isoyear(started_at) AS INT) AS iso_year, CAST(weekofyear(started_at) AS INT) AS iso_week,
         start_station_id, end_station_id, count(*) AS trips,
         row_number() OVER (PARTITION BY isoyear(started_at), weekofyear(started_at)
                            ORDER BY count(*) DESC, start_station_id, end_station_id) AS rank
  FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
  GROUP BY isoyear(started_at), weekofyear(started_at), start_station_id, end_station_id)
WHERE rank <= 10
"""

_REPORTS = """
WITH t AS (SELECT * FROM trips WHERE {where}),
r AS (
  SELECT 'path' AS report, start_station_id, end_station_id, start_station_name, end_station_name,
         {slat} AS start_latitude, {slon} AS start_longitude, {elat} AS end_latitude, {elon} AS end_longitude,
         count(*) AS trips
  FROM t WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_name IS NOT NULL
    AND end_station_name IS NOT NULL AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
    AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
  GROUP BY ALL
  {od}
  UNION ALL
  SELECT 'start', start_station_id, NULL, start_station_name, NULL, NULL, NULL, NULL, NULL, count(*)
  FROM t WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'destination', NULL, end_station_id, NULL, end_station_name, NULL, NULL, NULL, NULL, count(*)
  FROM t WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL GROUP BY ALL
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY trips DESC, start_station_id NULLS FIRST,
         end_station_id NULLS FIRST, start_station_name NULLS FIRST, end_station_name NULLS FIRST,
         start_latitude NULLS FIRST, start_longitude NULLS FIRST, end_latitude NULLS FIRST,
         end_longitude NULLS FIRST) - {base} AS rank,
       start_station_id, end_station_id, start_station_name, end_station_name,
       start_latitude AS {c1}, start_longitude AS {c2}, end_latitude AS {c3}, end_longitude AS {c4}, trips
FROM r
"""
_OD_REPORT = """
  UNION ALL
  SELECT 'od', start_station_id, end_station_id, NULL, NULL, NULL, NULL, NULL, NULL, count(*)
  FROM t WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL"""
_ROUNDED = dict(
    slat="round(start_station_latitude, 5)",
    slon="round(start_station_longitude, 5)",
    elat="round(end_station_latitude, 5)",
    elon="round(end_station_longitude, 5)",
    c1="start_latitude",
    c2="start_longitude",
    c3="end_latitude",
    c4="end_longitude",
    base=0,
    od=_OD_REPORT,
)

WEEK_POPULARITY_REPORTS_SQL = _REPORTS.format(where="weekofyear(started_at) = 2", **_ROUNDED)
DAY_POPULARITY_REPORTS_SQL = _REPORTS.format(where="day(started_at) = 2", **_ROUNDED)
HISTORY_POPULARITY_REPORT_SQL = _REPORTS.format(
    where="true",
    slat="start_station_latitude",
    slon="start_station_longitude",
    elat="end_station_latitude",
    elon="end_station_longitude",
    c1="start_station_latitude",
    c2="start_station_longitude",
    c3="end_station_latitude",
    c4="end_station_longitude",
    base=1,
    od="",
)
