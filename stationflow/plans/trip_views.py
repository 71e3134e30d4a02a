"""Row-level trip views: period filters and the derived position and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.constants import DEFAULT_DAY, DEFAULT_HOUR, DEFAULT_WEEK
from stationflow.operators import trips as ops
from stationflow.sources import read_trips


def filter_week(spark: SparkSession, tables: str, week: int = DEFAULT_WEEK, year: int | None = None) -> DataFrame:
    """Trips starting in an ISO week (any year unless given)."""
    return ops.filter_week(read_trips(spark, tables), week, year).select(*ops.TRIP_FILTER_COLUMNS)


def filter_day(spark: SparkSession, tables: str, day: int = DEFAULT_DAY) -> DataFrame:
    """Trips starting on a day of the month, in any month."""
    return ops.filter_day(read_trips(spark, tables), day).select(*ops.TRIP_FILTER_COLUMNS)


def filter_hour(spark: SparkSession, tables: str, hour: int = DEFAULT_HOUR) -> DataFrame:
    """Pickups starting in, and drops ending in, an hour of the day."""
    return ops.filter_hour(read_trips(spark, tables), hour)


def round_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Trip positions rounded to five decimals."""
    return ops.round_coordinates(read_trips(spark, tables))


def coordinate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Text position keys of both trip ends, routing and map order."""
    return ops.coordinate_keys(read_trips(spark, tables))


def calendar_features(spark: SparkSession, tables: str) -> DataFrame:
    """Weekday, ISO week, day and hour of both trip ends."""
    return ops.calendar_features(read_trips(spark, tables))


# DuckDB statements of the same results, over the input tables as views.
# A rounded coordinate as text: five decimals, trailing zeros trimmed, one kept.
COORD_TEXT_SQL = "regexp_replace(regexp_replace(CAST(CAST(round({x}, 5) AS DECIMAL(18,5)) AS VARCHAR), '0+$', ''), '\\.$', '.0')"

TRIPS_IN_WEEK_SQL = """
SELECT trip_id, started_at, ended_at, start_station_id, end_station_id, source_file
FROM trips WHERE weekofyear(started_at) = 2
"""

TRIPS_ON_DAY_SQL = """
SELECT trip_id, started_at, ended_at, start_station_id, end_station_id, source_file
FROM trips WHERE day(started_at) = 2
"""

TRIPS_IN_HOUR_SQL = """
SELECT 'pickup' AS side, trip_id, started_at, ended_at, start_station_id, end_station_id, source_file
FROM trips WHERE hour(started_at) = 16
UNION ALL
SELECT 'drop', trip_id, started_at, ended_at, start_station_id, end_station_id, source_file
FROM trips WHERE hour(ended_at) = 16
"""

ROUNDED_COORDINATES_SQL = """
SELECT trip_id, source_file,
       round(start_station_latitude, 5) AS start_latitude, round(start_station_longitude, 5) AS start_longitude,
       round(end_station_latitude, 5) AS end_latitude, round(end_station_longitude, 5) AS end_longitude
FROM trips
"""

COORDINATE_KEYS_SQL = """
SELECT trip_id, source_file,
  {slon} || ',' || {slat} AS pickup, {elon} || ',' || {elat} AS "drop",
  {slat} || ',' || {slon} AS pickup_normal, {elat} || ',' || {elon} AS drop_normal
FROM trips
""".format(
    slon=COORD_TEXT_SQL.format(x="start_station_longitude"),
    slat=COORD_TEXT_SQL.format(x="start_station_latitude"),
    elon=COORD_TEXT_SQL.format(x="end_station_longitude"),
    elat=COORD_TEXT_SQL.format(x="end_station_latitude"),
)

CALENDAR_FEATURES_SQL = """
SELECT trip_id, source_file,
  CAST(isodow(started_at) - 1 AS INT) AS start_weekday, CAST(weekofyear(started_at) AS INT) AS start_week,
  CAST(day(started_at) AS INT) AS start_day, CAST(hour(started_at) AS INT) AS start_hour,
  CAST(isodow(ended_at) - 1 AS INT) AS end_weekday, CAST(weekofyear(ended_at) AS INT) AS end_week,
  CAST(day(ended_at) AS INT) AS end_day, CAST(hour(ended_at) AS INT) AS end_hour
FROM trips
"""
