"""Quality jobs: feed defects per delivered file, re-delivered trips, and
visit plan lines routing cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import quality
from stationflow.sources import read_docking_stations, read_station_regions, read_trips, read_van_visits


def trip_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and defect counts per delivered monthly file."""
    return quality.trip_quality_report(read_trips(spark, tables))


def duplicate_trip_report(spark: SparkSession, tables: str) -> DataFrame:
    """Trips delivered more than once, their files, and whether the copies agree."""
    return quality.duplicate_trip_report(read_trips(spark, tables))


def visit_plan_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Visit plan lines with problems routing would hit."""
    return quality.visit_plan_validation(
        read_van_visits(spark, tables), read_docking_stations(spark, tables), read_station_regions(spark, tables)
    )


# DuckDB statements of the same results, over the input tables as views.
TRIP_QUALITY_SQL = """
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE strftime(started_at, '%Y_%m') <> substr(source_file, 1, 7)) AS late_rows,
  count(*) FILTER (WHERE ended_at IS NULL) AS open_rentals,
  count(*) FILTER (WHERE ended_at < started_at) AS ends_before_start,
  count(*) FILTER (WHERE end_station_id IS NULL) AS missing_end_station,
  count(*) FILTER (WHERE start_station_latitude IS NULL OR start_station_longitude IS NULL) AS missing_start_position,
  count(*) FILTER (WHERE start_station_name IS NULL) AS missing_start_name,
  count(*) - count(DISTINCT trip_id) AS repeated_rows
FROM trips GROUP BY source_file
"""

DUPLICATE_TRIPS_SQL = """
SELECT trip_id, count(*) AS copies, list(DISTINCT source_file ORDER BY source_file) AS files,
  count(DISTINCT (started_at, ended_at, duration, start_station_id, start_station_name, start_station_description,
                  start_station_latitude, start_station_longitude, end_station_id, end_station_name,
                  end_station_description, end_station_latitude, end_station_longitude)) = 1 AS identical
FROM trips GROUP BY trip_id HAVING count(*) > 1
"""

VISIT_PLAN_PROBLEMS_SQL = """
WITH v AS (
  SELECT v.*, d.station_id IS NOT NULL AS known, r.region AS station_region,
         row_number() OVER (PARTITION BY v.plan_id, v.t, v.station_id ORDER BY v.seq) AS nth
  FROM van_visits v
  LEFT JOIN (SELECT DISTINCT station_id FROM docking_stations) d ON d.station_id = v.station_id
  LEFT JOIN station_regions r ON r.station_id = v.station_id
)
SELECT plan_id, seq, 'null_station' AS problem, t, station_id FROM v WHERE station_id IS NULL
UNION ALL
SELECT plan_id, seq, 'unknown_station', t, station_id FROM v WHERE station_id IS NOT NULL AND NOT known
UNION ALL
SELECT plan_id, seq, 'repeated_stop', t, station_id FROM v WHERE station_id IS NOT NULL AND nth > 1
UNION ALL
SELECT plan_id, seq, 'other_region', t, station_id FROM v
WHERE known AND (station_region IS NULL OR station_region <> region)
"""
