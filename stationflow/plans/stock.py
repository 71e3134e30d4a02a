"""Stock jobs: visit plans replayed against the trips of their day, and stock targets for the night."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import stock
from stationflow.sources import read_station_docks, read_trips, read_van_visits


def visit_plan_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Hours in which each visited station ran empty or overfull on the plan's day, with and without its visits."""
    return stock.replay_visits(read_van_visits(spark, tables), read_trips(spark, tables), read_station_docks(spark, tables))


def overnight_stock_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Bikes each station should hold at midnight, with the failed rentals and returns that this and a stock of 5 leave."""
    return stock.midnight_targets(read_trips(spark, tables), read_station_docks(spark, tables))


# DuckDB statement of the replay: each listed hour ends a stretch, and every
# stretch starts from the first stock again.
VISIT_PLAN_REPLAY_SQL = """
WITH v AS (SELECT DISTINCT plan_id, service_date, station_id, t FROM van_visits WHERE station_id IS NOT NULL),
p AS (SELECT plan_id, service_date, station_id, CAST(count(t) AS INT) AS visits FROM v GROUP BY ALL),
ends AS (
  SELECT CAST(started_at AS DATE) AS d, hour(started_at) AS h, start_station_id AS s, -1 AS n FROM trips
  UNION ALL
  SELECT CAST(ended_at AS DATE), hour(ended_at), end_station_id, 1 FROM trips),
n AS (SELECT d, h, s, sum(n) AS n FROM ends WHERE d IS NOT NULL AND s IS NOT NULL GROUP BY ALL),
hours AS (
  SELECT p.*, g.h, COALESCE(n.n, 0) AS n, k.docks, least(5, COALESCE(k.docks, 5)) AS start,
         count(v.t) OVER (PARTITION BY p.plan_id, p.service_date, p.station_id ORDER BY g.h
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
  FROM p CROSS JOIN range(24) g(h)
  LEFT JOIN n ON n.d = p.service_date AND n.s = p.station_id AND n.h = g.h
  LEFT JOIN station_docks k ON k.station_id = p.station_id
  LEFT JOIN v ON v.plan_id = p.plan_id AND v.service_date = p.service_date AND v.station_id = p.station_id AND v.t = g.h),
stocks AS (
  SELECT *, start + sum(n) OVER (PARTITION BY plan_id, service_date, station_id ORDER BY h) AS alone,
         start + sum(n) OVER (PARTITION BY plan_id, service_date, station_id, stretch ORDER BY h) AS served
  FROM hours)
SELECT plan_id, service_date, station_id, visits,
       CAST(count(*) FILTER (WHERE alone < 0 OR alone > docks) AS INT) AS bad_hours_unvisited,
       CAST(count(*) FILTER (WHERE served < 0 OR served > docks) AS INT) AS bad_hours_visited
FROM stocks GROUP BY ALL
"""
