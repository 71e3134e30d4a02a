"""Flow jobs: hourly departures, arrivals and net gain per station, the
flow flags of the region-assignment model, and the per-region inputs of the
rebalancing model, for one ISO week or every week in one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.constants import DEFAULT_WEEK, START_STOCK
from stationflow.operators import balance
from stationflow.operators.trips import filter_week, with_iso_week
from stationflow.session import run_dir
from stationflow.sinks.exports import export_city_division, export_net_add
from stationflow.sinks.files import stored, write_csv
from stationflow.sources import read_station_docks, read_station_regions, read_trips

WEEK_KEYS = ["iso_year", "iso_week"]


def hourly_departures(spark: SparkSession, tables: str) -> DataFrame:
    """Departures per station and hour of day over the whole history."""
    return balance.hourly_departures(read_trips(spark, tables))


def hourly_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Arrivals per station and hour of day over the whole history."""
    return balance.hourly_arrivals(read_trips(spark, tables))


def hourly_net_add(spark: SparkSession, tables: str, week: int = DEFAULT_WEEK, year: int | None = None) -> DataFrame:
    """Bikes gained or lost per station and hour of day during one ISO week."""
    trips = filter_week(read_trips(spark, tables), week, year)
    return balance.hourly_net_add(trips).select("station_id", "hour", "departures", "arrivals", "net_add")


def net_add_matrix(spark: SparkSession, tables: str, week: int = DEFAULT_WEEK, year: int | None = None) -> DataFrame:
    """Net gain of one ISO week as a 24-slot vector per station."""
    trips = filter_week(read_trips(spark, tables), week, year)
    return balance.net_add_vectors(trips)


def station_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Departures and arrivals per rounded station location, each side a row."""
    return balance.station_totals(read_trips(spark, tables)).select(
        "side", "station_id", "latitude", "longitude", "trips"
    )


def station_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Departures and arrivals side by side per rounded station location."""
    return balance.station_balance(read_trips(spark, tables))


def weekly_net_add_all_weeks(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly net gain per station for every ISO week, keyed by ISO year and week."""
    trips = with_iso_week(read_trips(spark, tables))
    return balance.hourly_net_add(trips, by=WEEK_KEYS).select(
        *WEEK_KEYS, "station_id", "hour", "departures", "arrivals", "net_add"
    )


CITY_DIVISION_COLUMNS = [
    "position",
    "station_id",
    "latitude",
    "longitude",
    "departures",
    "arrivals",
    "net_flow_in",
    "net_flow_out",
    "n_stations",
]


def city_division(trips: DataFrame, week: int = DEFAULT_WEEK, year: int | None = None) -> DataFrame:
    """Week filter, rounded locations, balance, flags and activity order: the
    region-assignment model's input as rows."""
    week_trips = filter_week(trips, week, year)
    flags = balance.order_by_activity(balance.flow_flags(balance.station_balance(week_trips)), with_count=True)
    return flags.select(*CITY_DIVISION_COLUMNS)


def net_add(trips: DataFrame, regions: DataFrame, week: int = DEFAULT_WEEK, year: int | None = None) -> DataFrame:
    """Week filter, 24-slot net-add vectors, region join: the rebalancing
    model's input as one row per station with its region."""
    return balance.regional_net_add(balance.net_add_vectors(filter_week(trips, week, year)), regions)


def city_division_export(spark: SparkSession, tables: str, week: int = DEFAULT_WEEK, year: int | None = None,
                         out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Net receiver/giver flags of each station location in one ISO week, in
    activity order, exported as aligned vectors for the region-assignment model."""
    result = city_division(read_trips(spark, tables), week, year)
    if write:
        result = stored(result, "city_division")
        export_city_division(
            result.withColumn("week", F.lit(week)), out_dir or run_dir(spark, "city_division_export"), ["week"]
        )
    return result


def weekly_flow_flags_all_weeks(spark: SparkSession, tables: str, out_dir: str | None = None,
                                write: bool = True) -> DataFrame:
    """Flow flags per station location for every ISO week, with one export per week."""
    trips = with_iso_week(read_trips(spark, tables))
    flags = balance.order_by_activity(balance.flow_flags(balance.station_balance(trips, by=WEEK_KEYS)), by=WEEK_KEYS)
    result = flags.select(
        *WEEK_KEYS,
        "station_id",
        "latitude",
        "longitude",
        "departures",
        "arrivals",
        "net_flow_in",
        "net_flow_out",
        "position",
    )
    if write:
        result = stored(result, "weekly_flow_flags_rows")
        export_city_division(result, out_dir or run_dir(spark, "weekly_flow_flags"), WEEK_KEYS)
    return result


def weekday_hourly_net_add(spark: SparkSession, tables: str) -> DataFrame:
    """Net gain per station, weekday and hour over the whole history."""
    return balance.weekday_hourly_net_add(read_trips(spark, tables)).select(
        "station_id", "weekday", "hour", "departures", "arrivals", "net_add"
    )


def region_weekly_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Per region and ISO week: departures, arrivals, net gain, active stations and the share of net receivers."""
    totals = balance.station_week_totals(with_iso_week(read_trips(spark, tables)), WEEK_KEYS)
    return balance.region_balance(totals, read_station_regions(spark, tables), WEEK_KEYS).select(
        "region", *WEEK_KEYS, "departures", "arrivals", "net_add", "stations", "receivers", "receiver_share"
    )


def weekly_stock_projection(spark: SparkSession, tables: str, stock: float = START_STOCK) -> DataFrame:
    """Per ISO week and station, the hourly stock projected from the starting
    stock and the week's net gain, with its minimum and the hours below zero."""
    vectors = balance.net_add_vectors(with_iso_week(read_trips(spark, tables)), by=WEEK_KEYS)
    return balance.stock_projection(vectors, stock).select(
        *WEEK_KEYS, "station_id", "stock", "min_stock", "empty_hours"
    )


def station_stock_projection(spark: SparkSession, tables: str, stock: float = START_STOCK) -> DataFrame:
    """Hourly stock of each station and ISO week against zero and the station's number of docks."""
    vectors = balance.net_add_vectors(with_iso_week(read_trips(spark, tables)), by=WEEK_KEYS)
    hours = balance.stock_projection(vectors, stock).select(*WEEK_KEYS, "station_id", F.posexplode(F.arrays_zip("net_add", "stock")).alias("hour", "at"))
    return hours.join(read_station_docks(spark, tables), "station_id", "left").select(
        *WEEK_KEYS, "station_id", "hour", "at.net_add", "at.stock", "docks",
        (F.col("at.stock") < 0).alias("below_zero"), (F.col("at.stock") > F.col("docks")).alias("above_docks"),
    )


def unbalanced_visit_plan(spark: SparkSession, tables: str, stock: float = START_STOCK, out_dir: str | None = None) -> DataFrame:
    """Van visits that each region needs in every ISO week, with the bikes to move; also written as visit lists (CSV)."""
    target = out_dir or run_dir(spark, "unbalanced_visit_plan")
    vectors = balance.net_add_vectors(with_iso_week(read_trips(spark, tables)), by=WEEK_KEYS)
    vectors = vectors.join(read_station_regions(spark, tables).where("region is not null"), "station_id")
    visits = balance.needed_visits(vectors.join(read_station_docks(spark, tables), "station_id", "left"), stock)
    lists = [*WEEK_KEYS, "region"]
    seq = F.row_number().over(Window.partitionBy(*lists).orderBy("t", "station_id"))
    visits.select(*lists, seq.alias("seq"), "station_id", "t", "bikes").write.mode("overwrite").parquet(f"{target}/visits")
    visits = spark.read.parquet(f"{target}/visits")
    ordered = visits.repartition(*lists).sortWithinPartitions(*lists, "seq").select(*lists, "station_id", "t")
    write_csv(ordered, f"{target}/visit_lists", partition_by=lists)
    return visits


def net_add_forecast(spark: SparkSession, tables: str, first_day: dt.date = dt.date(2022, 1, 3), weeks: int = 8, weight: float = 0.08) -> DataFrame:
    """Expected hourly net gain of each station for the weeks from ``first_day`` on, beside what was observed."""
    return balance.net_add_forecast(read_trips(spark, tables), first_day, weeks, weight).select(
        *WEEK_KEYS, "station_id", "hour", "predicted", "net_add"
    )


def late_trip_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly net gains that trips delivered late have changed, per file, week and station."""
    return balance.late_restatements(read_trips(spark, tables))


def _stock_vector(stock: float) -> Column:
    return F.concat(F.array(F.lit(float(stock))), F.array_repeat(F.lit(0.0), 23))


def net_add_region_export(spark: SparkSession, tables: str, week: int = DEFAULT_WEEK, year: int | None = None,
                          stock: float = START_STOCK, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Per region, the station-by-hour net gain of one ISO week and the starting stock,
    exported as optimiser input files (one per region)."""
    regional = net_add(read_trips(spark, tables), read_station_regions(spark, tables), week, year)
    regional = stored(regional, "regional_net_add") if write else regional
    result = balance.hourly_rows(regional, by=["region"], stock=stock).select(
        "region", "station_id", F.col("hour").cast("int"), "net_add", "ini_bikes"
    )
    if write:
        vectors = regional.select("region", "station_id", "net_add", _stock_vector(stock).alias("ini_bikes"))
        export_net_add(vectors, out_dir or run_dir(spark, "net_add_region_export"), ["region"])
    return result


def weekly_regional_net_add_export(spark: SparkSession, tables: str, stock: float = START_STOCK,
                                   out_dir: str | None = None, write: bool = True) -> DataFrame:
    """The per-region optimiser input for every ISO week in one job, one export per week and region."""
    trips = with_iso_week(read_trips(spark, tables))
    regional = balance.regional_net_add(
        balance.net_add_vectors(trips, by=WEEK_KEYS), read_station_regions(spark, tables)
    )
    regional = stored(regional, "weekly_regional_net_add") if write else regional
    result = balance.hourly_rows(regional, by=[*WEEK_KEYS, "region"], stock=stock).select(
        *WEEK_KEYS, "region", "station_id", F.col("hour").cast("int"), "net_add", "ini_bikes"
    )
    if write:
        vectors = regional.select(*WEEK_KEYS, "region", "station_id", "net_add", _stock_vector(stock).alias("ini_bikes"))
        export_net_add(vectors, out_dir or run_dir(spark, "weekly_regional_net_add_export"), [*WEEK_KEYS, "region"])
    return result


def regional_net_add(spark: SparkSession, tables: str, week: int = DEFAULT_WEEK, year: int | None = None) -> DataFrame:
    """One week's 24-slot net gain per station joined to its service region."""
    return net_add(read_trips(spark, tables), read_station_regions(spark, tables), week, year).select(
        "region", "station_id", "net_add"
    )


def initial_inventory(spark: SparkSession, tables: str, week: int = DEFAULT_WEEK, year: int | None = None,
                      stock: float = START_STOCK) -> DataFrame:
    """Starting stock per station of the week's net-add stations."""
    trips = filter_week(read_trips(spark, tables), week, year)
    return balance.initial_inventory(balance.active_stations(trips), stock)


# DuckDB statements of the same results, over the input tables as views.
HOURLY_DEPARTURES_SQL = """
SELECT start_station_id AS station_id, CAST(hour(started_at) AS INT) AS hour, count(*) AS departures
FROM trips WHERE start_station_id IS NOT NULL GROUP BY ALL
"""

HOURLY_ARRIVALS_SQL = """
SELECT end_station_id AS station_id, CAST(hour(ended_at) AS INT) AS hour, count(*) AS arrivals
FROM trips WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL
"""

# Trip ends of week-2 trips (or of every week, keyed by ISO year and week).
_ENDS = """
WITH t AS (SELECT *, {year} AS iso_year, CAST(weekofyear(started_at) AS INT) AS iso_week
           FROM trips WHERE {where}),
ends AS (
  SELECT iso_year, iso_week, start_station_id AS station_id, CAST(hour(started_at) AS INT) AS hour,
         1 AS dep, 0 AS arr FROM t WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT iso_year, iso_week, end_station_id, CAST(hour(ended_at) AS INT), 0, 1
  FROM t WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
)
"""
# A single week pools that week number over all years.
_WEEK2 = _ENDS.format(where="weekofyear(started_at) = 2", year="0")
_ALL = _ENDS.format(where="true", year="CAST(isoyear(started_at) AS INT)")

WEEK_HOURLY_NET_ADD_SQL = _WEEK2 + """
SELECT station_id, hour, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net_add
FROM ends GROUP BY station_id, hour
"""

WEEK_NET_ADD_VECTORS_SQL = _WEEK2 + """
SELECT station_id, list(COALESCE(n, 0) ORDER BY h) AS net_add, sum(COALESCE(n, 0)) AS total
FROM (SELECT s.station_id, h.h, e.n
      FROM (SELECT DISTINCT station_id FROM ends) s
      CROSS JOIN range(24) h(h)
      LEFT JOIN (SELECT station_id, hour, sum(arr) - sum(dep) AS n FROM ends GROUP BY ALL) e
        ON e.station_id = s.station_id AND e.hour = h.h)
GROUP BY station_id
"""

ALL_WEEKS_HOURLY_NET_ADD_SQL = _ALL + """
SELECT iso_year, iso_week, station_id, hour, sum(dep) AS departures, sum(arr) AS arrivals,
       sum(arr) - sum(dep) AS net_add
FROM ends GROUP BY iso_year, iso_week, station_id, hour
"""

# Rounded locations of both trip ends.
_LOC_ENDS = """
WITH t AS (SELECT *, {year} AS iso_year, CAST(weekofyear(started_at) AS INT) AS iso_week
           FROM trips WHERE {where}),
ends AS (
  SELECT iso_year, iso_week, 'departure' AS side, start_station_id AS station_id,
         round(start_station_latitude, 5) AS latitude, round(start_station_longitude, 5) AS longitude
  FROM t WHERE start_station_id IS NOT NULL AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
  UNION ALL
  SELECT iso_year, iso_week, 'arrival', end_station_id, round(end_station_latitude, 5), round(end_station_longitude, 5)
  FROM t WHERE end_station_id IS NOT NULL AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
)
"""

STATION_TOTALS_SQL = _LOC_ENDS.format(where="true", year="CAST(isoyear(started_at) AS INT)") + """
SELECT side, station_id, latitude, longitude, count(*) AS trips FROM ends GROUP BY ALL
"""

STATION_BALANCE_SQL = _LOC_ENDS.format(where="true", year="CAST(isoyear(started_at) AS INT)") + """
SELECT station_id, latitude, longitude, count(*) FILTER (WHERE side = 'departure') AS departures,
       count(*) FILTER (WHERE side = 'arrival') AS arrivals
FROM ends GROUP BY ALL
"""

WEEK_CITY_DIVISION_SQL = _LOC_ENDS.format(where="weekofyear(started_at) = 2", year="0") + """
, b AS (
  SELECT station_id, latitude, longitude, count(*) FILTER (WHERE side = 'departure') AS departures,
         count(*) FILTER (WHERE side = 'arrival') AS arrivals
  FROM ends GROUP BY ALL)
SELECT row_number() OVER (ORDER BY departures, arrivals, station_id, latitude, longitude) AS position,
       station_id, latitude, longitude, departures, arrivals,
       CAST(arrivals > departures AS INT) AS net_flow_in, CAST(departures > arrivals AS INT) AS net_flow_out,
       count(*) OVER () AS n_stations
FROM b
"""

ALL_WEEKS_FLOW_FLAGS_SQL = _LOC_ENDS.format(where="true", year="CAST(isoyear(started_at) AS INT)") + """
, b AS (
  SELECT iso_year, iso_week, station_id, latitude, longitude,
         count(*) FILTER (WHERE side = 'departure') AS departures, count(*) FILTER (WHERE side = 'arrival') AS arrivals
  FROM ends GROUP BY ALL)
SELECT iso_year, iso_week, station_id, latitude, longitude, departures, arrivals,
       CAST(arrivals > departures AS INT) AS net_flow_in, CAST(departures > arrivals AS INT) AS net_flow_out,
       row_number() OVER (PARTITION BY iso_year, iso_week
                          ORDER BY departures, arrivals, station_id, latitude, longitude) AS position
FROM b
"""

_REGION_ROWS = """
, s AS (SELECT DISTINCT iso_year, iso_week, e.station_id, r.region
        FROM ends e JOIN station_regions r ON r.station_id = e.station_id),
n AS (SELECT iso_year, iso_week, station_id, hour, sum(arr) - sum(dep) AS net FROM ends GROUP BY ALL)
SELECT {cols} s.region, s.station_id, CAST(h.h AS INT) AS hour, COALESCE(n.net, 0) AS net_add,
       CASE WHEN h.h = 0 THEN 5.0 ELSE 0.0 END AS ini_bikes
FROM s CROSS JOIN range(24) h(h)
LEFT JOIN n ON n.iso_year = s.iso_year AND n.iso_week = s.iso_week AND n.station_id = s.station_id AND n.hour = h.h
"""

WEEK_REGION_NET_ADD_SQL = _WEEK2 + _REGION_ROWS.format(cols="")
ALL_WEEKS_REGION_NET_ADD_SQL = _ALL + _REGION_ROWS.format(cols="s.iso_year, s.iso_week,")

WEEK_REGIONAL_VECTORS_SQL = "SELECT region, station_id, list(net_add ORDER BY hour) AS net_add FROM (" + (
    WEEK_REGION_NET_ADD_SQL
) + ") GROUP BY region, station_id"

WEEK_INITIAL_INVENTORY_SQL = _WEEK2 + """
SELECT DISTINCT station_id, [5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
                             0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0] AS ini_bikes
FROM ends
"""

DAILY_START_COUNTS_SQL = """
SELECT CAST(started_at AS DATE) AS trip_date, start_station_id AS station_id, count(*) AS trips
FROM trips WHERE start_station_id IS NOT NULL GROUP BY ALL
"""

WEEKDAY_HOURLY_NET_ADD_SQL = """
WITH ends AS (
  SELECT start_station_id AS station_id, CAST(isodow(started_at) - 1 AS INT) AS weekday,
         CAST(hour(started_at) AS INT) AS hour, 1 AS dep, 0 AS arr
  FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(isodow(ended_at) - 1 AS INT), CAST(hour(ended_at) AS INT), 0, 1
  FROM trips WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
)
SELECT station_id, weekday, hour, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net_add
FROM ends GROUP BY station_id, weekday, hour
"""

REGION_WEEKLY_BALANCE_SQL = _ALL + """
, s AS (SELECT iso_year, iso_week, station_id, sum(dep) AS d, sum(arr) AS a FROM ends GROUP BY ALL)
SELECT r.region, s.iso_year, s.iso_week, sum(d) AS departures, sum(a) AS arrivals, sum(a) - sum(d) AS net_add,
       count(*) AS stations, count(*) FILTER (WHERE a > d) AS receivers,
       CAST(count(*) FILTER (WHERE a > d) AS DOUBLE) / count(*) AS receiver_share
FROM s JOIN station_regions r ON r.station_id = s.station_id
GROUP BY r.region, s.iso_year, s.iso_week
"""

WEEKLY_STOCK_PROJECTION_SQL = _ALL + """
, n AS (SELECT iso_year, iso_week, station_id, hour, sum(arr) - sum(dep) AS net FROM ends GROUP BY ALL),
s AS (SELECT DISTINCT iso_year, iso_week, station_id FROM ends),
h AS (
  SELECT s.iso_year, s.iso_week, s.station_id, h.h,
         5 + sum(COALESCE(n.net, 0)) OVER (PARTITION BY s.iso_year, s.iso_week, s.station_id ORDER BY h.h) AS stock
  FROM s CROSS JOIN range(24) h(h)
  LEFT JOIN n ON n.iso_year = s.iso_year AND n.iso_week = s.iso_week AND n.station_id = s.station_id AND n.hour = h.h)
SELECT iso_year, iso_week, station_id, list(CAST(stock AS BIGINT) ORDER BY h) AS stock,
       CAST(min(stock) AS BIGINT) AS min_stock, CAST(count(*) FILTER (WHERE stock < 0) AS INT) AS empty_hours
FROM h GROUP BY iso_year, iso_week, station_id
"""

STATION_STOCK_SQL = _ALL + """
, n AS (SELECT iso_year, iso_week, station_id, hour, sum(arr) - sum(dep) AS net FROM ends GROUP BY ALL),
s AS (SELECT DISTINCT iso_year, iso_week, station_id FROM ends),
h AS (
  SELECT s.iso_year, s.iso_week, s.station_id, CAST(h.h AS INT) AS hour, CAST(COALESCE(n.net, 0) AS BIGINT) AS net_add,
         5 + sum(COALESCE(n.net, 0)) OVER (PARTITION BY s.iso_year, s.iso_week, s.station_id ORDER BY h.h) AS stock
  FROM s CROSS JOIN range(24) h(h)
  LEFT JOIN n ON n.iso_year = s.iso_year AND n.iso_week = s.iso_week AND n.station_id = s.station_id AND n.hour = h.h)
SELECT h.iso_year, h.iso_week, h.station_id, h.hour, h.net_add, CAST(h.stock AS BIGINT) AS stock, d.docks,
       h.stock < 0 AS below_zero, h.stock > d.docks AS above_docks
FROM h LEFT JOIN station_docks d ON d.station_id = h.station_id
"""

LATE_RESTATEMENTS_SQL = """
WITH t AS (
  SELECT *, strftime(date_trunc('week', started_at) + INTERVAL 6 DAY, '%Y_%m') || '.csv' AS own_file,
         CAST(isoyear(started_at) AS INT) AS iso_year, CAST(weekofyear(started_at) AS INT) AS iso_week
  FROM trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_file, started_at NULLS LAST, ended_at NULLS LAST,
                             start_station_id NULLS LAST, end_station_id NULLS LAST) = 1),
ends AS (
  SELECT source_file, own_file, iso_year, iso_week, start_station_id AS station_id, 1 AS dep, 0 AS arr
  FROM t WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT source_file, own_file, iso_year, iso_week, end_station_id, 0, 1
  FROM t WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL),
files AS (
  SELECT source_file, own_file, iso_year, iso_week, station_id, sum(dep) AS dep, sum(arr) AS arr FROM ends GROUP BY ALL)
SELECT f.source_file, f.iso_year, f.iso_week, f.station_id, f.dep AS late_departures, f.arr AS late_arrivals,
       COALESCE(sum(e.arr - e.dep), 0) AS net_before, COALESCE(sum(e.arr - e.dep), 0) + f.arr - f.dep AS net_after
FROM files f LEFT JOIN files e ON e.iso_year = f.iso_year AND e.iso_week = f.iso_week
                              AND e.station_id = f.station_id AND e.source_file < f.source_file
WHERE f.source_file > f.own_file
GROUP BY f.source_file, f.iso_year, f.iso_week, f.station_id, f.dep, f.arr
"""
