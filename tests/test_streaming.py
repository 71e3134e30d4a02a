"""Streaming jobs over made-up monthly files: late rows, restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators.balance import hourly_net_add
from stationflow.operators.curation import curate
from stationflow.operators.trips import with_iso_week
from stationflow.streaming import trip_streams
from tests.tables import trip

# Made-up deliveries: the third file repeats a trip of the first with a later
# end, the fourth brings a row two months late and an open rental.
FILES = {
    "2020_11.csv": [trip(1, "2020-11-16 08:10", "2020-11-16 08:25", 1, 2, "2020_11.csv"),
                    trip(2, "2020-11-17 09:00", "2020-11-17 09:30", 2, 3, "2020_11.csv")],
    "2020_12.csv": [trip(3, "2020-12-01 10:00", "2020-12-01 10:05", 3, 1, "2020_12.csv")],
    "2021_01.csv": [trip(1, "2020-11-16 08:10", "2020-11-16 08:40", 1, 2, "2021_01.csv"),
                    trip(4, "2021-01-01 12:00", "2021-01-01 12:30", 1, 1, "2021_01.csv")],
    "2021_02.csv": [trip(5, "2020-11-18 07:00", "2020-11-18 07:20", 2, 1, "2021_02.csv"),
                    trip(6, "2021-02-03 11:00", None, 4, None, "2021_02.csv")],
}


def land(spark, landing, names):
    for name in names:
        spark.createDataFrame(FILES[name], schemas.TRIPS).coalesce(1).write.mode("append").parquet(landing)


def all_rows(spark):
    return spark.createDataFrame([r for rows in FILES.values() for r in rows], schemas.TRIPS)


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_weekly_net_add_stream_survives_restart_and_late_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(work, p) for p in ("landing", "out", "ckpt"))
    names = sorted(FILES)
    land(spark, landing, names[:2])
    trip_streams.start_weekly_net_add_stream(spark, landing, out, ckpt).awaitTermination()
    land(spark, landing, names[2:])
    trip_streams.start_weekly_net_add_stream(spark, landing, out, ckpt).awaitTermination()
    cols = ["iso_year", "iso_week", "station_id", "hour", "departures", "arrivals", "net_add"]
    expected = hourly_net_add(with_iso_week(all_rows(spark)), by=["iso_year", "iso_week"])
    assert rows_of(trip_streams.read_weekly_net_add(spark, out), cols) == rows_of(expected, cols)


def test_replayed_batch_is_not_counted_twice(spark):
    work = tempfile.mkdtemp(prefix="increment-")
    first = spark.createDataFrame([("2020-11", 1, 3), ("2020-12", 2, 4)], "month string, station_id long, trips long")
    second = spark.createDataFrame([("2020-12", 2, 1), ("2021-01", 5, 2)], "month string, station_id long, trips long")
    for batch_id, partial in ((7, first), (7, first), (8, second), (8, second), (7, first)):
        trip_streams.store_batch(partial, f"{work}/r", batch_id)
    result = trip_streams.sum_batches(spark, f"{work}/r", ["month", "station_id"], ["trips"])
    assert rows_of(result, ["month", "station_id", "trips"]) == [("2020-11", 1, 3), ("2020-12", 2, 5), ("2021-01", 5, 2)]


def test_trip_ingest_stream_equals_a_full_load(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing, table, ckpt = (os.path.join(work, p) for p in ("landing", "table", "ckpt"))
    names = sorted(FILES)
    for part in (names[:1], names[1:3], names[3:]):
        land(spark, landing, part)
        trip_streams.start_trip_ingest_stream(spark, landing, table, ckpt).awaitTermination()
    curated, _ = curate(all_rows(spark))
    cols = schemas.CURATED_TRIP_COLUMNS
    got = trip_streams.read_curated_trips(spark, table)
    assert rows_of(got, cols) == rows_of(curated, cols)
    kept = got.where(F.col("trip_id") == 1).first()
    assert kept.source_file == "2021_01.csv"
    assert got.where(F.col("trip_id") == 6).count() == 0


def test_daily_start_counts_stream(spark):
    work = tempfile.mkdtemp(prefix="daily-")
    landing, out, ckpt = (os.path.join(work, p) for p in ("landing", "out", "ckpt"))
    land(spark, landing, sorted(FILES))
    trip_streams.start_daily_start_counts_stream(spark, landing, out, ckpt, files_per_trigger=2).awaitTermination()
    got = rows_of(trip_streams.read_daily_start_counts(spark, out), ["trip_date", "station_id", "trips"])
    expected = rows_of(
        all_rows(spark).groupBy(F.to_date("started_at").alias("trip_date"), F.col("start_station_id").alias("station_id"))
        .count().withColumnRenamed("count", "trips"),
        ["trip_date", "station_id", "trips"],
    )
    assert got == expected
