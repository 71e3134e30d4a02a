"""CSV deliveries keep their types, quotes, wall-clock hours and line order."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stationflow.plans import popularity, routes
from stationflow.sources import read_regions, read_stations, read_trips_csv, read_visits
from tests.tables import trip, write_tables


def write_text(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_trip_csv_keeps_wall_clock_and_file_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up export with an extra column, other column order and fractional seconds
    write_text(
        folder,
        "2021_03.csv",
        "ended_at,started_at,start_station_id,end_station_id,extra,start_station_latitude,"
        "trip_id,duration,start_station_name,start_station_longitude,end_station_name,end_station_latitude,end_station_longitude\n"
        "2021-03-28 01:20:00.5,2021-03-28 00:59:59.25,10,11,x,55.9123456,,,,,,,\n"
        "2021-03-28 03:10:00,2021-03-28 02:30:00,12,,y,,,,,,,,\n",
    )
    rows = read_trips_csv(spark, folder).orderBy("start_station_id").collect()
    assert rows[0].started_at == dt.datetime(2021, 3, 28, 0, 59, 59, 250000)
    assert rows[1].started_at.hour == 2
    assert rows[0].source_file == "2021_03.csv"
    assert rows[1].end_station_id is None and rows[1].start_station_latitude is None
    assert rows[0].start_station_latitude == 55.9123456


def test_station_and_region_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up station names with quotes, ampersands and brackets
    path = write_text(
        folder,
        "stations.csv",
        'coordinates,station_id,station_name,count\n'
        '"-3.1874,55.91029",278,"King\'s Stables & Arches",12\n'
        '"nan,nan",279,"Bank Street [temporary]",0\n'
        '"-3.2,55.9",280,"Quote ""Corner""",3\n',
    )
    rows = read_stations(spark, path).orderBy("station_id").collect()
    assert [r.station_name for r in rows] == ["King's Stables & Arches", "Bank Street [temporary]", 'Quote "Corner"']
    assert rows[0].coordinates == "-3.1874,55.91029" and "count" not in read_stations(spark, path).columns
    regions = write_text(folder, "regions.csv", "station_id,region\n278,2\n279,1\n")
    assert sorted(tuple(r) for r in read_regions(spark, regions).collect()) == [(278, 2), (279, 1)]


def test_visit_lines_keep_file_order(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    lines = "station_id,t\n" + "".join(f"{sid},{t}\n" for sid, t in [(30, 11), (10, 11), (20, 12), (10, 12)])
    write_text(folder, "unbalanced_r2.csv", lines)
    rows = read_visits(spark, folder, region=2, plan_id=5).orderBy("seq").collect()
    assert [(r.seq, r.station_id, r.t, r.region, r.plan_id) for r in rows] == [
        (1, 30, 11, 2, 5), (2, 10, 11, 2, 5), (3, 20, 12, 2, 5), (4, 10, 12, 2, 5)
    ]


def test_routes_without_stored_legs_are_estimated(spark):
    day = dt.date(2021, 5, 3)
    stations = [("-3.20,55.95", 1, "A"), ("-3.10,55.95", 2, "B"), ("-3.15,55.96", 3, "C")]
    visits = [(1, day, 1, 9, 1, 1), (1, day, 1, 9, 2, 2), (1, day, 1, 9, 3, 3)]
    tables = write_tables(spark, docking_stations=stations, van_visits=visits)
    frames = {n: spark.read.parquet(f"{tables}/{n}.parquet") for n in ("van_visits", "docking_stations")}
    report, summary = routes.plan_shifts(frames["van_visits"], frames["docking_stations"], "1.20", leg_costs=None)
    row = report.collect()[0]
    assert row.stops == 3 and row.stop_names.endswith("C") and row.km > 0
    assert summary.collect()[0].hours_worked == 1


def test_top_hotspots_can_skip_the_busiest(spark):
    rows = [trip(i, "2021-03-01 16:00", "2021-03-01 16:10", 1 + (i % 3) * (i % 2), 9) for i in range(30)]
    tables = write_tables(spark, trips=rows)
    top = popularity.top_hotspots(spark, tables, k=2).where(F.col("side") == "pickup").orderBy("rank").collect()
    skipped = popularity.top_hotspots(spark, tables, k=2, skip=1).where(F.col("side") == "pickup").orderBy("rank").collect()
    assert [r.rank for r in skipped] == [2, 3][: len(skipped)]
    assert skipped[0].station_id == top[1].station_id


def test_wall_clock_survives_another_session_time_zone(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up trip inside the hour skipped by a daylight-saving change
    write_text(folder, "2021_03.csv", "started_at,ended_at,start_station_id,end_station_id,start_station_latitude,trip_id,duration,start_station_name,"
        "start_station_longitude,end_station_name,end_station_latitude,end_station_longitude\n"
        "2021-03-28 01:30:00,2021-03-28 01:45:00,1,,,,,,,,,\n")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = read_trips_csv(spark, folder).first()
        assert row.started_at == dt.datetime(2021, 3, 28, 1, 30)
        from stationflow.operators.trips import filter_week

        assert filter_week(read_trips_csv(spark, folder), 12, year=2021).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
