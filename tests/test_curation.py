"""Curated trip table: merges are idempotent and match a full load."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import curation
from stationflow.plans import curation as jobs
from stationflow.operators.stations import station_dictionary
from tests.tables import trip

# Made-up deliveries: trip 2 is re-delivered with a later end and a start in
# the next month (its copy moves months); trip 3 ends before it starts.
BASE = [
    trip(1, "2021-05-30 10:00", "2021-05-30 10:20", 1, 2, "2021_05.csv"),
    trip(2, "2021-05-31 23:50", "2021-06-01 00:10", 2, 3, "2021_05.csv"),
    trip(4, "2021-05-02 09:00", "2021-05-02 09:30", 3, 3, "2021_05.csv"),
]
LATER = [
    trip(2, "2021-06-01 00:01", "2021-06-01 00:15", 2, 3, "2021_06.csv"),
    trip(3, "2021-06-03 10:00", "2021-06-03 09:00", 1, 1, "2021_06.csv"),
    trip(5, "2021-06-04 08:00", "2021-06-04 08:05", 4, 1, "2021_06.csv"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.TRIPS)


def table_rows(spark, table_dir):
    return sorted(tuple(r) for r in curation.stored_trips(spark, table_dir).collect())


def test_merge_equals_full_load_and_repeats_change_nothing(spark):
    target = tempfile.mkdtemp(prefix="merge-")
    jobs.load_trip_files(spark, frame(spark, BASE), target)
    jobs.merge_trip_file(spark, target, frame(spark, LATER), "2021_06.csv")
    once = table_rows(spark, target)
    jobs.merge_trip_file(spark, target, frame(spark, LATER), "2021_06.csv")
    assert table_rows(spark, target) == once
    curation.store_delivery(frame(spark, LATER), target, "the same rows under another name")
    assert table_rows(spark, target) == once
    full, _ = curation.curate(frame(spark, BASE + LATER))
    assert once == sorted(tuple(r) for r in full.select(*schemas.CURATED_TRIP_COLUMNS).collect())
    kept = {r[0]: r[-1] for r in once}
    assert kept == {1: "2021_05.csv", 2: "2021_06.csv", 4: "2021_05.csv", 5: "2021_06.csv"}
    quarantined = spark.read.parquet(f"{target}/quarantine").where(F.col("trip_id") == 3).first()
    assert quarantined.problem == "ends_before_start"


def test_dictionary_upsert_equals_rebuild(spark):
    target = tempfile.mkdtemp(prefix="dict-")
    base = station_dictionary(frame(spark, BASE))
    base.write.parquet(f"{target}/version=0")
    jobs._record_merge(spark, f"{target}/{jobs.MERGE_LOG}", "first")
    assert jobs.upsert_station_dictionary(spark, target, frame(spark, LATER), "2021_06.csv")
    assert not jobs.upsert_station_dictionary(spark, target, frame(spark, LATER), "2021_06.csv")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{target}/version=1").collect())
    expected = sorted(tuple(r) for r in station_dictionary(frame(spark, BASE + LATER)).collect())
    assert got == expected


def scanned_rows(df):
    """The rows that come out of the table scan of ``df``."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        return execution.executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def test_period_filters_skip_folders_and_row_groups(spark):
    from stationflow.operators.trips import filter_day, filter_week
    from stationflow.sources import read_trips

    # Made-up history: a trip at noon of every day from late 2019 to early 2022.
    days = [dt.date(2019, 11, 1) + dt.timedelta(days=k) for k in range(850)]
    rows = frame(spark, [trip(k, f"{d} 12:00", f"{d} 12:10", 1, 2) for k, d in enumerate(days)])
    folder = tempfile.mkdtemp(prefix="curated-")
    stored = curation.with_partition(rows.select(*schemas.CURATED_TRIP_COLUMNS))
    # Three files a month, as a large month has.
    for part in (F.dayofmonth("started_at") < 10, F.dayofmonth("started_at").between(10, 19), F.dayofmonth("started_at") > 19):
        stored.where(part).coalesce(1).write.mode("append").partitionBy(curation.PARTITION).parquet(f"{folder}/trips.parquet")
    trips = read_trips(spark, folder)
    cases = [
        (filter_week(trips, 2), {d for d in days if d.isocalendar().week == 2}, 80),
        (filter_week(trips, 53), {d for d in days if d.isocalendar().week == 53}, 21),
        (filter_week(trips, 1, year=2021), {d for d in days if d.isocalendar()[:2] == (2021, 1)}, 19),
        (filter_day(trips, 31), {d for d in days if d.day == 31}, 220),
        (filter_day(trips, 2), {d for d in days if d.day == 2}, 260),
    ]
    for found, expected, most in cases:
        assert scanned_rows(found) <= most
        assert {r.started_at.date() for r in found.collect()} == expected
    # A table written without dates is read in full.
    older = stored.drop("start_date").where("start_month = '2021-01'")
    older.coalesce(1).drop("start_month").write.mode("append").parquet(f"{folder}/trips.parquet/start_month=2021-01")
    again = spark.read.option("mergeSchema", True).parquet(f"{folder}/trips.parquet")
    assert filter_day(again, 5).count() == len([d for d in days if d.day == 5]) + 1


def test_merge_that_empties_a_month_leaves_one_row(spark):
    target = tempfile.mkdtemp(prefix="merge-")
    # Made-up trip whose later copy starts in another month; its old month has no other row.
    first = trip(7, "2021-03-31 23:50", "2021-04-01 00:10", 1, 2, "2021_03.csv")
    second = trip(7, "2021-04-01 00:01", "2021-04-01 00:10", 1, 2, "2021_04.csv")
    jobs.load_trip_files(spark, frame(spark, [first]), target)
    jobs.merge_trip_file(spark, target, frame(spark, [second]), "2021_04.csv")
    assert [r[-1] for r in table_rows(spark, target)] == ["2021_04.csv"]


def test_a_merge_stopped_half_way_loses_nothing(spark):
    target = tempfile.mkdtemp(prefix="merge-")
    jobs.load_trip_files(spark, frame(spark, BASE), target)
    before = table_rows(spark, target)
    # Stands for a crash while the files of a delivery are moved in: one row has arrived.
    curation.store_delivery(frame(spark, LATER[-1:]), target, "2021_06.csv")
    assert set(before) < set(table_rows(spark, target))
    jobs.merge_trip_file(spark, target, frame(spark, LATER), "2021_06.csv")
    full, _ = curation.curate(frame(spark, BASE + LATER))
    assert table_rows(spark, target) == sorted(tuple(r) for r in full.select(*schemas.CURATED_TRIP_COLUMNS).collect())
    # The stored table can be loaded afresh, which folds its deliveries in.
    folded = tempfile.mkdtemp(prefix="folded-")
    jobs.load_trip_files(spark, curation.stored_trips(spark, target), folded)
    assert table_rows(spark, folded) == table_rows(spark, target)
