"""Jobs that read a planner's or an operator's CSV files."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stationflow.plans import curation, routes
from stationflow.schemas import CURATED_TRIP_COLUMNS
from stationflow.sources.csv_files import BROKEN, csv_rows

HEADER = [c for c in CURATED_TRIP_COLUMNS if c != "source_file"]
GOOD = '7,2021-03-01 08:00:00.123456,2021-03-01 08:10:00,600,1,"  Quay ""A"",\r\nnorth ",55.9,-3.1,2,"",55.8,-3.2'


def test_unreadable_trip_records_are_set_aside(spark, tmp_path):
    # Made-up exports: a bad time, a bad number, a short record, and another column order with an extra column.
    bad = [GOOD.replace("2021-03-01 08:00:00.123456", "01/03/2021 08:00"), GOOD.replace("7,", "seven,", 1), "9,2021-03-01 08:00:00"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/2021_03.csv").write_text("\n".join([",".join(HEADER), GOOD, GOOD, *bad]) + "\n", newline="")
    (tmp_path / "in/2021_04.csv").write_text(",".join(["extra", *HEADER[::-1]]) + "\nx,,,,,,,,,,,,8\n")
    rows = curation.import_trip_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("trip_id").collect()
    assert [(r.trip_id, r.source_file) for r in rows] == [(7, "2021_03.csv"), (7, "2021_03.csv"), (8, "2021_04.csv")]
    assert rows[0].started_at == dt.datetime(2021, 3, 1, 8, 0, 0, 123456)
    assert (rows[0].start_station_name, rows[0].end_station_name, rows[2].end_station_name) == ('  Quay "A",\r\nnorth ', "", None)
    aside = spark.read.parquet(str(tmp_path / "out/readable=false")).collect()
    assert sorted(r.problem for r in aside) == ["unreadable started_at", "unreadable trip_id", "wrong number of fields"]
    assert {r.source_file for r in aside} == {"2021_03.csv"} and any("01/03/2021" in r.record for r in aside)


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of 400 bytes."""
    sizes = {"spark.sql.files.maxPartitionBytes": "400", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("pieces", [
    ["a", "b c", "", '""', '"x,y"', '"say ""hi"""', '5" pipe', " "],
    ["a", "", '""', '"two\nlines"', '"\n\n,""\n"', '"say ""hi"""', '5" pipe', '"' + "long\n" * 150 + '"'],
    ["a", "", '"', '""', '"x"y', '"\n', '\n"', "\n", '"x" ', "é\r"],
])
def test_large_files_are_read_in_parts_with_all_records(spark, tmp_path, small_parts, pieces):
    # Made-up fields, some with broken quotes; Spark's parser reading the whole file gives the expected records.
    rng = random.Random(7)
    lines = [",".join([str(k), *rng.choices(pieces, k=2)]) for k in range(400)]
    (tmp_path / "x.csv").write_text("\n".join(["\nk,p,q", *lines]) + "\n", newline="")
    rows = csv_rows(spark, str(tmp_path), ["k", "p", "q"], multi_line=True)
    assert rows.select("block").distinct().count() > 5
    options = {"header": True, "escape": '"', "nullValue": "\x01null\x01", "multiLine": True, "lineSep": "\n", "columnNameOfCorruptRecord": BROKEN}
    whole = spark.read.options(**options).schema(f"k string, p string, q string, {BROKEN} string").csv(str(tmp_path))
    found, expected = (sorted(map(repr, df.select("k", "p", "q", F.col(BROKEN).isNotNull()).collect())) for df in (rows, whole))
    assert len(expected) > 100 and found == expected


def test_a_missing_column_stops_the_load(spark, tmp_path):
    (tmp_path / "2021_03.csv").write_text("trip_id,started_at\n1,2021-03-01 08:00:00\n")
    with pytest.raises(ValueError, match="missing columns"):
        curation.import_trip_csv(spark, str(tmp_path), str(tmp_path / "out"))


def test_shifts_from_csv_files(spark, tmp_path):
    (tmp_path / "visits.csv").write_text("t,plan_id,station_id\n9,5,2\n9,5,1\n9,5,404\n")
    (tmp_path / "stations.csv").write_text('station_name,coordinates,station_id\n" A ","-3.2,55.95",1\nB,"-3.1,55.95",2\n')
    (tmp_path / "legs.csv").write_text("from_id,to_id,duration_s,distance_m\n-1,2,60.0,1000.0\n2,1,120.0,3000.0\n")
    files = [str(tmp_path / f"{n}.csv") for n in ("visits", "stations", "legs")]
    (row,) = routes.shift_plan_from_csv(spark, *files, out_dir=str(tmp_path / "out")).collect()
    assert (row.plan_id, row.t, row.km, row.minutes, row.stops, row.stop_names) == (5, 9, 4, 3, 2, "B| A ")
    assert spark.read.csv(str(tmp_path / "out/shift_summary"), header=True).count() == 1
