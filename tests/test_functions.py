"""Column helpers: position text, parsing, calendar, distances and ordering."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.functions import calendar as cal
from stationflow.functions.coords import coord_text, parse_position, position_key, round_coord
from stationflow.functions.ordering import global_position, top_k_per_group


def test_coordinate_text(spark):
    df = spark.createDataFrame(
        [(-0.0005, 55.95), (3.0, -3.1225475001), (-3.2, 55.9188834001), (None, 1.0)], "lon double, lat double"
    )
    got = [r[0] for r in df.select(position_key("lon", "lat")).collect()]
    assert got == ["-0.0005,55.95", "3.0,-3.12255", "-3.2,55.91888", None]
    twice = df.select(round_coord(round_coord("lat")).alias("a"), round_coord("lat").alias("b")).collect()
    assert all(r.a == r.b for r in twice)
    assert df.select(coord_text(F.lit(12.5))).first()[0] == "12.5"


def test_parse_position(spark):
    df = spark.createDataFrame([("-3.1,55.9",), ("nan,nan",), ("1,2,3",), ("x,1",), (None,)], "c string")
    lat, lon = parse_position("c")
    got = [(r.a, r.b) for r in df.select(lat.alias("a"), lon.alias("b")).collect()]
    assert got == [(55.9, -3.1), (None, None), (None, None), (None, None), (None, None)]


def test_calendar_fields(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 23, 59),), (dt.datetime(2020, 11, 16, 0, 0),)], "ts timestamp_ntz"
    )
    rows = df.select(cal.iso_year("ts"), cal.iso_week("ts"), cal.weekday("ts"), cal.hour_of_day("ts")).collect()
    assert [tuple(r) for r in rows] == [(2020, 53, 4, 23), (2020, 47, 0, 0)]
    start, end = cal.iso_week_bounds(2020, 53)
    assert start == dt.datetime(2020, 12, 28) and end == dt.datetime(2021, 1, 4)
    ranged = df.where(cal.in_iso_week("ts", 53, 2020)).count()
    assert ranged == 1


# Distances between the two pairs of points below, computed independently.
KNOWN = [
    ((30.172705, 31.526725), (30.288281, 31.732326), 23576.805, 23565.488),
    ((55.952375, -3.206899), (55.943245, -3.209183), 1026.509, 1025.123),
]


@pytest.mark.parametrize("parts", [None, 1, 7])
def test_global_position_matches_a_sorted_numbering(spark, parts):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, v int, id int").repartition(5)
    out = global_position(df, [F.col("v").desc(), "id"], name="pos", start=0, groups=["g"], total_name="n",
                          num_partitions=parts)
    got = {(r.g, r.id): (r.pos, r.n) for r in out.collect()}
    for g in range(7):
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(members):
            assert got[(g, r[2])] == (pos, len(members))


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(1, 5), (1, 9), (1, 7), (2, 1)], "g int, v int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [(1, 7, 2), (1, 9, 1), (2, 1, 1)]


def test_geodesic_table_is_symmetric_and_complete(spark, tables_sf001):
    from stationflow.plans import routes as route_jobs

    rows = route_jobs.geodesic_distances(spark, tables_sf001).collect()
    by_pair = {(r.from_id, r.to_id): r for r in rows}
    for (a, b), r in by_pair.items():
        back = by_pair[(b, a)]
        assert r.geodesic_km == pytest.approx(back.geodesic_km, abs=1e-9)
        assert r.haversine_km == pytest.approx(back.haversine_km, abs=1e-9)
        # within a city the ellipsoid and the sphere differ by well under one percent
        assert abs(r.geodesic_km - r.haversine_km) <= 0.01 * r.haversine_km + 1e-9
    ids = {a for a, _ in by_pair}
    assert len(by_pair) == len(ids) * (len(ids) - 1)
