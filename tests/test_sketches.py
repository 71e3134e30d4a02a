"""Approximate network statistics against exact counts."""

from __future__ import annotations

from stationflow.operators import sketches
from stationflow.plans import network
from tests.conftest import duck
from tests.tables import trip, write_tables


def exact_pairs(tables):
    con = duck(tables)
    n = con.sql("SELECT count(*) FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL").fetchall()[0][0]
    counts = dict(
        ((a, b), c)
        for a, b, c in con.sql(
            "SELECT start_station_id, end_station_id, count(*) FROM trips "
            "WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    return n, counts


def check_heavy(result, n, counts, support=0.01, error=0.0005):
    got = {(r.start_station_id, r.end_station_id): r.trips_estimate for r in result.collect()}
    for pair, c in counts.items():
        if c >= support * n:
            assert pair in got
    for pair, est in got.items():
        assert counts[pair] >= (support - error) * n
        assert abs(est - counts[pair]) <= error * n


def test_heavy_pairs_bounds_on_the_trip_table(spark, tables_sf001):
    n, counts = exact_pairs(tables_sf001)
    check_heavy(network.approx_heavy_od_pairs(spark, tables_sf001, support=0.002), n, counts, support=0.002)


def test_heavy_pairs_with_a_hot_pair(spark):
    # made-up trips: one pair holds a third of all rows, many pairs share the rest
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            rows.append(trip(i, "2021-03-01 08:00", "2021-03-01 08:10", 1, 2))
        else:
            rows.append(trip(i, "2021-03-01 09:00", "2021-03-01 09:10", 10 + i % 40, 100 + i % 37))
    tables = write_tables(spark, trips=rows)
    n, counts = exact_pairs(tables)
    trips = spark.read.parquet(f"{tables}/trips.parquet").repartition(6)
    result = sketches.heavy_od_pairs(trips, support=0.01, error=0.0005)
    check_heavy(result, n, counts)
    assert (1, 2) in {(r.start_station_id, r.end_station_id) for r in result.collect()}


def test_weekly_distinct_pairs_within_three_percent(spark, tables_sf001):
    exact = dict(
        ((y, w), c)
        for y, w, c in duck(tables_sf001).sql(
            "SELECT isoyear(started_at), weekofyear(started_at), count(DISTINCT (start_station_id, end_station_id)) "
            "FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = {(r.iso_year, r.iso_week): r.distinct_pairs for r in network.approx_weekly_distinct_od_pairs(spark, tables_sf001).collect()}
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= 0.03 * value
