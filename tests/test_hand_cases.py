"""Worked examples with small made-up trips and one made-up van route."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from stationflow.plans import flows, routes
from tests.tables import dec, trip, write_tables

# Made-up week-47 trips covering weekday 0, an hour boundary, pooled days,
# a self-loop, a balanced station, a trip ending in the next week and one
# trip of week 48.
WEEK_47 = [
    trip(1, "2020-11-16 08:10", "2020-11-16 08:25", 1, 2),
    trip(2, "2020-11-16 08:50", "2020-11-16 09:05", 1, 2),
    trip(3, "2020-11-17 08:20", "2020-11-17 08:40", 2, 1),
    trip(4, "2020-11-18 17:00", "2020-11-18 17:30", 2, 2),
    trip(5, "2020-11-19 12:00", "2020-11-19 12:20", 4, 4),
    trip(6, "2020-11-22 23:50", "2020-11-23 00:10", 1, 3),
    trip(7, "2020-11-23 07:00", "2020-11-23 07:10", 3, 1),
]


def test_week_net_add_and_flow_flags(spark):
    tables = write_tables(spark, trips=WEEK_47)
    net = {tuple(r) for r in flows.hourly_net_add(spark, tables, week=47).select("station_id", "hour", "net_add").collect()}
    assert net == {(1, 8, -1), (1, 23, -1), (2, 8, 0), (2, 9, 1), (2, 17, 0), (3, 0, 1), (4, 12, 0)}
    flags = flows.city_division_export(spark, tables, week=47, write=False).orderBy("position").collect()
    got = [(r.station_id, r.departures, r.arrivals, r.net_flow_in, r.net_flow_out) for r in flags]
    assert got == [(3, 0, 1, 1, 0), (4, 1, 1, 0, 0), (2, 2, 3, 1, 0), (1, 3, 1, 0, 1)]
    assert {r.n_stations for r in flags} == {4}
    vectors = {r.station_id: list(r.net_add) for r in flows.net_add_matrix(spark, tables, week=47).collect()}
    assert vectors[1][8] == -1 and vectors[1][23] == -1 and sum(vectors[1]) == -2
    assert all(len(v) == 24 for v in vectors.values())


def test_iso_year_of_new_year_trip(spark):
    # made-up trip on 2021-01-01, which belongs to ISO week 53 of 2020
    tables = write_tables(spark, trips=[trip(1, "2021-01-01 10:00", "2021-01-01 10:20", 5, 6, "2021_01.csv")])
    rows = flows.weekly_net_add_all_weeks(spark, tables).select("iso_year", "iso_week").distinct().collect()
    assert [(r.iso_year, r.iso_week) for r in rows] == [(2020, 53)]


def _line_route_tables(spark):
    """Depot at 0 m on a line; stations 1..4 at 3000, 1000, 2000 and 12340 m; 10 m/s."""
    at = {-1: 0, 1: 3000, 2: 1000, 3: 2000, 4: 12340}
    legs = [(a, b, dec(abs(at[a] - at[b])), dec(abs(at[a] - at[b]) / 10)) for a in at for b in at if a != b]
    stations = [(f"-3.{i}0000,55.9{i}", i, f"Stop {i}") for i in (1, 2, 3, 4)]
    day = dt.date(2021, 5, 3)
    visits = [(7, day, 1, 10, seq, sid) for seq, sid in enumerate((1, 2, 3, 4), start=1)]
    return write_tables(spark, leg_costs=legs, docking_stations=stations, van_visits=visits)


def test_one_route_and_its_shift(spark):
    tables = _line_route_tables(spark)
    route = routes.hourly_routes(spark, tables).collect()[0]
    assert list(route.stop_ids) == [2, 3, 1, 4]
    assert route.distance_m == Decimal("12340.0") and route.duration_s == Decimal("1234.0")
    assert not route.estimated
    cost = routes.route_costs(spark, tables, fuel_price="1.20").collect()[0]
    assert (cost.km, cost.minutes, cost.fuel_cost) == (Decimal("12.3"), 20, Decimal("1.1"))
    shift = routes.shift_summary(spark, tables).collect()[0]
    assert (shift.first_hour, shift.last_hour, shift.hours_worked) == (10, 10, 1)
    assert shift.pay == Decimal("9.20") and shift.total_km == Decimal("12.3")
    stops = routes.itineraries(spark, tables).orderBy("position").collect()
    assert [(r.position, r.station_id, r.station_name) for r in stops] == [
        (1, 2, "Stop 2"), (2, 3, "Stop 3"), (3, 1, "Stop 1"), (4, 4, "Stop 4")
    ]
    report = routes.van_shift_plan(spark, tables, write=False).collect()[0]
    assert report.stop_names == "Stop 2|Stop 3|Stop 1|Stop 4" and report.stops == 4


def test_repeated_stop_visited_once_and_unknown_dropped(spark):
    tables = _line_route_tables(spark)
    day = dt.date(2021, 5, 3)
    # made-up plan hour listing station 3 twice and an unknown station 99
    visits = [(8, day, 1, 11, 1, 3), (8, day, 1, 11, 2, 99), (8, day, 1, 11, 3, 3), (8, day, 1, 11, 4, 1)]
    more = write_tables(spark, van_visits=visits)
    import shutil

    shutil.copytree(f"{tables}/leg_costs.parquet", f"{more}/leg_costs.parquet")
    shutil.copytree(f"{tables}/docking_stations.parquet", f"{more}/docking_stations.parquet")
    route = routes.hourly_routes(spark, more).collect()[0]
    assert list(route.stop_ids) == [3, 1]
