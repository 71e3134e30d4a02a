"""Visit plans, forecasts, service regions and leg updates against plain Python versions."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stationflow.plans import flows
from stationflow.sources import read_regions
from tests.tables import trip, write_tables


@pytest.fixture(params=["tables_sf001", "tables_odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def rows_of(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def test_visits_follow_the_stock_hour_by_hour(spark, tables):
    docks = {r["station_id"]: r["docks"] for r in rows_of(tables, "station_docks")}
    regions = {r["station_id"]: r["region"] for r in rows_of(tables, "station_regions")}
    gains = defaultdict(dict)
    for r in flows.weekly_net_add_all_weeks(spark, tables).collect():
        gains[r.iso_year, r.iso_week, r.station_id][r.hour] = r.net_add
    lists = defaultdict(list)
    for (year, week, station), gain in gains.items():
        if regions.get(station) is None:
            continue
        most = docks.get(station)
        stock = target = 5 if most is None else min(5, most)
        for t in range(24):
            stock += gain.get(t, 0)
            if stock < 0 or (most is not None and stock > most):
                lists[year, week, regions[station]].append((t, station, target - stock))
                stock = target
    expected = {(*key, seq, station, t, bikes) for key, visits in lists.items() for seq, (t, station, bikes) in enumerate(sorted(visits), 1)}
    got = [tuple(r) for r in flows.unbalanced_visit_plan(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_visit_lists_are_files_in_order(spark, tmp_path):
    # Twelve departures of one station at 8, and six arrivals at each of two others at 9.
    rides = [trip(i, "2021-03-01 08:00", "2021-03-01 09:05", 1, 2 + i % 2) for i in range(12)]
    tables = write_tables(spark, trips=rides, station_regions=[(1, 1), (2, 1), (3, 1)], station_docks=[(1, 10), (2, 8), (3, 4)])
    plan = flows.unbalanced_visit_plan(spark, tables, out_dir=str(tmp_path))
    assert [tuple(r)[3:] for r in plan.orderBy("seq").collect()] == [(1, 1, 8, 12), (2, 2, 9, -6), (3, 3, 9, -6)]
    (folder,) = (tmp_path / "visit_lists").glob("iso_year=2021/iso_week=9/region=1")
    (file,) = folder.glob("*.csv")
    assert file.read_text().split() == ["station_id,t", "1,8", "2,9", "3,9"]


def test_forecast_beats_repeating_the_last_week(spark, tables_sf001):
    last = {(r.station_id, r.hour): r.net_add for r in flows.weekly_net_add_all_weeks(spark, tables_sf001).where("iso_year = 2021 and iso_week = 52").collect()}
    rows = flows.net_add_forecast(spark, tables_sf001).collect()
    assert len(rows) == len({(r.iso_year, r.iso_week, r.station_id, r.hour) for r in rows}) == len({r.station_id for r in rows}) * 24 * 8
    assert {(r.iso_year, r.iso_week) for r in rows} == {(2022, w) for w in range(1, 9)}
    plain = sum((last.get((r.station_id, r.hour), 0) - r.net_add) ** 2 for r in rows)
    assert sum((r.predicted - r.net_add) ** 2 for r in rows) <= plain
    seen = {(r.iso_year, r.iso_week, r.station_id, r.hour): r.net_add for r in flows.weekly_net_add_all_weeks(spark, tables_sf001).collect()}
    assert all(seen.get((r.iso_year, r.iso_week, r.station_id, r.hour), 0) == r.net_add for r in rows)
