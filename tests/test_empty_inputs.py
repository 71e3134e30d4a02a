"""Jobs on empty tables and empty periods give empty results, not errors."""

from __future__ import annotations

import pytest

from stationflow.plans import flows
from tests.tables import trip, write_tables


@pytest.fixture(scope="module")
def empty_tables(spark):
    return write_tables(
        spark, trips=[], docking_stations=[], station_regions=[], leg_costs=[], van_visits=[], router_replies=[]
    )


def test_week_without_trips(spark):
    tables = write_tables(spark, trips=[trip(1, "2021-03-01 08:00", "2021-03-01 08:10", 1, 2)], station_regions=[(1, 1)])
    assert flows.hourly_net_add(spark, tables, week=30).count() == 0
    assert flows.city_division_export(spark, tables, week=30).count() == 0
    assert flows.net_add_region_export(spark, tables, week=30).count() == 0
    assert flows.net_add_region_export(spark, tables, week=9).count() == 24
