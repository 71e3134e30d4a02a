"""Stock targets against a plain replay of every rider."""

from __future__ import annotations

from collections import defaultdict

import pytest

from stationflow.plans.stock import overnight_stock_targets
from stationflow.sources import read_station_docks, read_trips
from tests.tables import trip, write_tables


def replayed(trips, docks):
    """Failures of each station and starting stock, rider by rider."""
    riders = defaultdict(list)
    for t in trips:
        for station, moment, gain in ((t.start_station_id, t.started_at, -1), (t.end_station_id, t.ended_at, 1)):
            if station in docks and moment is not None:
                riders[station, moment.date()].append((moment, -gain))
    failures = defaultdict(lambda: defaultdict(int))
    for (station, _), moves in riders.items():
        for start in range(docks[station] + 1):
            bikes = start
            for _, taken in sorted(moves):
                if 0 <= bikes - taken <= docks[station]:
                    bikes -= taken
                else:
                    failures[station][start] += 1
            failures[station][start] += 0
    return {s: (docks[s], min(f, key=lambda x: (f[x], x)), min(f.values()), f[min(5, docks[s])]) for s, f in failures.items()}


@pytest.mark.parametrize("which", ["made_up", "tables_small", "tables_odd"])
def test_midnight_targets_equal_a_replay_of_every_rider(spark, request, which):
    if which == "made_up":
        # Made-up day: station 1 has one dock and two riders at the same minute; station 3 has no known docks.
        rows = [trip(1, "2021-05-03 08:00", "2021-05-03 08:30", 1, 2), trip(2, "2021-05-03 07:40", "2021-05-03 08:00", 2, 1),
                trip(3, "2021-05-03 08:00", None, 1, None), trip(4, "2021-05-03 23:50", "2021-05-04 00:10", 2, 1), trip(5, "2021-05-03 09:00", "2021-05-03 09:05", 3, 2)]
        tables = write_tables(spark, trips=rows, station_docks=[(1, 1), (2, 0), (3, None), (4, 9)])
    else:
        tables = request.getfixturevalue(which)
    docks = {r.station_id: r.docks for r in read_station_docks(spark, tables).collect() if r.docks is not None and r.docks >= 0}
    got = {r.station_id: (r.docks, r.target, r.failures, r.failures_at_5) for r in overnight_stock_targets(spark, tables).collect()}
    assert got == replayed(read_trips(spark, tables).collect(), docks)
