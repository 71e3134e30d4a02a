"""Routes on the sf0.01 tables against brute force over all visiting orders.

Leg costs come from the DuckDB statement of the leg lookup, so the check is
independent of the Spark job that solves the routes.
"""

from __future__ import annotations

import itertools
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stationflow.plans import routes
from tests.conftest import duck

MAX_BRUTE_FREE = 7


def legs_of(tables):
    con = duck(tables)
    rows = con.sql(routes.LEG_COST_LOOKUP_SQL).fetchall()
    return {(f, t): (Decimal(d), Decimal(s), e) for f, t, d, s, e in rows}


def best_route(legs, first, stops, end, closed):
    """(duration, distance, order) of the best route by brute force, None if a leg is missing."""
    free = [s for s in stops if s != end] if not closed else list(stops)
    best = None
    for perm in itertools.permutations(sorted(free)):
        seq = [first, *perm] + ([first] if closed else [end])
        try:
            dur = sum(legs[(a, b)][1] for a, b in zip(seq[:-1], seq[1:]))
            dist = sum(legs[(a, b)][0] for a, b in zip(seq[:-1], seq[1:]))
        except KeyError:
            return None
        cand = (dur, dist, list(perm) + ([] if closed else [end]))
        if best is None or cand < best:
            best = cand
    return best


@pytest.mark.parametrize("which", ["tables_sf001", "tables_odd"])
def test_hourly_routes_equal_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    legs = legs_of(tables)
    con = duck(tables)
    groups = con.sql(
        """
        SELECT plan_id, t, list(DISTINCT station_id) AS stops, arg_max(station_id, seq) AS last_stop
        FROM van_visits WHERE station_id IN (SELECT station_id FROM docking_stations)
        GROUP BY plan_id, t
        """
    ).fetchall()
    solved = {(r.plan_id, r.t): r for r in routes.hourly_routes(spark, tables).collect()}
    checked = 0
    routable = set()
    for plan_id, t, stops, last in groups:
        free = [x for x in stops if x != last]
        # every leg some candidate route could use
        needed = [(-1, b) for b in free] if free else [(-1, last)]
        needed += [(a, b) for a in free for b in [*free, last] if a != b]
        if all(leg in legs for leg in needed):
            routable.add((plan_id, t))
        if len(stops) - 1 > MAX_BRUTE_FREE:
            continue
        expected = best_route(legs, -1, stops, last, closed=False)
        got = solved.get((plan_id, t))
        if expected is None:
            assert got is None
            continue
        dur, dist, order = expected
        assert got is not None, (plan_id, t)
        assert (got.duration_s, got.distance_m, list(got.stop_ids)) == (dur, dist, order), (plan_id, t)
        checked += 1
    assert checked > 100
    assert set(solved) == routable


@pytest.mark.parametrize("hour", [8, 16])
def test_hotspot_tours_equal_brute_force(spark, tables_sf001, hour):
    k = 6
    legs = legs_of(tables_sf001)
    tours = {r.side: r for r in routes.hotspot_tour_plan(spark, tables_sf001, hour=hour, k=k).collect()}
    con = duck(tables_sf001)
    for side, id_col, ts in (("pickup", "start_station_id", "started_at"), ("drop", "end_station_id", "ended_at")):
        prefix = "start" if side == "pickup" else "end"
        chosen = con.sql(
            f"""
            SELECT DISTINCT station_id FROM (
              SELECT {id_col} AS station_id, {prefix}_station_name AS n, round({prefix}_station_latitude, 5) AS la,
                     round({prefix}_station_longitude, 5) AS lo, count(*) AS c
              FROM trips WHERE hour({ts}) = {hour} AND {id_col} IS NOT NULL AND {prefix}_station_name IS NOT NULL
                AND {prefix}_station_latitude IS NOT NULL AND {prefix}_station_longitude IS NOT NULL
              GROUP BY ALL ORDER BY c DESC, station_id, n, la, lo LIMIT {k})
            """
        ).fetchall()
        stops = [r[0] for r in chosen]
        dur, dist, order = best_route(legs, -1, stops, None, closed=True)
        got = tours[side]
        assert (got.duration_s, got.distance_m, list(got.stop_ids)) == (dur, dist, order)


def test_all_hours_tours_agree_with_single_hour(spark, tables_sf001):
    every = {(r.hour, r.side): r for r in routes.all_hours_hotspot_tours(spark, tables_sf001).collect()}
    one = {r.side: r for r in routes.hotspot_tour_plan(spark, tables_sf001, hour=16).collect()}
    for side, r in one.items():
        assert list(every[(16, side)].stop_ids) == list(r.stop_ids)
        assert every[(16, side)].duration_s == r.duration_s


def test_heuristic_never_beats_the_optimum(spark, tables_sf001):
    rows = routes.large_group_route_heuristic(spark, tables_sf001).collect()
    best = {(r.plan_id, r.t): r for r in routes.hourly_routes(spark, tables_sf001).collect()}
    assert {(r.plan_id, r.t) for r in rows} == set(best)
    for r in rows:
        assert r.duration_s >= best[r.plan_id, r.t].duration_s
        assert r.stops == len(set(r.stop_ids)) and set(r.stop_ids) == set(best[r.plan_id, r.t].stop_ids)
    assert sum(r.duration_s for r in rows) <= sum(r.duration_s for r in best.values()) * 105 / 100


def test_weekly_rounds_are_optimal_or_no_worse_than_greedy(spark, tables_sf001):
    out = tempfile.mkdtemp(prefix="rounds-")
    rounds = routes.weekly_van_routes(spark, tables_sf001, out_dir=out).collect()
    cost = {(r.from_id, r.to_id): r.duration_s for r in routes.leg_cost_lookup(spark, tables_sf001).collect()}
    seqs, bikes = {}, {}
    positioned = {a for a, _ in cost}
    for v in spark.read.parquet(f"{out}/plan/visits").collect():
        if v.station_id in positioned:
            seqs.setdefault((v.iso_year, v.iso_week, v.region, v.t), []).append((v.seq, v.station_id))
            bikes[v.iso_year, v.iso_week, v.region, v.t] = bikes.get((v.iso_year, v.iso_week, v.region, v.t), 0) + abs(v.bikes)
    assert {(r.iso_year, r.iso_week, r.region, r.t) for r in rounds} == set(seqs)

    def driven(order):
        return sum(cost[a, b] for a, b in zip([-1, *order], order))

    for r in rounds:
        key = (r.iso_year, r.iso_week, r.region, r.t)
        stops, end = sorted(s for _, s in seqs[key]), max(seqs[key])[1]
        assert sorted(r.stop_ids) == stops and r.stop_ids[-1] == end and r.bikes == bikes[key]
        assert r.duration_s == driven(r.stop_ids)
        free = [s for s in stops if s != end]
        if len(stops) <= 6:
            assert r.duration_s == min(driven([*order, end]) for order in itertools.permutations(free))
        greedy = [-1]
        while free:
            greedy.append(min(free, key=lambda s: (cost[greedy[-1], s], s)))
            free.remove(greedy[-1])
        assert r.duration_s <= driven([*greedy[1:], end])
    shifts = spark.read.option("header", True).csv(f"{out}/shift_summary")
    assert shifts.count() == len({(r.iso_year, r.iso_week, r.region) for r in rounds})
    assert spark.read.option("header", True).csv(f"{out}/hourly_routes").count() == len(rounds)


def test_road_times_are_learned_from_other_legs_only(spark, tables_small):
    from stationflow.operators import legs, stations
    from stationflow.sources import read_docking_stations, read_leg_costs

    lookup, stored = stations.station_lookup(read_docking_stations(spark, tables_small)), read_leg_costs(spark, tables_small)
    rows = {(r.from_id, r.to_id): r for r in legs.road_time_estimates(stored, lookup).collect()}
    tested = [r for r in rows.values() if r.duration_s is not None]
    assert min(r.predicted_s for r in rows.values()) >= 0
    off = [sum(abs(float(getattr(r, c)) - float(r.duration_s)) for r in tested) for c in ("predicted_s", "straight_s")]
    assert off[0] <= 0.5 * off[1]
    one = tested[0]
    changed = stored.withColumn("duration_s", F.when((F.col("from_id") == one.from_id) & (F.col("to_id") == one.to_id), 987654.3).otherwise(F.col("duration_s")).cast("decimal(12,1)"))
    again = {(r.from_id, r.to_id): r for r in legs.road_time_estimates(changed, lookup).collect()}
    assert again[one.from_id, one.to_id].predicted_s == one.predicted_s
    assert sum(again[k].predicted_s != rows[k].predicted_s for k in rows) > 100
    nothing = legs.road_time_estimates(stored.limit(0), lookup).where("predicted_s = straight_s").count()
    assert nothing == len(rows)


def test_plan_route_coverage_counts_routed_hours(spark, tables_sf001):
    cover = {r.plan_id: r for r in routes.plan_route_coverage(spark, tables_sf001).collect()}
    routed = {}
    for r in routes.hourly_routes(spark, tables_sf001).collect():
        routed[r.plan_id] = routed.get(r.plan_id, 0) + 1
    con = duck(tables_sf001)
    lines = dict(con.sql("SELECT plan_id, count(*) FROM van_visits GROUP BY ALL").fetchall())
    assert set(cover) == set(lines)
    for plan_id, row in cover.items():
        assert row.routed_hours == routed.get(plan_id, 0) <= row.scheduled_hours
        assert row.lines == lines[plan_id]


def test_routes_without_stored_legs_are_estimated(spark, tables_sf001):
    from stationflow.operators import routing, stations
    from stationflow.sources import read_docking_stations, read_leg_costs, read_van_visits

    lookup = stations.station_lookup(read_docking_stations(spark, tables_sf001))
    groups = routing.plan_hour_groups(read_van_visits(spark, tables_sf001), lookup)
    stored, estimated = (
        {(r.plan_id, r.t): r for r in routing.solve_routes(groups, ["plan_id", "t"], legs, closed=False).collect()}
        for legs in (read_leg_costs(spark, tables_sf001), None)
    )
    assert any(not r.estimated for r in stored.values())
    assert all(r.estimated for r in estimated.values())
    for key in stored.keys() & estimated.keys():
        assert set(stored[key].stop_ids) == set(estimated[key].stop_ids)


def test_printed_costs_and_shift_totals_follow_the_routes(spark, tables_odd):
    from decimal import ROUND_FLOOR, ROUND_HALF_UP

    routes_by_hour = {(r.plan_id, r.t): r for r in routes.hourly_routes(spark, tables_odd).collect()}
    costs = {(r.plan_id, r.t): r for r in routes.route_costs(spark, tables_odd, fuel_price="1.20").collect()}
    assert set(costs) == set(routes_by_hour)
    tenth = Decimal("0.1")
    for key, r in routes_by_hour.items():
        km = (r.distance_m / 1000).quantize(tenth, rounding=ROUND_HALF_UP)
        assert costs[key].km == km
        assert costs[key].minutes == int((r.duration_s / 60).to_integral_value(rounding=ROUND_FLOOR))
        assert costs[key].fuel_cost == (km * Decimal("0.076") * Decimal("1.20")).quantize(tenth, rounding=ROUND_HALF_UP)
    shifts = {r.plan_id: r for r in routes.shift_summary(spark, tables_odd).collect()}
    for plan_id, s in shifts.items():
        hours = [k[1] for k in costs if k[0] == plan_id]
        assert (s.first_hour, s.last_hour, s.hours_worked) == (min(hours), max(hours), len(set(hours)))
        assert s.total_km == sum(costs[(plan_id, t)].km for t in hours)
        assert s.total_fuel_cost == sum(costs[(plan_id, t)].fuel_cost for t in hours)
        assert s.pay == (Decimal("9.20") * len(set(hours))).quantize(Decimal("0.01"))
    assert set(shifts) == {k[0] for k in costs}


def test_hotspot_tour_can_skip_the_busiest(spark, tables_sf001):
    con = duck(tables_sf001)
    expected = {
        r[0]
        for r in con.sql(
            """
            SELECT start_station_id FROM (
              SELECT start_station_id, start_station_name AS n, round(start_station_latitude, 5) AS la,
                     round(start_station_longitude, 5) AS lo, count(*) AS c
              FROM trips WHERE hour(started_at) = 16 AND start_station_id IS NOT NULL
                AND start_station_name IS NOT NULL AND start_station_latitude IS NOT NULL
                AND start_station_longitude IS NOT NULL
              GROUP BY ALL ORDER BY c DESC, start_station_id, n, la, lo LIMIT 3 OFFSET 1)
            """
        ).fetchall()
    }
    tours = {r.side: r for r in routes.hotspot_tour_plan(spark, tables_sf001, k=3, skip=1).collect()}
    assert set(tours["pickup"].stop_ids) == expected
