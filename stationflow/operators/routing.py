"""Van routes: open hourly routes from the depot, and depot round trips.

Spark groups the stops of each route (one row per plan hour or hotspot set,
with its stop ids and positions), joins the stored road costs between the
stops of each group, and solves the groups in parallel with ``mapInPandas``.
Missing legs fall back to straight-line estimates from
the stop positions, as in :func:`stationflow.operators.legs.leg_lookup`.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.constants import (
    DEFAULT_FUEL_PRICE,
    DEPOT_ID,
    DEPOT_LAT,
    DEPOT_LON,
    EARTH_RADIUS_M,
    ESTIMATE_SPEED_MPS,
    FUEL_LITRES_PER_100KM,
    WAGE_PER_HOUR,
)
from stationflow.functions import costs
from stationflow.functions.dimension import checked_broadcast
from stationflow.operators import tours
from stationflow.operators.legs import usable_legs
from stationflow.session import checkpoint_root, ship_package


def _tenths(legs: DataFrame) -> DataFrame:
    return legs.select(
        "from_id",
        "to_id",
        (F.col("distance_m") * 10).cast("long").alias("d"),
        (F.col("duration_s") * 10).cast("long").alias("s"),
    )


def dense_matrix(from_ids, to_ids, dist, dur):
    """(sorted ids, present mask, distance tenths, duration tenths) from leg lists."""
    from_ids = np.asarray(from_ids, dtype=np.int64)
    to_ids = np.asarray(to_ids, dtype=np.int64)
    ids = np.unique(np.concatenate([from_ids, to_ids]))
    n = ids.size
    fi = np.searchsorted(ids, from_ids)
    ti = np.searchsorted(ids, to_ids)
    d = np.zeros((n, n), dtype=np.int64)
    s = np.zeros((n, n), dtype=np.int64)
    has = np.zeros((n, n), dtype=bool)
    d[fi, ti] = np.asarray(dist, dtype=np.int64)
    s[fi, ti] = np.asarray(dur, dtype=np.int64)
    has[fi, ti] = True
    return ids, has, d, s


def with_group_legs(groups: DataFrame, key_cols: Sequence[str], leg_costs: DataFrame, depot_id: int) -> DataFrame:
    """Attach to each group the stored legs among its own nodes, as arrays.

    Pairs are generated within each group (depot and distinct stops, so at
    most the square of the group's size) and joined to the stored legs on
    (from, to).
    """
    keys = list(key_cols)
    nodes = groups.select(*keys, F.concat(F.array(F.lit(depot_id).cast("long")), "stop_ids").alias("_n"))
    pairs = (
        nodes.select(*keys, F.explode("_n").alias("from_id"), "_n")
        .select(*keys, "from_id", F.explode("_n").alias("to_id"))
        .where(F.col("from_id") != F.col("to_id"))
    )
    legs = pairs.join(_tenths(usable_legs(leg_costs)), ["from_id", "to_id"], "inner")
    per_group = legs.groupBy(*keys).agg(
        F.collect_list("from_id").alias("leg_from"),
        F.collect_list("to_id").alias("leg_to"),
        F.collect_list("d").alias("leg_d"),
        F.collect_list("s").alias("leg_s"),
    )
    return groups.join(per_group, keys, "left")


def _round_tenths(x: float) -> int:
    """Tenths of ``x`` rounded half up on its shortest decimal form."""
    return int((Decimal(repr(float(x))) * 10).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _round_tenths_many(x: np.ndarray) -> np.ndarray:
    """Vectorised :func:`_round_tenths`: values within float error of a tie
    are rounded on their decimal form, the rest directly."""
    scaled = x * 10
    out = np.floor(scaled + 0.5).astype(np.int64)
    near_tie = np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6
    for i in np.nonzero(near_tie)[0]:
        out[i] = _round_tenths(float(x[i]))
    return out


def _duration_tenths(distance_tenths: np.ndarray, speed_mps: float) -> np.ndarray:
    """Seconds (tenths) at ``speed_mps`` for distances in tenths, half up."""
    if float(speed_mps).is_integer():
        v = int(speed_mps)
        return (2 * distance_tenths + v) // (2 * v)
    speed = Decimal(str(speed_mps))
    return np.array(
        [int((Decimal(int(t)) / 10 / speed).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP) * 10) for t in distance_tenths],
        dtype=np.int64,
    )


def _haversine(lat1, lon1, lat2, lon2, radius_m):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dp = p2 - p1
    dl = np.radians(lon2) - np.radians(lon1)
    h = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * radius_m * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def group_costs(node_ids, lats, lons, matrix, radius_m, speed_mps):
    """Key, distance and duration matrices (tenths) of one group's nodes, and the estimate mask.

    Missing entries (no stored leg and no positions) are ``tours.INF``.
    """
    ids, has, dist, dur = matrix
    m = len(node_ids)
    node_ids = np.asarray(node_ids, dtype=np.int64)
    idx = np.clip(np.searchsorted(ids, node_ids), 0, max(ids.size - 1, 0))
    known = (ids.size > 0) & (ids[idx] == node_ids) if ids.size else np.zeros(m, dtype=bool)
    sub = np.ix_(idx, idx)
    stored = has[sub] & known[:, None] & known[None, :] if ids.size else np.zeros((m, m), dtype=bool)
    d = np.where(stored, dist[sub], 0) if ids.size else np.zeros((m, m), dtype=np.int64)
    s = np.where(stored, dur[sub], 0) if ids.size else np.zeros((m, m), dtype=np.int64)
    lats = np.asarray(lats, dtype=float)
    lons = np.asarray(lons, dtype=float)
    todo = ~stored
    np.fill_diagonal(todo, False)
    positioned = ~np.isnan(lats)
    missing = todo & ~(positioned[:, None] & positioned[None, :])
    est = todo & ~missing
    a_idx, b_idx = np.nonzero(est)
    if a_idx.size:
        tenths = _round_tenths_many(_haversine(lats[a_idx], lons[a_idx], lats[b_idx], lons[b_idx], radius_m))
        d[a_idx, b_idx] = tenths
        s[a_idx, b_idx] = _duration_tenths(tenths, speed_mps)
    key = tours.cost_key(s, d)
    key[missing] = tours.INF
    np.fill_diagonal(key, 0)
    return key, d, s, est


ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("stop_ids", T.ArrayType(T.LongType())),
        T.StructField("stop_names", T.ArrayType(T.StringType())),
        T.StructField("distance_tenths", T.LongType()),
        T.StructField("duration_tenths", T.LongType()),
        T.StructField("estimated", T.BooleanType()),
        T.StructField("is_exact", T.BooleanType()),
    ]
)


def _solver(key_fields, closed, depot, radius_m, speed_mps, exact_max, heuristic_above):
    depot_id, depot_lat, depot_lon = depot

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                legs = [rec.get(c) for c in ("leg_from", "leg_to", "leg_d", "leg_s")]
                matrix = dense_matrix(*[[] if x is None else list(x) for x in legs])
                ids = [int(x) for x in rec["stop_ids"]]
                lats = [np.nan if x is None else float(x) for x in rec["stop_lats"]]
                lons = [np.nan if x is None else float(x) for x in rec["stop_lons"]]
                node_ids = [depot_id] + ids
                key, d, s, est = group_costs(
                    node_ids, [depot_lat] + lats, [depot_lon] + lons, matrix, radius_m, speed_mps
                )
                start = 0
                if closed:
                    end = 0
                    free = list(range(1, len(node_ids)))
                    legs_needed = [(0, j) for j in free] + [(i, 0) for i in free]
                else:
                    end = 1 + ids.index(int(rec["end_id"]))
                    free = [j for j in range(1, len(node_ids)) if j != end]
                    legs_needed = [(0, j) for j in free] if free else [(0, end)]
                    legs_needed += [(i, end) for i in free]
                legs_needed += [(i, j) for i in free for j in free if i != j]
                if any(key[i, j] >= tours.INF for i, j in legs_needed):
                    continue
                if heuristic_above is not None and len(free) > heuristic_above:
                    order, _ = tours.heuristic_path(key, start, end, free)
                    exact = False
                else:
                    order, _, exact = tours.solve(key, start, end, free, exact_max)
                seq = [start, *order, end]
                legs = list(zip(seq[:-1], seq[1:]))
                if closed and not order:
                    legs = []
                out = {k: rec[k] for k in key_fields}
                out["stop_ids"] = [node_ids[i] for i in order] + ([] if closed else [node_ids[end]])
                names = rec.get("stop_names")
                if names is not None:
                    name_of = dict(zip(ids, names))
                    out["stop_names"] = [name_of[i] for i in out["stop_ids"]]
                else:
                    out["stop_names"] = None
                out["distance_tenths"] = int(sum(int(d[a, b]) for a, b in legs))
                out["duration_tenths"] = int(sum(int(s[a, b]) for a, b in legs))
                out["estimated"] = bool(any(est[a, b] for a, b in legs))
                out["is_exact"] = bool(exact)
                rows.append(out)
            yield pd.DataFrame(rows, columns=[*key_fields, *ROUTE_SCHEMA.fieldNames()])

    return run


def solve_routes(
    groups: DataFrame,
    key_cols: Sequence[str],
    leg_costs: DataFrame | None,
    closed: bool,
    depot: tuple[int, float, float] = (DEPOT_ID, DEPOT_LAT, DEPOT_LON),
    radius_m: float = EARTH_RADIUS_M,
    speed_mps: float = ESTIMATE_SPEED_MPS,
    exact_max: int = tours.EXACT_MAX_FREE,
    heuristic_above: int | None = None,
) -> DataFrame:
    """Solve one route per row of ``groups``.

    ``groups`` has the key columns, ``stop_ids`` (distinct, ascending),
    ``stop_lats``, ``stop_lons`` (aligned), optionally ``stop_names``
    (returned in visiting order) and, for open routes, ``end_id``.
    Open routes leave the depot and end at ``end_id``; closed ones return to
    the depot. The least total duration wins, then the least distance, then
    the lexicographically smallest stop sequence. Groups needing a leg with
    neither a stored cost nor positions give no row.
    Without ``leg_costs`` every leg is estimated. Groups with more than
    ``heuristic_above`` stops to order get a fast near-optimal route instead,
    never longer than always driving to the nearest stop.
    """
    ship_package(groups.sparkSession)
    if leg_costs is not None:
        groups = with_group_legs(groups, key_cols, leg_costs, depot[0])
    key_fields = list(key_cols)
    schema = T.StructType([groups.schema[k] for k in key_fields] + ROUTE_SCHEMA.fields)
    fn = _solver(key_fields, closed, depot, radius_m, speed_mps, exact_max, heuristic_above)
    # Solving is CPU-bound Python: spread the groups over all task slots, and
    # checkpoint the result so later joins never run the solver again.
    slots = groups.sparkSession.sparkContext.defaultParallelism
    solved = groups.repartition(max(slots, 1), *key_fields).mapInPandas(fn, schema)
    checkpoint_root(groups.sparkSession)
    solved = solved.checkpoint(eager=True)
    return solved.select(
        *key_fields,
        "stop_ids",
        "stop_names",
        (F.col("distance_tenths").cast("decimal(14,0)") / 10).cast("decimal(14,1)").alias("distance_m"),
        (F.col("duration_tenths").cast("decimal(14,0)") / 10).cast("decimal(14,1)").alias("duration_s"),
        "estimated",
        "is_exact",
    )


def plan_hour_groups(visits: DataFrame, lookup: DataFrame, keys: Sequence[str] = ("plan_id", "t")) -> DataFrame:
    """One row per plan hour (``keys``): its distinct stops with positions and names,
    and the station of the last line.

    Lines whose station is not in the lookup drop out first.
    """
    known = visits.where(F.col("station_id").isNotNull()).join(
        checked_broadcast(lookup.select("station_id", "latitude", "longitude", "station_name")), "station_id", "inner"
    )
    grouped = known.groupBy(*keys).agg(
        F.max(F.struct("seq", "station_id"))["station_id"].alias("end_id"),
        F.array_sort(F.collect_set(F.struct("station_id", "latitude", "longitude", "station_name"))).alias("_stops"),
    )
    return grouped.select(
        *keys,
        "end_id",
        F.transform("_stops", lambda s: s["station_id"]).alias("stop_ids"),
        F.transform("_stops", lambda s: s["latitude"]).alias("stop_lats"),
        F.transform("_stops", lambda s: s["longitude"]).alias("stop_lons"),
        F.transform("_stops", lambda s: s["station_name"]).alias("stop_names"),
    )


def itineraries(routes: DataFrame, lookup: DataFrame | None = None, keys: Sequence[str] = ("plan_id", "t")) -> DataFrame:
    """One row per stop of each route in visiting order (position 1 first), with its name.

    Names come with the route when its groups carried them; otherwise from
    the lookup.
    """
    if lookup is None:
        stops = routes.select(*keys, F.posexplode(F.arrays_zip("stop_ids", "stop_names")).alias("_p", "_s"))
        return stops.select(
            *keys,
            (F.col("_p") + 1).cast("int").alias("position"),
            F.col("_s.stop_ids").alias("station_id"),
            F.col("_s.stop_names").alias("station_name"),
        )
    stops = routes.select(*keys, F.posexplode("stop_ids").alias("_p", "station_id"))
    return stops.join(checked_broadcast(lookup.select("station_id", "station_name")), "station_id", "left").select(
        *keys, (F.col("_p") + 1).cast("int").alias("position"), "station_id", "station_name"
    )


def route_costs(routes: DataFrame, fuel_price: str = DEFAULT_FUEL_PRICE,
                litres_per_100km: str = FUEL_LITRES_PER_100KM, keys: Sequence[str] = ("plan_id", "t")) -> DataFrame:
    """Printed kilometres, whole minutes and fuel cost of each route (exact decimals)."""
    km = costs.km_printed("distance_m")
    return routes.select(
        *keys,
        km.alias("km"),
        costs.whole_minutes("duration_s").alias("minutes"),
        costs.fuel_cost(km, fuel_price, litres_per_100km).alias("fuel_cost"),
    )


def shift_summary(hourly: DataFrame, wage: str = WAGE_PER_HOUR, by: Sequence[str] = ("plan_id",)) -> DataFrame:
    """Per plan (``by``): first and last routed hour, distinct hours worked, pay and totals of the printed figures."""
    agg = hourly.groupBy(*by).agg(
        F.min("t").alias("first_hour"),
        F.max("t").alias("last_hour"),
        F.count_distinct("t").cast("int").alias("hours_worked"),
        F.sum("km").cast("decimal(14,1)").alias("total_km"),
        F.sum("fuel_cost").cast("decimal(14,1)").alias("total_fuel_cost"),
        F.sum("minutes").cast("long").alias("total_minutes"),
    )
    return agg.select(
        *by,
        "first_hour",
        "last_hour",
        "hours_worked",
        costs.pay("hours_worked", wage).alias("pay"),
        "total_km",
        "total_fuel_cost",
        "total_minutes",
    )
