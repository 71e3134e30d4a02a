"""Routing jobs: van routes per plan hour and their shift cost, depot round
trips through station pairs and hotspots, and the leg costs they rely on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.constants import (
    DEFAULT_FUEL_PRICE,
    DEFAULT_HOUR,
    DEFAULT_WEEK,
    DEPOT_ID,
    DEPOT_LAT,
    DEPOT_LON,
    EARTH_RADIUS_M,
    ESTIMATE_SPEED_MPS,
    HOTSPOT_COUNT,
    WAGE_PER_HOUR,
)
from stationflow.functions import costs as printed
from stationflow.functions.coords import parse_position, round_coord
from stationflow.functions.dimension import checked_broadcast
from stationflow.functions.ordering import top_k_per_group
from stationflow.operators import demand, legs, routing, stations, visits
from stationflow.operators.trips import both_ends, end_fields, filter_week
from stationflow.plans.flows import unbalanced_visit_plan
from stationflow.plans.stations import numbered_pairs
from stationflow.session import output_root, run_dir
from stationflow.sinks.exports import route_report, write_pairs
from stationflow.sinks.files import stored, write_csv
from stationflow.sources import read_docking_stations, read_leg_costs, read_leg_costs_csv, read_plan_lines, read_stations, read_trips, read_van_visits

ROUTE_COLUMNS = ["plan_id", "t", "stop_ids", "distance_m", "duration_s", "estimated"]


def _lookup(spark: SparkSession, tables: str) -> DataFrame:
    return stations.station_lookup(read_docking_stations(spark, tables))


def enrich_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visit lines with the lookup name and position of their station."""
    return visits.enrich_visits(read_van_visits(spark, tables), _lookup(spark, tables))


def stops_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Scheduled stops per plan hour: lines and distinct stations."""
    return visits.stops_per_hour(read_van_visits(spark, tables), read_docking_stations(spark, tables))


def stop_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered stop ids, names and request points per plan hour."""
    return visits.stop_lists(read_van_visits(spark, tables), _lookup(spark, tables))


def solve_plan_hours(visits: DataFrame, docking_stations: DataFrame, leg_costs: DataFrame | None,
                     heuristic_above: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(routes per plan hour, station lookup) from visit lines, the station
    dictionary and stored leg costs (None: every leg estimated)."""
    lookup = stations.station_lookup(docking_stations)
    groups = routing.plan_hour_groups(visits, lookup)
    routes = routing.solve_routes(groups, ["plan_id", "t"], leg_costs, closed=False, heuristic_above=heuristic_above)
    return routes, lookup


def plan_shifts(visits: DataFrame, docking_stations: DataFrame, fuel_price: str = DEFAULT_FUEL_PRICE,
                leg_costs: DataFrame | None = None, wage: str = WAGE_PER_HOUR) -> tuple[DataFrame, DataFrame]:
    """Van shifts of every plan: (hourly report, shift summary).

    The hourly report has km, fuel cost, minutes, the number of distinct
    stops and their names in visiting order joined by ``|``.
    """
    routes, _ = solve_plan_hours(visits, docking_stations, leg_costs)
    costs = routing.route_costs(routes, fuel_price)
    km = printed.km_printed("distance_m")
    report = routes.select(
        "plan_id",
        "t",
        km.alias("km"),
        printed.fuel_cost(km, fuel_price).alias("fuel_cost"),
        printed.whole_minutes("duration_s").alias("minutes"),
        F.size("stop_ids").cast("int").alias("stops"),
        F.array_join("stop_names", "|").alias("stop_names"),
    )
    return report, routing.shift_summary(costs, wage)


def _solve_plan_hours(spark: SparkSession, tables: str, heuristic_above: int | None = None) -> tuple[DataFrame, DataFrame]:
    return solve_plan_hours(
        read_van_visits(spark, tables), read_docking_stations(spark, tables), read_leg_costs(spark, tables), heuristic_above
    )


def hourly_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Best open van route per plan hour, from the depot to the last listed stop."""
    routes, _ = _solve_plan_hours(spark, tables)
    return routes.select(*ROUTE_COLUMNS)


def itineraries(spark: SparkSession, tables: str) -> DataFrame:
    """Stops of each hourly route in visiting order, with names."""
    routes, _ = _solve_plan_hours(spark, tables)
    return routing.itineraries(routes)


def route_costs(spark: SparkSession, tables: str, fuel_price: str = DEFAULT_FUEL_PRICE) -> DataFrame:
    """Printed km, whole minutes and fuel cost of each hourly route."""
    routes, _ = _solve_plan_hours(spark, tables)
    return routing.route_costs(routes, fuel_price)


def shift_summary(spark: SparkSession, tables: str, fuel_price: str = DEFAULT_FUEL_PRICE,
                  wage: str = WAGE_PER_HOUR) -> DataFrame:
    """Per plan: routed hours, pay and totals of the printed figures."""
    routes, _ = _solve_plan_hours(spark, tables)
    return routing.shift_summary(routing.route_costs(routes, fuel_price), wage)


def van_shift_plan(spark: SparkSession, tables: str, fuel_price: str = DEFAULT_FUEL_PRICE,
                   wage: str = WAGE_PER_HOUR, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Hourly route report of every plan (km, fuel cost, minutes, stops, stop names)
    and the shift summary of each plan, written per service day and region."""
    report, summary = plan_shifts(
        read_van_visits(spark, tables), read_docking_stations(spark, tables), fuel_price,
        read_leg_costs(spark, tables), wage,
    )
    if write:
        plans = checked_broadcast(read_van_visits(spark, tables).select("plan_id", "service_date", "region").distinct())
        route_report(report, summary, plans, out_dir or run_dir(spark, "van_shift_plan"))
    return report


def shift_plan_from_csv(spark: SparkSession, visits_csv: str, stations_csv: str, legs_csv: str, fuel_price: str = DEFAULT_FUEL_PRICE,
                        wage: str = WAGE_PER_HOUR, out_dir: str | None = None) -> DataFrame:
    """Hourly route report of every plan, read from a planner's CSV files; the shift summaries are written beside it.

    The three paths name files or folders: visit lists (plan_id, station_id,
    t), the station dictionary and road leg costs. Each plan lies in one file,
    in visiting-list order.
    """
    target = out_dir or run_dir(spark, "shift_plan_from_csv")
    report, summary = plan_shifts(read_plan_lines(spark, visits_csv), read_stations(spark, stations_csv), fuel_price, read_leg_costs_csv(spark, legs_csv), wage)
    write_csv(report, f"{target}/hourly_routes")
    write_csv(summary, f"{target}/shift_summary")
    return report


def plan_route_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per plan: scheduled hours and lines, the lines routing cannot use
    (missing or unknown station), and the hours that got a route."""
    visits = read_van_visits(spark, tables)
    known = read_docking_stations(spark, tables).select("station_id").where(F.col("station_id").isNotNull()).distinct()
    flagged = visits.join(checked_broadcast(known.withColumn("_known", F.lit(True))), "station_id", "left")
    scheduled = flagged.groupBy("plan_id").agg(
        F.count_distinct("t").cast("int").alias("scheduled_hours"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_known").isNull().cast("long")).alias("unusable_lines"),
    )
    routes, _ = _solve_plan_hours(spark, tables)
    routed = routes.groupBy("plan_id").agg(F.count(F.lit(1)).cast("int").alias("routed_hours"))
    return scheduled.join(routed, "plan_id", "left").select(
        "plan_id",
        "scheduled_hours",
        F.coalesce(F.col("routed_hours"), F.lit(0)).alias("routed_hours"),
        "lines",
        "unusable_lines",
    )


def large_group_route_heuristic(spark: SparkSession, tables: str) -> DataFrame:
    """Fast near-optimal routes for every plan hour, whatever its number of stops."""
    routes, _ = _solve_plan_hours(spark, tables, heuristic_above=0)
    return routes.select("plan_id", "t", F.size("stop_ids").alias("stops"), *ROUTE_COLUMNS[2:])


def weekly_van_routes(spark: SparkSession, tables: str, fuel_price: str = DEFAULT_FUEL_PRICE, wage: str = WAGE_PER_HOUR,
                      exact_stops: int = 8, out_dir: str | None = None) -> DataFrame:
    """Van rounds of every ISO week, region and hour through the stations that the trip history left unbalanced.

    Rounds of up to ``exact_stops`` stops take the least time possible, longer
    ones are near-optimal. The hourly report with stop names and the shift
    summary of each week and region are written as CSV.
    """
    target = out_dir or run_dir(spark, "weekly_van_routes")
    shift = ["iso_year", "iso_week", "region"]
    hour = [*shift, "t"]
    lookup = _lookup(spark, tables).where("latitude is not null and longitude is not null")
    visits = unbalanced_visit_plan(spark, tables, out_dir=f"{target}/plan").join(checked_broadcast(lookup.select("station_id")), "station_id", "left_semi")
    groups = routing.plan_hour_groups(visits, lookup, hour)
    solved = routing.solve_routes(groups, hour, read_leg_costs(spark, tables), closed=False, heuristic_above=exact_stops - 1)
    costs = routing.route_costs(solved, fuel_price, keys=hour)
    moved = visits.groupBy(*hour).agg(F.sum(F.abs("bikes")).alias("bikes"))
    rounds = solved.withColumn("stops", F.size("stop_ids")).join(costs, hour).join(moved, hour)
    rounds = stored(rounds.select(*hour, "stops", "bikes", "stop_ids", "duration_s", "km", "minutes", "fuel_cost", "stop_names"), "weekly_van_rounds")
    report = rounds.withColumn("stop_names", F.array_join("stop_names", "|")).drop("stop_ids", "duration_s")
    write_csv(report.repartitionByRange(*hour).sortWithinPartitions(*hour), f"{target}/hourly_routes")
    write_csv(routing.shift_summary(rounds, wage, shift).repartitionByRange(*shift).sortWithinPartitions(*shift), f"{target}/shift_summary")
    return rounds.drop("stop_names")


def leg_time_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Road time of every leg as learned from other stored legs, beside its stored and its straight-line time."""
    return legs.road_time_estimates(read_leg_costs(spark, tables), _lookup(spark, tables))


def leg_cost_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Every directed leg between depot and stations: stored cost or a marked straight-line estimate."""
    return legs.leg_lookup(read_leg_costs(spark, tables), _lookup(spark, tables))


def geodesic_distances(spark: SparkSession, tables: str) -> DataFrame:
    """WGS-84 and spherical distance between every ordered pair of stations."""
    return legs.geodesic_distances(_lookup(spark, tables))


def missing_leg_report(spark: SparkSession, tables: str) -> DataFrame:
    """Legs routes need but the stored costs lack, with the number of plan hours needing each."""
    known = read_docking_stations(spark, tables).select("station_id").where(F.col("station_id").isNotNull()).distinct()
    stops = (
        read_van_visits(spark, tables)
        .join(checked_broadcast(known), "station_id", "left_semi")
        .select("plan_id", "t", "station_id")
        .distinct()
    )
    return legs.missing_legs(stops, read_leg_costs(spark, tables))


def od_route_costs(spark: SparkSession, tables: str) -> DataFrame:
    """Stored road distance and duration of every directed pair travelled in the history."""
    od = demand.od_counts(read_trips(spark, tables))
    return legs.attach_leg_costs(od, read_leg_costs(spark, tables), "start_station_id", "end_station_id").select(
        "start_station_id", "end_station_id", "trips", "distance_m", "duration_s"
    )


def od_distance_report(spark: SparkSession, tables: str, week: int = DEFAULT_WEEK, year: int | None = None) -> DataFrame:
    """Trips per path in one ISO week (rounded positions) with the road distance and duration."""
    trips = filter_week(read_trips(spark, tables), week, year)
    paths = demand.path_counts(trips, rounded=True).select(
        "start_station_id",
        "end_station_id",
        "start_station_name",
        "end_station_name",
        F.col("start_station_latitude").alias("start_latitude"),
        F.col("start_station_longitude").alias("start_longitude"),
        F.col("end_station_latitude").alias("end_latitude"),
        F.col("end_station_longitude").alias("end_longitude"),
        "trips",
    )
    return legs.attach_leg_costs(paths, read_leg_costs(spark, tables), "start_station_id", "end_station_id")


def _both_ways(leg_costs: DataFrame) -> DataFrame:
    """Stored legs with both directions in one row: ``low`` and ``high`` id, and the legs ``up`` and ``down`` between them."""
    leg = F.struct("distance_m", "duration_s")
    way = lambda ahead: F.max(F.when((F.col("from_id") <= F.col("to_id")) == ahead, leg))
    ends = [F.least("from_id", "to_id").alias("low"), F.greatest("from_id", "to_id").alias("high")]
    return leg_costs.groupBy(*ends).agg(way(F.lit(True)).alias("up"), way(F.lit(False)).alias("down"))


def _with_legs(rows: DataFrame, both: DataFrame, start: tuple[Column, Column, Column], end: tuple[Column, Column, Column], out: str, back: str,
               radius_m: float, speed_mps: float) -> DataFrame:
    """Add the legs ``out`` and ``back`` between two places (id, latitude, longitude): stored, else in a straight line."""
    (i, *from_position), (j, *to_position) = start, end
    joined = rows.withColumns({"low": F.least(i, j), "high": F.greatest(i, j)}).join(both, ["low", "high"], "left")
    straight = legs.estimate_distance(*from_position, *to_position, radius_m)
    guess = F.struct(straight.alias("distance_m"), legs.estimate_duration(straight, speed_mps).alias("duration_s"))
    # The leg of a station to itself is stored once and serves both ways.
    down = F.when(i == j, F.col("up")).otherwise(F.col("down"))
    ways = {out: F.when(i <= j, F.col("up")).otherwise(F.col("down")), back: F.when(i <= j, down).otherwise(F.col("up"))}
    exact = lambda leg, field: F.coalesce(leg[field], guess[field]).cast("decimal(14,1)").alias(field)
    found = {name: F.struct(exact(leg, "distance_m"), exact(leg, "duration_s")) for name, leg in ways.items()}
    return joined.withColumns(found).drop("low", "high", "up", "down")


def pair_tours(dictionary: DataFrame, leg_costs: DataFrame, depot: tuple[int, float, float] = (DEPOT_ID, DEPOT_LAT, DEPOT_LON),
               radius_m: float = EARTH_RADIUS_M, speed_mps: float = ESTIMATE_SPEED_MPS) -> DataFrame:
    """Best depot round trip through each numbered pair of dictionary entries.

    The legs to and from the depot join the entries before these are paired,
    so only the legs between the two stations are looked up for each pair. Legs
    that are not stored are straight lines between the rounded positions. The
    cheaper duration wins, then distance, then ``a`` first.
    """
    both = checked_broadcast(_both_ways(legs.usable_legs(leg_costs)))
    lat, lon = parse_position("coordinates")
    entries = stations.numbered_dictionary(dictionary).withColumns({"lat": lat, "lon": lon})
    depot_end = (F.lit(depot[0]).cast("long"), F.lit(depot[1]), F.lit(depot[2]))
    end = lambda side: tuple(F.col(f"{c}{side}") for c in ("station_id", "lat", "lon"))
    entries = _with_legs(entries, both, depot_end, end(""), "from_depot", "to_depot", radius_m, speed_mps)
    pairs = numbered_pairs(entries, keep=["lat", "lon", "from_depot", "to_depot"])
    ends = [(F.col(f"station_{side}"), F.col(f"lat_{side}"), F.col(f"lon_{side}")) for side in "ab"]
    pairs = _with_legs(pairs, both, *ends, "ab", "ba", radius_m, speed_mps)
    total = lambda field, *tour: sum((F.col(f"{leg}.{field}") for leg in tour[1:]), F.col(f"{tour[0]}.{field}"))
    a_tour, b_tour = ("from_depot_a", "ab", "to_depot_b"), ("from_depot_b", "ba", "to_depot_a")
    cost = lambda tour: F.struct(total("duration_s", *tour).alias("s"), total("distance_m", *tour).alias("m"))
    pairs = pairs.select("*", cost(a_tour).alias("a_cost"), cost(b_tour).alias("b_cost"))
    a_first = F.col("a_cost") <= F.col("b_cost")
    best = F.least("a_cost", "b_cost")
    return pairs.select(
        "pair_id",
        "station_a",
        "station_b",
        F.round(best["m"] / F.lit(1000).cast("decimal(4,0)"), 2).cast("decimal(12,2)").alias("km"),
        F.round(best["s"] / F.lit(60).cast("decimal(2,0)"), 2).cast("decimal(12,2)").alias("minutes"),
        F.when(a_first, 1).otherwise(2).alias("position_a"),
        F.when(a_first, 2).otherwise(1).alias("position_b"),
        "coordinates_a",
        "coordinates_b",
    )


def pair_tour_table(spark: SparkSession, tables: str, out_dir: str | None = None, write: bool = True, run_date: dt.date | None = None) -> DataFrame:
    """Best depot round trip through each pair of start stations, computed once and written as pair files."""
    tours = pair_tours(stations.station_dictionary(read_trips(spark, tables)), read_leg_costs(spark, tables))
    if write:
        tours = stored(tours, "pair_tours")
        write_pairs(tours, out_dir or f"{output_root(spark)}/pair_tour_table", run_date)
    return tours.select("pair_id", "station_a", "station_b", "km", "minutes", "position_a", "position_b")


def _hotspot_groups(trips: DataFrame, k: int, hour: int | None, skip: int = 0) -> DataFrame:
    """Per (hour, side): the distinct station ids among the k busiest groups, with positions.

    Groups are (station id, name, rounded position); ties go to id, name,
    latitude, longitude. A station chosen twice keeps its best-ranked position.
    """
    fields = end_fields("station_id", "station_name", "hour")
    fields["latitude"] = (round_coord("start_station_latitude"), round_coord("end_station_latitude"))
    fields["longitude"] = (round_coord("start_station_longitude"), round_coord("end_station_longitude"))
    if hour is not None:
        trips = trips.where((F.hour("started_at") == hour) | (F.hour("ended_at") == hour))
    ends = both_ends(trips, fields, required=["station_id", "station_name", "latitude", "longitude", "hour"])
    if hour is not None:
        ends = ends.where(F.col("hour") == hour)
    ends = ends.withColumn("side", F.when(F.col("side") == "departure", "pickup").otherwise("drop"))
    counts = ends.groupBy("hour", "side", "station_id", "station_name", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("trips")
    )
    order = [F.col("trips").desc()] + [F.col(c).asc() for c in ("station_id", "station_name", "latitude", "longitude")]
    top = top_k_per_group(counts, ["hour", "side"], order, k + skip).where(F.col("rank") > skip)
    best = top.groupBy("hour", "side", "station_id").agg(F.min(F.struct("rank", "latitude", "longitude")).alias("_b"))
    grouped = best.groupBy("hour", "side").agg(
        F.array_sort(F.collect_list(F.struct("station_id", F.col("_b.latitude").alias("lat"), F.col("_b.longitude").alias("lon")))).alias("_s")
    )
    return grouped.select(
        "hour",
        "side",
        F.transform("_s", lambda x: x["station_id"]).alias("stop_ids"),
        F.transform("_s", lambda x: x["lat"]).alias("stop_lats"),
        F.transform("_s", lambda x: x["lon"]).alias("stop_lons"),
    )


def hotspot_tour_plan(spark: SparkSession, tables: str, hour: int = DEFAULT_HOUR, k: int = HOTSPOT_COUNT,
                      skip: int = 0) -> DataFrame:
    """Best depot round trip through the k busiest pickup stations of an hour, and another through the drops."""
    groups = _hotspot_groups(read_trips(spark, tables), k, hour, skip)
    tours = routing.solve_routes(groups, ["hour", "side"], read_leg_costs(spark, tables), closed=True)
    return tours.select("side", "stop_ids", "distance_m", "duration_s")


def all_hours_hotspot_tours(spark: SparkSession, tables: str, k: int = HOTSPOT_COUNT, skip: int = 0) -> DataFrame:
    """The hotspot round trips of every hour of the day, in one job."""
    groups = _hotspot_groups(read_trips(spark, tables), k, None, skip)
    tours = routing.solve_routes(groups, ["hour", "side"], read_leg_costs(spark, tables), closed=True)
    return tours.select(F.col("hour").cast("int"), "side", "stop_ids", "distance_m", "duration_s")


# DuckDB statements of the same results, over the input tables as views.
_LOOKUP_SQL = """
lookup AS (
  SELECT station_id, station_name, coordinates, CASE WHEN ok THEN lat END AS latitude,
         CASE WHEN ok THEN lon END AS longitude
  FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ok DESC, station_name, coordinates) AS r
    FROM (
      SELECT station_id, station_name, coordinates, lat, lon,
             (parts = 2 AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
              AND isfinite(lat) AND isfinite(lon)) AS ok
      FROM (SELECT station_id, station_name, coordinates,
                   TRY_CAST(split_part(coordinates, ',', 2) AS DOUBLE) AS lat,
                   TRY_CAST(split_part(coordinates, ',', 1) AS DOUBLE) AS lon,
                   len(string_split(coordinates, ',')) AS parts
            FROM docking_stations WHERE station_id IS NOT NULL)))
  WHERE r = 1)
"""

ENRICHED_VISITS_SQL = "WITH " + _LOOKUP_SQL + """
SELECT v.plan_id, v.seq, v.service_date, v.region, v.t, v.station_id, l.station_name, l.latitude, l.longitude
FROM van_visits v JOIN lookup l ON l.station_id = v.station_id
"""

STOPS_PER_HOUR_SQL = """
SELECT plan_id, t, count(*) AS stops, count(DISTINCT station_id) AS distinct_stops
FROM van_visits WHERE station_id IN (SELECT station_id FROM docking_stations) GROUP BY ALL
"""

STOP_LISTS_SQL = "WITH " + _LOOKUP_SQL + """
SELECT v.plan_id, v.t, list(v.station_id ORDER BY v.seq) AS station_ids,
       list(l.station_name ORDER BY v.seq) AS station_names,
       string_agg(l.coordinates, ';' ORDER BY v.seq) AS points, arg_max(v.station_id, v.seq) AS last_stop
FROM van_visits v JOIN lookup l ON l.station_id = v.station_id GROUP BY v.plan_id, v.t
"""

_HAV = "2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians({b1} - {a1}) / 2), 2) + cos(radians({a1})) * cos(radians({b1})) * pow(sin(radians({b2} - {a2}) / 2), 2))))"

LEG_COST_LOOKUP_SQL = "WITH " + _LOOKUP_SQL + """,
nodes AS (SELECT station_id, latitude, longitude FROM lookup UNION ALL SELECT -1, 55.973447, -3.157453),
stored AS (SELECT from_id, to_id, distance_m, duration_s FROM leg_costs WHERE duration_s IS NOT NULL),
pairs AS (
  SELECT a.station_id AS from_id, b.station_id AS to_id,
         CAST(round({hav}, 1) AS DECIMAL(12,1)) AS est
  FROM nodes a JOIN nodes b ON a.station_id <> b.station_id)
SELECT p.from_id, p.to_id, COALESCE(s.distance_m, p.est) AS distance_m,
       COALESCE(s.duration_s, CAST(round(p.est / 10, 1) AS DECIMAL(12,1))) AS duration_s,
       s.duration_s IS NULL AS estimated
FROM pairs p LEFT JOIN stored s ON s.from_id = p.from_id AND s.to_id = p.to_id
WHERE COALESCE(s.distance_m, p.est) IS NOT NULL
""".replace("{hav}", _HAV.format(a1="a.latitude", a2="a.longitude", b1="b.latitude", b2="b.longitude"))

MISSING_LEGS_SQL = """
WITH s AS (SELECT DISTINCT plan_id, t, station_id FROM van_visits
           WHERE station_id IN (SELECT station_id FROM docking_stations)),
needed AS (
  SELECT a.plan_id, a.t, a.station_id AS from_id, b.station_id AS to_id
  FROM s a JOIN s b ON a.plan_id = b.plan_id AND a.t = b.t AND a.station_id <> b.station_id
  UNION ALL
  SELECT plan_id, t, -1, station_id FROM s)
SELECT from_id, to_id, count(*) AS plan_hours FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM leg_costs c WHERE c.from_id = n.from_id AND c.to_id = n.to_id
                  AND c.duration_s IS NOT NULL)
GROUP BY ALL
"""

OD_ROUTE_COSTS_SQL = """
SELECT o.start_station_id, o.end_station_id, o.trips, c.distance_m, c.duration_s
FROM (SELECT start_station_id, end_station_id, count(*) AS trips FROM trips
      WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL) o
LEFT JOIN leg_costs c ON c.from_id = o.start_station_id AND c.to_id = o.end_station_id
"""

WEEK_OD_DISTANCES_SQL = """
SELECT o.*, c.distance_m, c.duration_s
FROM (SELECT start_station_id, end_station_id, start_station_name, end_station_name,
             round(start_station_latitude, 5) AS start_latitude, round(start_station_longitude, 5) AS start_longitude,
             round(end_station_latitude, 5) AS end_latitude, round(end_station_longitude, 5) AS end_longitude,
             count(*) AS trips
      FROM trips
      WHERE weekofyear(started_at) = 2 AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
        AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
        AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
      GROUP BY ALL) o
LEFT JOIN leg_costs c ON c.from_id = o.start_station_id AND c.to_id = o.end_station_id
"""

_COORD = "regexp_replace(regexp_replace(CAST(CAST(round({x}, 5) AS DECIMAL(18,5)) AS VARCHAR), '0+$', ''), '\\.$', '.0')"


def _pair_leg(name: str, f_id: str, f_lat: str, f_lon: str, t_id: str, t_lat: str, t_lon: str) -> str:
    est = "CAST(round(" + _HAV.format(a1=f_lat, a2=f_lon, b1=t_lat, b2=t_lon) + ", 1) AS DECIMAL(14,1))"
    return (
        f"LEFT JOIN stored {name} ON {name}.from_id = {f_id} AND {name}.to_id = {t_id}\n"
        f"CROSS JOIN LATERAL (SELECT COALESCE({name}.distance_m, {est}) AS {name}_d,\n"
        f"  COALESCE({name}.duration_s, CAST(round({est} / 10, 1) AS DECIMAL(14,1))) AS {name}_s)\n"
    )


PAIR_TOURS_SQL = (
    """
WITH stored AS (SELECT from_id, to_id, distance_m, duration_s FROM leg_costs WHERE duration_s IS NOT NULL),
e AS (
  SELECT *, row_number() OVER (ORDER BY coordinates, station_id, station_name) - 1 AS i, count(*) OVER () AS n,
         CAST(split_part(coordinates, ',', 2) AS DOUBLE) AS lat, CAST(split_part(coordinates, ',', 1) AS DOUBLE) AS lon
  FROM (SELECT {lon} || ',' || {lat} AS coordinates, start_station_id AS station_id, start_station_name AS station_name
        FROM trips WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
          AND start_station_id IS NOT NULL AND start_station_name IS NOT NULL GROUP BY ALL)),
p AS (SELECT a.i * (2 * a.n - a.i - 1) // 2 + b.i - a.i - 1 AS pair_id, a.station_id AS a_id, a.lat AS a_lat,
             a.lon AS a_lon, b.station_id AS b_id, b.lat AS b_lat, b.lon AS b_lon
      FROM e a JOIN e b ON a.i < b.i),
c AS (
  SELECT p.pair_id, p.a_id, p.b_id, da_d + ab_d + bd_d AS ad, da_s + ab_s + bd_s AS asec,
         db_d + ba_d + xd_d AS bdist, db_s + ba_s + xd_s AS bsec
  FROM p
""".format(lon=_COORD.format(x="start_station_longitude"), lat=_COORD.format(x="start_station_latitude"))
    + _pair_leg("da", "-1", "55.973447", "-3.157453", "p.a_id", "p.a_lat", "p.a_lon")
    + _pair_leg("ab", "p.a_id", "p.a_lat", "p.a_lon", "p.b_id", "p.b_lat", "p.b_lon")
    + _pair_leg("bd", "p.b_id", "p.b_lat", "p.b_lon", "-1", "55.973447", "-3.157453")
    + _pair_leg("db", "-1", "55.973447", "-3.157453", "p.b_id", "p.b_lat", "p.b_lon")
    + _pair_leg("ba", "p.b_id", "p.b_lat", "p.b_lon", "p.a_id", "p.a_lat", "p.a_lon")
    + _pair_leg("xd", "p.a_id", "p.a_lat", "p.a_lon", "-1", "55.973447", "-3.157453")
    + """)
-- km and minutes round half up exactly: integer tenths, then hundredths
SELECT CAST(pair_id AS BIGINT) AS pair_id, a_id AS station_a, b_id AS station_b,
  CAST((CAST(CASE WHEN a_first THEN ad ELSE bdist END * 10 AS BIGINT) + 50) // 100 AS DECIMAL(18,0)) / 100
    ::DECIMAL(12,2) AS km,
  CAST((CAST(CASE WHEN a_first THEN asec ELSE bsec END * 10 AS BIGINT) * 100 + 300) // 600 AS DECIMAL(18,0)) / 100
    ::DECIMAL(12,2) AS minutes,
  CASE WHEN a_first THEN 1 ELSE 2 END AS position_a, CASE WHEN a_first THEN 2 ELSE 1 END AS position_b
FROM (SELECT *, (asec < bsec OR (asec = bsec AND ad <= bdist)) AS a_first FROM c)
"""
)
