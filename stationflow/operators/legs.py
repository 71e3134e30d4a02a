"""Leg costs between the depot and stations, and the station pairs that
routing and distance reports need.

Stored road costs are keyed by ``(from_id, to_id)``; a missing leg (or one
without a duration) falls back to a straight-line estimate at a set speed,
marked ``estimated``. The station dictionary is a bounded dimension (one row
per dock), so the all-pairs outputs grow with its square, never with trips.
Pairs are generated per station row from its position number and joined to
the numbered dictionary on that number, an equi-join against a size-checked
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.constants import DEPOT_ID, DEPOT_LAT, DEPOT_LON, EARTH_RADIUS_M, ESTIMATE_SPEED_MPS
from stationflow.functions.costs import to_tenths
from stationflow.functions.dimension import checked_broadcast
from stationflow.functions.geo import geodesic_km, haversine_m
from stationflow.functions.ordering import global_position
from stationflow.session import ship_package


def usable_legs(leg_costs: DataFrame) -> DataFrame:
    """Stored legs with a duration (the table holds one row per directed pair)."""
    return leg_costs.where(
        F.col("from_id").isNotNull() & F.col("to_id").isNotNull() & F.col("duration_s").isNotNull()
    ).select("from_id", "to_id", "distance_m", "duration_s")


def estimate_distance(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Straight-line distance in metres to 0.1 m, half up."""
    return to_tenths(haversine_m(lat1, lon1, lat2, lon2, radius_m))


def estimate_duration(distance: Column, speed_mps: float = ESTIMATE_SPEED_MPS) -> Column:
    """Seconds at ``speed_mps`` for an estimated distance, to 0.1 s, half up."""
    return F.round(distance / F.lit(str(speed_mps)).cast("decimal(10,3)"), 1).cast("decimal(12,1)")


def depot_node(depot_id: int = DEPOT_ID, lat: float = DEPOT_LAT, lon: float = DEPOT_LON, spark=None) -> DataFrame:
    return spark.createDataFrame([(depot_id, lat, lon)], "station_id long, latitude double, longitude double")


def ordered_pairs(nodes: DataFrame, id_col: str = "station_id", unordered: bool = False,
                  numbered: bool = False) -> DataFrame:
    """All pairs of distinct rows of ``nodes`` (``a < b`` by id if ``unordered``).

    Columns of ``nodes`` appear with suffixes ``_a`` and ``_b``. With
    ``numbered``, ``id_col`` already runs 0..n-1 and ``n`` holds the count.
    """
    if numbered:
        numbered_df = nodes.withColumn("_i", F.col(id_col)).withColumn("_n", F.col("n"))
    else:
        numbered_df = global_position(nodes, [id_col], name="_i", start=0, total_name="_n")
    cols = [c for c in nodes.columns]
    first = F.when(F.lit(unordered), F.col("_i") + 1).otherwise(F.lit(0))
    partners = F.when(first <= F.col("_n") - 1, F.sequence(first, F.col("_n") - 1))
    # The planner merges a small table into one partition; its pairs are many, so
    # the rows are dealt out again before each meets its partners.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = numbered_df.repartition(tasks, "_i")
    left = spread.select(*[F.col(c).alias(f"{c}_a") for c in cols], "_i", F.explode(partners).alias("_j")).where(
        F.col("_i") != F.col("_j")
    )
    right = numbered_df.select(F.col("_i").alias("_j"), *[F.col(c).alias(f"{c}_b") for c in cols])
    return left.join(checked_broadcast(right), "_j").drop("_i", "_j")


def leg_lookup(
    leg_costs: DataFrame,
    lookup: DataFrame,
    depot_id: int = DEPOT_ID,
    depot_lat: float = DEPOT_LAT,
    depot_lon: float = DEPOT_LON,
    radius_m: float = EARTH_RADIUS_M,
    speed_mps: float = ESTIMATE_SPEED_MPS,
) -> DataFrame:
    """Cost of every directed leg between the depot and the lookup stations.

    A stored leg with a duration is used as is; otherwise, if both ends have
    a position, a straight-line estimate (``estimated`` true). Pairs with
    neither give no row.
    """
    spark = lookup.sparkSession
    nodes = lookup.select("station_id", "latitude", "longitude").unionByName(
        depot_node(depot_id, depot_lat, depot_lon, spark)
    )
    pairs = ordered_pairs(nodes).select(
        F.col("station_id_a").alias("from_id"),
        F.col("station_id_b").alias("to_id"),
        F.col("latitude_a"),
        F.col("longitude_a"),
        F.col("latitude_b"),
        F.col("longitude_b"),
    )
    stored = usable_legs(leg_costs)
    est_d = estimate_distance("latitude_a", "longitude_a", "latitude_b", "longitude_b", radius_m)
    joined = pairs.join(stored, ["from_id", "to_id"], "left").withColumn("_est_d", est_d)
    out = joined.select(
        "from_id",
        "to_id",
        F.coalesce(F.col("distance_m"), F.col("_est_d")).cast("decimal(12,1)").alias("distance_m"),
        F.coalesce(F.col("duration_s"), estimate_duration(F.col("_est_d"), speed_mps)).cast("decimal(12,1)").alias(
            "duration_s"
        ),
        (F.col("duration_s").isNull()).alias("estimated"),
    )
    return out.where(F.col("distance_m").isNotNull() & F.col("duration_s").isNotNull())


def geodesic_distances(lookup: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Ellipsoidal (WGS-84) and spherical km between every ordered pair of positioned stations.

    The ellipsoidal distance is a vectorised pandas UDF evaluated once per pair.
    """
    ship_package(lookup.sparkSession)
    nodes = lookup.where(F.col("latitude").isNotNull()).select("station_id", "latitude", "longitude")
    pairs = ordered_pairs(nodes)
    return pairs.select(
        F.col("station_id_a").alias("from_id"),
        F.col("station_id_b").alias("to_id"),
        geodesic_km("latitude_a", "longitude_a", "latitude_b", "longitude_b").alias("geodesic_km"),
        (haversine_m("latitude_a", "longitude_a", "latitude_b", "longitude_b", radius_m) / 1000.0).alias(
            "haversine_km"
        ),
    )


def missing_legs(stops: DataFrame, leg_costs: DataFrame, depot_id: int = DEPOT_ID) -> DataFrame:
    """Directed legs that routes need and the stored costs lack, with the plan hours needing them.

    ``stops`` has one row per (plan_id, t, station_id). Needed legs are the
    depot to each stop and every ordered pair of distinct stops of one plan
    hour; groups are bounded by the stops of one van hour.
    """
    groups = stops.groupBy("plan_id", "t").agg(F.collect_set("station_id").alias("_stops"))
    between = groups.select("plan_id", "t", F.explode("_stops").alias("from_id"), "_stops").select(
        "plan_id", "t", "from_id", F.explode("_stops").alias("to_id")
    ).where(F.col("from_id") != F.col("to_id"))
    from_depot = stops.select("plan_id", "t", F.lit(depot_id).cast("long").alias("from_id"), F.col("station_id").alias("to_id"))
    needed = between.unionByName(from_depot)
    have = usable_legs(leg_costs).select("from_id", "to_id")
    return (
        needed.join(have, ["from_id", "to_id"], "left_anti")
        .groupBy("from_id", "to_id")
        .agg(F.count_distinct("plan_id", "t").alias("plan_hours"))
    )


def attach_leg_costs(pairs: DataFrame, leg_costs: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """Left-join stored distance and duration of each (from, to) pair; a pair
    without a stored row gets nulls, and a stored null duration stays null."""
    stored = leg_costs.where(F.col("from_id").isNotNull() & F.col("to_id").isNotNull()).select(
        "from_id", "to_id", "distance_m", "duration_s"
    )
    return pairs.join(
        stored.withColumnRenamed("from_id", from_col).withColumnRenamed("to_id", to_col), [from_col, to_col], "left"
    )


def road_time_estimates(leg_costs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Expected road time of every leg between the depot and positioned stations, learned from the stored legs.

    The straight-line time is stretched as the other stored legs out of the
    start and into the end are; without any, as all other stored legs are. A leg's
    own stored time is taken out of these whole-number sums, so it never enters its estimate.
    """
    spark = lookup.sparkSession
    nodes = lookup.where("latitude is not null and longitude is not null").select("station_id", "latitude", "longitude").unionByName(depot_node(spark=spark))
    pairs = ordered_pairs(nodes).withColumnsRenamed({"station_id_a": "from_id", "station_id_b": "to_id"})
    straight = estimate_duration(estimate_distance("latitude_a", "longitude_a", "latitude_b", "longitude_b"))
    stored = usable_legs(leg_costs).groupBy("from_id", "to_id").agg(F.min("duration_s").alias("duration_s"))
    rows = pairs.select("from_id", "to_id", straight.alias("straight_s")).join(stored, ["from_id", "to_id"], "left")
    tenths = {"road": F.col("duration_s"), "line": F.when(F.col("duration_s").isNotNull(), F.col("straight_s"))}
    rows = rows.withColumns({name: F.coalesce((value * 10).cast("long"), F.lit(0).cast("long")) for name, value in tenths.items()})
    every = rows.agg(F.sum("road").alias("road"), F.sum("line").alias("line")).first()

    def others(name: str) -> Column:
        ends = [F.sum(name).over(Window.partitionBy(end)) for end in ("from_id", "to_id")]
        return ends[0] + ends[1] - 2 * F.col(name)

    near = F.when(F.col("near_line") > 0, F.col("near_road") / F.col("near_line"))
    all_ = F.when(F.lit(every.line or 0) > F.col("line"), (F.lit(every.road or 0) - F.col("road")) / (F.lit(every.line or 0) - F.col("line")))
    rows = rows.withColumns({"near_road": others("road"), "near_line": others("line")})
    return rows.select("from_id", "to_id", "duration_s", "straight_s", (F.col("straight_s").cast("double") * F.coalesce(near, all_, F.lit(1.0))).alias("predicted_s"))
