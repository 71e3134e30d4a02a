"""Bikes standing at stations through a day: replayed van visits and the best stock at midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.constants import HOURS_PER_DAY, START_STOCK
from stationflow.operators.balance import hour_slots, is_arrival, is_departure
from stationflow.operators.trips import both_ends, end_fields


def _dated_ends(trips: DataFrame, *names: str) -> DataFrame:
    """Trip ends with their own calendar day."""
    days = (F.to_date("started_at"), F.to_date("ended_at"))
    return both_ends(trips, {**end_fields("station_id", *names), "day": days}, required=["station_id", "day"])


def replay_visits(visits: DataFrame, trips: DataFrame, docks: DataFrame, stock: int = int(START_STOCK)) -> DataFrame:
    """How each plan's visits would have fared on its service day, per station.

    A station starts with ``stock`` bikes, or as many as it has docks, and an
    hour is bad if it ends below zero or above the docks. A visit returns the
    stock to its start once its hour has been judged. Unknown docks never overflow.
    """
    planned = visits.where("station_id is not null").groupBy("plan_id", "service_date", "station_id").agg(F.collect_set("t").alias("hours"))
    ends = _dated_ends(trips, "hour").withColumnRenamed("day", "service_date")
    gains = ends.join(visits.select("service_date").distinct(), "service_date", "left_semi").groupBy("service_date", "station_id").agg(hour_slots().alias("net_add"))
    rows = planned.join(gains, ["service_date", "station_id"], "left").join(docks.select("station_id", "docks"), "station_id", "left")
    start = F.least(F.lit(stock), "docks").cast("long")
    zero = F.lit(0)

    def bad(bikes: Column) -> Column:
        return F.when((bikes < 0) | (bikes > F.col("docks")), 1).otherwise(0)

    def hour(so_far: Column, h: Column) -> Column:
        gain = F.coalesce(F.get("net_add", h), zero)
        alone, served = so_far["alone"] + gain, so_far["served"] + gain
        return F.struct(
            alone.alias("alone"),
            F.when(F.array_contains("hours", h), start).otherwise(served).alias("served"),
            (so_far["bad_alone"] + bad(alone)).alias("bad_alone"),
            (so_far["bad_served"] + bad(served)).alias("bad_served"),
        )

    first = F.struct(start.alias("alone"), start.alias("served"), zero.alias("bad_alone"), zero.alias("bad_served"))
    day = F.aggregate(F.sequence(zero, F.lit(HOURS_PER_DAY - 1)), first, hour)
    return rows.withColumn("day", day).select(
        "plan_id", "service_date", "station_id", F.size("hours").alias("visits"),
        F.col("day.bad_alone").alias("bad_hours_unvisited"), F.col("day.bad_served").alias("bad_hours_visited"),
    )


def midnight_targets(trips: DataFrame, docks: DataFrame, stock: int = int(START_STOCK)) -> DataFrame:
    """The stock at midnight with which the fewest riders meet an empty or full station.

    Every day of the history is replayed for every stock from 0 to the docks.
    Riders of one moment are counted before a day's moments are brought
    together, so a busy station brings no more rows than its day has moments.
    """
    moments = _dated_ends(trips, "ts").join(docks.where("docks >= 0").select("station_id", "docks"), "station_id")
    moments = moments.groupBy("station_id", "docks", "day", "ts").agg(F.sum(is_arrival()).alias("arrivals"), F.sum(is_departure()).alias("departures"))
    days = moments.groupBy("station_id", "docks", "day").agg(F.array_sort(F.collect_list(F.struct("ts", "arrivals", "departures"))).alias("moments"))
    none = F.lit(0).cast("long")

    def replay(so_far: Column, moment: Column) -> Column:
        def one(s: Column) -> Column:
            wanted = s["bikes"] + moment["arrivals"]
            held = F.least(wanted, F.col("docks").cast("long"))
            left = F.greatest(held - moment["departures"], none)
            return F.struct(left.alias("bikes"), (s["failures"] + wanted - held + left - (held - moment["departures"])).alias("failures"))

        return F.transform(so_far, one)

    starts = F.transform(F.sequence(F.lit(0), "docks"), lambda s: F.struct(s.cast("long").alias("bikes"), none.alias("failures")))
    tried = days.select("station_id", "docks", F.posexplode(F.aggregate("moments", starts, replay)).alias("start", "end"))
    totals = tried.groupBy("station_id", "docks", "start").agg(F.sum("end.failures").alias("failures"))
    usual = F.when(F.col("start") == F.least(F.lit(stock), "docks"), F.col("failures"))
    best = totals.groupBy("station_id", "docks").agg(F.min(F.struct("failures", "start")).alias("best"), F.max(usual).alias("usual"))
    return best.select("station_id", "docks", F.col("best.start").alias("target"), F.col("best.failures").alias("failures"), F.col("usual").alias(f"failures_at_{stock}"))
