"""Station balance: departures, arrivals and net bike gain.

All figures come from one scan of the trips: each trip is expanded into its
departure and its arrival (``both_ends``) and both sides are summed in one
aggregation. That equals the zero-filled full outer join of a departure
count and an arrival count, with one shuffle instead of three, and the
partial (map-side) aggregation absorbs the load of a very busy station.

``by`` adds grouping columns (such as the ISO year and week), so one job
covers every week of the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.constants import HOURS_PER_DAY, START_STOCK
from stationflow.functions.dimension import checked_broadcast
from stationflow.functions.ordering import global_position
from stationflow.operators.trips import both_ends, end_fields, with_iso_week

def is_departure():
    return (F.col("side") == "departure").cast("long")


def is_arrival():
    return (F.col("side") == "arrival").cast("long")


def _ends(trips: DataFrame, names: Sequence[str], by: Sequence[str], rounded: bool = False) -> DataFrame:
    fields = end_fields(*names, rounded=rounded)
    return both_ends(trips, fields, keep=list(by), required=list(names))


def hourly_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and hour of day, all days pooled."""
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), F.hour("started_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def hourly_arrivals(trips: DataFrame) -> DataFrame:
    """Arrivals per end station and hour of day; open rentals do not arrive."""
    return (
        trips.where(F.col("end_station_id").isNotNull() & F.col("ended_at").isNotNull())
        .groupBy(F.col("end_station_id").alias("station_id"), F.hour("ended_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def hourly_net_add(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Departures, arrivals and ``net_add = arrivals - departures`` per station and hour.

    An arrival counts at its own end hour, in the group (week) of its trip.
    """
    return (
        _ends(trips, ["station_id", "hour"], by)
        .groupBy(*by, "station_id", "hour")
        .agg(F.sum(is_departure()).alias("departures"), F.sum(is_arrival()).alias("arrivals"))
        .withColumn("net_add", F.col("arrivals") - F.col("departures"))
    )


def weekday_hourly_net_add(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net gain per station, weekday (Monday 0) and hour.

    Each end counts at its own weekday and hour, so weekday and weekend
    patterns stay apart instead of being pooled into one daily profile.
    """
    return (
        _ends(trips, ["station_id", "weekday", "hour"], ())
        .groupBy("station_id", "weekday", "hour")
        .agg(F.sum(is_departure()).alias("departures"), F.sum(is_arrival()).alias("arrivals"))
        .withColumn("net_add", F.col("arrivals") - F.col("departures"))
    )


def region_balance(station_weeks: DataFrame, regions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per region and group: departures, arrivals, net gain, active stations and net receivers.

    ``station_weeks`` has one row per (group, station) with departures and
    arrivals; stations without a region drop out.
    """
    joined = station_weeks.join(checked_broadcast(regions.select("station_id", "region")), "station_id", "inner")
    return joined.groupBy("region", *by).agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        (F.sum("arrivals") - F.sum("departures")).alias("net_add"),
        F.count(F.lit(1)).alias("stations"),
        F.sum((F.col("arrivals") > F.col("departures")).cast("long")).alias("receivers"),
    ).withColumn("receiver_share", (F.col("receivers") / F.col("stations")).cast("double"))


def station_week_totals(trips: DataFrame, by: Sequence[str]) -> DataFrame:
    """Departures and arrivals per group and station id (arrivals need an end time)."""
    return (
        _ends(trips, ["station_id", "ts"], by)
        .groupBy(*by, "station_id")
        .agg(F.sum(is_departure()).alias("departures"), F.sum(is_arrival()).alias("arrivals"))
    )


def hour_slots() -> Column:
    """Net gain of each hour of the day as an array (0 where idle); aggregates rows of trip ends."""
    delta = is_arrival() - is_departure()
    return F.array(*[F.sum(F.when(F.col("hour") == h, delta).otherwise(F.lit(0))) for h in range(HOURS_PER_DAY)])


def net_add_vectors(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per station: ``net_add`` as 24 hourly slots (0 where idle) and its ``total``.

    Built directly from the trip ends with 24 conditional sums, so the
    station-by-hour matrix costs a single aggregation.
    """
    vectors = _ends(trips, ["station_id", "hour"], by).groupBy(*by, "station_id").agg(hour_slots().alias("net_add"))
    return vectors.withColumn("total", F.aggregate("net_add", F.lit(0).cast("long"), lambda total, gain: total + gain))


def station_totals(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips per side ('departure', 'arrival') and rounded station location."""
    return (
        _ends(trips, ["station_id", "latitude", "longitude"], by, rounded=True)
        .groupBy(*by, "side", "station_id", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def station_balance(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Departures and arrivals side by side per rounded station location (missing side 0).

    A station that moved gives one row per location.
    """
    return (
        _ends(trips, ["station_id", "latitude", "longitude"], by, rounded=True)
        .groupBy(*by, "station_id", "latitude", "longitude")
        .agg(F.sum(is_departure()).alias("departures"), F.sum(is_arrival()).alias("arrivals"))
    )


def flow_flags(balance: DataFrame) -> DataFrame:
    """``net_flow_in`` when arrivals exceed departures, ``net_flow_out`` for the reverse; a tie gives 0, 0."""
    return balance.withColumn("net_flow_in", (F.col("arrivals") > F.col("departures")).cast("int")).withColumn(
        "net_flow_out", (F.col("departures") > F.col("arrivals")).cast("int")
    )


ACTIVITY_ORDER = ["departures", "arrivals", "station_id", "latitude", "longitude"]


def order_by_activity(flags: DataFrame, by: Sequence[str] = (), with_count: bool = False) -> DataFrame:
    """Number locations 1.. by departures, then arrivals, then id and position, ascending.

    With ``by`` (such as a week key) the numbering restarts per group; groups
    are bounded by the number of station locations, so a window per group is
    used. A single ordering uses the distributed position helper.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*ACTIVITY_ORDER)
        out = flags.withColumn("position", F.row_number().over(w).cast("long"))
        if with_count:
            out = out.withColumn("n_stations", F.count(F.lit(1)).over(Window.partitionBy(*by)))
        return out
    return global_position(flags, ACTIVITY_ORDER, name="position", total_name="n_stations" if with_count else None)


def stock_projection(vectors: DataFrame, stock: float = START_STOCK) -> DataFrame:
    """Projected bikes per hour from the starting stock plus the running net gain.

    ``stock`` bikes at the start of hour 0; the projection after hour h adds
    the net gain of hours 0..h. ``empty_hours`` counts hours projected below
    zero: the hours a station runs out without a van visit.
    """
    start = F.lit(int(stock)).cast("long")
    running = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda h: start + F.aggregate(F.slice("net_add", 1, h + 1), F.lit(0).cast("long"), lambda acc, x: acc + x),
    )
    out = vectors.withColumn("stock", running)
    return out.withColumn("min_stock", F.array_min("stock")).withColumn(
        "empty_hours", F.size(F.filter("stock", lambda x: x < 0)).cast("int")
    )


def needed_visits(vectors: DataFrame, stock: float = START_STOCK) -> DataFrame:
    """The hours ``t`` in which a van must visit each station, and the ``bikes`` it brings (or, below zero, takes).

    ``vectors`` has 24 hourly gains in ``net_add`` and the station's ``docks``
    (null if unknown: never overfull). Stock starts at ``stock`` bikes, or the
    docks if fewer, and returns there with each visit; a visit is due when an
    hour ends below zero or above the docks.
    """
    target = F.least(F.lit(int(stock)), F.col("docks")).cast("long")
    none = F.array().cast("array<struct<t:int,bikes:bigint>>")

    def after(state, hour):
        found = state["stock"] + hour["gain"]
        due = (found < 0) | F.coalesce(found > F.col("docks"), F.lit(False))
        visit = F.array(F.struct(hour["t"].alias("t"), (target - found).alias("bikes")))
        visits = F.when(due, F.concat(state["visits"], visit)).otherwise(state["visits"])
        return F.struct(F.when(due, target).otherwise(found).alias("stock"), visits.alias("visits"))

    hours = F.transform("net_add", lambda gain, t: F.struct(t.alias("t"), gain.alias("gain")))
    day = F.aggregate(hours, F.struct(target.alias("stock"), none.alias("visits")), after)
    return vectors.select(*[c for c in vectors.columns if c not in ("net_add", "total", "docks")], F.inline(day["visits"]))


def net_add_forecast(trips: DataFrame, first_day: dt.date, weeks: int, weight: float) -> DataFrame:
    """Expected and later observed hourly gain of each station in the ``weeks`` from the Monday ``first_day`` on.

    The forecast is the exponentially smoothed gain of that station and hour
    over all earlier weeks: last week counts with ``weight``, and each week
    before with 1 - ``weight`` of the next one's share. Only trips that start
    before ``first_day`` enter it.
    """
    week = F.floor(F.datediff(F.to_date("started_at"), F.lit(first_day)) / 7).cast("int")
    ends = both_ends(trips.withColumn("week", week).where(F.col("week") < weeks), end_fields("station_id", "hour"), ["week"], ["station_id", "hour"])
    gain, learned = is_arrival() - is_departure(), F.col("week") < 0
    expected = F.sum(F.when(learned, gain * weight * F.pow(F.lit(1 - weight), -F.col("week") - 1)).otherwise(0.0))
    later = [F.sum(F.when(F.col("week") == k, gain).otherwise(0)) for k in range(weeks)]
    by_hour = ends.groupBy("station_id", "hour").agg(F.max(learned).alias("learned"), expected.alias("expected"), F.array(*later).alias("later"))
    by_station = by_hour.groupBy("station_id").agg(
        F.max("learned").alias("learned"), F.map_from_entries(F.collect_list(F.struct("hour", F.struct("expected", "later")))).alias("hours")
    )
    hours = by_station.where("learned").select("station_id", "hours", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("hour"))
    found = F.try_element_at("hours", F.col("hour"))
    nothing = F.array_repeat(F.lit(0).cast("long"), weeks)
    rows = hours.select("station_id", "hour", F.coalesce(found["expected"], F.lit(0.0)).alias("predicted"), F.posexplode(F.coalesce(found["later"], nothing)).alias("week", "net_add"))
    return with_iso_week(rows.withColumn("started_at", F.date_add(F.lit(first_day), 7 * F.col("week")))).drop("week", "started_at")


def initial_inventory(stations: DataFrame, stock: float = START_STOCK) -> DataFrame:
    """Starting stock per station: ``stock`` bikes in hour slot 0, zeros in the other 23."""
    slots = F.concat(F.array(F.lit(float(stock))), F.array_repeat(F.lit(0.0), HOURS_PER_DAY - 1))
    return stations.select("station_id", slots.alias("ini_bikes"))


def active_stations(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stations with a departure or an arrival (with a known end time)."""
    return _ends(trips, ["station_id", "ts"], by).select(*by, "station_id").distinct()


def regional_net_add(vectors: DataFrame, regions: DataFrame) -> DataFrame:
    """Join net-add vectors to the service regions; stations without a region drop out.

    The region map is a dimension with one row per station; it is broadcast
    after a size check.
    """
    return vectors.join(checked_broadcast(regions.select("station_id", "region")), "station_id", "inner")


def hourly_rows(vectors: DataFrame, by: Sequence[str] = (), stock: float = START_STOCK) -> DataFrame:
    """Unfold 24-slot vectors into one row per hour with the starting stock beside it."""
    return vectors.select(*by, "station_id", F.posexplode("net_add").alias("hour", "net_add")).withColumn(
        "ini_bikes", F.when(F.col("hour") == 0, F.lit(float(stock))).otherwise(F.lit(0.0))
    )


def late_restatements(trips: DataFrame) -> DataFrame:
    """Stations whose weekly net gain changed through trips delivered after the week's own file.

    A trip counts once, by its first delivery. A week's own file is that of the
    month holding its Sunday; ``net_before`` and ``net_after`` are the
    station's gain of that week without and with the late file.
    """
    order = ["source_file", "started_at", "ended_at", "start_station_id", "end_station_id"]
    # A missing value ranks behind every present one.
    ranked = F.struct(*[part for c in order for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    once = with_iso_week(trips.where("trip_id is not null").groupBy("trip_id").agg(F.min(ranked).alias("first")).select("first.*"))
    own_file = F.concat(F.date_format(F.date_add(F.trunc("started_at", "week"), 6), "yyyy_MM"), F.lit(".csv"))
    week = ["iso_year", "iso_week", "station_id"]
    ends = both_ends(once.withColumn("own_file", own_file), end_fields("station_id", "ts"), keep=["source_file", "own_file", *week[:2]], required=["station_id", "ts"])
    files = ends.groupBy("source_file", "own_file", *week).agg(F.sum(is_departure()).alias("late_departures"), F.sum(is_arrival()).alias("late_arrivals"))
    earlier = Window.partitionBy(*week).orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    gain = F.col("late_arrivals") - F.col("late_departures")
    files = files.withColumn("net_before", F.coalesce(F.sum(gain).over(earlier), F.lit(0).cast("long")))
    return files.where("source_file > own_file").select("source_file", *week, "late_departures", "late_arrivals", "net_before", (F.col("net_before") + gain).alias("net_after"))
