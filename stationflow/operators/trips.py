"""Row-level trip operators: period filters, rounded positions, text keys,
calendar fields, and the expansion of a trip into its two station ends."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import calendar as cal
from stationflow.functions.coords import position_key, round_coord

TRIP_FILTER_COLUMNS = ["trip_id", "started_at", "ended_at", "start_station_id", "end_station_id", "source_file"]

START = {
    "station_id": "start_station_id",
    "station_name": "start_station_name",
    "latitude": "start_station_latitude",
    "longitude": "start_station_longitude",
    "ts": "started_at",
}
END = {
    "station_id": "end_station_id",
    "station_name": "end_station_name",
    "latitude": "end_station_latitude",
    "longitude": "end_station_longitude",
    "ts": "ended_at",
}


#: Columns of a trip table that is stored by start month: the folder, and the start date within it.
MONTH_PARTITION, START_DATE = "start_month", "start_date"


def _skip_other_dates(trips: DataFrame, periods: Callable[[list[str]], list[cal.Period]]) -> DataFrame:
    """Narrow a table stored by month to some periods, so that the scan skips all other folders and row groups.

    ``periods`` gets the months that the table holds, as ``yyyy-MM``; they are
    read from the folder names. Spark skips row groups by date, but not by a
    zone-less time, so the ranges are put on ``start_date``. It is null in
    files written without that column; these are read in full.
    """
    if not {MONTH_PARTITION, START_DATE} <= set(trips.columns):
        return trips
    months = sorted(r[0] for r in trips.select(MONTH_PARTITION).distinct().collect() if r[0])
    wanted = [p for p in periods(months) if set(cal.months_between_bounds(*p)) & set(months)]
    folders = sorted({m for p in wanted for m in cal.months_between_bounds(*p)} & set(months))
    dates = [(F.col(START_DATE) >= F.lit(start.date())) & (F.col(START_DATE) < F.lit(end.date())) for start, end in wanted]
    return trips.where(F.col(MONTH_PARTITION).isin(folders)).where(reduce(Column.__or__, dates, F.col(START_DATE).isNull()))


def filter_week(trips: DataFrame, week: int, year: int | None = None) -> DataFrame:
    """Trips that start in ISO week ``week`` (of any year unless ``year`` is given).

    Of a table stored by start month, only the dates of that week are read, in
    every year that the table holds.
    """
    years = lambda months: [year] if year is not None else cal.iso_years_around(months)
    kept = _skip_other_dates(trips, lambda months: [cal.iso_week_bounds(y, week) for y in years(months) if cal.has_iso_week(y, week)])
    return kept.where(cal.in_iso_week("started_at", week, year))


def filter_day(trips: DataFrame, day: int, year: int | None = None, month: int | None = None) -> DataFrame:
    """Trips that start on day ``day`` of a month (any month and year unless given).

    Of a table stored by start month, only that day of each month is read.
    """
    return _skip_other_dates(trips, lambda months: cal.day_in_months(months, day)).where(cal.on_day_of_month("started_at", day, year, month))


def filter_hour(trips: DataFrame, hour: int, columns: list[str] | None = None) -> DataFrame:
    """Pickups starting in ``hour`` and drops ending in ``hour``, tagged by ``side``.

    One scan: each trip yields its pickup row, its drop row, both or neither.
    """
    cols = columns or TRIP_FILTER_COLUMNS
    body = [F.col(c).alias(c) for c in cols]
    pick = F.struct(F.lit("pickup").alias("side"), (cal.hour_of_day("started_at") == hour).alias("_keep"), *body)
    drop = F.struct(F.lit("drop").alias("side"), (cal.hour_of_day("ended_at") == hour).alias("_keep"), *body)
    return (
        trips.where((cal.hour_of_day("started_at") == hour) | (cal.hour_of_day("ended_at") == hour))
        .select(F.inline(F.array(pick, drop)))
        .where(F.col("_keep"))
        .drop("_keep")
    )


def round_coordinates(trips: DataFrame) -> DataFrame:
    """Trip positions rounded to five decimals, half away from zero."""
    return trips.select(
        "trip_id",
        "source_file",
        round_coord("start_station_latitude").alias("start_latitude"),
        round_coord("start_station_longitude").alias("start_longitude"),
        round_coord("end_station_latitude").alias("end_latitude"),
        round_coord("end_station_longitude").alias("end_longitude"),
    )


def coordinate_keys(trips: DataFrame) -> DataFrame:
    """Text keys of both trip ends: ``lon,lat`` (routing order) and ``lat,lon`` (map order)."""
    return trips.select(
        "trip_id",
        "source_file",
        position_key("start_station_longitude", "start_station_latitude").alias("pickup"),
        position_key("end_station_longitude", "end_station_latitude").alias("drop"),
        position_key("start_station_latitude", "start_station_longitude").alias("pickup_normal"),
        position_key("end_station_latitude", "end_station_longitude").alias("drop_normal"),
    )


def calendar_features(trips: DataFrame) -> DataFrame:
    """Weekday (Monday 0), ISO week, day of month and hour of both trip ends."""
    out = [F.col("trip_id"), F.col("source_file")]
    for prefix, ts in (("start", "started_at"), ("end", "ended_at")):
        out += [
            cal.weekday(ts).alias(f"{prefix}_weekday"),
            cal.iso_week(ts).alias(f"{prefix}_week"),
            cal.day_of_month(ts).alias(f"{prefix}_day"),
            cal.hour_of_day(ts).alias(f"{prefix}_hour"),
        ]
    return trips.select(*out)


def with_iso_week(trips: DataFrame) -> DataFrame:
    """Add the ISO year and week of each trip's start."""
    return trips.withColumn("iso_year", cal.iso_year("started_at")).withColumn("iso_week", cal.iso_week("started_at"))


def both_ends(
    trips: DataFrame,
    fields: Mapping[str, tuple[Column, Column]],
    keep: list[str] | None = None,
    required: list[str] | None = None,
) -> DataFrame:
    """One row per trip end: ``side`` is 'departure' or 'arrival'.

    ``fields`` maps an output column to its (start end, finish end)
    expression; ``keep`` lists trip columns copied to both rows (such as a
    week key); rows with a null in any ``required`` field are dropped, so a
    trip with a bad end still counts at its good end.
    """
    keep = keep or []
    shared = [F.col(c).alias(c) for c in keep]
    dep = F.struct(F.lit("departure").alias("side"), *shared, *[v[0].alias(k) for k, v in fields.items()])
    arr = F.struct(F.lit("arrival").alias("side"), *shared, *[v[1].alias(k) for k, v in fields.items()])
    out = trips.select(F.inline(F.array(dep, arr)))
    for name in required or []:
        out = out.where(F.col(name).isNotNull())
    return out


def end_fields(*names: str, rounded: bool = False) -> dict[str, tuple[Column, Column]]:
    """Pairs of (start, end) expressions for the named station fields.

    Names are station_id, station_name, latitude, longitude, ts, hour, weekday;
    ``rounded`` rounds positions to five decimals.
    """
    out: dict[str, tuple[Column, Column]] = {}
    for name in names:
        if name == "hour":
            out[name] = (cal.hour_of_day(START["ts"]), cal.hour_of_day(END["ts"]))
        elif name == "weekday":
            out[name] = (cal.weekday(START["ts"]), cal.weekday(END["ts"]))
        elif name in ("latitude", "longitude") and rounded:
            out[name] = (round_coord(START[name]), round_coord(END[name]))
        else:
            out[name] = (F.col(START[name]), F.col(END[name]))
    return out
