"""Feed and plan quality: per-file defect counts, re-delivered trips, and
visit plan lines that routing cannot use as given."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.dimension import checked_broadcast
from stationflow.schemas import TRIPS


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Per delivered file: rows and the count of each kind of defect.

    A late row starts in another month than the file's ``YYYY_MM`` name;
    ``repeated_rows`` is rows minus distinct trip ids in the file.
    """
    file_month = F.substring("source_file", 1, 7)
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.date_format("started_at", "yyyy_MM") != file_month).alias("late_rows"),
        _count_if(F.col("ended_at").isNull()).alias("open_rentals"),
        _count_if(F.col("ended_at") < F.col("started_at")).alias("ends_before_start"),
        _count_if(F.col("end_station_id").isNull()).alias("missing_end_station"),
        _count_if(F.col("start_station_latitude").isNull() | F.col("start_station_longitude").isNull()).alias(
            "missing_start_position"
        ),
        _count_if(F.col("start_station_name").isNull()).alias("missing_start_name"),
        (F.count(F.lit(1)) - F.count_distinct("trip_id")).alias("repeated_rows"),
    )


def duplicate_trip_report(trips: DataFrame) -> DataFrame:
    """Trips delivered more than once: copies, source files, and whether the copies agree.

    Repeated ids are found first by counting ids alone, so only the copies of
    repeated trips (not every full row) are shuffled to be compared; on large
    tables Spark can prune the scan with a runtime Bloom filter of those ids.
    Copies agree when the smallest and largest copy (all columns but the file
    name, nulls equal) are the same.
    """
    repeated = trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("trip_id")
    copies = trips.join(repeated, "trip_id", "left_semi")
    body = F.struct(*[F.col(f.name) for f in TRIPS.fields if f.name not in ("trip_id", "source_file")])
    return (
        copies.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("source_file")).alias("files"),
            F.min(body).alias("_lo"),
            F.max(body).alias("_hi"),
        )
        .select("trip_id", "copies", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def visit_plan_validation(visits: DataFrame, docking_stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Visit lines with problems: null or unknown station, a stop repeated in
    its hour, or a station of another region (or of none). A clean line gives no row.

    A repeated stop is found by comparing each line with the first ``seq`` of
    its (plan, hour, station), an aggregation combined map-side, so even a
    station listed very many times never gathers its lines in one task.
    """
    known = docking_stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    region_of = regions.select("station_id", F.col("region").alias("_station_region"))
    first_seq = (
        visits.where(F.col("station_id").isNotNull())
        .groupBy("plan_id", "t", "station_id")
        .agg(F.min("seq").alias("_first_seq"))
    )
    lines = (
        visits.join(checked_broadcast(known.withColumn("_known", F.lit(True))), "station_id", "left")
        .join(checked_broadcast(region_of), "station_id", "left")
        .join(first_seq, ["plan_id", "t", "station_id"], "left")
        .withColumn("_repeat", F.coalesce(F.col("seq") > F.col("_first_seq"), F.lit(False)))
    )
    problems = F.array(
        F.when(F.col("station_id").isNull(), F.lit("null_station")),
        F.when(F.col("station_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_station")),
        F.when(F.col("_repeat"), F.lit("repeated_stop")),
        F.when(
            F.col("_known").isNotNull()
            & (F.col("_station_region").isNull() | (F.col("_station_region") != F.col("region"))),
            F.lit("other_region"),
        ),
    )
    return lines.select(
        "plan_id", "seq", F.explode(F.array_compact(problems)).alias("problem"), "t", "station_id"
    )
