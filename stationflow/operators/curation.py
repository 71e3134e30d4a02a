"""Curated trip table: validation, one row per trip, and merging later deliveries.

A row is valid when both times are present and the ride does not end
before it starts; other rows go to quarantine with a reason. Copies of a
trip collapse to one row: the greatest ``source_file`` (file names sort by
month), then the greatest ``ended_at``, then the remaining columns as a
deterministic last tie-break, so that re-running a load or a merge always
keeps the same row. The winner is a max over a struct, which Spark
aggregates map-side before the shuffle.

A full load is partitioned by start month. Each later delivery is stored once
beside it, under its own name, and readers keep the winning copy of each trip.
So a repeated or interrupted delivery only replaces itself, and no stored row
is ever missing. To fold many deliveries in, load ``stored_trips`` into a new folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.trips import MONTH_PARTITION, START_DATE
from stationflow.schemas import CURATED_TRIP_COLUMNS
from stationflow.sources.tables import read_if_exists

PARTITION = MONTH_PARTITION
_BODY = [c for c in CURATED_TRIP_COLUMNS if c not in ("trip_id",)]
_RANK = ["source_file", "ended_at"] + [c for c in _BODY if c not in ("source_file", "ended_at")]


def with_problem(trips: DataFrame) -> DataFrame:
    """Add ``problem``: why a row cannot enter the curated table (null when valid)."""
    return trips.withColumn(
        "problem",
        F.when(F.col("trip_id").isNull(), F.lit("missing_trip_id"))
        .when(F.col("started_at").isNull(), F.lit("missing_start_time"))
        .when(F.col("ended_at").isNull(), F.lit("open_rental"))
        .when(F.col("ended_at") < F.col("started_at"), F.lit("ends_before_start")),
    )


def valid_rows(trips: DataFrame) -> DataFrame:
    return with_problem(trips).where(F.col("problem").isNull()).select(*CURATED_TRIP_COLUMNS)


def quarantined_rows(trips: DataFrame) -> DataFrame:
    return with_problem(trips).where(F.col("problem").isNotNull())


def one_row_per_trip(rows: DataFrame) -> DataFrame:
    """Keep the winning copy of each trip id (see module doc)."""
    best = rows.groupBy("trip_id").agg(F.max(F.struct(*[F.col(c) for c in _RANK])).alias("_w"))
    return best.select("trip_id", *[F.col(f"_w.{c}").alias(c) for c in _BODY]).select(*CURATED_TRIP_COLUMNS)


def with_partition(rows: DataFrame) -> DataFrame:
    """Add the start month, which names the folder, and the start date, by which scans skip parts of a month."""
    return rows.withColumns({START_DATE: F.to_date("started_at"), PARTITION: F.date_format("started_at", "yyyy-MM")})


def curate(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated rows with their partition column, quarantined rows with a ``problem``)."""
    return with_partition(one_row_per_trip(valid_rows(trips))), quarantined_rows(trips)


def _clustered(rows: DataFrame) -> DataFrame:
    """Range-partition by (month, date, trip id): a large month spreads over
    many tasks, and each task writes to one or two month folders, in date order.
    The planner sizes the partitions from the data at run time."""
    order = [PARTITION, START_DATE, "trip_id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def write_curated(curated: DataFrame, path: str) -> None:
    """Write the whole curated table, partitioned by start month (replacing it)."""
    _clustered(curated).write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def store_delivery(new_rows: DataFrame, table_dir: str, name: str) -> None:
    """Add the valid rows of one delivery to the table; the same ``name`` again replaces that delivery."""
    one_row_per_trip(valid_rows(new_rows)).write.mode("overwrite").parquet(f"{table_dir}/deliveries/delivery={name}")


def stored_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated table: the full load, if there is one, and all later deliveries, one row per trip."""
    parts = [read_if_exists(spark, f"{table_dir}/{part}") for part in ("trips", "deliveries")]
    rows = [part.select(*CURATED_TRIP_COLUMNS) for part in parts if part is not None]
    if not rows:
        raise ValueError(f"no trips are stored in {table_dir}")
    return rows[0] if parts[1] is None else one_row_per_trip(reduce(DataFrame.union, rows))
