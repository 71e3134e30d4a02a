"""Streaming jobs over monthly trip files landing in a folder.

The file source reads new files in arrival order with a declared schema;
``maxFilesPerTrigger`` makes each micro-batch one delivered file. Progress
is checkpointed, so a restarted query resumes with the next unread file. Every
batch is stored once under its own id, and readers combine the batches. So a
batch replayed after a failure replaces itself and neither loses nor
double-counts rows, and late rows reach the periods they belong to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow import schemas
from stationflow.operators import curation
from stationflow.operators.balance import is_arrival, is_departure
from stationflow.operators.trips import both_ends, end_fields, with_iso_week
from stationflow.schemas import CURATED_TRIP_COLUMNS

WEEK_KEYS = ["iso_year", "iso_week"]


def store_batch(sums: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch's partial sums; the same batch again replaces them."""
    sums.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def sum_batches(spark: SparkSession, path: str, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """The totals over all stored batches."""
    return spark.read.parquet(path).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def trip_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Trip files as a stream, read with the declared trip schema."""
    return (
        spark.readStream.schema(schemas.TRIPS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
        .select(*[f.name for f in schemas.TRIPS.fields])
    )


def _start(stream: DataFrame, fn, checkpoint_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_dir).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_weekly_net_add_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep hourly departures and arrivals per station and ISO week current as files land.

    Late rows update the weeks they belong to, however late they arrive.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        ends = both_ends(with_iso_week(df), end_fields("station_id", "hour"), keep=WEEK_KEYS,
                         required=["station_id", "hour"])
        partial = ends.groupBy(*WEEK_KEYS, "station_id", "hour").agg(
            F.sum(is_departure()).alias("departures"), F.sum(is_arrival()).alias("arrivals")
        )
        store_batch(partial, f"{out_dir}/net_add", batch_id)

    return _start(trip_file_stream(spark, landing_dir, files_per_trigger), batch, checkpoint_dir,
                  "weekly_net_add", available_now)


def read_weekly_net_add(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained weekly net-add table."""
    sums = sum_batches(spark, f"{out_dir}/net_add", [*WEEK_KEYS, "station_id", "hour"], ["departures", "arrivals"])
    return sums.select(
        F.col("iso_year").cast("int"),
        F.col("iso_week").cast("int"),
        "station_id",
        F.col("hour").cast("int"),
        "departures",
        "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_add"),
    )


def start_daily_start_counts_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                    files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep departures per calendar day and start station current as files land."""

    def batch(df: DataFrame, batch_id: int) -> None:
        partial = (
            df.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
            .groupBy(
                F.to_date("started_at").alias("trip_date"),
                F.col("start_station_id").alias("station_id"),
            )
            .agg(F.count(F.lit(1)).alias("trips"))
        )
        store_batch(partial, f"{out_dir}/daily", batch_id)

    return _start(trip_file_stream(spark, landing_dir, files_per_trigger), batch, checkpoint_dir,
                  "daily_start_counts", available_now)


def read_daily_start_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sum_batches(spark, f"{out_dir}/daily", ["trip_date", "station_id"], ["trips"])


def start_trip_ingest_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                             files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the curated trip table current as files land.

    Each batch stores its invalid rows in the quarantine and its valid rows as
    a delivery, both under its batch id; copies across batches collapse to the
    same winner as a full load.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        curation.quarantined_rows(df).select(*CURATED_TRIP_COLUMNS, "problem").write.mode("overwrite").parquet(
            f"{table_dir}/quarantine/batch_id={batch_id}"
        )
        curation.store_delivery(df, table_dir, str(batch_id))

    return _start(trip_file_stream(spark, landing_dir, files_per_trigger), batch, checkpoint_dir,
                  "trip_ingest", available_now)


def read_curated_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    return curation.stored_trips(spark, table_dir)
