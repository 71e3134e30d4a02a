"""Curation jobs: load delivered trip files into the curated trip table,
merge later deliveries into it, and keep the derived station dictionary
current month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import curation
from stationflow.operators.stations import station_dictionary
from stationflow.schemas import CURATED_TRIP_COLUMNS, TRIPS
from stationflow.session import run_dir
from stationflow.sources.csv_files import BROKEN, csv_rows, source_file_name
from stationflow.sources.tables import read_if_exists
from stationflow.sources import read_trips

QUARANTINE_COLUMNS = [*CURATED_TRIP_COLUMNS, "problem"]
MERGE_LOG = "_merged_files"


def load_trip_files(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Validate, collapse copies and write the curated table (partitioned by
    start month) and the quarantine; returns the curated table as written."""
    curated, quarantine = curation.curate(trips)
    curation.write_curated(curated, f"{out_dir}/trips")
    quarantine.select(*QUARANTINE_COLUMNS).write.mode("overwrite").partitionBy("source_file").parquet(
        f"{out_dir}/quarantine"
    )
    return spark.read.parquet(f"{out_dir}/trips").select(*CURATED_TRIP_COLUMNS)


def trip_file_ingest(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The curated trip table built from every delivered row (re-running gives the same table)."""
    target = out_dir or run_dir(spark, "trip_file_ingest")
    return load_trip_files(spark, read_trips(spark, tables), target)


def import_trip_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load trip CSV exports into a typed table; unreadable records are set aside with their file and a reason.

    One pass writes ``out_dir`` in two parts: ``readable=true`` is the typed
    table, and ``readable=false`` the quarantine, with the record's fields in
    ``record`` and the reason in ``problem``. A file without a needed column
    stops the load. ``source_file`` is the file's name.
    """
    fields = [f for f in TRIPS.fields if f.name in CURATED_TRIP_COLUMNS and f.name != "source_file"]
    rows = csv_rows(spark, path, [f.name for f in fields], multi_line=True)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in fields}
    unread = [F.when(F.col(c).isNotNull() & value.isNull(), F.lit(f"unreadable {c}")) for c, value in typed.items()]
    problem = F.coalesce(F.when(F.col(BROKEN).isNotNull(), F.lit("wrong number of fields")), *unread)
    rows = rows.withColumns({"problem": problem, "source_file": source_file_name("file_path")})
    record = F.when(F.col("problem").isNotNull(), F.to_json(F.struct(*typed)))
    out = rows.select(*[v.alias(c) for c, v in typed.items()], "source_file", "problem", record.alias("record"), F.col("problem").isNull().alias("readable"))
    out.write.mode("overwrite").partitionBy("readable").parquet(out_dir)
    return spark.read.schema(out.schema).parquet(out_dir).where("readable").select(*CURATED_TRIP_COLUMNS)


def merge_trip_file(spark: SparkSession, table_dir: str, rows: DataFrame, source_file: str) -> None:
    """Merge one delivered file into the curated table at ``table_dir``.

    Invalid rows go to the quarantine. Both parts are stored under the file's
    name, so a repeated merge changes nothing.
    """
    curation.quarantined_rows(rows).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
        f"{table_dir}/quarantine/source_file={source_file}"
    )
    curation.store_delivery(rows, table_dir, source_file)


def trip_table_merge(spark: SparkSession, tables: str, first_until: str = "2021_06.csv",
                     out_dir: str | None = None) -> DataFrame:
    """Build the curated table from the files up to ``first_until``, then merge
    every later file in name order; the result equals a full load."""
    target = out_dir or run_dir(spark, "trip_table_merge")
    trips = read_trips(spark, tables)
    load_trip_files(spark, trips.where(F.col("source_file") <= first_until), target)
    later = sorted(
        r["source_file"]
        for r in trips.where(F.col("source_file") > first_until).select("source_file").distinct().collect()
    )
    for name in later:
        merge_trip_file(spark, target, trips.where(F.col("source_file") == name), name)
    return curation.stored_trips(spark, target)


DICTIONARY_KEYS = ["coordinates", "station_id", "station_name"]


def _merged_files(spark: SparkSession, log_path: str) -> set[str]:
    """Files already merged, from the merge log (empty before the first merge)."""
    log = read_if_exists(spark, log_path)
    if log is None:
        return set()
    return {r["source_file"] for r in log.select("source_file").collect()}


def _record_merge(spark: SparkSession, log_path: str, source_file: str) -> None:
    spark.createDataFrame([(source_file,)], "source_file string").write.mode("append").parquet(log_path)


def upsert_station_dictionary(spark: SparkSession, dictionary_dir: str, rows: DataFrame, source_file: str) -> bool:
    """Add one file's start-end counts to the stored dictionary (new entries inserted).

    Each merge writes a new version of the dictionary (it is bounded by the
    station count) and then records the file; a recorded file is skipped.
    """
    log_path = f"{dictionary_dir}/{MERGE_LOG}"
    done = _merged_files(spark, log_path)
    if source_file in done:
        return False
    version = len(done)
    current = spark.read.parquet(f"{dictionary_dir}/version={version - 1}") if version else None
    new = station_dictionary(rows)
    merged = new if current is None else current.unionByName(new)
    merged = merged.groupBy(*DICTIONARY_KEYS).agg(F.sum("count").cast("long").alias("count"))
    merged.write.mode("overwrite").parquet(f"{dictionary_dir}/version={version}")
    _record_merge(spark, log_path, source_file)
    return True


def station_dictionary_upsert(spark: SparkSession, tables: str, first_until: str = "2021_06.csv",
                              out_dir: str | None = None) -> DataFrame:
    """The station dictionary kept current by merging each later month into it; equals a full rebuild."""
    target = out_dir or run_dir(spark, "station_dictionary_upsert")
    trips = read_trips(spark, tables)
    station_dictionary(trips.where(F.col("source_file") <= first_until)).write.mode("overwrite").parquet(
        f"{target}/version=0"
    )
    _record_merge(spark, f"{target}/{MERGE_LOG}", f"<= {first_until}")
    later = sorted(
        r["source_file"]
        for r in trips.where(F.col("source_file") > first_until).select("source_file").distinct().collect()
    )
    for name in later:
        upsert_station_dictionary(spark, target, trips.where(F.col("source_file") == name), name)
    version = len(_merged_files(spark, f"{target}/{MERGE_LOG}")) - 1
    return spark.read.parquet(f"{target}/version={version}").select(*DICTIONARY_KEYS, "count")


# DuckDB statement of the curated table: valid rows, one per trip, the copy
# with the greatest (source_file, ended_at), then the other columns with a
# present value ranking above a missing one.
CURATED_TRIPS_SQL = """
SELECT trip_id, started_at, ended_at, duration, start_station_id, start_station_name, start_station_latitude,
       start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
       source_file
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY trip_id
    ORDER BY source_file DESC, ended_at DESC, started_at DESC NULLS LAST, duration DESC NULLS LAST,
             start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST,
             start_station_latitude DESC NULLS LAST, start_station_longitude DESC NULLS LAST,
             end_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST,
             end_station_latitude DESC NULLS LAST, end_station_longitude DESC NULLS LAST) AS r
  FROM trips
  WHERE trip_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at)
WHERE r = 1
"""
