"""Table readers.

Every reader declares the schema and selects columns by name, so the
Parquet scan reads only the columns a job uses and Catalyst can push
filters into it. CSV deliveries (the monthly trip exports and the
hand-edited dimension files) are read with the same declared types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.session import table_path
from stationflow.sources.csv_files import csv_rows, source_file_name

CURATED = set(schemas.CURATED_TRIP_COLUMNS)


# Columns that a delivery may lack; they come back null.
OPTIONAL = {"start_station_description", "end_station_description", "source_file", "distance_m"}


def _select_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns by name, whatever their order; raises if a required one is missing."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in OPTIONAL]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet directory ``tables`` with its declared schema."""
    schema = schemas.TABLES[name]
    return _select_declared(spark.read.parquet(table_path(tables, name)), schema)


def read_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The trips; a curated table in that place keeps its start month and date, by which period filters skip files."""
    stored = spark.read.parquet(table_path(tables, "trips"))
    if not {"start_month", "start_date"} <= set(stored.columns):
        return _select_declared(stored, schemas.TRIPS)
    return read_curated_trips(spark, table_path(tables, "trips"))


def read_docking_stations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "docking_stations")


def read_station_regions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "station_regions")


def read_station_docks(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "station_docks")


def read_leg_costs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "leg_costs")


def read_van_visits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "van_visits")


def read_router_replies(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "router_replies")


def read_curated_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated trip table (partitioned by ``start_month``) with the trip schema.

    Descriptions, which the curated table does not carry, come back null.
    The start month and date are kept, so period filters can skip files.
    """
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in CURATED else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schemas.TRIPS.fields
    ]
    stored = spark.read.parquet(path)
    return stored.select(*cols, *(c for c in ("start_month", "start_date") if c in stored.columns))


def read_trips_csv(spark: SparkSession, path: str, source_file_from_name: bool = True) -> DataFrame:
    """Read monthly trip CSV exports (header row, any column order).

    Timestamps are wall-clock text without a zone and stay wall-clock
    (``timestamp_ntz``). When ``source_file_from_name`` is set and the files
    carry no ``source_file`` column, it is taken from the file name. A value
    that does not parse stops the read; :func:`stationflow.plans.curation.import_trip_csv`
    sets such records aside instead.
    """
    raw = csv_rows(spark, path, *_declared(schemas.TRIPS))
    if source_file_from_name:
        raw = raw.withColumn("source_file", F.coalesce("source_file", source_file_name("file_path")))
    return _read_typed(raw, schemas.TRIPS)


def _declared(schema: T.StructType) -> tuple[list[str], list[str]]:
    """The columns that a file must have and those that it may lack."""
    return [f for f in schema.names if f not in OPTIONAL], [f for f in schema.names if f in OPTIONAL]


def _read_typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns as the declared types; a value that does not parse stops the read instead of turning null.

    Times stay wall-clock values: text goes straight to a zone-less timestamp.
    """

    def typed(field: T.StructField):
        text, value = F.col(field.name), F.col(field.name).try_cast(field.dataType)
        unread = value.isNull() & text.isNotNull() & (F.trim(text) != "")
        problem = F.concat(F.lit(f"unreadable {field.name}: "), text)
        return F.when(unread, F.raise_error(problem).cast(field.dataType)).otherwise(value).alias(field.name)

    return raw.select(*map(typed, schema.fields))


def read_leg_costs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read directed leg costs from CSV with the header names of the ``leg_costs`` table, in any order."""
    return _read_typed(csv_rows(spark, path, *_declared(schemas.LEG_COSTS)), schemas.LEG_COSTS)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read a station dictionary CSV: quoted ``"lon,lat"``, id, name; a count column is dropped.

    Rows keep their spelling; :func:`stationflow.operators.stations.station_lookup`
    reduces them to one row per id.
    """
    return _read_typed(csv_rows(spark, path, schemas.DOCKING_STATIONS.names), schemas.DOCKING_STATIONS)


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read a station-to-region CSV with the columns ``station_id`` and ``region``, in any order."""
    return _read_typed(csv_rows(spark, path, schemas.STATION_REGIONS.names), schemas.STATION_REGIONS)


_LINE = T.StructType([T.StructField("plan_id", T.LongType()), T.StructField("t", T.IntegerType()), T.StructField("station_id", T.LongType())])


def _visit_lines(spark: SparkSession, path: str, columns: list[str], per: str) -> DataFrame:
    """Visit lines with ``seq``, their place among the lines of one plan or file (``per``)."""
    raw = csv_rows(spark, path, columns).withColumn("_row", F.monotonically_increasing_id())
    typed = _read_typed(raw, T.StructType([f for f in _LINE.fields if f.name in columns] + [raw.schema[c] for c in ("file_path", "block", "_row")]))
    return typed.withColumn("seq", F.row_number().over(Window.partitionBy(per).orderBy("file_path", "block", "_row")))


def read_plan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read visit lists with the columns ``plan_id``, ``station_id`` and ``t``; each plan lies in one file.

    ``seq`` numbers a plan's lines in file order.
    """
    return _visit_lines(spark, path, _LINE.names, "plan_id").select("plan_id", "t", "seq", "station_id")


def read_visits(spark: SparkSession, path: str, region: int, plan_id: int | None = None,
                service_date: str | None = None) -> DataFrame:
    """Read visit plan CSVs ``(station_id, t)`` of one region.

    ``seq`` numbers the lines of each file in file order, so "the last listed
    stop" keeps its meaning. Each file is one plan; without ``plan_id`` the
    plan id is taken from a hash of the file path.
    """
    plan = F.lit(plan_id).cast("long") if plan_id is not None else F.abs(F.xxhash64("file_path"))
    return _visit_lines(spark, path, ["station_id", "t"], "file_path").select(
        plan.alias("plan_id"),
        F.lit(service_date).cast("date").alias("service_date"),
        F.lit(region).cast("int").alias("region"),
        "t",
        "seq",
        "station_id",
    )


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
