"""Declared schemas of the input tables. Readers select columns by name and
cast to these types, so extra or reordered columns in a delivery do not
matter."""

from pyspark.sql import types as T

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("duration", T.LongType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_description", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_description", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Columns of the curated trip table: descriptions are not carried.
CURATED_TRIP_COLUMNS = [
    "trip_id",
    "started_at",
    "ended_at",
    "duration",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "source_file",
]

DOCKING_STATIONS = T.StructType(
    [
        T.StructField("coordinates", T.StringType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
    ]
)

STATION_REGIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("region", T.IntegerType()),
    ]
)

STATION_DOCKS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("docks", T.IntegerType()),
    ]
)

LEG_COSTS = T.StructType(
    [
        T.StructField("from_id", T.LongType()),
        T.StructField("to_id", T.LongType()),
        T.StructField("distance_m", T.DecimalType(12, 1)),
        T.StructField("duration_s", T.DecimalType(12, 1)),
    ]
)

VAN_VISITS = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("region", T.IntegerType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("station_id", T.LongType()),
    ]
)

ROUTER_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Shape of a routing-service reply, as far as routing reads it.
ROUTE_LEG = T.StructType(
    [
        T.StructField("distance", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
    ]
)
ROUTE = T.StructType(
    [
        T.StructField("distance", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("legs", T.ArrayType(ROUTE_LEG)),
    ]
)
WAYPOINT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("location", T.ArrayType(T.DoubleType())),
        T.StructField("waypoint_index", T.IntegerType()),
    ]
)

TABLES = {
    "trips": TRIPS,
    "docking_stations": DOCKING_STATIONS,
    "station_regions": STATION_REGIONS,
    "station_docks": STATION_DOCKS,
    "leg_costs": LEG_COSTS,
    "van_visits": VAN_VISITS,
    "router_replies": ROUTER_REPLIES,
}
