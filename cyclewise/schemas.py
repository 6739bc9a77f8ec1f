"""Declared schemas of the raw exports and of the normalised tables.

Reading with a declared schema avoids Spark's inference pass over the whole
input and pins the types: ids and codes are INT, durations BIGINT, and every
text (including coordinates, which some exports quote and some do not) STRING.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One ride as a line of a monthly usage file.
RAW_TRIP = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("user_day_code", T.StringType()),
        T.StructField("idplug_base", T.IntegerType()),
        T.StructField("user_type", T.IntegerType()),
        T.StructField("idunplug_base", T.IntegerType()),
        T.StructField("travel_time", T.LongType()),
        T.StructField("idunplug_station", T.IntegerType()),
        T.StructField("ageRange", T.IntegerType()),
        T.StructField("idplug_station", T.IntegerType()),
        T.StructField(
            "unplug_hourTime", T.StructType([T.StructField("$date", T.StringType())])
        ),
        T.StructField("zip_code", T.StringType()),
    ]
)

# The stored usage log: the raw ride plus the file it was delivered in.
RAW_TRIP_LOG = T.StructType(
    RAW_TRIP.fields + [T.StructField("source_file", T.StringType())]
)

# One station inside a snapshot line.
STATION = T.StructType(
    [
        T.StructField("activate", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("reservations_count", T.IntegerType()),
        T.StructField("light", T.IntegerType()),
        T.StructField("total_bases", T.IntegerType()),
        T.StructField("free_bases", T.IntegerType()),
        T.StructField("number", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("no_available", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("dock_bikes", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
    ]
)

# One snapshot line of a station file.
RAW_SNAPSHOT = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("stations", T.ArrayType(STATION)),
    ]
)

RAW_STATION_FEED = T.StructType(
    RAW_SNAPSHOT.fields + [T.StructField("source_file", T.StringType())]
)

# Normalised trips: one row per usage line.
TRIPS = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("user_day_code", T.StringType()),
        T.StructField("idplug_base", T.IntegerType()),
        T.StructField("user_type", T.IntegerType()),
        T.StructField("idunplug_base", T.IntegerType()),
        T.StructField("travel_time", T.LongType()),
        T.StructField("start_station", T.IntegerType()),
        T.StructField("end_station", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("source_period", T.StringType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIPS.fields]

# Station states: one row per station listed in a snapshot line.
STATION_STATES = T.StructType(
    [
        T.StructField("snapshot_time", T.StringType()),
        T.StructField("source_period", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("total_bases", T.IntegerType()),
        T.StructField("free_bases", T.IntegerType()),
        T.StructField("dock_bikes", T.IntegerType()),
        T.StructField("reservations_count", T.IntegerType()),
        T.StructField("light", T.IntegerType()),
        T.StructField("no_available", T.IntegerType()),
    ]
)
STATION_STATE_COLUMNS = [f.name for f in STATION_STATES.fields]

# Fields of a station element carried into the states table, in output order.
STATION_FIELDS = [c for c in STATION_STATE_COLUMNS if c not in ("snapshot_time", "source_period", "pos")]

# Fields of the current-state dimension, in output order.
CURRENT_STATE_COLUMNS = [
    "id",
    "snapshot_time",
    "name",
    "address",
    "longitude",
    "latitude",
    "total_bases",
    "free_bases",
    "dock_bikes",
    "reservations_count",
    "light",
    "no_available",
]

CODE_BOOK = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

# Daily weather of the fleet's city.
WEATHER = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
    ]
)

USAGE_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Integer-valued keys of a usage line, as the export names them.
INTEGER_KEYS = [
    "idplug_base",
    "user_type",
    "idunplug_base",
    "travel_time",
    "idunplug_station",
    "ageRange",
    "idplug_station",
]

# Every key a usage line must carry, in the export's order.
REQUIRED_KEYS = [
    "_id",
    "user_day_code",
    "idplug_base",
    "user_type",
    "idunplug_base",
    "travel_time",
    "idunplug_station",
    "ageRange",
    "idplug_station",
    "unplug_hourTime",
    "zip_code",
]
