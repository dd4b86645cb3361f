"""Fixed schemas of the catalogue: the delivered record and the model tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 positional fields of a delivered catalogue record, in file order.
RAW_FIELDS = [
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "validity_number",
    "cause_code",
    "earthquake_magnitud",
    "deposits_num",
    "country",
    "location",
    "latitude",
    "longitude",
    "max_weater_height",
    "runups_num",
    "iida_magnitud",
    "intensity",
    "total_deaths",
    "total_missing",
    "total_missing_desc",
    "total_injuries",
    "total_damage",
    "total_damage_desc",
    "total_houses_destroyed",
    "total_houses_damaged",
]
RAW_WIDTH = len(RAW_FIELDS)

# Number of leading records of every delivered file that are not data.
PREAMBLE_RECORDS = 2

# Longest text the model stores in country, location and cause_code.
MAX_TEXT_LENGTH = 250

# Event date parts parsed leniently (hour is never copied into the model).
DATE_PARTS = ["year", "month", "day", "minute", "second"]
COORDINATES = ["latitude", "longitude"]
EVENT_TEXTS = ["cause_code", "country", "location"]

# Wave measures of the tsunami table and their stored types.
TSUNAMI_MEASURES = {
    "iida_magnitud": "double",
    "earthquake_magnitud": "double",
    "intensity": "double",
    "runups_num": "int",
    "deposits_num": "int",
    "max_weater_height": "double",
}
# Impact measures of the damage table and their stored types.
DAMAGE_MEASURES = {
    "total_deaths": "int",
    "total_missing": "int",
    "total_injuries": "int",
    "total_damage": "double",
    "total_houses_destroyed": "int",
    "total_houses_damaged": "int",
}
DAMAGE_DESCRIPTIONS = ["total_missing_desc", "total_damage_desc"]
MEASURES = {**TSUNAMI_MEASURES, **DAMAGE_MEASURES}

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
        T.StructField("cause_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

TSUNAMI_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("iida_magnitud", T.DoubleType()),
        T.StructField("earthquake_magnitud", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
        T.StructField("runups_num", T.IntegerType()),
        T.StructField("deposits_num", T.IntegerType()),
        T.StructField("max_weater_height", T.DoubleType()),
        T.StructField("event_id", T.LongType()),
    ]
)

DAMAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("total_deaths", T.IntegerType()),
        T.StructField("total_missing", T.IntegerType()),
        T.StructField("total_missing_desc", T.StringType()),
        T.StructField("total_injuries", T.IntegerType()),
        T.StructField("total_damage", T.DoubleType()),
        T.StructField("total_damage_desc", T.StringType()),
        T.StructField("total_houses_destroyed", T.IntegerType()),
        T.StructField("total_houses_damaged", T.IntegerType()),
        T.StructField("tsunami_id", T.LongType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

MODEL_SCHEMAS = {
    "event": EVENT_SCHEMA,
    "tsunami": TSUNAMI_SCHEMA,
    "damage": DAMAGE_SCHEMA,
    "location": LOCATION_SCHEMA,
}

# Delivered files, one row per physical line.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)
