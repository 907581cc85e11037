"""Declared schemas of the typed tables and the raw feeds.

Nothing is inferred from data: each feed has a fixed field layout, and the
typed tables have fixed column names and types.
"""

from pyspark.sql import types as T

# One station reading per row; a reading is operative when status = 0.
DOCK_READINGS = T.StructType([
    T.StructField("status", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("bikes_available", T.IntegerType()),
    T.StructField("docks_available", T.IntegerType()),
])

# One arrival shown on a polled board per row.  Clock times stay HH:mm:ss text.
ARRIVAL_POLLS = T.StructType([
    T.StructField("station_number", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("query_time", T.StringType()),
    T.StructField("scheduled_time", T.StringType()),
    T.StructField("expected_time", T.StringType()),
    T.StructField("feed_file", T.StringType()),
])

# One person involved in an accident per row.
ACCIDENT_PERSONS = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("accident_date", T.DateType()),
    T.StructField("accident_time", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("street_number", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("accident_type", T.StringType()),
    T.StructField("weather", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("person_type", T.StringType()),
    T.StructField("age_range", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("injury_severity", T.StringType()),
])

# Raw text of a delivered file, one line per row, numbered from 1.
FEED_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PROBE_TIMES = T.StructType([T.StructField("probe_time", T.StringType())])

# Raw arrival layout: stop;name;direction;weekday;d/M/yyyy;query;scheduled;expected.
# Streams read it with this declared all-text schema and type it afterwards.
ARRIVAL_FEED_FIELDS = [
    "station_number", "station_name", "direction", "day_of_week",
    "service_date", "query_time", "scheduled_time", "expected_time",
]
ARRIVAL_FEED_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in ARRIVAL_FEED_FIELDS])

# Typed rows produced by the arrival ingest (batch and stream).
ARRIVAL_INGESTED = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    *[f for f in ARRIVAL_POLLS.fields if f.name != "feed_file"],
])

QUARANTINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
