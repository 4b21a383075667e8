"""Declared schemas of the racing feeds.

CSV fields bind by position, so the order below is the order of the columns in
the files. Identifiers are 64-bit. Times, durations and speeds stay text.
"""

from __future__ import annotations

from pyspark.sql import types as T

CIRCUITS = T.StructType(
    [
        T.StructField("circuitId", T.LongType(), False),
        T.StructField("circuitRef", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("alt", T.IntegerType()),
        T.StructField("url", T.StringType()),
    ]
)

RACES = T.StructType(
    [
        T.StructField("raceId", T.LongType(), False),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("circuitId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# The team feed is declared as a DDL string.
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)

DRIVER_NAME = T.StructType(
    [T.StructField("forename", T.StringType()), T.StructField("surname", T.StringType())]
)

DRIVERS = T.StructType(
    [
        T.StructField("driverId", T.LongType(), False),
        T.StructField("driverRef", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", DRIVER_NAME),
        T.StructField("dob", T.DateType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

RESULTS = T.StructType(
    [
        T.StructField("resultId", T.LongType(), False),
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("constructorId", T.LongType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("grid", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("positionText", T.StringType()),
        T.StructField("positionOrder", T.IntegerType()),
        T.StructField("points", T.DoubleType()),
        T.StructField("laps", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
        T.StructField("fastestLap", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("fastestLapTime", T.StringType()),
        T.StructField("fastestLapSpeed", T.StringType()),
        T.StructField("statusId", T.IntegerType()),
    ]
)

PIT_STOPS = T.StructType(
    [
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("stop", T.IntegerType()),
        T.StructField("lap", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
    ]
)

# Headerless CSV: position comes before lap in the files.
LAP_TIMES = T.StructType(
    [
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("lap", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
    ]
)

QUALIFYING = T.StructType(
    [
        T.StructField("qualifyId", T.LongType()),
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("constructorId", T.LongType()),
        T.StructField("number", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("q1", T.StringType()),
        T.StructField("q2", T.StringType()),
        T.StructField("q3", T.StringType()),
    ]
)

# Feed name -> (file or folder name inside a delivery, format, schema).
FEEDS = {
    "circuits": ("circuits.csv", "csv_header", CIRCUITS),
    "races": ("races.csv", "csv_header", RACES),
    "constructors": ("constructors.json", "json_lines", CONSTRUCTORS_DDL),
    "drivers": ("drivers.json", "json_lines", DRIVERS),
    "results": ("results.json", "json_lines", RESULTS),
    "pit_stops": ("pit_stops.json", "json_multiline", PIT_STOPS),
    "lap_times": ("lap_times", "csv_folder", LAP_TIMES),
    "qualifying": ("qualifying", "json_multiline", QUALIFYING),
}
