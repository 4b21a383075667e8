"""Readers for deliveries, stored tables and paths.

Raw deliveries live under ``{raw_root}/{file_date}/``; each feed is one file or
one folder of files. CSV files keep text exactly as delivered: no trimming,
``\\N`` stays text, an unquoted empty field is NULL and a quoted empty field
(``""``) is the empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources import schemas

# Null marker for CSV reads: a control character no delivered text contains, so
# that only an unquoted empty field is NULL and a quoted empty field stays "".
_CSV_NULL = "\u0000"


def delivery_path(raw_root: str, file_date: str, entry: str) -> str:
    """Path of one feed inside one dated delivery."""
    return f"{raw_root.rstrip('/')}/{file_date}/{entry}"


def read_csv_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file with a header row; columns bind by position to ``schema``."""
    return spark.read.schema(schema).options(header=True, nullValue=_CSV_NULL).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder of headerless CSV files read as one table."""
    return spark.read.schema(schema).options(header=False, nullValue=_CSV_NULL).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON Lines under a StructType or a DDL string (nested objects included)."""
    return spark.read.schema(schema).json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON documents that span lines (a file or a folder of them).

    Each file is parsed whole, so each file is one task; deliveries made of
    many moderate files parallelize, one huge document does not.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with the schema inferred in an extra pass over the input."""
    return spark.read.json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def read_table_path(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table read by its folder. Pass the schema of a partitioned
    table: partition values read by path are otherwise re-inferred."""
    return read_parquet(spark, path, schema)


_READERS = {
    "csv_header": read_csv_header,
    "csv_folder": read_csv_folder,
    "json_lines": read_json_lines,
    "json_multiline": read_json_multiline,
}


def read_feed(spark: SparkSession, raw_root: str, file_date: str, feed: str) -> DataFrame:
    """Read one feed of one delivery under its declared schema."""
    entry, fmt, schema = schemas.FEEDS[feed]
    return _READERS[fmt](spark, delivery_path(raw_root, file_date, entry), schema)
