"""Conforming raw rows: renames, lineage and load-time columns, column order,
and keeping one row per key."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by an explicit map, in one projection."""
    return df.withColumnsRenamed(dict(mapping))


def add_lineage(df: DataFrame, data_source: str, file_date: str) -> DataFrame:
    """Constant ``data_source`` and ``file_date`` columns."""
    return df.withColumns({"data_source": F.lit(data_source), "file_date": F.lit(file_date)})


def load_clock(clock: _dt.datetime | None = None) -> _dt.datetime:
    """One load time for a whole job, so every action and row agrees."""
    return clock or _dt.datetime.now(_dt.timezone.utc)


def add_ingestion_date(df: DataFrame, clock: _dt.datetime | None = None) -> DataFrame:
    """The load time as ``ingestion_date``, one value for all rows."""
    return df.withColumn("ingestion_date", F.lit(load_clock(clock)).cast("timestamp"))


def partition_column_last(df: DataFrame, column: str) -> DataFrame:
    """Move one column to the end, as a partitioned table stores it."""
    return df.select(*[c for c in df.columns if c != column], column)


def keep_greatest(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column | str]) -> DataFrame:
    """One row per key (NULL keys equal): the row whose ``ranking`` values are
    greatest, compared left to right with NULL lowest. Columns given by name are
    carried once, as rank and as value.

    Written as a grouped ``max`` of a struct, so each task combines its own
    rows before the shuffle: a key holding a large share of all rows costs one
    row per task in the exchange, not all of its rows.
    """
    rest = [c for c in df.columns if c not in keys]
    ranks = [F.col(r) if isinstance(r, str) else r.alias(f"_r{i}") for i, r in enumerate(ranking)]
    named = {r for r in ranking if isinstance(r, str)}
    ranked = F.struct(*ranks, *[F.col(c) for c in rest if c not in named])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def keep_lowest_then_greatest(df: DataFrame, keys: Sequence[str], lowest: str) -> DataFrame:
    """Per key, the row with the lowest ``lowest`` value; remaining ties go to
    the greatest row by all columns in schema order (NULL lowest)."""
    ranking = [-F.col(lowest)] + [c for c in df.columns if c not in keys]
    return keep_greatest(df, keys, ranking)


def keep_one(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, one of its rows (deterministically the greatest)."""
    return keep_greatest(df, keys, [c for c in df.columns if c not in keys])
