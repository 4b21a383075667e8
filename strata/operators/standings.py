"""Totals, wins and ranks per season, and the small reports built on them.

Grouping happens before ranking: a season holds at most a few hundred groups,
so the ranking window works on pre-aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_and_wins(
    df: DataFrame, group: Sequence[str], points: str = "points", position: str = "position"
) -> DataFrame:
    """Sum of points (NULLs skipped) and wins (position 1; NULL is no win)."""
    return df.groupBy(*group).agg(
        F.sum(points).alias("total_points"),
        F.count_if(F.col(position) == 1).cast("bigint").alias("wins"),
    )


def rank_within(df: DataFrame, partition: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Standard competition rank: ties share a rank and the next one skips."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(partition).orderBy(*order)))


def standings(df: DataFrame, season: str, group: Sequence[str]) -> DataFrame:
    """Totals, wins and rank per group within each season; ranked by points,
    then wins, with NULL totals last."""
    totals = totals_and_wins(df, [season, *group])
    return rank_within(totals, season, [F.desc_nulls_last("total_points"), F.desc("wins")])


def restrict_to_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` occurs in ``keys`` (a semi-join; no list travels
    through the driver)."""
    return df.join(keys.select(column).distinct(), column, "left_semi")


def races_and_points(df: DataFrame, group: Sequence[str], race: str = "race_name") -> DataFrame:
    """Races entered (distinct non-NULL race names) and total points."""
    return df.groupBy(*group).agg(
        F.count_distinct(race).alias("number_of_races"),
        F.sum("points").alias("total_points"),
    )


def leaderboard(df: DataFrame, seasons: Sequence[int], season: str = "race_year") -> DataFrame:
    """Races entered, points and rank per driver for the chosen seasons."""
    chosen = df.where(F.col(season).isin(list(seasons)))
    board = races_and_points(chosen, ["driver_name", season])
    return rank_within(board, season, [F.desc_nulls_last("total_points")]).select(
        "driver_name", season, "number_of_races", "total_points", "rank"
    )


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per value, a NULL value being its own row."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
