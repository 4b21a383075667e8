"""How races unfolded and how drivers compare: lap charts, pace between stops
and duels between teammates; and what each delivery changed in the snapshots.

Functions that take ``(spark, folder)`` read the tables as delivered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.racing_reports import FINISH, finishes_with_qualifying, laps_driven

#: Snapshot feeds and their ids.
SNAPSHOTS = {"circuits": "circuitId", "races": "raceId", "constructors": "constructorId", "drivers": "driverId"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def chart_of_laps(lap_times: DataFrame) -> DataFrame:
    """Elapsed time, place and gaps of every driver after every lap.

    The elapsed time is NULL from the first lap on that is absent or has no
    readable time; such a driver is left out of the others' places and gaps.
    """
    so_far = Window.partitionBy(*FINISH).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    timed = F.count("ms").over(so_far) == F.col("lap")
    laps = laps_driven(lap_times).where("lap >= 1").withColumn("elapsed_ms", F.when(timed, F.sum("ms").over(so_far)))
    same_lap = Window.partitionBy("race_id", "lap")
    ahead = same_lap.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)
    elapsed = F.col("elapsed_ms")
    return laps.select(
        *FINISH, "lap", "elapsed_ms",
        F.when(elapsed.isNotNull(), F.count("elapsed_ms").over(ahead) + 1).cast("int").alias("place"),
        (elapsed - F.min("elapsed_ms").over(same_lap)).alias("gap_to_leader_ms"),
        (elapsed - F.max("elapsed_ms").over(ahead)).alias("gap_ahead_ms"),
    )


def lap_chart(spark: SparkSession, folder: str) -> DataFrame:
    return chart_of_laps(_table(spark, folder, "lap_times"))


def stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Length, average lap time and its trend (ms a lap) for every stint.

    A lap with a stop ends its stint. That lap and the one after it are slow
    because of the stop, so their times don't count. Races without any known stop
    are left out: they have no stints to compare.
    """
    stops = pit_stops.where("raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL")
    stops = stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop").agg(
        F.max(F.struct("file_date", "lap"))["lap"].alias("lap")
    )
    stops = stops.where("lap IS NOT NULL").select(*FINISH, "lap", F.lit(None).cast("bigint").alias("ms"), F.lit(True).alias("stopped"))
    laps = laps_driven(lap_times).join(stops.select("race_id").distinct(), "race_id", "left_semi")
    # A stop's lap may lack a time of its own, so both are lined up by lap.
    both = laps.select(*FINISH, "lap", "ms", F.lit(False).alias("stopped")).unionByName(stops)
    lines = both.groupBy(*FINISH, "lap").agg(
        F.max("ms").alias("ms"), F.max("stopped").alias("stopped"), (~F.min("stopped")).alias("driven")
    )
    before = Window.partitionBy(*FINISH).orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    stop_lap = F.when(F.col("stopped"), F.col("lap"))
    lines = lines.withColumns({"stint": (F.count(stop_lap).over(before) + 1).cast("int"), "last_stop": F.max(stop_lap).over(before)})
    slow = F.col("stopped") | F.coalesce(F.col("last_stop") == F.col("lap") - 1, F.lit(False))
    x, y = F.when(~slow & F.col("ms").isNotNull(), F.col("lap").cast("bigint")), F.when(~slow, F.col("ms"))
    sums = lines.where("driven").groupBy(*FINISH, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"),
        F.count(y).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"),
    )
    # Whole numbers up to the division: the slope doesn't depend on the order of the rows.
    slope = F.expr("(n * xy - x * y) / (n * xx - x * x)")
    return sums.select(
        *FINISH, "stint", "first_lap", "last_lap", "laps",
        F.when(F.col("n") > 0, F.col("y") / F.col("n")).alias("average_lap_ms"),
        F.when(F.col("n") > 1, F.round(slope, 3)).alias("trend_ms"),
    )


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    return stints(_table(spark, folder, "lap_times"), _table(spark, folder, "pit_stops"))


def teammate_duels(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """How often each of two teammates qualified and finished ahead in a season,
    and their points in the races they shared.

    Takes the processed results and qualifying, and one calendar (race_id,
    race_year). A place that either one lacks counts for neither.
    """
    entries = finishes_with_qualifying(results, qualifying).select(
        "race_id", "entry.constructor_id", F.struct("driver_id", "entry.position", "entry.points", "qualifying_position").alias("driver")
    )
    mates = entries.withColumnRenamed("driver", "mate")
    pairs = entries.join(mates, ["race_id", "constructor_id"]).where("driver.driver_id < mate.driver_id")
    years = races.groupBy("race_id").agg(F.max("race_year").alias("race_year"))
    return pairs.join(years, "race_id", "left").groupBy(
        "race_year", "constructor_id", F.col("driver.driver_id").alias("driver_id"), F.col("mate.driver_id").alias("teammate_id")
    ).agg(
        F.count("*").alias("races"),
        F.expr("count_if(driver.position < mate.position)").alias("driver_ahead"),
        F.expr("count_if(mate.position < driver.position)").alias("teammate_ahead"),
        F.expr("count_if(driver.qualifying_position < mate.qualifying_position)").alias("driver_qualified_ahead"),
        F.expr("count_if(mate.qualifying_position < driver.qualifying_position)").alias("teammate_qualified_ahead"),
        F.sum("driver.points").alias("driver_points"),
        F.sum("mate.points").alias("teammate_points"),
    )


def changes_of_snapshot(snapshot: DataFrame, key: str) -> DataFrame:
    """(id, file_date, change, changed_columns): what each delivery of a snapshot
    added, removed or changed since the one before. Of several rows with one id the
    greatest counts; rows without an id are left out."""
    columns = [c for c in snapshot.columns if c not in (key, "file_date")]
    rows = snapshot.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"), "file_date").agg(
        F.max(F.struct(*columns)).alias("row")
    )
    # One row per delivery, so the window without a partition stays small.
    order = Window.orderBy("file_date")
    dates = snapshot.select("file_date").distinct().select(
        "file_date", F.lead("file_date").over(order).alias("next_date"), F.lag("file_date").over(order).isNull().alias("first")
    )
    now = rows.join(dates.where("NOT first").select("file_date"), "file_date")
    old = rows.join(dates.where("next_date IS NOT NULL"), "file_date").select("id", F.col("next_date").alias("file_date"), F.col("row").alias("old"))
    differs = [F.when(~F.col(f"row.`{c}`").eqNullSafe(F.col(f"old.`{c}`")), F.lit(c)) for c in columns]
    change = F.when(F.col("old").isNull(), "added").when(F.col("row").isNull(), "removed").otherwise("changed")
    both = now.join(old, ["id", "file_date"], "full").withColumn("change", change)
    listed = F.when(F.col("change") == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    found = both.select("id", "file_date", "change", listed.alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The changes of all four snapshot feeds, to be read before a load replaces
    the stored tables."""
    parts = [
        changes_of_snapshot(_table(spark, folder, name), key).select(F.lit(name).alias("table_name"), "*") for name, key in SNAPSHOTS.items()
    ]
    return reduce(DataFrame.unionByName, parts)
