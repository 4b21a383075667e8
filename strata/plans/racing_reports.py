"""Reports over all racing feeds: pace, pit stops, travel, corrections and how
championships developed.

Functions that take ``(spark, folder)`` read the tables as delivered; the others
take stored or computed tables. Times are read from the feeds' text, because
the millisecond columns are not always filled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import scalars
from strata.operators import standings
from strata.plans.racing_runs import great_circle_miles

LAP_TIME = r"\A([0-9]{1,3}):([0-5][0-9])\.([0-9]{3})\z"
SECONDS = r"\A([0-9]{1,6})\.([0-9]{3})\z"
FINISH = ["race_id", "driver_id"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _last_delivery(df: DataFrame) -> DataFrame:
    return df.where(F.col("file_date") == df.agg(F.max("file_date")).first()[0])


def _number(text: Column, pattern: str, group: int) -> Column:
    """A group of digits; NULL where the text doesn't match."""
    return F.regexp_extract(text, pattern, group).try_cast("bigint")


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of a text like 1:23.456; NULL for any other text."""
    part = [_number(text, LAP_TIME, group) for group in (1, 2, 3)]
    return (part[0] * 60 + part[1]) * 1000 + part[2]


def duration_ms(text: Column) -> Column:
    """Milliseconds of a text like 23.456 or 1:23.456; NULL for any other text."""
    return F.coalesce(_number(text, SECONDS, 1) * 1000 + _number(text, SECONDS, 2), lap_time_ms(text))


def laps_driven(lap_times: DataFrame) -> DataFrame:
    """(race_id, driver_id, lap, ms): every lap once, as last delivered; of
    several rows there, the shortest readable time counts."""
    laps = lap_times.where("raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL")
    sent = F.struct("file_date", (-lap_time_ms(F.col("time"))).alias("negated"))
    once = laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap").agg(F.max(sent).alias("sent"))
    return once.select(*FINISH, "lap", (-F.col("sent.negated")).alias("ms"))


def pace(lap_times: DataFrame) -> DataFrame:
    """Laps, best and exact median lap time per race and driver."""
    return laps_driven(lap_times).groupBy(*FINISH).agg(
        F.count("*").alias("laps_completed"),
        F.min("ms").alias("best_lap_ms"),
        F.median("ms").alias("median_lap_ms"),
    )


def stops_made(pit_stops: DataFrame) -> DataFrame:
    """(race_id, driver_id, stop, ms): every stop once, as last delivered; of
    several rows there, the longest readable duration counts."""
    stops = pit_stops.where("raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL")
    sent = F.struct("file_date", duration_ms(F.col("duration")).alias("ms"))
    once = stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop").agg(F.max(sent).alias("sent"))
    return once.select(*FINISH, "stop", F.col("sent.ms").alias("ms"))


def lap_pace(spark: SparkSession, folder: str) -> DataFrame:
    return pace(_table(spark, folder, "lap_times"))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stops and total stop time per race and team. The team is the one that the
    driver's result names; stops without a result share a NULL team."""
    entry = F.struct("file_date", (-F.col("resultId")).alias("negated"), "constructorId")
    teams = _table(spark, folder, "results").groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max(entry)["constructorId"].alias("constructor_id")
    )
    totals = stops_made(_table(spark, folder, "pit_stops")).join(teams, FINISH, "left").groupBy("race_id", "constructor_id").agg(
        F.count("*").alias("stops"), F.sum("ms").alias("total_stop_ms")
    )
    names = _last_delivery(_table(spark, folder, "constructors")).groupBy(F.col("constructorId").alias("constructor_id")).agg(
        F.max("name").alias("team")
    )
    return totals.join(names, "constructor_id", "left").select("race_id", "constructor_id", "team", "stops", "total_stop_ms")


def season_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres between the circuits of each season's consecutive races, by
    the calendar of the last delivery."""

    def once(name: str, key: str) -> DataFrame:
        rows = _last_delivery(_table(spark, folder, name))
        return rows.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(*rows.columns)).alias("row")).select("row.*")

    places = once("circuits", "circuitId").where("lat IS NOT NULL AND lng IS NOT NULL").select("circuitId", "lat", "lng")
    races = once("races", "raceId").where("year IS NOT NULL AND date IS NOT NULL").join(places, "circuitId")
    order = Window.partitionBy("year").orderBy("date", F.asc_nulls_first("round"), "raceId")
    miles = great_circle_miles(
        F.radians(F.lag("lat").over(order)), F.radians(F.lag("lng").over(order)), F.radians("lat"), F.radians("lng")
    )
    legs = races.select(F.col("year").alias("race_year"), miles.alias("miles"))
    return legs.withColumn("km", scalars.miles_to_km("miles")).groupBy("race_year").agg(
        F.count("km").alias("legs"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km")
    )


def finishes_with_qualifying(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Every finish once, by its lowest result id (``entry``), with the driver's
    best place and time in qualifying. Takes the processed tables."""
    entry = F.struct("result_id", "constructor_id", "grid", "position", "points")
    finishes = results.where("race_id IS NOT NULL AND driver_id IS NOT NULL").groupBy(*FINISH).agg(F.min(entry).alias("entry"))
    session_times = [lap_time_ms(F.col(c)) for c in ("q1", "q2", "q3")]
    qualified = qualifying.groupBy(*FINISH).agg(
        F.min("position").alias("qualifying_position"), F.min(F.least(*session_times)).alias("best_qualifying_ms")
    )
    return finishes.join(qualified, FINISH, "left")


def race_weekend_summary(results: DataFrame, qualifying: DataFrame, lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One row per finish of the processed ``results``, with the driver's
    qualifying, pace and stops. ``lap_times`` and ``pit_stops`` are as delivered."""
    stops = stops_made(pit_stops).groupBy(*FINISH).agg(F.count("*").alias("stops"), F.sum("ms").alias("total_stop_ms"))
    joined = finishes_with_qualifying(results, qualifying).join(pace(lap_times), FINISH, "left").join(stops, FINISH, "left")
    return joined.select(
        *FINISH, "entry.constructor_id", "qualifying_position", "best_qualifying_ms", "entry.grid", "entry.position",
        "entry.points", "laps_completed", "best_lap_ms", "median_lap_ms", "stops", "total_stop_ms",
    )


def result_corrections(deliveries: DataFrame) -> DataFrame:
    """Finishes whose position or points a later delivery changed. Takes one row
    per delivery and finish."""
    finish = F.struct("position", "points")
    earlier = F.lag(finish).over(Window.partitionBy(*FINISH).orderBy("file_date"))
    changed = deliveries.withColumn("old", earlier).where(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(finish))
    return changed.select(
        *FINISH, "file_date", F.col("old.position").alias("old_position"), F.col("position").alias("new_position"),
        F.col("old.points").alias("old_points"), F.col("points").alias("new_points"),
    )


def all_time_ranking(rescored: DataFrame) -> DataFrame:
    """Drivers and teams of all seasons ranked by re-scored points, which mean
    the same in every era. Namesakes are added together."""
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_name").alias("name")) for kind in ("driver", "team")]
    named = rescored.select("calculated_points", "race_year", F.inline(F.array(*kinds)))
    totals = named.groupBy("kind", "name").agg(
        F.count("*").alias("top_ten_finishes"),
        F.sum("calculated_points").alias("total_points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    return standings.rank_within(totals, "kind", [F.desc("total_points")]).select(
        "kind", "name", "top_ten_finishes", "total_points",
        (F.col("total_points") / F.col("top_ten_finishes")).alias("average_points"), "first_season", "last_season", "rank",
    )


def championship_progression(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Points, wins and rank of every driver after each race of a season. A
    driver who misses a race keeps the earlier totals."""
    driver = ["driver_name", "driver_nationality"]
    dates = races.groupBy(F.col("race_id").alias("id"), F.col("race_year").alias("year")).agg(F.min("date").alias("date"))
    held = race_results.select("race_year", "race_id").distinct()
    held = held.join(dates, (F.col("id") == F.col("race_id")) & F.col("year").eqNullSafe(F.col("race_year")), "left")
    season = Window.partitionBy("race_year")
    calendar = held.select(
        F.col("race_year").alias("season"), F.col("race_id").alias("held_id"),
        F.row_number().over(season.orderBy(F.asc_nulls_last("date"), "race_id")).alias("race_number"),
        F.count("*").over(season).cast("int").alias("races"),
    )
    same_race = (F.col("held_id") == F.col("race_id")) & F.col("season").eqNullSafe(F.col("race_year"))
    scored = standings.totals_and_wins(race_results, ["race_year", "race_id", *driver]).join(calendar, same_race)
    # A row without points for every race from the driver's first one on.
    later = scored.groupBy("race_year", *driver).agg(F.min("race_number").alias("first"), F.max("races").alias("races")).select(
        "race_year", *driver, F.explode(F.sequence("first", "races")).alias("race_number"),
        F.lit(None).cast("double").alias("total_points"), F.lit(0).cast("bigint").alias("wins"),
    )
    each = scored.select(later.columns).unionByName(later).groupBy("race_year", *driver, "race_number").agg(
        F.sum("total_points").alias("points"), F.sum("wins").alias("won")
    )
    so_far = Window.partitionBy("race_year", *driver).orderBy("race_number").rowsBetween(Window.unboundedPreceding, 0)
    running = each.withColumns({"total_points": F.sum("points").over(so_far), "wins": F.sum("won").over(so_far)})
    after = Window.partitionBy("race_year", "race_number").orderBy(F.desc_nulls_last("total_points"), F.desc("wins"))
    ids = calendar.select("season", "held_id", F.col("race_number").alias("number"))
    same_number = (F.col("number") == F.col("race_number")) & F.col("season").eqNullSafe(F.col("race_year"))
    return running.withColumn("rank", F.rank().over(after)).join(ids, same_number).select(
        "race_year", F.col("held_id").alias("race_id"), "race_number", *driver, "total_points", "wins", "rank"
    )


#: Id columns of each feed and the snapshot that must hold them under the same name.
REFERENCES = {
    "results": {"raceId": "races", "driverId": "drivers", "constructorId": "constructors"},
    "pit_stops": {"raceId": "races", "driverId": "drivers"},
    "lap_times": {"raceId": "races", "driverId": "drivers"},
    "qualifying": {"raceId": "races", "driverId": "drivers", "constructorId": "constructors"},
    "races": {"circuitId": "circuits"},
}


def missing_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in each delivery that its own snapshots don't hold, with the number of
    rows that name them: these rows drop out of the presentation joins."""
    feed = lambda name: _table(spark, folder, name)
    parts = []
    for table, columns in REFERENCES.items():
        for column, snapshot in columns.items():
            # Counted first, so that one row per id is compared. A NULL id equals none.
            named = feed(table).groupBy("file_date", column).agg(F.count("*").alias("row_count"))
            missing = named.join(feed(snapshot), ["file_date", column], "left_anti")
            parts.append(missing.select(
                "file_date", F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).cast("bigint").alias("missing_id"), "row_count",
            ))
    return reduce(DataFrame.unionByName, parts)
