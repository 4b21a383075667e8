"""Racing jobs that work on rows as delivered, computed from a folder of
source tables (``results.parquet``, ``drivers.parquet``, ``races.parquet``,
``circuits.parquet``).

Each function takes ``(spark, folder)`` and keeps its tables in a fresh lake
under the shared work folder.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import session
from strata.functions import scalars
from strata.operators import merge
from strata.plans import racing
from strata.sources import tables

# The delivery whose rows the merge and update demonstrations work on.
DEMO_DELIVERY = "2021-03-28"
# Mean Earth radius in statute miles, for great-circle distances.
EARTH_RADIUS_MILES = 3958.8


def _workspace(spark: SparkSession, prefix: str) -> tuple[str, str, str]:
    """(database, root folder, staging folder) of a fresh workspace."""
    session.apply_job_settings(spark)
    name = session.fresh_name(prefix)
    root = f"{session.work_root(spark)}/{name}"
    tables.create_layer(spark, name, root)
    return name, root, f"{root}/_staging"


def delivered(spark: SparkSession, folder: str, table: str, file_date: str = DEMO_DELIVERY) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").where(
        F.col("file_date") == file_date
    )


def _three_day_merge(spark: SparkSession, folder: str) -> tuple[str, str]:
    db, _, staging = _workspace(spark, "drivers_demo")
    table, hist = f"{db}.drivers_merge", f"{db}.drivers_merge_history"
    racing.three_day_merge(spark, delivered(spark, folder, "drivers"), table, hist, staging)
    return table, hist


def three_day_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Three overlapping daily driver batches merged into a typed table."""
    table, _ = _three_day_merge(spark, folder)
    return spark.table(table).select(
        "driverId", "dob", "forename", "surname", "createdDate", "updatedDate"
    )


def merge_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """One line per merge of the three-day driver table."""
    _, hist = _three_day_merge(spark, folder)
    return merge.load_history(spark, hist)


def rescore_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    db, _, staging = _workspace(spark, "results_demo")
    return racing.rescore_top_ten(
        spark, delivered(spark, folder, "results"), f"{db}.results_managed", staging
    )


def reverse_top_ten_positions(spark: SparkSession, folder: str) -> DataFrame:
    _, root, staging = _workspace(spark, "results_demo")
    return racing.reverse_top_ten_positions(
        spark, delivered(spark, folder, "results"), f"{root}/results_by_path", staging
    )


def results_external_table(spark: SparkSession, folder: str) -> DataFrame:
    db, root, _ = _workspace(spark, "results_demo")
    by_name, _, _ = racing.results_external_table(
        spark, delivered(spark, folder, "results"), f"{db}.results_managed",
        f"{db}.results_external", f"{root}/results_external_files",
    )
    return by_name


def great_circle_miles(phi0: Column, lam0: Column, phi: Column, lam: Column) -> Column:
    """Distance between two places given by latitude and longitude in radians;
    NULL if any of them is."""
    hav = F.sin((phi - phi0) / 2) ** 2 + F.cos(phi0) * F.cos(phi) * F.sin((lam - lam0) / 2) ** 2
    # The least of 1 and NULL would be 1.
    return F.when(hav.isNotNull(), F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(F.lit(1.0), hav))))


def circuit_hops(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Great-circle miles from each race's circuit to the circuit of the
    season's previous round (NULL for a season's first race)."""
    points = circuits.select(
        F.col("circuitId").alias("circuit_id"), F.radians("lat").alias("phi"),
        F.radians("lng").alias("lam"),
    ).dropDuplicates(["circuit_id"])
    calendar = races.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("circuitId").alias("circuit_id"),
    ).join(points, "circuit_id", "left")
    prev = Window.partitionBy("race_year").orderBy("round", "race_id")
    with_prev = calendar.withColumns(
        {"phi0": F.lag("phi").over(prev), "lam0": F.lag("lam").over(prev)}
    )
    miles = great_circle_miles(F.col("phi0"), F.col("lam0"), F.col("phi"), F.col("lam"))
    return with_prev.select("race_year", "round", "race_id", "circuit_id", miles.alias("distance_miles"))


def convert_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Travel between consecutive races of the last delivery's calendar, in
    miles and in kilometres (single precision)."""
    root = folder.rstrip("/")
    races = spark.read.parquet(f"{root}/races.parquet")
    last = races.agg(F.max("file_date")).first()[0]
    hops = circuit_hops(
        races.where(F.col("file_date") == last),
        spark.read.parquet(f"{root}/circuits.parquet").where(F.col("file_date") == last),
    )
    return hops.withColumn("distance_km", scalars.miles_to_km("distance_miles"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the source tables, used by the tests.
# ---------------------------------------------------------------------------

_RESULT_COLUMNS = (
    "resultId, raceId, driverId, constructorId, number, grid, {position}, positionText, "
    "positionOrder, {points}, laps, time, milliseconds, fastestLap, rank, fastestLapTime, "
    "fastestLapSpeed, statusId, file_date"
)

RESCORE_TOP_TEN_SQL = f"""
SELECT {_RESULT_COLUMNS.format(
    position='position',
    points='CASE WHEN position <= 10 THEN CAST(11 - position AS DOUBLE) ELSE points END AS points')}
FROM results WHERE file_date = '{DEMO_DELIVERY}'
"""

REVERSE_TOP_TEN_POSITIONS_SQL = f"""
SELECT {_RESULT_COLUMNS.format(
    position='CASE WHEN position <= 10 THEN 21 - position ELSE position END AS position',
    points='points')}
FROM results WHERE file_date = '{DEMO_DELIVERY}'
"""

RESULTS_EXTERNAL_TABLE_SQL = f"""
SELECT {_RESULT_COLUMNS.format(position='position', points='points')}
FROM results WHERE file_date = '{DEMO_DELIVERY}'
"""

# Rows inserted and updated by each daily merge: a stored id's copies are the
# rows it was first inserted with; each later day containing it updates them.
MERGE_LOAD_HISTORY_SQL = f"""
WITH d AS (SELECT driverId FROM drivers WHERE file_date = '{DEMO_DELIVERY}'),
days AS (
  SELECT 1 AS day, driverId FROM d WHERE driverId <= 10
  UNION ALL SELECT 2, driverId FROM d WHERE driverId BETWEEN 6 AND 15
  UNION ALL SELECT 3, driverId FROM d WHERE driverId BETWEEN 1 AND 5 OR driverId BETWEEN 16 AND 20),
first_day AS (SELECT driverId, min(day) AS first FROM days GROUP BY driverId),
copies AS (
  SELECT days.driverId, count(*) AS n FROM days JOIN first_day f
  ON days.driverId = f.driverId AND days.day = f.first GROUP BY days.driverId)
SELECT CAST(day AS BIGINT) AS version, 'MERGE' AS operation,
       CAST(count(*) FILTER (WHERE f.first = day) AS BIGINT) AS rows_inserted,
       CAST(coalesce(sum(c.n) FILTER (WHERE f.first < day), 0) AS BIGINT) AS rows_updated
FROM days JOIN first_day f USING (driverId) JOIN copies c USING (driverId)
GROUP BY day
"""

CONVERT_DISTANCE_SQL = f"""
WITH last AS (SELECT max(file_date) AS d FROM races),
pts AS (
  SELECT circuitId AS circuit_id, any_value(radians(lat)) AS phi, any_value(radians(lng)) AS lam
  FROM circuits WHERE file_date = (SELECT d FROM last) GROUP BY circuitId),
cal AS (
  SELECT r.raceId AS race_id, r.year AS race_year, r.round, r.circuitId AS circuit_id, p.phi, p.lam
  FROM races r LEFT JOIN pts p ON r.circuitId = p.circuit_id
  WHERE r.file_date = (SELECT d FROM last)),
prev AS (
  SELECT *, lag(phi) OVER w AS phi0, lag(lam) OVER w AS lam0
  FROM cal WINDOW w AS (PARTITION BY race_year ORDER BY round, race_id)),
hops AS (
  SELECT race_year, round, race_id, circuit_id,
         CASE WHEN phi + phi0 + lam + lam0 IS NOT NULL THEN {2 * EARTH_RADIUS_MILES} * asin(sqrt(least(1.0,
           pow(sin((phi - phi0) / 2), 2) + cos(phi0) * cos(phi) * pow(sin((lam - lam0) / 2), 2)))) END
           AS distance_miles
  FROM prev)
SELECT *, CAST(distance_miles * 1.60934 AS FLOAT) AS distance_km FROM hops
"""

REFERENCE_SQL = {
    "rescore_top_ten": RESCORE_TOP_TEN_SQL,
    "reverse_top_ten_positions": REVERSE_TOP_TEN_POSITIONS_SQL,
    "results_external_table": RESULTS_EXTERNAL_TABLE_SQL,
    "merge_load_history": MERGE_LOAD_HISTORY_SQL,
    "convert_distance": CONVERT_DISTANCE_SQL,
}
