"""Racing loads: dated deliveries -> processed tables -> presentation tables.

Each delivery is a folder ``{raw_root}/{file_date}/`` with eight feeds. The
snapshot feeds (circuits, races, constructors, drivers) replace their processed
table on every load; the event feeds (results, pit stops, lap times,
qualifying) are upserted into tables partitioned by race. The presentation
layer denormalizes each delivery's results and keeps season standings current
by recomputing only the seasons a delivery touched.

All jobs take a ``RacingLake`` that names the two layers and the shared folder
for staging data; paths and dates are arguments.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import scalars
from strata.operators import conform, merge, standings
from strata.sources import fs, readers, tables

PROCESSED_TABLES = (
    "circuits",
    "races",
    "constructors",
    "drivers",
    "results",
    "pit_stops",
    "lap_times",
    "qualifying",
)
PRESENTATION_TABLES = (
    "race_results",
    "driver_standings",
    "constructor_standings",
    "calculated_race_results",
)
RACE_PARTITIONED = ("results", "pit_stops", "lap_times", "qualifying")
# The tables that each presentation table is computed from.
COMPUTED_FROM = {
    "race_results": ("circuits", "races", "constructors", "drivers", "results"),
    "driver_standings": ("race_results",),
    "constructor_standings": ("race_results",),
    "calculated_race_results": ("races", "constructors", "drivers", "results"),
}


class DeliveryLoadError(RuntimeError):
    """A feed of a delivery failed to load; later feeds were not run."""


@dataclass(frozen=True)
class RacingLake:
    """Where the racing layers live.

    ``root`` is a shared folder; the processed and presentation layers are
    databases stored under it, and staging data of table rewrites goes to
    ``root/_staging``.
    """

    spark: SparkSession
    raw_root: str
    root: str
    prefix: str = "racing"

    @property
    def processed(self) -> str:
        return f"{self.prefix}_processed"

    @property
    def presentation(self) -> str:
        return f"{self.prefix}_presentation"

    @property
    def staging_root(self) -> str:
        return f"{self.root}/_staging"

    def processed_table(self, name: str) -> str:
        return f"{self.processed}.{name}"

    def presentation_table(self, name: str) -> str:
        return f"{self.presentation}.{name}"

    def create_layers(self) -> "RacingLake":
        tables.create_layer(self.spark, self.processed, f"{self.root}/processed")
        tables.create_layer(self.spark, self.presentation, f"{self.root}/presentation")
        return self

    def feed(self, file_date: str, name: str) -> DataFrame:
        return readers.read_feed(self.spark, self.raw_root, file_date, name)


def open_lake(spark: SparkSession, raw_root: str, root: str, prefix: str = "racing") -> RacingLake:
    return RacingLake(spark, raw_root.rstrip("/"), root.rstrip("/"), prefix).create_layers()


def list_deliveries(spark: SparkSession, raw_root: str) -> list[str]:
    """Delivery dates present under the raw root, oldest first."""
    names = fs.list_dirs(spark, raw_root)
    return sorted(n for n in names if len(n) == 10 and n[4] == "-" and n[7] == "-")


# ---------------------------------------------------------------------------
# Processed layer: snapshot feeds
# ---------------------------------------------------------------------------


def _stamp(df: DataFrame, data_source: str, file_date: str, clock) -> DataFrame:
    return conform.add_ingestion_date(conform.add_lineage(df, data_source, file_date), clock)


def ingest_circuits(lake: RacingLake, file_date: str, data_source: str, clock=None) -> DataFrame:
    raw = lake.feed(file_date, "circuits")
    df = conform.rename_columns(
        raw.drop("url"),
        {"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
         "lng": "longitude", "alt": "altitude"},
    )
    name = lake.processed_table("circuits")
    tables.write_overwrite(_stamp(df, data_source, file_date, clock), name)
    return lake.spark.table(name)


def ingest_races(lake: RacingLake, file_date: str, data_source: str, clock=None) -> DataFrame:
    raw = lake.feed(file_date, "races")
    df = raw.drop("url").withColumn("race_timestamp", scalars.wall_clock_utc("date", "time"))
    df = conform.rename_columns(df, {"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"})
    name = lake.processed_table("races")
    tables.write_overwrite(_stamp(df, data_source, file_date, clock), name, partition_by="race_year")
    return lake.spark.table(name)


def ingest_constructors(lake: RacingLake, file_date: str, data_source: str, clock=None) -> DataFrame:
    raw = lake.feed(file_date, "constructors")
    df = conform.rename_columns(
        raw.drop("url"), {"constructorId": "constructor_id", "constructorRef": "constructor_ref"}
    )
    name = lake.processed_table("constructors")
    tables.write_overwrite(_stamp(df, data_source, file_date, clock), name)
    return lake.spark.table(name)


def ingest_drivers(lake: RacingLake, file_date: str, data_source: str, clock=None) -> DataFrame:
    raw = lake.feed(file_date, "drivers")
    df = raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        scalars.full_name("name.forename", "name.surname").alias("name"),
        "dob",
        "nationality",
    )
    name = lake.processed_table("drivers")
    tables.write_overwrite(_stamp(df, data_source, file_date, clock), name)
    return lake.spark.table(name)


# ---------------------------------------------------------------------------
# Processed layer: event feeds, upserted by race partition
# ---------------------------------------------------------------------------

RESULT_RENAMES = {
    "resultId": "result_id",
    "raceId": "race_id",
    "driverId": "driver_id",
    "constructorId": "constructor_id",
    "positionText": "position_text",
    "positionOrder": "position_order",
    "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time",
    "fastestLapSpeed": "fastest_lap_speed",
}


def conformed_results(lake: RacingLake, file_date: str, data_source: str, clock=None) -> DataFrame:
    """One delivery's results: one finish per (race, driver) with the lowest
    result id, renamed, status dropped, stamped."""
    raw = lake.feed(file_date, "results")
    deduped = conform.keep_lowest_then_greatest(raw, ["raceId", "driverId"], "resultId")
    df = conform.rename_columns(deduped.drop("statusId"), RESULT_RENAMES)
    return _stamp(df, data_source, file_date, clock)


def _upsert_event_feed(lake: RacingLake, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    name = lake.processed_table(table)
    df = conform.partition_column_last(df, "race_id")
    merge.upsert_table(
        lake.spark, name, df, keys, staging_root=lake.staging_root, partition_col="race_id", report_by="file_date"
    )
    return lake.spark.table(name)


def rows_by_race(lake: RacingLake, table: str) -> DataFrame:
    """Rows per race of an event table as its last load left it, highest race
    first. Every load keeps this report; the table itself isn't read."""
    lines = tables.partition_report(lake.spark, lake.staging_root, lake.processed_table(table)) or []
    counted = lake.spark.createDataFrame(lines, "race_id BIGINT, file_date STRING, row_count BIGINT")
    return counted.groupBy("race_id").agg(F.sum("row_count").alias("row_count")).orderBy(F.desc_nulls_last("race_id"))


def ingest_results(lake: RacingLake, file_date: str, data_source: str, clock=None) -> DataFrame:
    df = conformed_results(lake, file_date, data_source, clock)
    return _upsert_event_feed(lake, "results", df, ["result_id", "race_id"])


def ingest_pit_stops(lake: RacingLake, file_date: str, data_source: str, clock=None) -> DataFrame:
    raw = lake.feed(file_date, "pit_stops")
    df = _stamp(conform.rename_columns(raw, {"raceId": "race_id", "driverId": "driver_id"}),
                data_source, file_date, clock)
    return _upsert_event_feed(lake, "pit_stops", df, ["race_id", "driver_id", "stop"])


def ingest_lap_times(lake: RacingLake, file_date: str, data_source: str, clock=None) -> DataFrame:
    raw = lake.feed(file_date, "lap_times")
    one_per_lap = conform.keep_one(raw, ["raceId", "driverId", "lap"])
    df = _stamp(conform.rename_columns(one_per_lap, {"raceId": "race_id", "driverId": "driver_id"}),
                data_source, file_date, clock)
    return _upsert_event_feed(lake, "lap_times", df, ["race_id", "driver_id", "lap"])


def ingest_qualifying(lake: RacingLake, file_date: str, data_source: str, clock=None) -> DataFrame:
    raw = lake.feed(file_date, "qualifying")
    df = conform.rename_columns(
        raw,
        {"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
         "constructorId": "constructor_id"},
    )
    df = _stamp(df, data_source, file_date, clock)
    # The key omits race_id: an entry re-sent under another race moves, and
    # its old partition is rewritten too.
    return _upsert_event_feed(lake, "qualifying", df, ["qualify_id"])


INGESTERS = {
    "circuits": ingest_circuits,
    "races": ingest_races,
    "constructors": ingest_constructors,
    "drivers": ingest_drivers,
    "results": ingest_results,
    "pit_stops": ingest_pit_stops,
    "lap_times": ingest_lap_times,
    "qualifying": ingest_qualifying,
}


def ingest_delivery(
    lake: RacingLake, file_date: str, data_source: str, clock=None, report: bool = True,
    feeds: Sequence[str] = PROCESSED_TABLES,
) -> DataFrame | None:
    """Load the feeds of one delivery in order, all eight unless some are named;
    stop at the first failure. Returns rows per loaded table afterwards
    (``report=False`` skips the counts, as a replay of many deliveries does)."""
    clock = conform.load_clock(clock)
    for feed in feeds:
        try:
            INGESTERS[feed](lake, file_date, data_source, clock)
        except Exception as exc:
            raise DeliveryLoadError(f"loading {feed} of delivery {file_date} failed: {exc}") from exc
    if not report:
        return None
    return table_sizes(lake, [(t, lake.processed_table(t)) for t in feeds])


def table_sizes(lake: RacingLake, named: Sequence[tuple[str, str]]) -> DataFrame:
    """(table_name, row_count) for each stored table. Tables loaded with a report
    take their size from it, the others are counted."""
    spark = lake.spark
    rows = []
    for label, name in named:
        report = tables.partition_report(spark, lake.staging_root, name)
        rows.append((label, spark.table(name).count() if report is None else sum(line[-1] for line in report)))
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


def load_counts_by_race(lake: RacingLake) -> DataFrame:
    """Rows per race in each race-partitioned processed table, table name
    ascending, then race id descending (NULL last)."""
    parts = [
        standings.count_by(lake.spark.table(lake.processed_table(t)), "race_id").select(
            F.lit(t).alias("table_name"), "race_id", "row_count"
        )
        for t in RACE_PARTITIONED
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.orderBy(F.asc("table_name"), F.desc_nulls_last("race_id"))


# ---------------------------------------------------------------------------
# Presentation layer
# ---------------------------------------------------------------------------


def _of_delivery(lake: RacingLake, name: str, file_date: str) -> DataFrame:
    """The rows of a race-partitioned table that a delivery wrote last."""
    rows = lake.spark.table(name).where(F.col("file_date") == file_date)
    report = tables.partition_report(lake.spark, lake.staging_root, name)
    if report is None:
        return rows
    # The load knows which races hold rows of the delivery: only their partitions are opened.
    races = sorted(race for race, date, _ in report if date == file_date and race is not None)
    return rows.where(tables.one_of("race_id", races))


def delivery_finishes(lake: RacingLake, file_date: str) -> DataFrame:
    """One delivery's results with their race, driver and team."""
    spark = lake.spark
    finishes = _of_delivery(lake, lake.processed_table("results"), file_date).select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    races = spark.table(lake.processed_table("races")).select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id",
    )
    drivers = spark.table(lake.processed_table("drivers")).select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    teams = spark.table(lake.processed_table("constructors")).select(
        "constructor_id", F.col("name").alias("team")
    )
    return finishes.join(races, "race_id").join(drivers, "driver_id").join(teams, "constructor_id")


def race_results_rows(
    lake: RacingLake, file_date: str, clock=None, finishes: DataFrame | None = None
) -> DataFrame:
    """A delivery's finishes with the place of their circuit, stamped.
    ``finishes`` are those of the delivery if they are at hand."""
    finishes = delivery_finishes(lake, file_date) if finishes is None else finishes
    circuits = lake.spark.table(lake.processed_table("circuits")).select(
        "circuit_id", F.col("location").alias("circuit_location")
    )
    return finishes.join(circuits, "circuit_id").select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
        "points", "position", "file_date",
        F.lit(conform.load_clock(clock)).cast("timestamp").alias("created_date"),
    )


def race_results(
    lake: RacingLake, file_date: str, clock=None, finishes: DataFrame | None = None
) -> DataFrame:
    """Upsert one delivery's denormalized results on (driver_name, race_id)."""
    rows = conform.partition_column_last(race_results_rows(lake, file_date, clock, finishes), "race_id")
    name = lake.presentation_table("race_results")
    merge.upsert_table(
        lake.spark, name, rows, ["driver_name", "race_id"],
        staging_root=lake.staging_root, partition_col="race_id", report_by="file_date",
    )
    return lake.spark.table(name)


def deliveries_in_results(lake: RacingLake) -> list[str]:
    """The deliveries whose rows the presentation results held after their last load, oldest first."""
    lines = tables.partition_report(lake.spark, lake.staging_root, lake.presentation_table("race_results")) or []
    return sorted({date for _, date, _ in lines})


def deliveries_loaded(lake: RacingLake) -> DataFrame:
    """Distinct deliveries that last wrote a stored presentation row."""
    return lake.spark.table(lake.presentation_table("race_results")).select("file_date").distinct()


def _touched_seasons(
    lake: RacingLake, file_date: str | None, results: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """All presentation rows of the seasons a delivery touched.

    The seasons come from the delivery's own rows. The races of those seasons
    are found from two narrow columns (race_id, race_year); the wide read then
    goes through a semi-join on ``race_id``, the table's partition column, so
    dynamic partition pruning reads only the touched seasons' partitions.
    ``results`` are all presentation rows if they are at hand: no file is opened then.
    """
    if results is not None and file_date is not None:
        seasons = results.where(F.col("file_date") == file_date).select("race_year").distinct()
        return standings.restrict_to_keys(results, seasons, "race_year"), seasons
    rr = lake.spark.table(lake.presentation_table("race_results"))
    if file_date is None:
        return rr, None
    delivered = _of_delivery(lake, lake.presentation_table("race_results"), file_date)
    seasons = delivered.select("race_year").distinct()
    season_races = standings.restrict_to_keys(rr.select("race_id", "race_year"), seasons, "race_year")
    rows = standings.restrict_to_keys(rr, season_races.select("race_id"), "race_id")
    return standings.restrict_to_keys(rows, seasons, "race_year"), seasons


def driver_standings_rows(
    lake: RacingLake, file_date: str | None = None, results: DataFrame | None = None
) -> DataFrame:
    """Standings of the seasons a delivery touched (all seasons without a
    delivery), each over all of its rows."""
    rr, _ = _touched_seasons(lake, file_date, results)
    return standings.standings(rr, "race_year", ["driver_name", "driver_nationality"]).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"
    )


def constructor_standings_rows(
    lake: RacingLake, file_date: str | None = None, results: DataFrame | None = None
) -> DataFrame:
    rr, _ = _touched_seasons(lake, file_date, results)
    return standings.standings(rr, "race_year", ["team"]).select(
        "race_year", "team", "total_points", "wins", "rank"
    )


def driver_standings(
    lake: RacingLake, file_date: str | None = None, results: DataFrame | None = None
) -> DataFrame:
    """Recompute whole seasons and upsert them on (driver_name, race_year)."""
    rows = driver_standings_rows(lake, file_date, results)
    merge.upsert_table(
        lake.spark, lake.presentation_table("driver_standings"),
        conform.partition_column_last(rows, "race_year"), ["driver_name", "race_year"],
        staging_root=lake.staging_root, partition_col="race_year",
    )
    return rows


def constructor_standings(
    lake: RacingLake, file_date: str | None = None, results: DataFrame | None = None
) -> DataFrame:
    rows = constructor_standings_rows(lake, file_date, results)
    merge.upsert_table(
        lake.spark, lake.presentation_table("constructor_standings"),
        conform.partition_column_last(rows, "race_year"), ["race_year", "team"],
        staging_root=lake.staging_root, partition_col="race_year",
    )
    return rows


CALCULATED_DDL = (
    "team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, position INT, "
    "points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP, "
    "race_year INT"
)

SCORING_PLACES = 10


def calculated_source(lake: RacingLake, file_date: str, finishes: DataFrame | None = None) -> DataFrame:
    """A delivery's finishes in the points, scored alike in every season: ten
    points for the first place down to one for the tenth."""
    place = F.col("position")
    finishes = delivery_finishes(lake, file_date) if finishes is None else finishes
    return finishes.where(place <= SCORING_PLACES).select(
        "race_id", "driver_id", "race_year", "driver_name", F.col("team").alias("team_name"), place,
        F.col("points").cast("int").alias("points"),
        (F.lit(SCORING_PLACES + 1) - place).alias("calculated_points"),
    )


def calculated_race_results(
    lake: RacingLake, file_date: str, clock=None, finishes: DataFrame | None = None
) -> tuple[int, int]:
    """Column-wise merge of the re-scored finishes on (race_id, driver_id).

    A match takes position, points and calculated points and stamps
    ``updated_date``; a new row gets ``created_date``. Returns the source rows
    and the stored rows after the merge.
    """
    spark = lake.spark
    name = lake.presentation_table("calculated_race_results")
    tables.typed_table(spark, name, CALCULATED_DDL, partition_by="race_year")
    now = F.lit(conform.load_clock(clock)).cast("timestamp")
    # Counted here and merged below: computed once.
    source = calculated_source(lake, file_date, finishes).persist()
    source_rows = source.count()
    merge.upsert_table(
        spark, name, source, ["race_id", "driver_id"],
        staging_root=lake.staging_root, partition_col="race_year",
        update={
            "position": F.col("src.position"),
            "points": F.col("src.points"),
            "calculated_points": F.col("src.calculated_points"),
            "updated_date": now,
        },
        insert={
            "race_year": F.col("src.race_year"),
            "team_name": F.col("src.team_name"),
            "driver_id": F.col("src.driver_id"),
            "driver_name": F.col("src.driver_name"),
            "race_id": F.col("src.race_id"),
            "position": F.col("src.position"),
            "points": F.col("src.points"),
            "calculated_points": F.col("src.calculated_points"),
            "created_date": now,
        },
    )
    source.unpersist()
    target_rows = spark.table(name).count()
    line = spark.createDataFrame(
        [(source_rows, target_rows, file_date)],
        "source_rows BIGINT, target_rows BIGINT, file_date STRING",
    )
    # One audit line per delivery, replaced when the delivery is run again.
    tables.replace_partitions(spark, line, lake.presentation_table("calculated_results_counts"), "file_date")
    return source_rows, target_rows


def calculated_results_counts(lake: RacingLake) -> DataFrame:
    """Source and target rows around each delivery's calculated-results merge."""
    return lake.spark.table(lake.presentation_table("calculated_results_counts")).select(
        "file_date", "source_rows", "target_rows"
    )


STANDINGS_COLUMNS = ("race_year", "driver_name", "driver_nationality", "team", "points", "position", "file_date")


def refresh_presentation(
    lake: RacingLake, file_date: str, clock=None, only: Sequence[str] = PRESENTATION_TABLES
) -> tuple[int, int] | None:
    """Bring the presentation layer, or ``only`` some of its tables, up to date
    after one delivery. Returns the counts of the re-scored results, if loaded.

    Opening the files of all races costs more than reading their rows, so the
    steps share one read of the delivery's finishes and one of the stored results.
    """
    finishes = delivery_finishes(lake, file_date).persist()
    try:
        if "race_results" in only:
            race_results(lake, file_date, clock, finishes)
        results = None
        try:
            for name, refresh in (("driver_standings", driver_standings), ("constructor_standings", constructor_standings)):
                if name in only:
                    results = results or presentation_results(lake).select(*STANDINGS_COLUMNS).persist()
                    refresh(lake, file_date, results)
        finally:
            if results is not None:
                results.unpersist()
        if "calculated_race_results" in only:
            return calculated_race_results(lake, file_date, clock, finishes)
    finally:
        finishes.unpersist()


def needed_tables(wanted: Sequence[str]) -> list[str]:
    """The wanted tables and all that they are computed from, in load order."""
    needed, new = set(), set(wanted)
    while new:
        needed |= new
        new = {source for table in new for source in COMPUTED_FROM.get(table, ())} - needed
    return [t for t in PROCESSED_TABLES + PRESENTATION_TABLES if t in needed]


def replay(
    lake: RacingLake, data_source: str, deliveries: Sequence[str],
    wanted: Sequence[str] = PROCESSED_TABLES + PRESENTATION_TABLES, clock=None,
) -> None:
    """Load deliveries in the given order into the wanted tables and those that
    they are computed from. A report on one feed doesn't wait for the others."""
    needed = needed_tables(wanted)
    feeds = [t for t in PROCESSED_TABLES if t in needed]
    computed = [t for t in PRESENTATION_TABLES if t in needed]
    for d in deliveries:
        ingest_delivery(lake, d, data_source, clock, report=False, feeds=feeds)
        if computed:
            refresh_presentation(lake, d, clock, computed)


def full_refresh(
    lake: RacingLake, data_source: str, deliveries: Sequence[str] | None = None, clock=None
) -> DataFrame:
    """Drop and recreate both layers, then replay every delivery in date order
    through the processed and presentation layers. Returns rows per table."""
    spark = lake.spark
    deliveries = list(deliveries) if deliveries is not None else list_deliveries(spark, lake.raw_root)
    tables.drop_layer(spark, lake.processed)
    tables.drop_layer(spark, lake.presentation)
    # Rewrites that a stopped run left behind belong to tables that are gone.
    for name in [*map(lake.processed_table, PROCESSED_TABLES), *map(lake.presentation_table, PRESENTATION_TABLES)]:
        tables.recover_rewrites(spark, name, lake.staging_root)
    lake.create_layers()
    replay(lake, data_source, deliveries, clock=clock)
    named = [(t, lake.processed_table(t)) for t in PROCESSED_TABLES]
    named += [(t, lake.presentation_table(t)) for t in PRESENTATION_TABLES]
    return table_sizes(lake, named)


def stored_table(lake: RacingLake, layer: str, name: str) -> DataFrame:
    db = lake.processed if layer == "processed" else lake.presentation
    return lake.spark.table(f"{db}.{name}")


# ---------------------------------------------------------------------------
# Reports over the presentation results
# ---------------------------------------------------------------------------


def presentation_results(lake: RacingLake) -> DataFrame:
    return lake.spark.table(lake.presentation_table("race_results"))


def season_leaderboard(lake: RacingLake, seasons: Sequence[int] = (2019, 2020)) -> DataFrame:
    return standings.leaderboard(presentation_results(lake), seasons)


def season_race_count(lake: RacingLake, season: int = 2020) -> DataFrame:
    rows = presentation_results(lake).where(F.col("race_year") == season)
    return rows.agg(F.count_distinct("race_name").alias("number_of_races"))


def driver_season_totals(lake: RacingLake, season: int, driver_name: str) -> DataFrame:
    rows = presentation_results(lake).where(
        (F.col("race_year") == season) & (F.col("driver_name") == driver_name)
    )
    return rows.agg(F.sum("points").alias("total_points"),
                    F.count_distinct("race_name").alias("number_of_races"))


def driver_race_totals(lake: RacingLake, season: int = 2020) -> DataFrame:
    rows = presentation_results(lake).where(F.col("race_year") == season)
    return standings.races_and_points(rows, ["driver_name"]).select(
        "driver_name", "number_of_races", "total_points"
    )


def season_leaders(lake: RacingLake) -> DataFrame:
    """Top-ranked drivers of every season (several when tied)."""
    return driver_standings_rows(lake).where(F.col("rank") == 1).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins"
    )


# ---------------------------------------------------------------------------
# Alternative result loads
# ---------------------------------------------------------------------------


def load_results_replacing_partitions(
    lake: RacingLake, table: str, file_date: str, data_source: str, clock=None
) -> DataFrame:
    """Replace every race partition present in the delivery with its rows."""
    df = conform.partition_column_last(conformed_results(lake, file_date, data_source, clock), "race_id")
    tables.drop_report(lake.spark, lake.staging_root, table)
    tables.replace_partitions(lake.spark, df, table, "race_id")
    return lake.spark.table(table)


def append_results(lake: RacingLake, table: str, file_date: str, data_source: str, clock=None) -> DataFrame:
    """Append the delivery's conformed results, keeping every version."""
    df = conform.partition_column_last(conformed_results(lake, file_date, data_source, clock), "race_id")
    tables.drop_report(lake.spark, lake.staging_root, table)
    tables.write_append(df, table, "race_id")
    return lake.spark.table(table)


# ---------------------------------------------------------------------------
# Merges and updates on stored copies of delivered rows
# ---------------------------------------------------------------------------

DRIVERS_MERGE_DDL = (
    "driverId BIGINT, dob DATE, forename STRING, surname STRING, createdDate DATE, updatedDate DATE"
)


def driver_batches(drivers: DataFrame) -> list[DataFrame]:
    """The three overlapping daily batches of the driver merge: ids 1-10 as
    delivered, then 6-15 and 1-5 with 16-20, names upper-cased."""
    base = drivers.select(
        "driverId", "dob", F.col("name.forename").alias("forename"),
        F.col("name.surname").alias("surname"),
    )
    upper = base.select(
        "driverId", "dob", scalars.upper_text("forename").alias("forename"),
        scalars.upper_text("surname").alias("surname"),
    )
    day1 = base.where(F.col("driverId") <= 10)
    day2 = upper.where(F.col("driverId").between(6, 15))
    day3 = upper.where(F.col("driverId").between(1, 5) | F.col("driverId").between(16, 20))
    return [day1, day2, day3]


def merge_driver_day(
    spark: SparkSession, table: str, batch: DataFrame, run_date: _dt.date, staging_root: str,
    history_table: str | None = None,
) -> merge.MergeResult:
    """One day's merge: a match takes dob and names and stamps updatedDate,
    a new id is inserted with createdDate."""
    tables.typed_table(spark, table, DRIVERS_MERGE_DDL)
    day = F.lit(run_date).cast("date")
    return merge.upsert_table(
        spark, table, batch, ["driverId"], staging_root=staging_root,
        update={"dob": F.col("src.dob"), "forename": F.col("src.forename"),
                "surname": F.col("src.surname"), "updatedDate": day},
        insert={"driverId": F.col("src.driverId"), "dob": F.col("src.dob"),
                "forename": F.col("src.forename"), "surname": F.col("src.surname"),
                "createdDate": day},
        history_table=history_table,
    )


def three_day_merge(
    spark: SparkSession, drivers: DataFrame, table: str, history_table: str, staging_root: str,
    run_dates: Sequence[_dt.date] | None = None,
) -> DataFrame:
    """Apply the three daily batches in order. SQL sees them as the temporary
    views ``drivers_day1`` to ``drivers_day3``, and each merge is recorded in the
    load history. A merge is stamped with the date it runs on unless ``run_dates``
    repeats earlier runs."""
    for i, batch in enumerate(driver_batches(drivers)):
        batch.createOrReplaceTempView(f"drivers_day{i + 1}")
        day = run_dates[i] if run_dates else _dt.datetime.now(_dt.timezone.utc).date()
        merge_driver_day(spark, table, spark.table(f"drivers_day{i + 1}"), day, staging_root, history_table)
    return spark.table(table)


def rescore_top_ten(spark: SparkSession, results: DataFrame, table: str, staging_root: str) -> DataFrame:
    """Store the rows as a managed table, then set points = 11 - position for
    top-ten finishes in place."""
    tables.write_overwrite(results, table)
    merge.update_table(
        spark, table, F.col("position") <= 10,
        {"points": scalars.points_for_position("position").cast("double")},
        staging_root=staging_root,
    )
    return spark.table(table)


def reverse_top_ten_positions(spark: SparkSession, results: DataFrame, path: str, staging_root: str) -> DataFrame:
    """Store the rows at a path, then replace each top-ten position p with
    21 - p, judged on the old position."""
    tables.write_path(results, path)
    merge.update_path(
        spark, path, F.col("position") <= 10, {"position": F.lit(21) - F.col("position")},
        staging_root=staging_root,
    )
    return spark.read.parquet(path)


def results_external_table(
    spark: SparkSession, results: DataFrame, managed: str, external: str, path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the rows as a managed table and at a path, register an external
    table over the path; returns (by external name, by path, managed)."""
    tables.write_overwrite(results, managed)
    tables.write_path(results, path)
    tables.external_table(spark, external, path)
    return spark.table(external), spark.read.parquet(path), spark.table(managed)
