"""Racing jobs over two small made-up deliveries written as raw files."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import rows
from strata.plans import racing

D1, D2, D3 = "2021-03-21", "2021-03-28", "2021-04-18"
CLOCK = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _jsonl(objs):
    return "".join(json.dumps(o, ensure_ascii=False) + "\n" for o in objs)


def _delivery(raw, d, results, qualifying, extra_driver=False):
    _write(f"{raw}/{d}/circuits.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           '1,ring,Ring,"Town  ",Xland,50.0,6.0,,http://x\n'
           '2,bay,Bay,Port,Yland,40.5,-3.25,12,""\n')
    _write(f"{raw}/{d}/races.csv",
           "raceId,year,round,circuitId,name,date,time,url\n"
           "10,2020,1,1,Ring GP,2020-03-01,15:00:00,u\n"
           "11,2020,2,2,Bay GP,2020-03-08,\\N,u\n"
           "12,2021,1,1,Ring GP,2021-03-01, 13:10:00,u\n")
    _write(f"{raw}/{d}/constructors.json", _jsonl([
        {"constructorId": 100, "constructorRef": "red", "name": "Red", "url": "u"},
        {"constructorId": 101, "constructorRef": "blue", "name": "Blue", "nationality": "Z"},
    ]))
    drivers = [
        {"driverId": 1, "driverRef": "ana", "number": 5, "name": {"forename": "Ana", "surname": "Lo"},
         "dob": "1990-01-01", "nationality": "X"},
        {"driverId": 2, "driverRef": "nof", "name": {"surname": "Solo"}, "nationality": "Y"},
        {"driverId": 3, "driverRef": "emi", "name": {"forename": "Émile", "surname": "Ü"}, "nationality": "X"},
    ]
    _write(f"{raw}/{d}/drivers.json", _jsonl(drivers))
    _write(f"{raw}/{d}/results.json", _jsonl(results))
    stop = {"raceId": 10, "driverId": 1, "stop": 1, "lap": 12, "time": "15:20:00", "duration": "22.5",
            "milliseconds": 22500}
    # The first delivery repeats the stop exactly; later ones re-send it corrected.
    stops = [stop, stop] if d == D1 else [dict(stop, duration="21.9")]
    _write(f"{raw}/{d}/pit_stops.json", json.dumps(stops, indent=2))
    _write(f"{raw}/{d}/lap_times/part-1.csv", "10,1,1,1,1:30.000,90000\n10,1,1,1,1:31.000,91000\n10,3,2,1,1:32.000,92000\n")
    _write(f"{raw}/{d}/qualifying/q-1.json", json.dumps(qualifying, indent=1))


def _result(rid, race, driver, team, pos, pts, **kw):
    row = {"resultId": rid, "raceId": race, "driverId": driver, "constructorId": team, "position": pos,
           "positionText": str(pos) if pos else "R", "positionOrder": pos or 9, "points": pts,
           "time": "\\N", "statusId": 1}
    row.update(kw)
    return row


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    q1 = [{"qualifyId": 500, "raceId": 10, "driverId": 1, "constructorId": 100, "number": "\\N",
           "position": 1, "q1": "", "q2": "\\N", "q3": "\\N"}]
    r1 = [_result(1000, 10, 1, 100, 1, 25.0), _result(1001, 10, 3, 101, 2, 18.0),
          _result(1002, 10, 3, 101, 2, 99.0),  # the same finish again under a higher id
          _result(1003, 11, 1, 100, 1, 25.0), _result(1004, 11, 99, 100, 2, 18.0),  # unknown driver
          _result(1005, 11, 2, 101, None, 0.0)]  # a driver without forename
    _delivery(root, D1, r1, q1)
    q2 = [dict(q1[0], raceId=12)]
    r2 = [_result(1003, 11, 1, 100, 1, 26.5), _result(1006, 12, 3, 101, 1, 25.0), _result(1005, 11, 2, 101, None, 0.0)]
    _delivery(root, D2, r2, q2)
    _delivery(root, D3, [], [])
    return root


def _lake(spark, raw, workdir, prefix):
    return racing.open_lake(spark, raw, f"{workdir}/lake", f"{prefix}_{os.path.basename(workdir).replace('-', '_')}")


def _replay(lake, deliveries):
    for d in deliveries:
        racing.ingest_delivery(lake, d, "test feed", CLOCK)
        racing.refresh_presentation(lake, d, CLOCK)


def test_ingest_and_presentation(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    counts = {r.table_name: r.row_count for r in racing.ingest_delivery(lake, D1, "test feed", CLOCK).collect()}
    assert counts == {"circuits": 2, "races": 3, "constructors": 2, "drivers": 3, "results": 5,
                      "pit_stops": 2, "lap_times": 2, "qualifying": 1}
    circuits = spark.table(lake.processed_table("circuits"))
    assert rows(circuits, "circuit_id", "location", "altitude", "data_source") == [
        (1, "Town  ", None, "test feed"), (2, "Port", 12, "test feed")]
    races = {r.race_id: r for r in spark.table(lake.processed_table("races")).collect()}
    assert races[10].race_timestamp == dt.datetime(2020, 3, 1, 15, 0)
    assert races[11].race_timestamp is None and races[11].time == "\\N"
    assert races[12].race_timestamp is None and races[12].time == " 13:10:00"
    names = dict(rows(spark.table(lake.processed_table("drivers")), "driver_id", "name"))
    assert names == {1: "Ana Lo", 2: None, 3: "Émile Ü"}
    quali = spark.table(lake.processed_table("qualifying")).first()
    assert (quali.number, quali.q1, quali.q2) == ("\\N", "", "\\N")
    results = dict(rows(spark.table(lake.processed_table("results")), "result_id", "points"))
    assert 1002 not in results and results[1001] == 18.0

    racing.refresh_presentation(lake, D1, CLOCK)
    rr = spark.table(lake.presentation_table("race_results"))
    assert rr.where("driver_name IS NULL").count() == 1
    assert rr.where(F.col("race_id") == 11).where("driver_name = 'Ana Lo'").count() == 1
    assert rr.count() == 4  # the unknown driver's result drops out


def test_second_delivery_corrects_moves_and_keeps_untouched(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    _replay(lake, [D1, D2])
    results = dict(rows(spark.table(lake.processed_table("results")), "result_id", "points"))
    assert results[1003] == 26.5 and results[1006] == 25.0
    quali = rows(spark.table(lake.processed_table("qualifying")), "qualify_id", "race_id")
    assert quali == [(500, 12)]
    stops = rows(spark.table(lake.processed_table("pit_stops")), "race_id", "stop", "duration")
    assert stops == [(10, 1, "21.9"), (10, 1, "21.9")]
    rr = spark.table(lake.presentation_table("race_results"))
    # A NULL driver name never matches, so that row is inserted again.
    assert rr.where("driver_name IS NULL").count() == 2
    stored = rows(spark.table(lake.presentation_table("driver_standings")), "race_year", "driver_name", "total_points", "wins", "rank")
    assert (2020, "Ana Lo", 51.5, 2, 1) in stored and (2021, "Émile Ü", 25.0, 1, 1) in stored
    calc = rows(spark.table(lake.presentation_table("calculated_race_results")), "race_id", "driver_id", "points", "calculated_points")
    assert (11, 1, 26, 10) in calc
    counts = rows(racing.calculated_results_counts(lake))
    assert [c[0] for c in counts] == [D1, D2] and counts[0][2] <= counts[1][2]


def test_incremental_standings_equal_full_recompute(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    _replay(lake, [D1, D2, D3])
    stored = spark.table(lake.presentation_table("driver_standings")).where("driver_name IS NOT NULL")
    full = racing.driver_standings_rows(lake).where("driver_name IS NOT NULL")
    assert rows(stored, *full.columns) == rows(full)
    teams = spark.table(lake.presentation_table("constructor_standings"))
    assert rows(teams, "race_year", "team", "total_points", "wins", "rank") == rows(racing.constructor_standings_rows(lake))


def test_replaying_the_last_delivery_changes_only_load_times(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    _replay(lake, [D1, D2])
    cols = [c for c in spark.table(lake.processed_table("results")).columns if c != "ingestion_date"]
    before = rows(spark.table(lake.processed_table("results")), *cols)
    laps_before = spark.table(lake.processed_table("lap_times")).count()
    racing.ingest_delivery(lake, D2, "test feed", CLOCK + dt.timedelta(days=1))
    assert rows(spark.table(lake.processed_table("results")), *cols) == before
    assert spark.table(lake.processed_table("lap_times")).count() == laps_before
    # An empty delivery leaves the upserted tables as they were.
    racing.ingest_delivery(lake, D3, "test feed", CLOCK)
    assert rows(spark.table(lake.processed_table("results")), *cols) == before


def test_full_refresh_drops_earlier_rows(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    _replay(lake, [D1, D2])
    first = {r.table_name: r.row_count for r in racing.full_refresh(lake, "test feed", [D1, D2], CLOCK).collect()}
    second = {r.table_name: r.row_count for r in racing.full_refresh(lake, "test feed", [D1, D2], CLOCK).collect()}
    assert first == second and first["race_results"] == 6


def test_replay_loads_only_what_the_wanted_tables_need(spark, raw, workdir):
    def stored(lake):
        return {t.name for db in (lake.processed, lake.presentation) for t in spark.catalog.listTables(db)}

    whole = _lake(spark, raw, workdir, "r")
    _replay(whole, [D1, D2])
    wanted = {
        "circuits": {"circuits"},
        "qualifying": {"qualifying"},
        "driver_standings": {"circuits", "races", "constructors", "drivers", "results", "race_results", "driver_standings"},
        "calculated_race_results": {"races", "constructors", "drivers", "results", "calculated_race_results",
                                    "calculated_results_counts"},
    }
    for i, (table, needed) in enumerate(wanted.items()):
        lake = racing.open_lake(spark, raw, f"{workdir}/part{i}", f"{whole.prefix}_part{i}")
        racing.replay(lake, "test feed", [D1, D2], [table], CLOCK)
        assert stored(lake) == needed
        for name in needed:
            layer = "processed" if name in racing.PROCESSED_TABLES else "presentation"
            assert rows(racing.stored_table(lake, layer, name)) == rows(racing.stored_table(whole, layer, name))


def test_reports(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    _replay(lake, [D1, D2])
    assert rows(racing.deliveries_loaded(lake)) == [(D1,), (D2,)]
    assert racing.deliveries_in_results(lake) == [D1, D2]
    assert racing.season_race_count(lake, 2020).first()[0] == 2
    board = rows(racing.season_leaderboard(lake, [2020]))
    assert ("Ana Lo", 2020, 2, 51.5, 1) in board
    counts = racing.load_counts_by_race(lake).collect()
    assert [r.table_name for r in counts] == sorted(r.table_name for r in counts)
    res = [r.race_id for r in counts if r.table_name == "results"]
    assert res == sorted(res, reverse=True)
    for table in racing.RACE_PARTITIONED:  # the loads' own reports say the same
        reported = [tuple(r) for r in racing.rows_by_race(lake, table).collect()]
        assert reported == [(r.race_id, r.row_count) for r in counts if r.table_name == table]
    plan = racing.race_results_rows(lake, D2)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*race_id#\d+L? IN \(11,12\)", plan)


def test_delivery_filter_reaches_the_scan(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    _replay(lake, [D1])
    plan = racing.race_results_rows(lake, D1)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-21)" in plan
    assert "BatchEvalPython" not in plan


def test_season_recompute_reads_only_touched_partitions(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    _replay(lake, [D1, D2])
    plan = racing.driver_standings_rows(lake, D2)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruningexpression(race_id" in plan


def test_presentation_steps_share_what_was_read(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    _replay(lake, [D1, D2])
    results = racing.presentation_results(lake).select(*racing.STANDINGS_COLUMNS).persist()
    finishes = racing.delivery_finishes(lake, D2).persist()
    shared = [
        (racing.driver_standings_rows(lake, D2, results), racing.driver_standings_rows(lake, D2)),
        (racing.constructor_standings_rows(lake, D2, results), racing.constructor_standings_rows(lake, D2)),
        (racing.calculated_source(lake, D2, finishes), racing.calculated_source(lake, D2)),
    ]
    for given, read in shared:
        plan = given._jdf.queryExecution().optimizedPlan().toString()
        assert "InMemoryRelation" in plan and "Relation spark_catalog" not in plan.split("InMemoryRelation")[0]
        assert rows(given) == rows(read) != []
    results.unpersist()
    finishes.unpersist()


def test_sizes_and_seasons_come_from_the_load_reports(spark, raw, workdir):
    lake = _lake(spark, raw, workdir, "r")
    _replay(lake, [D1, D2])
    name = lake.processed_table("results")
    spark.sparkContext.setJobGroup("sizes", "sizes of tables")
    try:
        sizes = racing.table_sizes(lake, [("results", name)])
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("sizes")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not jobs  # no race partition was opened
    assert rows(sizes) == [("results", spark.table(name).count())]


def test_delivery_load_stops_at_the_first_failed_feed(spark, raw, workdir, tmp_path):
    import shutil

    broken = str(tmp_path / "raw")
    shutil.copytree(raw, broken)
    os.remove(f"{broken}/{D1}/pit_stops.json")  # a delivery without its pit stop feed
    lake = _lake(spark, broken, workdir, "r")
    with pytest.raises(racing.DeliveryLoadError, match="pit_stops"):
        racing.ingest_delivery(lake, D1, "test feed", CLOCK)
    assert spark.catalog.tableExists(lake.processed_table("results"))
    assert not spark.catalog.tableExists(lake.processed_table("lap_times"))
