"""Lap charts, stints, teammates and snapshot changes on rows told by hand."""

from conftest import rows
from strata.plans import race_analysis

LAPS = "file_date STRING, raceId BIGINT, driverId BIGINT, lap INT, time STRING"
STOPS = "file_date STRING, raceId BIGINT, driverId BIGINT, stop INT, lap INT"


def test_chart_leaves_out_drivers_from_their_first_unknown_lap_on(spark):
    laps = [
        ("d", 1, 7, 1, "1:00.000"), ("d", 1, 8, 1, "1:00.000"), ("d", 1, 9, 1, "1:01.000"), ("d", 1, 6, 1, "?"), ("d", 1, 7, 0, "0:01.000"),
        ("d", 1, 7, 2, "1:00.500"), ("d", 1, 8, 3, "1:00.000"), ("d", 1, 9, 2, "0:59.000"), ("d", 1, 6, 2, "1:00.000"),
    ]
    assert rows(race_analysis.chart_of_laps(spark.createDataFrame(laps, LAPS))) == rows(spark.createDataFrame([
        (1, 7, 1, 60000, 1, 0, None), (1, 8, 1, 60000, 1, 0, None), (1, 9, 1, 61000, 3, 1000, 1000), (1, 6, 1, None, None, None, None),
        (1, 9, 2, 120000, 1, 0, None), (1, 7, 2, 120500, 2, 500, 500), (1, 6, 2, None, None, None, None), (1, 8, 3, None, None, None, None),
    ], "race_id BIGINT, driver_id BIGINT, lap INT, elapsed_ms BIGINT, place INT, gap_to_leader_ms BIGINT, gap_ahead_ms BIGINT"))


def test_stints_end_with_a_stop_and_leave_its_slow_laps_out(spark):
    times = {1: "1:00.000", 2: "1:00.100", 3: "1:00.300", 4: "1:20.000", 5: "1:25.000", 6: "1:01.000", 7: "?"}
    laps = [("d", 1, 7, lap, time) for lap, time in times.items()] + [("d", 1, 8, 1, "1:00.000"), ("d", 2, 7, 1, "1:00.000")]
    stops = [("c", 1, 7, 1, 9), ("d", 1, 7, 1, 3), ("d", 1, 7, 1, 4), ("d", 1, 7, 2, None), ("d", 1, 7, None, 2)]
    found = race_analysis.stints(spark.createDataFrame(laps, LAPS), spark.createDataFrame(stops, STOPS))
    assert rows(found) == rows(spark.createDataFrame([
        (1, 7, 1, 1, 4, 4, 180400 / 3, 150.0), (1, 7, 2, 5, 7, 3, 61000.0, None), (1, 8, 1, 1, 1, 1, 60000.0, None),
    ], found.schema))


def test_each_pair_of_teammates_is_compared_in_shared_races_only(spark):
    results = spark.createDataFrame(
        [(1, 1, 7, 3, 1, 1, 25.0), (2, 1, 8, 3, 2, 2, 18.0), (9, 1, 8, 3, 1, 1, 99.0), (3, 2, 7, 3, 1, None, None), (4, 2, 8, 3, 1, 5, 10.0),
         (5, 3, 7, 3, 1, 1, 25.0), (6, 3, 8, None, 1, 2, 18.0)],
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, grid INT, position INT, points DOUBLE",
    )
    qualifying = spark.createDataFrame(
        [(1, 7, 4, None, None, None), (1, 8, 3, None, None, None), (2, 7, 1, None, None, None)],
        "race_id BIGINT, driver_id BIGINT, position INT, q1 STRING, q2 STRING, q3 STRING",
    )
    races = spark.createDataFrame([(1, 2020), (1, 2019), (2, 2020), (3, 2020)], "race_id BIGINT, race_year INT")
    assert rows(race_analysis.teammate_duels(results, qualifying, races)) == [(2020, 3, 7, 8, 2, 1, 0, 0, 1, 25.0, 28.0)]


def test_snapshot_changes_name_the_columns_that_differ(spark):
    snapshot = spark.createDataFrame(
        [
            ("d1", 1, ("A", "B"), "x"), ("d1", 2, None, None), ("d1", 3, ("C", None), "y"), ("d1", None, None, "z"),
            ("d2", 1, ("A", "C"), "x "), ("d2", 1, ("A", "B"), "w"), ("d2", 2, None, None), ("d3", 2, None, None), ("d3", 3, None, "y"), ("d3", 1, ("A", "C"), "x "),
        ],
        "file_date STRING, driverId BIGINT, name STRUCT<forename STRING, surname STRING>, url STRING",
    )
    assert rows(race_analysis.changes_of_snapshot(snapshot, "driverId")) == [
        (1, "d2", "changed", ["name", "url"]), (3, "d2", "removed", []), (3, "d3", "added", []),
    ]
