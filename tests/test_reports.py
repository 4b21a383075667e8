"""Racing and sales reports on small rows whose results can be told by hand."""

import datetime as dt
import shutil
from dataclasses import replace
from decimal import Decimal

from conftest import rows
from pyspark.sql import DataFrame
from strata.operators import standings
from strata.plans import racing_reports, sales

SALES = "sales_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, amount DECIMAL(12,2), sale_timestamp TIMESTAMP"


def test_pace_reads_the_last_delivered_time_of_each_lap(spark):
    laps = spark.createDataFrame(
        [
            ("d1", 1, 7, 1, "1:00.000"),
            ("d2", 1, 7, 1, "1:30.000"),
            ("d2", 1, 7, 1, "1:20.000"),
            ("d1", 1, 7, 2, "1:10.500"),
            ("d1", 1, 7, 3, " 1:05.000"),
            ("d1", 1, 7, 4, "1:60.000"),
            ("d1", 1, 8, 1, "1:05.000\n"),
            ("d1", None, 8, 1, "1:05.000"),
        ],
        "file_date STRING, raceId BIGINT, driverId BIGINT, lap INT, time STRING",
    )
    assert rows(racing_reports.pace(laps)) == [(1, 7, 4, 70500, 75250.0), (1, 8, 1, None, None)]


def test_stops_take_the_longest_duration_of_the_last_delivery(spark):
    stops = spark.createDataFrame(
        [("d1", 1, 7, 1, "99.000"), ("d2", 1, 7, 1, "23.456"), ("d2", 1, 7, 1, "1:02.003"), ("d2", 1, 7, 2, "?")],
        "file_date STRING, raceId BIGINT, driverId BIGINT, stop INT, duration STRING",
    )
    assert rows(racing_reports.stops_made(stops)) == [(1, 7, 1, 62003), (1, 7, 2, None)]


def test_corrections_compare_with_the_latest_earlier_delivery(spark):
    log = spark.createDataFrame(
        [
            (1, 7, "d1", 1, 25.0), (1, 7, "d2", 1, 25.0), (1, 7, "d3", 2, 18.0),
            (1, None, "d1", None, 0.0), (1, None, "d3", 9, 0.0), (2, 7, "d2", 1, 25.0),
        ],
        "race_id BIGINT, driver_id BIGINT, file_date STRING, position INT, points DOUBLE",
    )
    assert rows(racing_reports.result_corrections(log)) == [
        (1, None, "d3", None, 9, 0.0, 0.0), (1, 7, "d3", 1, 2, 25.0, 18.0),
    ]


def test_progression_keeps_totals_of_absent_drivers_and_ends_at_the_standings(spark):
    results = spark.createDataFrame(
        [
            (2020, 5, "Ann", None, 25.0, 1), (2020, 5, "Bo", "X", 18.0, 2),
            (2020, 3, "Bo", "X", 25.0, 1), (2020, 3, None, "X", None, None), (2021, 9, "Bo", "X", 1.0, 10),
        ],
        "race_year INT, race_id BIGINT, driver_name STRING, driver_nationality STRING, points DOUBLE, position INT",
    )
    day = dt.date(2020, 5, 1)
    races = spark.createDataFrame(
        [(2020, 5, day), (2020, 3, day + dt.timedelta(7)), (2020, 4, day), (2021, 9, None)],
        "race_year INT, race_id BIGINT, date DATE",
    )
    found = racing_reports.championship_progression(results, races)
    assert rows(found.where("race_year = 2020")) == [
        (2020, 3, 2, None, "X", None, 0, 3), (2020, 3, 2, "Ann", None, 25.0, 1, 2), (2020, 3, 2, "Bo", "X", 43.0, 1, 1),
        (2020, 5, 1, "Ann", None, 25.0, 1, 1), (2020, 5, 1, "Bo", "X", 18.0, 0, 2),
    ]
    last = found.where("race_id IN (3, 9)").drop("race_id", "race_number")
    assert rows(last) == rows(standings.standings(results, "race_year", ["driver_name", "driver_nationality"]))


def _sale(number, quantity, amount, day):
    return number, 1, 1, quantity, Decimal(amount) if amount else None, dt.datetime(2024, 1, day)


def _deliver(spark, folder, name, data):
    spark.createDataFrame(data, SALES).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_another_source_rebuilds_the_staged_sales(spark, workdir):
    _deliver(spark, workdir, "sales_east", [_sale(1, 1, "5.00", 9), _sale(2, 1, "5.00", 1)])
    _deliver(spark, workdir, "sales_west", [_sale(1, 7, "5.00", 2), _sale(2, 8, "5.00", 2)])
    lake = sales.open_lake(spark, f"{workdir}/lake", sales.sources_in_folder(workdir))
    for flow, expected in ((replace(lake, sales_sources=("sales_east",)), [(1, 1), (2, 1)]), (lake, [(1, 1), (2, 8)])):
        sales.stage_sales(flow)
        assert rows(sales.fact_sales(flow), "sales_id", "quantity") == expected


def test_missing_references_look_at_their_own_delivery_only(spark, workdir):
    ids = {"races": "raceId", "drivers": "driverId", "constructors": "constructorId", "circuits": "circuitId"}
    held = {"races": [("d1", 1, 5), ("d1", 1, 5), ("d2", 2, None)], "drivers": [("d1", 7), ("d2", 7)], "constructors": [("d1", 3)], "circuits": [("d1", 5)]}
    for name, key in ids.items():
        schema = f"file_date STRING, {key} BIGINT" + (", circuitId BIGINT" if name == "races" else "")
        spark.createDataFrame(held[name], schema).write.parquet(f"{workdir}/{name}.parquet")
    finishes = [("d1", 1, 7, 3), ("d1", 2, 7, 3), ("d1", 2, 7, 4), ("d2", 2, None, 3)]
    for name in ("results", "qualifying", "pit_stops", "lap_times"):
        rows_in = finishes if name == "results" else []
        spark.createDataFrame(rows_in, "file_date STRING, raceId BIGINT, driverId BIGINT, constructorId BIGINT").write.parquet(f"{workdir}/{name}.parquet")
    found = racing_reports.missing_references(spark, workdir)
    assert rows(found) == rows(spark.createDataFrame([
        ("d1", "results", "raceId", 2, 2), ("d1", "results", "constructorId", 4, 1), ("d2", "results", "driverId", None, 1),
        ("d2", "results", "constructorId", 3, 1), ("d2", "races", "circuitId", None, 1),
    ], found.schema))
