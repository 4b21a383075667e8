import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import rows
from strata.operators import quality, standings
from strata.plans import sales


def test_rules_drop_null_and_negative_prices(spark):
    df = spark.createDataFrame(
        [(1, "a", Decimal("0")), (2, "b", Decimal("-1")), (3, "c", None), (4, "d", Decimal("-0.50")),
         (None, "e", Decimal("1")), (6, None, Decimal("1"))],
        "product_id bigint, product_name string, price decimal(12,2)",
    )
    kept = quality.expect_or_drop(df, sales.PRODUCT_RULES)
    assert [r[0] for r in kept.collect()] == [1]
    report = {r.rule: tuple(r)[2:] for r in quality.rule_metrics(df, "products_staged", sales.PRODUCT_RULES).collect()}
    assert report == {"rule1": (6, 1, 5), "rule2": (6, 1, 5), "rule3": (6, 3, 5)}


def test_standings_ties_share_rank_and_wins_break_them(spark):
    # Made-up finishes: (driver, position, points).
    df = spark.createDataFrame(
        [("A", 1, 25.0), ("A", None, 0.0), ("B", 3, 15.0), ("B", 5, 10.0), ("C", 5, 10.0),
         ("C", 3, 15.0), ("D", 2, 18.0)],
        "driver_name string, position int, points double",
    ).withColumn("race_year", F.lit(2020))
    by_points = standings.rank_within(
        standings.totals_and_wins(df, ["race_year", "driver_name"]), "race_year",
        [F.desc("total_points")],
    )
    assert rows(by_points, "driver_name", "total_points", "wins", "rank") == [
        ("A", 25.0, 1, 1), ("B", 25.0, 0, 1), ("C", 25.0, 0, 1), ("D", 18.0, 0, 4)
    ]
    ranked = standings.standings(df, "race_year", ["driver_name"])
    assert rows(ranked, "driver_name", "rank") == [("A", 1), ("B", 2), ("C", 2), ("D", 4)]
