import datetime as dt

from pyspark.sql import functions as F

from strata.functions import scalars


def test_wall_clock_is_strict_and_utc(spark):
    # Made-up race start times, including malformed ones.
    df = spark.createDataFrame(
        [(dt.date(2021, 3, 28), t) for t in
         ["15:00:00", "\\N", "", "14:00", "25:70:00", " 13:10:00", "13:10:00 ", "TBC", None]]
        + [(None, "15:00:00")],
        "d date, t string",
    )
    got = [r[0] for r in df.select(scalars.wall_clock_utc("d", "t")).collect()]
    assert got[0] == dt.datetime(2021, 3, 28, 15, 0)
    assert got[1:] == [None] * 9


def test_wall_clock_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 28), "15:00:00")], "d date, t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        epoch = df.select(scalars.wall_clock_utc("d", "t").cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2021, 3, 28, 15, tzinfo=dt.timezone.utc).timestamp())


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ana", "Lo"), (None, "Lo"), ("Ana", None), ("", "Lo")], "f string, s string")
    assert [r[0] for r in df.select(scalars.full_name("f", "s")).collect()] == ["Ana Lo", None, None, " Lo"]


def test_upper_uses_full_unicode_mapping(spark):
    df = spark.createDataFrame([("straße",), ("  éa ",)], "s string")
    assert [r[0] for r in df.select(scalars.upper_text("s")).collect()] == ["STRASSE", "  ÉA "]


def test_truncation_toward_zero(spark):
    df = spark.createDataFrame([("19.99",), ("-0.5",), ("12.5",), (None,)], "p string").select(
        F.col("p").cast("decimal(12,2)").alias("p")
    )
    assert [r[0] for r in df.select(scalars.truncate_to_int("p")).collect()] == [19, 0, 12, None]


def test_miles_to_km_single_precision(spark):
    df = spark.createDataFrame([(1.0,), (None,), (100.0,)], "m double")
    out = df.select(scalars.miles_to_km("m").alias("km"))
    assert dict(out.dtypes)["km"] == "float"
    got = [r[0] for r in out.collect()]
    assert abs(got[0] - 1.60934) < 1e-6 and got[1] is None and abs(got[2] - 160.934) < 1e-3


def test_line_total_is_exact_decimal(spark):
    df = spark.createDataFrame([(3, "19.99"), (2, None)], "q int, a string").select(
        "q", F.col("a").cast("decimal(12,2)").alias("a")
    )
    out = df.select(scalars.line_total("q", "a").alias("t"))
    assert dict(out.dtypes)["t"] == "decimal(23,2)"
    assert [str(r[0]) if r[0] is not None else None for r in out.collect()] == ["59.97", None]
