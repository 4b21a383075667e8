import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import rows
from strata.operators import cdc
from strata.streaming import flows

T0 = dt.datetime(2024, 1, 1)


def ts(n):
    return T0 + dt.timedelta(hours=n)


CUST = "customer_id bigint, customer_name string, region string, last_updated timestamp"


def test_late_change_splits_the_interval(spark):
    changes = spark.createDataFrame([(1, "A", "East", ts(1)), (1, "A", "East", ts(3)), (1, "A", "West", ts(2))], CUST)
    tracked = cdc.scd2(changes, ["customer_id"], "last_updated", track=["region"])
    assert rows(tracked, "region", "valid_from", "valid_to") == [
        ("East", ts(1), ts(2)), ("East", ts(3), None), ("West", ts(2), ts(3))
    ]
    full = cdc.scd2(changes, ["customer_id"], "last_updated")
    assert rows(full, "region", "valid_from", "valid_to") == [
        ("East", ts(1), ts(2)), ("East", ts(3), None), ("West", ts(2), ts(3))
    ]


def test_type1_latest_wins_and_nulls_overwrite(spark):
    changes = spark.createDataFrame(
        [(1, "A", "East", ts(2)), (1, None, "West", ts(3)), (1, "Z", "North", ts(1)),
         (2, "B", "South", ts(5)), (2, "C", "South", ts(5))],  # a tie: the greater row wins
        CUST,
    )
    out = cdc.scd1(changes, ["customer_id"], "last_updated")
    assert rows(out) == [(1, None, "West", ts(3)), (2, "C", "South", ts(5))]


def test_null_sequence_is_an_error(spark):
    changes = spark.createDataFrame([(1, "A", "East", None)], CUST)
    with pytest.raises(Exception, match="NULL last_updated"):
        cdc.scd1(changes, ["customer_id"], "last_updated").collect()


def test_ignore_null_updates_keeps_previous_values(spark):
    changes = spark.createDataFrame(
        [(1, "A", "East", ts(1)), (1, None, "West", ts(2)), (1, "B", None, ts(3))], CUST
    )
    out = cdc.scd1(changes, ["customer_id"], "last_updated", ignore_null_updates=True)
    assert rows(out) == [(1, "B", "West", ts(3))]


def test_deletes_apply_in_change_order(spark):
    is_delete = F.col("region") == "Central"
    changes = spark.createDataFrame(
        [(1, "A", "East", ts(1)), (1, "-", "Central", ts(3)), (1, "A", "West", ts(2)),
         (2, "B", "East", ts(1)), (2, "-", "Central", ts(2)), (2, "B", "North", ts(4))],
        CUST,
    )
    current = cdc.scd1(changes, ["customer_id"], "last_updated", deletes=is_delete)
    assert rows(current) == [(2, "B", "North", ts(4))]
    hist = cdc.scd2(changes, ["customer_id"], "last_updated", deletes=is_delete)
    assert rows(hist, "customer_id", "region", "valid_from", "valid_to") == [
        (1, "East", ts(1), ts(2)), (1, "West", ts(2), ts(3)),
        (2, "East", ts(1), ts(2)), (2, "North", ts(4), None),
    ]


def test_truncates_discard_earlier_changes_of_every_key(spark):
    schema = "product_id bigint, product_name string, price int, last_updated timestamp"
    changes = spark.createDataFrame(
        [(1, "a", 5, ts(1)), (2, "b", 6, ts(2)), (3, "c", 0, ts(3)), (1, "a", 7, ts(4))], schema
    )
    out = cdc.scd1(changes, ["product_id"], "last_updated", truncates=F.col("price") == 0)
    assert rows(out) == [(1, "a", 7, ts(4))]


def test_column_subset_still_breaks_ties_by_all_columns(spark):
    changes = spark.createDataFrame([(1, "A", "East", ts(1)), (1, "B", "West", ts(1))], CUST)
    out = cdc.scd1(changes, ["customer_id"], "last_updated", columns=["region", "last_updated"])
    assert out.columns == ["customer_id", "region", "last_updated"]
    assert rows(out) == [(1, "West", ts(1))]


def _fold(spark, workdir, batches, scd_type):
    target = flows.ChangeTarget("t", f"{workdir}/target", ("customer_id",), "last_updated", scd_type, 4)
    for b in batches:
        flows.apply_changes_batch(spark, target, spark.createDataFrame(b, CUST), f"{workdir}/staging")
    return target.read(spark)


@pytest.mark.parametrize("scd_type", [1, 2])
def test_result_does_not_depend_on_batch_split_or_order(spark, workdir, scd_type):
    rng = random.Random(7)
    changes = [
        (rng.randint(1, 6), rng.choice(["Ann", "Bo", None]), rng.choice(["East", "West", "east "]),
         ts(rng.randint(0, 8)))
        for _ in range(40)
    ]
    whole = _fold(spark, f"{workdir}/a", [changes], scd_type)
    shuffled = changes[:]
    rng.shuffle(shuffled)
    split = [shuffled[:7], shuffled[7:8], shuffled[8:30], shuffled[30:], shuffled[:5]]  # last one replayed
    pieces = _fold(spark, f"{workdir}/b", split, scd_type)
    assert rows(whole) == rows(pieces)
    direct = (cdc.latest_per_key if scd_type == 1 else cdc.scd2)(
        spark.createDataFrame(changes, CUST), ["customer_id"], "last_updated"
    )
    assert rows(direct) == rows(whole)


def test_new_keys_are_appended_without_rewriting_stored_files(spark, workdir):
    import glob
    import os

    target = flows.ChangeTarget("t", f"{workdir}/target", ("customer_id",), "last_updated", 1, 2)
    first = spark.createDataFrame([(k, "A", "East", ts(1)) for k in range(1, 9)], CUST)
    flows.apply_changes_batch(spark, target, first, f"{workdir}/staging")
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{workdir}/target/*/*.parquet")}
    fresh = spark.createDataFrame([(k, "B", "West", ts(2)) for k in range(9, 13)], CUST)
    flows.apply_changes_batch(spark, target, fresh, f"{workdir}/staging")
    assert all(os.path.getmtime(f) == m for f, m in before.items())
    assert target.read(spark).count() == 12
    flows.apply_changes_batch(spark, target, fresh, f"{workdir}/staging")  # the same batch again
    assert rows(target.read(spark)) == rows(cdc.latest_per_key(first.unionByName(fresh), ["customer_id"], "last_updated"))


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


@pytest.mark.parametrize("scd_type", [0, 1, 2])
def test_first_load_moves_changes_once_to_their_bucket(spark, monkeypatch, scd_type):
    monkeypatch.setattr(flows, "TASK_ROWS", 50)  # several tasks a bucket
    target = flows.ChangeTarget("t", "unused", ("customer_id",), "last_updated", scd_type, 4)
    changes = [(k % 400, f"N{k}", "East", ts(k % 7)) for k in range(1000)]
    even = spark.createDataFrame(changes, CUST)
    found = flows._first_rows(target, even, 4)
    assert _exchanges(found) == 1
    assert rows(found.drop("_bucket")) == rows(target.fold(even))
    # One customer with most of the changes: combined before the exchange.
    often = spark.createDataFrame(changes + [(1, f"M{k}", "West", ts(k % 9)) for k in range(3000)], CUST)
    found = flows._first_rows(target, often, 4)
    assert _exchanges(found) > 1
    assert rows(found.drop("_bucket")) == rows(target.fold(often))


def test_changes_carry_each_column_once(spark):
    changes = spark.createDataFrame([(1, "a", "East", ts(1))], CUST)
    best = cdc.latest_per_key(changes, ["customer_id"], "last_updated")
    plan = best._jdf.queryExecution().optimizedPlan().toString()
    assert "_r0" not in plan and "_r1" not in plan


def test_history_options_are_combined_or_refused(spark):
    changes = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "y", 2), (1, "b", "y", 3)], "id int, region string, name string, at int")
    found = cdc.scd2(changes, ["id"], "at", track_except=["name"], columns=["region"])
    assert found.columns == ["id", "region", "valid_from", "valid_to"]
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1, 3), (1, "b", 3, None)]
    with pytest.raises(ValueError):
        cdc.scd2(changes, ["id"], "at", track=["region"], deletes=F.col("at") == 2)
    with pytest.raises(ValueError):
        cdc.scd1(changes, ["id"], "at", ignore_null_updates=True, deletes=F.col("at") == 2)


@pytest.mark.parametrize("options", [{"track": ("region",)}, {"track_except": ("customer_name",), "except_columns": ("customer_name",)}])
def test_tracked_history_does_not_depend_on_batches(spark, workdir, options):
    """Late changes split a collapsed version; the stored history equals one computed from all changes."""
    rng = random.Random(3)
    changes = [(rng.randint(1, 5), rng.choice(["Ann", "Bo", None]), rng.choice(["East", "West"]), ts(rng.randint(0, 9))) for _ in range(50)]
    changes += [(9, "a", "East", ts(1)), (9, "b", "East", ts(5)), (9, "c", "West", ts(3))]
    target = flows.ChangeTarget("t", f"{workdir}/target", ("customer_id",), "last_updated", 2, 4, **options)
    for batch in [changes[:20], changes[20:21], changes[21:52], changes[21:52], [], changes[52:], changes[:5]]:
        flows.apply_changes_batch(spark, target, spark.createDataFrame(batch, CUST), f"{workdir}/staging")
    whole = cdc.scd2(spark.createDataFrame(changes, CUST), ["customer_id"], "last_updated", **target.options)
    assert rows(target.read(spark)) == rows(whole)
    late = target.read(spark).where("customer_id = 9")
    assert rows(late, "region", "valid_from", "valid_to") == [("East", ts(1), ts(3)), ("East", ts(5), None), ("West", ts(3), ts(5))]


def test_growing_target_gets_more_buckets_with_few_files(spark, workdir):
    import glob

    target = flows.ChangeTarget("t", f"{workdir}/target", ("customer_id",), "last_updated", 1, 2, bucket_bytes=20_000)
    batch = lambda low, high: spark.range(low, high, 1, 16).selectExpr(
        "id as customer_id", "sha2(cast(id as string), 256) as customer_name", "'East' as region", "timestamp_seconds(id) as last_updated"
    )
    for low, high in ((0, 100), (100, 10_000), (9_000, 9_500), (10_000, 10_010)):
        flows.apply_changes_batch(spark, target, batch(low, high), f"{workdir}/staging")
    folder, buckets = target.layout(spark)
    sizes = [sum(map(os.path.getsize, glob.glob(f"{b}/*.parquet"))) for b in glob.glob(f"{folder}/_bucket=*")]
    assert buckets >= 16 and len(sizes) == buckets and max(sizes) < 3 * 20_000
    assert len(glob.glob(f"{folder}/*/*.parquet")) <= 3 * buckets
    assert target.read(spark).count() == target.read(spark).select("customer_id").distinct().count() == 10_010
