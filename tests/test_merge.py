import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows
from strata.operators import merge
from strata.plans import racing
from strata.sources import tables

SCHEMA = "k bigint, v string, p int"


def _db(spark, workdir, name="m"):
    db = f"{name}_{os.path.basename(workdir).replace('-', '_')}"
    tables.create_layer(spark, db, f"{workdir}/db")
    return db


def _files(workdir, table, part):
    return sorted(glob.glob(f"{workdir}/db/{table}/{part}/*.parquet"))


def test_upsert_creates_updates_and_inserts(spark, workdir):
    db = _db(spark, workdir)
    t, staging = f"{db}.t", f"{workdir}/staging"
    first = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 2), (None, "n", 2)], SCHEMA)
    assert merge.upsert_table(spark, t, first, ["k", "p"], staging_root=staging, partition_col="p").created
    second = spark.createDataFrame([(1, "A", 1), (3, "c", 3), (None, "n", 2)], SCHEMA)
    res = merge.upsert_table(spark, t, second, ["k", "p"], staging_root=staging, partition_col="p")
    # Both stored copies of key 1 take the new value; the NULL key never matches.
    assert rows(spark.table(t), "k", "v", "p") == [
        (None, "n", 2), (None, "n", 2), (1, "A", 1), (1, "A", 1), (2, "b", 2), (3, "c", 3)
    ]
    assert (res.rows_inserted, res.rows_updated) == (2, 2)


def test_ambiguous_match_fails_and_changes_nothing(spark, workdir):
    db = _db(spark, workdir)
    t, staging = f"{db}.t", f"{workdir}/staging"
    merge.upsert_table(spark, t, spark.createDataFrame([(1, "a", 1)], SCHEMA), ["k"],
                       staging_root=staging, partition_col="p")
    clash = spark.createDataFrame([(1, "x", 1), (1, "y", 1)], SCHEMA)
    with pytest.raises(merge.MergeConflictError):
        merge.upsert_table(spark, t, clash, ["k"], staging_root=staging, partition_col="p")
    assert rows(spark.table(t), "k", "v", "p") == [(1, "a", 1)]
    # Repeats that match nothing are all inserted.
    fresh = spark.createDataFrame([(5, "x", 1), (5, "x", 1)], SCHEMA)
    merge.upsert_table(spark, t, fresh, ["k"], staging_root=staging, partition_col="p")
    assert spark.table(t).where("k = 5").count() == 2


def test_row_moves_partition_when_key_omits_it(spark, workdir):
    db = _db(spark, workdir)
    t, staging = f"{db}.t", f"{workdir}/staging"
    merge.upsert_table(spark, t, spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA), ["k"],
                       staging_root=staging, partition_col="p")
    merge.upsert_table(spark, t, spark.createDataFrame([(1, "a", 3)], SCHEMA), ["k"],
                       staging_root=staging, partition_col="p")
    assert rows(spark.table(t), "k", "v", "p") == [(1, "a", 3), (2, "b", 2)]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {t}").collect()] == ["p=2", "p=3"]


def test_untouched_partitions_keep_their_files(spark, workdir):
    db = _db(spark, workdir)
    t, staging = f"{db}.t", f"{workdir}/staging"
    merge.upsert_table(spark, t, spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA), ["k", "p"],
                       staging_root=staging, partition_col="p")
    before = _files(workdir, "t", "p=1")
    stamp = [os.path.getmtime(f) for f in before]
    merge.upsert_table(spark, t, spark.createDataFrame([(2, "B", 2)], SCHEMA), ["k", "p"],
                       staging_root=staging, partition_col="p")
    assert _files(workdir, "t", "p=1") == before
    assert [os.path.getmtime(f) for f in before] == stamp


def test_empty_source_leaves_table_unchanged(spark, workdir):
    db = _db(spark, workdir)
    t, staging = f"{db}.t", f"{workdir}/staging"
    merge.upsert_table(spark, t, spark.createDataFrame([(1, "a", 1)], SCHEMA), ["k", "p"],
                       staging_root=staging, partition_col="p")
    merge.upsert_table(spark, t, spark.createDataFrame([], SCHEMA), ["k", "p"],
                       staging_root=staging, partition_col="p")
    assert rows(spark.table(t), "k", "v", "p") == [(1, "a", 1)]


def test_interrupted_rewrite_is_finished_before_the_next_read(spark, workdir):
    db = _db(spark, workdir)
    t, staging = f"{db}.t", f"{workdir}/staging"
    merge.upsert_table(spark, t, spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA), ["k", "p"],
                       staging_root=staging, partition_col="p")

    def stop(_manifest):
        raise RuntimeError("stopped after staging")

    with pytest.raises(RuntimeError):
        merge.upsert_table(spark, t, spark.createDataFrame([(1, "A", 1)], SCHEMA), ["k", "p"],
                           staging_root=staging, partition_col="p", before_apply=stop)
    # The next run finishes the staged rewrite first; no key of the partition is lost.
    merge.upsert_table(spark, t, spark.createDataFrame([(3, "c", 1)], SCHEMA), ["k", "p"],
                       staging_root=staging, partition_col="p")
    assert rows(spark.table(t), "k", "v", "p") == [(1, "A", 1), (2, "b", 1), (3, "c", 1)]


def test_three_day_merge_and_load_history(spark, workdir):
    db = _db(spark, workdir)
    drivers = spark.createDataFrame(
        [(i, dt.date(1990, 1, i), (f"fn{i}ß", f"sn{i}")) for i in range(1, 21)],
        "driverId bigint, dob date, name struct<forename:string, surname:string>",
    )
    day = dt.date(2021, 3, 28)
    out = racing.three_day_merge(spark, drivers, f"{db}.dm", f"{db}.dm_hist", f"{workdir}/staging", [day + dt.timedelta(i) for i in range(3)])
    got = {r.driverId: r for r in out.collect()}
    assert len(got) == 20
    assert all(r.forename == r.forename.upper() and "SS" in r.forename for r in got.values())
    assert [got[i].createdDate for i in (1, 11, 16)] == [day, day + dt.timedelta(1), day + dt.timedelta(2)]
    assert [got[i].updatedDate for i in (1, 6, 11, 16)] == [day + dt.timedelta(2), day + dt.timedelta(1), None, None]
    assert spark.table("drivers_day2").count() == 10  # the batches are views, too
    hist = rows(merge.load_history(spark, f"{db}.dm_hist"))
    assert hist == [(1, "MERGE", 10, 0), (2, "MERGE", 5, 5), (3, "MERGE", 5, 5)]


def test_update_in_place_and_by_path(spark, workdir):
    db = _db(spark, workdir)
    df = spark.createDataFrame([(1, 1, 25.0), (2, 10, 1.0), (3, 11, 0.0), (4, None, 0.0)],
                               "id int, position int, points double")
    out = racing.rescore_top_ten(spark, df, f"{db}.r", f"{workdir}/staging")
    assert rows(out) == [(1, 1, 10.0), (2, 10, 1.0), (3, 11, 0.0), (4, None, 0.0)]
    out = racing.reverse_top_ten_positions(spark, df, f"{workdir}/by_path", f"{workdir}/staging")
    assert rows(out, "id", "position") == [(1, 20), (2, 11), (3, 11), (4, None)]


def test_replace_partitions_keeps_others(spark, workdir):
    db = _db(spark, workdir)
    t = f"{db}.rp"
    tables.replace_partitions(spark, spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA), t, "p")
    tables.replace_partitions(spark, spark.createDataFrame([(3, "c", 2)], SCHEMA), t, "p")
    assert rows(spark.table(t), "k", "v", "p") == [(1, "a", 1), (3, "c", 2)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"


def test_column_wise_merge_keeps_unlisted_columns(spark, workdir):
    db = _db(spark, workdir)
    t = f"{db}.cw"
    tables.typed_table(spark, t, "k bigint, a int, b string, created date, updated date")
    src1 = spark.createDataFrame([(1, 10.0, "x")], "k bigint, a double, b string")
    ins = {"k": F.col("src.k"), "a": F.col("src.a"), "b": F.col("src.b"), "created": F.lit(dt.date(2021, 1, 1))}
    upd = {"a": F.col("src.a"), "updated": F.lit(dt.date(2021, 1, 2))}
    merge.upsert_table(spark, t, src1, ["k"], staging_root=f"{workdir}/s", update=upd, insert=ins)
    src2 = spark.createDataFrame([(1, 12.9, "y")], "k bigint, a double, b string")
    merge.upsert_table(spark, t, src2, ["k"], staging_root=f"{workdir}/s", update=upd, insert=ins)
    # a is truncated to the target's INT; b keeps its stored value.
    assert rows(spark.table(t)) == [(1, 12, "x", dt.date(2021, 1, 1), dt.date(2021, 1, 2))]


def test_external_table_reads_the_stored_files(spark, workdir):
    db = _db(spark, workdir)
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, None, None)], SCHEMA)
    by_name, by_path, managed = racing.results_external_table(
        spark, df, f"{db}.managed", f"{db}.ext", f"{workdir}/files"
    )
    assert rows(by_name) == rows(by_path) == rows(managed) == rows(df)
    assert by_name.dtypes == by_path.dtypes == managed.dtypes
    spark.sql(f"DROP TABLE {db}.ext")
    assert rows(spark.read.parquet(f"{workdir}/files")) == rows(df)  # the files stay


def test_stopped_first_merge_keeps_its_history_line(spark, workdir):
    db = _db(spark, workdir)
    t, log, staging = f"{db}.stopped", f"{db}.stopped_log", f"{workdir}/staging"
    tables.typed_table(spark, t, "k bigint, v string")
    source = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")

    def stop(_manifest):
        raise RuntimeError("stopped after staging")

    with pytest.raises(RuntimeError):
        merge.upsert_table(spark, t, source, ["k"], staging_root=staging, history_table=log, before_apply=stop)
    tables.recover_rewrites(spark, t, staging)
    merge.recover_history(spark, log, staging)
    assert rows(merge.load_history(spark, log)) == [(1, "MERGE", 2, 0)]


def test_rewrites_of_a_dropped_table_do_not_return(spark, workdir):
    db = _db(spark, workdir)
    t, staging = f"{db}.dropped", f"{workdir}/staging"
    tables.typed_table(spark, t, "k bigint, v string")

    def stop(_manifest):
        raise RuntimeError("stopped after staging")

    with pytest.raises(RuntimeError):
        merge.upsert_table(spark, t, spark.createDataFrame([(1, "old")], "k bigint, v string"), ["k"],
                           staging_root=staging, before_apply=stop)
    spark.sql(f"DROP TABLE {t}")
    assert tables.recover_rewrites(spark, t, staging) == 0
    tables.typed_table(spark, t, "k bigint, v string")
    assert tables.recover_rewrites(spark, t, staging) == 0 and spark.table(t).count() == 0


def test_equal_source_rows_count_as_one_match(spark, workdir):
    db = _db(spark, workdir)
    t, staging = f"{db}.t", f"{workdir}/staging"
    merge.upsert_table(spark, t, spark.createDataFrame([(1, "a", 1), (1, "b", 1), (2, "c", 1)], SCHEMA), ["k"], staging_root=staging)
    repeats = spark.createDataFrame([(1, None, 1)] * 3 + [(9, "x", 1)] * 2, SCHEMA)
    merge.upsert_table(spark, t, repeats, ["k"], staging_root=staging)
    # Both stored rows of key 1 are updated once; new rows are inserted, repeats included.
    assert rows(spark.table(t), "k", "v") == [(1, None), (1, None), (2, "c"), (9, "x"), (9, "x")]


def test_rows_without_a_whole_key_are_dealt_over_tasks(spark):
    """A third of the rows lack the key; no task may get them all."""
    n = 3000
    stored = spark.range(n).selectExpr("if(id % 3 = 0, null, id) as k", "cast(id as string) as v", "1 as p")
    source = spark.range(n).selectExpr("if(id % 3 = 0, null, id) as k", "concat('n', id) as v", "1 as p")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merged = merge.merge_rows(stored, source, ["k"])
        sizes = [r["count"] for r in merged.where("k is null").groupBy(F.spark_partition_id()).count().collect()]
        assert rows(merged.groupBy(merge.ACTION).count()) == [("inserted", 1000), ("kept", 1000), ("updated", 2000)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(sizes) == 4 and max(sizes) < 700


def test_report_follows_merges(spark, workdir):
    db = _db(spark, workdir)
    t, staging = f"{db}.t", f"{workdir}/staging"
    load = lambda rows: merge.upsert_table(
        spark, t, spark.createDataFrame(rows, SCHEMA), ["k"], staging_root=staging, partition_col="p", report_by="v"
    )
    report = lambda: sorted(tables.partition_report(spark, staging, t))
    load([(1, "a", 1), (2, "a", 1), (3, "a", 2), (4, "a", 3)])
    assert report() == [(1, "a", 2), (2, "a", 1), (3, "a", 1)]
    load([(1, "b", 1), (3, "b", 1), (5, "b", 4)])  # partition 2 is left empty
    assert report() == [(1, "a", 1), (1, "b", 2), (3, "a", 1), (4, "b", 1)]
    tables.drop_report(spark, staging, t)
    load([(6, "c", 4)])
    assert report() == [(1, "a", 1), (1, "b", 2), (3, "a", 1), (4, "b", 1), (4, "c", 1)]


def test_small_rows_of_many_partitions_are_written_by_many_tasks(spark, workdir):
    t = f"{_db(spark, workdir)}.t"
    rows = spark.range(40).select(F.col("id").alias("k"), F.lit("a").alias("v"), F.col("id").alias("p"))
    merge.upsert_table(spark, t, rows, ["k", "p"], staging_root=f"{workdir}/staging", partition_col="p", report_by="v")
    files = [r[0].rsplit("/", 1)[1] for r in spark.table(t).select(F.input_file_name()).collect()]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 1


def test_partition_folders_are_listed_by_few_tasks(spark, workdir):
    path = f"{workdir}/many"
    spark.range(70).withColumn("p", F.col("id")).write.partitionBy("p").parquet(path)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "listing of folders")
    try:
        assert len(spark.read.parquet(*[f"{path}/p={i}" for i in range(70)]).columns) == 1
        stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
        tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 1 < max(tasks) <= 48
