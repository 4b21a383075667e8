"""Table sinks: overwrite, partitioned and path writes, appends, partition
replacement, external and typed tables, and staged partition rewrites.

Parquet has no transaction log, so a job that changes rows of a stored table
(upsert, update, change capture) cannot overwrite the table while reading it.
``rewrite_partitions`` stages the new content of the affected partitions in a
folder of its own, records a manifest, and only then replaces those partitions
with one dynamic partition overwrite. If the process stops after the manifest
is written, ``recover_rewrites`` finishes the overwrite from the staged data
before anything reads the table again, so no key in a rewritten partition is
lost. The scheme assumes one writer per table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import fs

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Make ``insertInto(..., overwrite=True)`` replace only the partitions
    present in the written rows. The writer option is ignored by
    ``insertInto``, so the session setting is switched and then restored."""
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_layer(spark: SparkSession, database: str, location: str) -> None:
    """A layer of tables as a database stored under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def drop_layer(spark: SparkSession, database: str) -> None:
    """Drop a layer and the tables it manages (used by a full refresh)."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def clustered(df: DataFrame, partition_by: str | None, *further: str) -> DataFrame:
    """Rows of one partition value gathered in one task before a partitioned
    write, so each written partition gets one file per write instead of one
    per task. Creating a partition's file costs more than its few rows, so the
    number of tasks is fixed: sized by bytes, one task would create them all.
    ``further`` columns deal a large partition over several tasks."""
    if not partition_by:
        return df
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_by, *further)


def write_overwrite(df: DataFrame, name: str, partition_by: str | None = None) -> None:
    """Replace a managed table; with ``partition_by`` the table is partitioned
    and that column moves to the end of the stored schema."""
    writer = clustered(df, partition_by).write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(name)


def write_path(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the data stored at a path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_append(df: DataFrame, name: str, partition_by: str | None = None) -> None:
    """Append rows to a table, creating it partitioned on first use."""
    writer = clustered(df, partition_by).write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(name)


def ordered_like(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Columns in the stored order of a table, as positional inserts need."""
    return df.select(*spark.table(name).columns)


def replace_partitions(spark: SparkSession, df: DataFrame, name: str, partition_by: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    if not table_exists(spark, name):
        write_overwrite(df, name, partition_by)
        return
    with dynamic_partition_overwrite(spark):
        ordered_like(clustered(df, partition_by), spark, name).write.insertInto(name, overwrite=True)


def external_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Expose existing Parquet files as a table. Partition folders of a
    partitioned layout are registered, otherwise the table reads no rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)


def typed_table(
    spark: SparkSession, name: str, columns_ddl: str, partition_by: str | None = None
) -> None:
    """Create a typed, empty target if it does not exist yet."""
    part = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet{part}")


# ---------------------------------------------------------------------------
# Staged partition rewrites
# ---------------------------------------------------------------------------

_MANIFEST = "_manifest.json"
_DONE = "_DONE"


def _staging_dir(staging_root: str, table: str) -> str:
    return f"{staging_root.rstrip('/')}/{table.replace('.', '__')}"


def _sql_literal(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def one_of(column: str, values: Iterable) -> Column:
    """``column IN (values)``. Whole numbers are written as text, since a list of
    many thousand partitions takes minutes to build value by value."""
    values = list(values)
    if not values:
        return F.lit(False)
    if all(type(v) is int for v in values):
        return F.expr(f"`{column}` IN ({', '.join(map(str, values))})")
    return F.col(column).isin(values)


def _drop_partitions(spark: SparkSession, table: str, column: str, values: Iterable) -> None:
    for value in values:
        if value is None:
            spec = f"{column} = '__HIVE_DEFAULT_PARTITION__'"
        else:
            spec = f"{column} = {_sql_literal(value)}"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")


def _report_path(staging_root: str, table: str) -> str:
    return f"{staging_root.rstrip('/')}/_reports/{table}.json"


def partition_report(spark: SparkSession, staging_root: str, table: str) -> list[tuple] | None:
    """(partition value, further column, rows) of a table that is written with a
    report, or None if there is none."""
    path = _report_path(staging_root, table)
    text = fs.read_text(spark, path) if fs.exists(spark, path) else ""
    return [tuple(line) for line in json.loads(text)] if text else None


def drop_report(spark: SparkSession, staging_root: str, table: str) -> None:
    """Mark a table's report as unknown, before the table is written anew."""
    fs.write_text(spark, _report_path(staging_root, table), "")


def _count_lines(df: DataFrame, partition_col: str, by: str) -> list[list]:
    """One line per partition and value of ``by``: as many as partitions and deliveries."""
    return [list(r) for r in df.groupBy(partition_col, by).count().collect()]


def write_report(
    spark: SparkSession, staging_root: str, table: str, partition_col: str, by: str,
    new: dict | None = None, rows: DataFrame | None = None,
) -> None:
    """Bring a table's report up to date after the partitions in ``new`` were
    rewritten. Without an earlier report, the whole table is counted, from
    ``rows`` if they are all that it holds."""
    known = partition_report(spark, staging_root, table)
    if known is None or new is None:
        lines = _count_lines(spark.table(table) if rows is None else rows, partition_col, by)
    else:
        replaced = set(new["replaced"])
        lines = [line for line in known if line[0] not in replaced] + new["lines"]
    fs.write_text(spark, _report_path(staging_root, table), json.dumps(lines))


def _apply(spark: SparkSession, stage: str, manifest: dict) -> None:
    # Staged rows are clustered by partition value, so each file holds few partitions.
    rows = spark.read.parquet(f"{stage}/data")
    if manifest.get("path"):
        # A folder target: the writer option works for writes by path.
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if manifest.get("partition_col"):
            writer = writer.partitionBy(manifest["partition_col"])
        writer.parquet(manifest["path"])
        return
    table = manifest["table"]
    with dynamic_partition_overwrite(spark):
        ordered_like(rows, spark, table).write.insertInto(table, overwrite=True)
    if manifest.get("partition_col") and manifest.get("emptied"):
        _drop_partitions(spark, table, manifest["partition_col"], manifest["emptied"])
    spark.catalog.refreshTable(table)
    if report := manifest.get("report"):
        write_report(spark, report["root"], table, manifest["partition_col"], report["by"], report)


def _target_name(table: str | None, path: str | None) -> str:
    if path:
        return "path__" + path.rstrip("/").rsplit("/", 1)[-1]
    return table


def rewrite_path_partitions(
    spark: SparkSession, path: str, rows: DataFrame, *, staging_root: str,
    partition_col: str | None = None, touched: Iterable | None = None,
) -> dict:
    """``rewrite_partitions`` for data addressed by a folder instead of a
    catalog table."""
    return rewrite_partitions(
        spark, None, rows, staging_root=staging_root, partition_col=partition_col,
        touched=touched, path=path,
    )


def recover_path_rewrites(spark: SparkSession, path: str, staging_root: str) -> int:
    return recover_rewrites(spark, None, staging_root, path=path)


def recover_rewrites(
    spark: SparkSession, table: str | None, staging_root: str, path: str | None = None
) -> int:
    """Finish rewrites of ``table`` that were staged but not applied.

    Staged folders without a manifest never reached the overwrite and are
    ignored. Finished folders are marked done rather than removed, since they
    were made by an earlier run; so are those of a table that was dropped
    since. Returns how many rewrites were finished.
    """
    base = _staging_dir(staging_root, _target_name(table, path))
    finished = 0
    for name in fs.list_dirs(spark, base):
        stage = f"{base}/{name}"
        if fs.exists(spark, f"{stage}/{_DONE}") or not fs.exists(spark, f"{stage}/{_MANIFEST}"):
            continue
        if table and not spark.catalog.tableExists(table):
            fs.write_text(spark, f"{stage}/{_DONE}", "")
            continue
        manifest = json.loads(fs.read_text(spark, f"{stage}/{_MANIFEST}"))
        _apply(spark, stage, manifest)
        fs.write_text(spark, f"{stage}/{_DONE}", "")
        finished += 1
    return finished


def rewrite_partitions(
    spark: SparkSession,
    table: str | None,
    rows: DataFrame,
    *,
    staging_root: str,
    partition_col: str | None = None,
    touched: Iterable | None = None,
    extra: dict | None = None,
    validate=None,
    before_apply=None,
    path: str | None = None,
    report_by: str | None = None,
) -> dict:
    """Replace the touched partitions of ``table`` with ``rows``.

    ``rows`` is the complete new content of every partition it covers (for an
    unpartitioned table, of the whole table). ``touched`` lists partition values
    whose rows were read to build ``rows``; those left without any row are
    dropped, since a dynamic overwrite cannot empty a partition.
    ``validate()`` runs once the rows are staged and may raise to abandon the
    rewrite with the table unchanged. ``before_apply(manifest)`` runs after the
    manifest is recorded and before the overwrite (the point where a stopped
    run is later finished by ``recover_rewrites``). ``report_by`` names a column by
    which the rewritten partitions are counted for ``partition_report``. Returns the
    manifest.
    """
    stage = f"{_staging_dir(staging_root, _target_name(table, path))}/{uuid.uuid4().hex}"
    clustered(rows, partition_col).write.mode("overwrite").parquet(f"{stage}/data")
    if validate is not None:
        try:
            validate()
        except Exception:
            fs.delete_own(spark, stage)
            raise
    emptied: list = []
    report = None
    touched = list(touched or [])
    staged = spark.read.parquet(f"{stage}/data")
    if report_by:
        lines = _count_lines(staged, partition_col, report_by)
        present = {line[0] for line in lines}
        report = {"root": staging_root, "by": report_by, "lines": lines, "replaced": list({*present, *touched})}
    elif touched:
        present = {r[0] for r in staged.select(partition_col).distinct().collect()}
    if touched:
        emptied = [v for v in touched if v not in present]
    manifest = {
        "table": table,
        "path": path,
        "partition_col": partition_col,
        "emptied": emptied,
        "extra": extra or {},
        "report": report,
    }
    fs.write_text(spark, f"{stage}/{_MANIFEST}", json.dumps(manifest, default=str))
    if before_apply is not None:
        before_apply(manifest)
    _apply(spark, stage, manifest)
    fs.delete_own(spark, stage)
    return manifest
