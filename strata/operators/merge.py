"""Keyed merges and updates of stored Parquet tables.

Semantics, for every merge here:

* keys compare with ``=``, so a NULL key part never matches and such source
  rows are inserted on every run;
* every stored row whose key equals a source row's key is updated (stored
  repeats stay repeats), source rows that match nothing are all inserted;
* two source rows matching one stored row is an error, raised before
  anything is written; where a match takes every column, equal source rows
  count as one.

Only the partitions that can hold affected rows are read and rewritten: the
partitions present in the source and, when the key does not contain the
partition column, the partitions where a source key is stored today (a row can
move partition). The rewrite goes through ``rewrite_partitions``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources import tables

ACTION = "_merge_action"
SPREAD = "_spread"
INSERTED, UPDATED, KEPT, AMBIGUOUS = "inserted", "updated", "kept", "ambiguous"


class MergeConflictError(ValueError):
    """Several source rows match one stored row."""


@dataclass(frozen=True)
class MergeResult:
    table: str
    created: bool
    rows_inserted: int
    rows_updated: int


def _spread(df: DataFrame, keys: Sequence[str]) -> Column:
    """0 for rows with a whole key. A NULL key part matches nothing, so the other
    rows may go anywhere: a hash of all columns deals them over the join's tasks."""
    part_missing = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    return F.when(part_missing, F.xxhash64(*df.columns)).otherwise(F.lit(0))


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The merged content of ``target`` as a DataFrame, with an action column.

    With ``update``/``insert`` left out, a match takes every source column and
    a new row inserts every source column. Otherwise they map target columns to
    expressions over the aliases ``src`` and ``tgt``; a matched row keeps the
    columns ``update`` does not name, and an inserted row leaves NULL in the
    columns ``insert`` does not name.
    """
    tgt = target.withColumns({"_in_tgt": F.lit(True), SPREAD: _spread(target, keys)}).alias("tgt")
    # Rows per source key, counted in the same hash partitioning the join
    # uses: a stored row matched by a key counted twice is ambiguous.
    source = source.withColumn(SPREAD, _spread(source, keys))
    per_key = Window.partitionBy(*keys, SPREAD)
    number = F.count(F.lit(1)).over(per_key)
    whole = update is None and insert is None
    if whole:
        row = F.struct(*[F.col(c) for c in source.columns])
        number = F.when(F.min(row).over(per_key) == F.max(row).over(per_key), 1).otherwise(number)
        source = source.withColumn("_src_i", F.row_number().over(per_key.orderBy(SPREAD)))
    src = source.withColumns({"_in_src": F.lit(True), "_src_n": number}).alias("src")
    on = [F.col(f"tgt.{k}") == F.col(f"src.{k}") for k in [*keys, SPREAD]]
    joined = tgt.join(src, on, "full_outer")
    if whole:
        again = F.col("tgt._in_tgt") & (F.col("src._src_n") == 1) & (F.col("src._src_i") > 1)
        return _take_source_rows(joined.where(~F.coalesce(again, F.lit(False))), target)
    matched = F.col("tgt._in_tgt").isNotNull() & F.col("src._in_src").isNotNull()
    only_src = F.col("tgt._in_tgt").isNull()
    out = []
    for field in target.schema.fields:
        name = field.name
        keep = F.col(f"tgt.{name}")
        on_match = update[name] if update is not None and name in update else (
            keep if update is not None else F.col(f"src.{name}")
        )
        if insert is None:
            on_insert = F.col(f"src.{name}")
        else:
            on_insert = insert.get(name, F.lit(None))
        value = (
            F.when(matched, on_match.cast(field.dataType))
            .when(only_src, on_insert.cast(field.dataType))
            .otherwise(keep)
        )
        out.append(value.alias(name))
    action = (
        F.when(matched & (F.col("src._src_n") > 1), F.lit(AMBIGUOUS))
        .when(matched, F.lit(UPDATED))
        .when(only_src, F.lit(INSERTED))
        .otherwise(F.lit(KEPT))
    )
    return joined.select(*out, action.alias(ACTION))


def _take_source_rows(joined: DataFrame, target: DataFrame) -> DataFrame:
    """Update-all / insert-all: wherever a source row is present (matched or
    new) its values win, otherwise the stored row stays. Written as one SQL
    projection so the plan is built in a single call."""
    exprs = [
        f"CASE WHEN src._in_src IS NOT NULL THEN CAST(src.`{f.name}` AS {f.dataType.simpleString()}) "
        f"ELSE tgt.`{f.name}` END AS `{f.name}`"
        for f in target.schema.fields
    ]
    exprs.append(
        f"CASE WHEN tgt._in_tgt IS NOT NULL AND src._in_src IS NOT NULL AND src._src_n > 1 THEN '{AMBIGUOUS}' "
        f"WHEN tgt._in_tgt IS NOT NULL AND src._in_src IS NOT NULL THEN '{UPDATED}' "
        f"WHEN tgt._in_tgt IS NULL THEN '{INSERTED}' ELSE '{KEPT}' END AS {ACTION}"
    )
    return joined.selectExpr(*exprs)


def _touched_partitions(
    spark: SparkSession, table: str, source: DataFrame, keys: Sequence[str], partition_col: str
) -> list:
    """Partition values whose stored rows the merge may change.

    The list is bounded by the number of partitions the delivery touches, not
    by its rows, and is used for static partition pruning of the target scan.
    """
    parts = source.select(partition_col)
    if partition_col not in keys:
        stored = spark.table(table).select(*keys, partition_col)
        moved_from = stored.join(source.select(*keys).distinct(), list(keys), "left_semi")
        parts = parts.union(moved_from.select(partition_col))
    return [r[0] for r in parts.distinct().collect()]


def _in_partitions(df: DataFrame, column: str, values: list) -> DataFrame:
    cond = tables.one_of(column, [v for v in values if v is not None])
    if None in values:
        cond = cond | F.col(column).isNull()
    return df.where(cond)


def upsert_table(
    spark: SparkSession,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    *,
    staging_root: str,
    partition_col: str | None = None,
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
    history_table: str | None = None,
    before_apply=None,
    report_by: str | None = None,
) -> MergeResult:
    """Create ``table`` from ``source`` on first use, merge into it afterwards.

    ``history_table`` receives one line per merge (version, operation, rows
    inserted, rows updated), written idempotently per version. With
    ``report_by``, rows per partition and value of that column are kept for
    ``tables.partition_report``.
    """
    tables.recover_rewrites(spark, table, staging_root)
    if history_table:
        recover_history(spark, history_table, staging_root)
    if not tables.table_exists(spark, table):
        if update is not None or insert is not None:
            raise ValueError(f"{table} must exist before a column-wise merge")
        if not report_by:
            tables.write_overwrite(source, table, partition_col)
            return MergeResult(table, True, -1, 0)
        tables.drop_report(spark, staging_root, table)
        # Written and counted: computed once, and no partition is opened again.
        source = source.persist()
        try:
            tables.write_overwrite(source, table, partition_col)
            tables.write_report(spark, staging_root, table, partition_col, report_by, rows=source)
        finally:
            source.unpersist()
        return MergeResult(table, True, -1, 0)

    target = spark.table(table)
    # The delivery is read by the partition listing and by the merge itself.
    source = source.persist()
    try:
        return _merge_into(
            spark, table, target, source, keys, staging_root, partition_col, update, insert,
            history_table, before_apply, report_by,
        )
    finally:
        source.unpersist()


def _merge_into(
    spark, table, target, source, keys, staging_root, partition_col, update, insert,
    history_table, before_apply, report_by,
) -> MergeResult:
    touched = None
    if partition_col:
        touched = _touched_partitions(spark, table, source, keys, partition_col)
        target = _in_partitions(target, partition_col, touched)

    merged = merge_rows(target, source, keys, update=update, insert=insert)
    counts = Observation("merge_counts")
    merged = merged.observe(
        counts,
        F.count_if(F.col(ACTION) == INSERTED).alias("inserted"),
        F.count_if(F.col(ACTION).isin(UPDATED, AMBIGUOUS)).alias("updated"),
        F.count_if(F.col(ACTION) == AMBIGUOUS).alias("ambiguous"),
    ).drop(ACTION)

    extra = {}

    def _validate() -> None:
        got = counts.get
        if int(got.get("ambiguous", 0)):
            raise MergeConflictError(
                f"several source rows match one stored row of {table}; nothing was written"
            )
        # Part of the manifest, so that a stopped merge still gets its history line.
        extra["inserted"], extra["updated"] = int(got.get("inserted", 0)), int(got.get("updated", 0))

    if history_table:
        extra["history_table"] = history_table
        extra["version"] = _next_version(spark, history_table)

    manifest = tables.rewrite_partitions(
        spark,
        table,
        merged,
        staging_root=staging_root,
        partition_col=partition_col,
        touched=touched if partition_col not in keys else None,
        extra=extra,
        validate=_validate,
        before_apply=before_apply,
        report_by=report_by,
    )
    inserted = manifest["extra"]["inserted"]
    updated = manifest["extra"]["updated"]
    if history_table:
        _write_history(spark, history_table, manifest["extra"]["version"], inserted, updated)
    return MergeResult(table, False, inserted, updated)


# ---------------------------------------------------------------------------
# Load history: one line per merge, keyed by version
# ---------------------------------------------------------------------------

HISTORY_DDL = "operation STRING, rows_inserted BIGINT, rows_updated BIGINT, version BIGINT"


def _ensure_history(spark: SparkSession, history_table: str) -> None:
    tables.typed_table(spark, history_table, HISTORY_DDL, partition_by="version")


def _next_version(spark: SparkSession, history_table: str) -> int:
    _ensure_history(spark, history_table)
    top = spark.table(history_table).agg(F.max("version")).first()[0]
    return int(top or 0) + 1


def _write_history(
    spark: SparkSession, history_table: str, version: int, inserted: int, updated: int
) -> None:
    """Replace the line of ``version``: a replayed merge cannot add a second one."""
    _ensure_history(spark, history_table)
    line = spark.createDataFrame(
        [("MERGE", inserted, updated, version)],
        "operation STRING, rows_inserted BIGINT, rows_updated BIGINT, version BIGINT",
    )
    tables.replace_partitions(spark, line, history_table, "version")


def recover_history(spark: SparkSession, history_table: str, staging_root: str) -> None:
    """Lines of merges finished by ``recover_rewrites`` are written by their
    version, which makes writing them again harmless."""
    import json

    from strata.sources import fs

    for table_dir in fs.list_dirs(spark, staging_root):
        base = f"{staging_root.rstrip('/')}/{table_dir}"
        for name in fs.list_dirs(spark, base):
            path = f"{base}/{name}/_manifest.json"
            if not fs.exists(spark, path):
                continue
            extra = json.loads(fs.read_text(spark, path)).get("extra", {})
            if extra.get("history_table") == history_table and "inserted" in extra:
                _write_history(
                    spark, history_table, extra["version"], extra["inserted"], extra["updated"]
                )


def load_history(spark: SparkSession, history_table: str) -> DataFrame:
    """The recorded merges, oldest first."""
    _ensure_history(spark, history_table)
    return spark.table(history_table).select(
        "version", "operation", "rows_inserted", "rows_updated"
    )


# ---------------------------------------------------------------------------
# Updates in place
# ---------------------------------------------------------------------------


def updated_rows(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows with ``assignments`` applied where ``where`` holds. All expressions
    see the old row, so assigning a column the predicate reads changes each row
    once. A NULL predicate leaves the row unchanged."""
    cond = F.coalesce(where, F.lit(False))
    changed = {
        name: F.when(cond, expr.cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, expr in assignments.items()
    }
    return df.withColumns(changed)


def update_table(
    spark: SparkSession,
    table: str,
    where: Column,
    assignments: Mapping[str, Column],
    *,
    staging_root: str,
) -> None:
    """``UPDATE table SET ... WHERE ...`` on a stored Parquet table."""
    tables.recover_rewrites(spark, table, staging_root)
    rows = updated_rows(spark.table(table), where, assignments)
    tables.rewrite_partitions(spark, table, rows, staging_root=staging_root)


def update_path(
    spark: SparkSession,
    path: str,
    where: Column,
    assignments: Mapping[str, Column],
    *,
    staging_root: str,
) -> None:
    """The same update on data addressed by path. Like a table's, the rewrite is
    staged with a manifest and finished by the next call if this one stops."""
    tables.recover_path_rewrites(spark, path, staging_root)
    rows = updated_rows(spark.read.parquet(path), where, assignments)
    tables.rewrite_path_partitions(spark, path, rows, staging_root=staging_root)
