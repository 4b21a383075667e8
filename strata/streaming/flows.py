"""Structured Streaming flows over append-only tables.

* ``StreamSource``: an append-only table read as a stream (a catalog table or
  Parquet files in a folder).
* ``stage``: one or more sources, unioned into **one** writer, filtered by
  quality rules into a staged dataset, with per-batch rule counts.
* ``apply_changes``: keep a type 1 or type 2 target current from a stream of
  changes, recomputing only the keys a micro-batch touches.
* ``complete_counts``: a running count per value, replaced on every batch.

Every ``foreachBatch`` function is idempotent per batch id, because a batch
can run again after a restart: staged rows are written once per batch id,
rule counts are replaced per batch id, and change targets are recomputed
from stored state plus the batch (repeating a batch changes nothing). No
watermark is set: late changes are ordered by their sequence column instead of
being discarded.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import cdc, quality
from strata.session import fresh_name
from strata.sources import fs, tables

BATCH = "batch_id"
BUCKET = "_bucket"
#: A change target whose buckets outgrow this gets more of them.
BUCKET_BYTES = 256 * 1024 * 1024
#: About as many changes as one task of a first load sorts without spilling.
TASK_ROWS = 2_000_000
#: File streams skip files much older than the newest one unless told otherwise;
#: a copied file may keep any old time stamp.
ANY_AGE = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class StreamSource:
    """An append-only table: ``table`` names a catalog table; otherwise
    ``folder`` holds Parquet files, optionally narrowed to ``file_glob``. A
    table stored as a folder of part files is read from that folder."""

    folder: str | None = None
    file_glob: str | None = None
    table: str | None = None
    max_files_per_trigger: int | None = None

    @classmethod
    def parquet_file(cls, path: str) -> "StreamSource":
        folder, name = path.rstrip("/").rsplit("/", 1)
        return cls(folder=folder, file_glob=name)

    def _place(self, spark: SparkSession) -> tuple[str, dict[str, str]]:
        """The folder to read and the reader options that narrow it."""
        if self.file_glob and fs.is_dir(spark, f"{self.folder}/{self.file_glob}"):
            return f"{self.folder}/{self.file_glob}", {}
        return self.folder, {"pathGlobFilter": self.file_glob} if self.file_glob else {}

    def read_batch(self, spark: SparkSession) -> DataFrame:
        if self.table:
            return spark.table(self.table)
        folder, options = self._place(spark)
        return spark.read.options(**options).parquet(folder)

    def schema(self, spark: SparkSession) -> T.StructType:
        return self.read_batch(spark).schema

    def read(self, spark: SparkSession) -> DataFrame:
        if self.table:
            return spark.readStream.options(**ANY_AGE).table(self.table)
        folder, options = self._place(spark)
        reader = spark.readStream.schema(self.schema(spark)).options(**options, **ANY_AGE)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(folder)


def run_until_caught_up(stream_writer, checkpoint: str):
    """Start a query on everything available now and wait for it to finish."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Staged datasets with quality rules
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class StagedDataset:
    """A staged dataset: rows stored per batch under ``path`` and per-batch
    rule counts under ``metrics_path``."""

    name: str
    path: str
    metrics_path: str
    rules: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The staged rows (batch read), without the batch column."""
        if not fs.exists(spark, self.path):
            return spark.createDataFrame([], schema)
        with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        return spark.read.schema(with_batch).parquet(self.path).drop(BATCH)

    def read_stream(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        fs.make_dir(spark, self.path)  # a source may have no rows yet
        return spark.readStream.schema(with_batch).options(**ANY_AGE).parquet(self.path).drop(BATCH)

    def metrics(self, spark: SparkSession) -> DataFrame:
        """Rule counts summed over all batches: one row per rule."""
        schema = "dataset STRING, rule STRING, input_rows BIGINT, failed_rows BIGINT, dropped_rows BIGINT, batch_id BIGINT"
        if not fs.exists(spark, self.metrics_path):
            return spark.createDataFrame([], schema).drop(BATCH)
        rows = spark.read.schema(schema).parquet(self.metrics_path)
        return rows.groupBy("dataset", "rule").agg(
            F.sum("input_rows").alias("input_rows"),
            F.sum("failed_rows").alias("failed_rows"),
            F.sum("dropped_rows").alias("dropped_rows"),
        )


def _partition_exists(spark: SparkSession, path: str, batch_id: int) -> bool:
    return fs.exists(spark, f"{path}/{BATCH}={batch_id}")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def stage_batch(spark: SparkSession, dataset: StagedDataset, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch of a staged dataset, once.

    The rule counts are the batch's commit mark: a batch with counts is done.
    Without them, rows already stored for the batch id are kept (the batch is
    the same on a replay) and only the counts are computed again.
    """
    if _partition_exists(spark, dataset.metrics_path, batch_id):
        return
    rules = dataset.rules
    if _partition_exists(spark, dataset.path, batch_id):
        counts = batch.agg(*quality.rule_counts(batch, rules)).first().asDict()
    else:
        obs = Observation(f"rules_{dataset.name}_{batch_id}")
        observed = batch.observe(obs, *quality.rule_counts(batch, rules))
        write_batch_partition(observed.where(quality.passes_all(rules)), dataset.path, batch_id)
        counts = obs.get
    line = spark.createDataFrame(
        [
            (
                dataset.name,
                name,
                int(counts.get("input_rows", 0)),
                int(counts.get(f"failed__{name}", 0)),
                int(counts.get("dropped_rows", 0)),
            )
            for name in (rules or {"none": "true"})
        ],
        "dataset STRING, rule STRING, input_rows BIGINT, failed_rows BIGINT, dropped_rows BIGINT",
    )
    write_batch_partition(line, dataset.metrics_path, batch_id)


def stage(
    spark: SparkSession,
    sources: Sequence[StreamSource],
    dataset: StagedDataset,
    checkpoint: str,
) -> None:
    """Append every source's new rows to the staged dataset under the rules.

    Several sources are unioned into one stream with one checkpoint and one
    writer (two writers on one folder can lose rows); with another list of
    sources the dataset needs a new place and a new checkpoint.
    """
    streams = [s.read(spark) for s in sources]
    union = reduce(lambda a, b: a.unionByName(b), streams)
    writer = union.writeStream.foreachBatch(
        lambda batch, batch_id: stage_batch(spark, dataset, batch, batch_id)
    )
    run_until_caught_up(writer, checkpoint)


# ---------------------------------------------------------------------------
# Change targets
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class ChangeTarget:
    """A table kept current from changes: type 1 (one row per key), type 2 (one
    row per version) or type 0 (every change), stored in hash buckets of the key so
    that a batch rewrites only the buckets it touches.

    ``buckets`` is their first number; it doubles whenever the table has outgrown
    them. Type 2 takes the options of ``cdc.scd2`` for tracked and stored columns;
    such a history can't tell all of its changes, so they are kept beside it.
    ``skipped_path`` holds the number of changes without a sequence value, which
    are then left out instead of failing the job.
    """

    name: str
    path: str
    keys: tuple[str, ...]
    sequence: str
    scd_type: int = 1
    buckets: int = 8
    track: tuple[str, ...] | None = None
    track_except: tuple[str, ...] | None = None
    columns: tuple[str, ...] | None = None
    except_columns: tuple[str, ...] | None = None
    bucket_bytes: int = BUCKET_BYTES
    skipped_path: str | None = None

    def layout(self, spark: SparkSession) -> tuple[str, int]:
        """The folder that holds the rows now, and its number of buckets."""
        path = f"{self.path}.layout.json"
        if not fs.exists(spark, path):
            return self.path, self.buckets
        stored = json.loads(fs.read_text(spark, path))
        return stored["folder"], stored["buckets"]

    def set_layout(self, spark: SparkSession, folder: str, buckets: int) -> None:
        fs.write_text(spark, f"{self.path}.layout.json", json.dumps({"folder": folder, "buckets": buckets}))

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(buckets)).cast("int")

    @property
    def options(self) -> dict:
        named = {n: getattr(self, n) for n in ("track", "track_except", "columns", "except_columns")}
        return {n: list(v) for n, v in named.items() if v is not None}

    def change_log(self) -> ChangeTarget | None:
        """Where the changes behind a history with options are kept."""
        if self.scd_type != 2 or not self.options:
            return None
        return ChangeTarget(f"{self.name}_changes", f"{self.path}_changes", self.keys, self.sequence, 0, self.buckets, bucket_bytes=self.bucket_bytes)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """The stored rows without the bucket column."""
        folder, _ = self.layout(spark)
        if not fs.exists(spark, folder):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], self.output_schema(spark, schema))
        return spark.read.parquet(folder).drop(BUCKET)

    def fold(self, changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """The rows to store for keys whose changes are all at hand. Changes that are
        gathered by the columns ``within``, which follow from the key, stay where they are."""
        keys = [*within, *self.keys]
        if self.scd_type == 0:
            return cdc.collapse_ties(changes, keys, self.sequence)
        if self.scd_type == 1:
            return cdc.latest_per_key(changes, keys, self.sequence)
        return cdc.scd2(changes, keys, self.sequence, **self.options)

    def output_schema(self, spark: SparkSession, changes: T.StructType) -> T.StructType:
        return self.fold(spark.createDataFrame([], changes)).schema


def _with_room(spark: SparkSession, target: ChangeTarget) -> tuple[str, int]:
    """The target's layout, after giving it more buckets if it has outgrown them.

    The rows are written to a new folder, which counts once the layout names it; a
    stop before that changes nothing. As the number doubles at least, a row is
    moved a few times in the life of a table, however large it grows.
    """
    folder, buckets = target.layout(spark)
    size = fs.size(spark, folder)
    if size <= 2 * buckets * target.bucket_bytes:
        return folder, buckets
    while size > buckets * target.bucket_bytes:
        buckets *= 2
    moved = fresh_name(target.path)
    rows = spark.read.parquet(folder).withColumn(BUCKET, target.bucket(buckets))
    tables.clustered(rows, BUCKET).write.partitionBy(BUCKET).parquet(moved)
    target.set_layout(spark, moved, buckets)
    return moved, buckets


def apply_changes_batch(
    spark: SparkSession, target: ChangeTarget, changes: DataFrame, staging_root: str
) -> None:
    """Fold one batch of changes into the target (idempotent).

    Keys the target does not hold yet are appended; only the buckets holding
    keys that already exist are recomputed and rewritten. A fact fed mostly by
    new keys therefore costs its new rows, not a rewrite of the table. A batch
    that runs again after a stop finds the keys it appended before and folds
    them in a rewrite, where equal changes collapse, so nothing is doubled.
    """
    changes = cdc.require_sequence(changes, target.sequence)
    log = target.change_log()
    if log is None and not fs.exists(spark, target.layout(spark)[0]):
        # Read only twice: a copy would take the memory that sorting the changes needs.
        _apply_to_buckets(spark, target, changes, staging_root, complete=False)
        return
    changes = changes.persist()
    try:
        if log is None:
            _apply_to_buckets(spark, target, changes, staging_root, complete=False)
            return
        # First the log, then the histories of the batch's keys from all their changes.
        apply_changes_batch(spark, log, changes, staging_root)
        keys = changes.select(*target.keys).distinct()
        if not changes.isEmpty():
            _, buckets = log.layout(spark)
            touched = _buckets_of(log, changes, buckets)
            folder, _ = log.layout(spark)
            known = spark.read.parquet(folder).where(F.col(BUCKET).isin(touched)).select(*changes.columns)
            _apply_to_buckets(spark, target, known.join(keys, list(target.keys), "left_semi"), staging_root, complete=True)
    finally:
        changes.unpersist()


def _buckets_of(target: ChangeTarget, rows: DataFrame, buckets: int) -> list[int]:
    return sorted(r[0] for r in rows.select(target.bucket(buckets)).distinct().collect())


def _first_rows(target: ChangeTarget, changes: DataFrame, buckets: int) -> DataFrame | None:
    """The rows of a target that holds none yet, gathered by bucket; None without changes.

    The changes go straight to a task of their bucket, so they are moved and sorted
    once; a large bucket is dealt over several tasks by key. A bucket with far more than
    its share has a key that changes very often: then every task combines its changes
    per key before any are moved.
    """
    sizes = [r["count"] for r in changes.groupBy(target.bucket(buckets)).count().collect()]
    if not sizes:
        return None
    bucketed = lambda rows: rows.withColumn(BUCKET, target.bucket(buckets))
    if max(sizes) * buckets > 2 * sum(sizes):
        return tables.clustered(bucketed(target.fold(changes)), BUCKET)
    tasks = -(-max(sizes) // TASK_ROWS)
    dealt = bucketed(changes).withColumn("_task", F.pmod(F.hash(*target.keys), F.lit(tasks)))
    return target.fold(tables.clustered(dealt, BUCKET, "_task"), within=[BUCKET, "_task"]).drop("_task")


def _apply_to_buckets(
    spark: SparkSession, target: ChangeTarget, changes: DataFrame, staging_root: str, complete: bool
) -> None:
    """Store what ``changes`` make of their keys. ``complete`` changes are all that
    their keys ever had; otherwise the stored rows stand for the earlier ones."""
    folder, buckets = target.layout(spark)
    tables.recover_path_rewrites(spark, folder, staging_root)
    folder, buckets = _with_room(spark, target)
    if not fs.exists(spark, folder):
        rows = _first_rows(target, changes, buckets)
        if rows is not None:
            target.set_layout(spark, folder, buckets)
            rows.write.mode("append").partitionBy(BUCKET).parquet(folder)
        return
    keys = list(target.keys)
    touched = _buckets_of(target, changes, buckets)
    if not touched:
        return
    bucketed = lambda rows: rows.withColumn(BUCKET, target.bucket(buckets))
    stored = spark.read.parquet(folder).where(F.col(BUCKET).isin(touched))
    stored_keys = stored.select(*keys).distinct()
    rewrite = _buckets_of(target, changes.join(stored_keys, keys, "left_semi"), buckets)
    fresh = changes.join(stored_keys, keys, "left_anti").where(~target.bucket(buckets).isin(rewrite))
    fresh_rows = tables.clustered(bucketed(target.fold(fresh)), BUCKET)
    fresh_rows.select(*stored.columns).write.mode("append").partitionBy(BUCKET).parquet(folder)
    if rewrite:
        now = stored.where(F.col(BUCKET).isin(rewrite)).drop(BUCKET)
        ours = changes.where(target.bucket(buckets).isin(rewrite))
        batch_keys = ours.select(*keys).distinct()
        if not complete:
            earlier = now.join(batch_keys, keys, "left_semi")
            ours = cdc.as_changes(earlier).select(*changes.columns).unionByName(ours)
        rows = now.join(batch_keys, keys, "left_anti").unionByName(target.fold(ours).select(*now.columns))
        tables.rewrite_path_partitions(
            spark, folder, bucketed(rows).select(*stored.columns), staging_root=staging_root, partition_col=BUCKET,
        )


def _set_aside_unordered(spark: SparkSession, target: ChangeTarget, batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch without changes that have no place in the order; their number is kept per batch."""
    unordered = batch.where(F.col(target.sequence).isNull())
    line = unordered.agg(F.lit(target.name).alias("dataset"), F.count("*").alias("skipped_rows"))
    write_batch_partition(line, target.skipped_path, batch_id)
    return batch.where(F.col(target.sequence).isNotNull())


def apply_changes(
    spark: SparkSession,
    stream: DataFrame,
    target: ChangeTarget,
    checkpoint: str,
    staging_root: str,
) -> None:
    """Keep ``target`` current from a stream of changes."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        if target.skipped_path:
            batch = _set_aside_unordered(spark, target, batch, batch_id)
        apply_changes_batch(spark, target, batch, staging_root)

    run_until_caught_up(stream.writeStream.foreachBatch(fold), checkpoint)


# ---------------------------------------------------------------------------
# Running counts
# ---------------------------------------------------------------------------


def complete_counts(
    spark: SparkSession,
    stream: DataFrame,
    column: str,
    target_path: str,
    checkpoint: str,
    staging_root: str,
    count_name: str = "count",
) -> None:
    """A running count per value of ``column`` (a NULL value is its own
    group), kept in the checkpoint's state store and written whole on every
    batch through a staged rewrite, so a replayed batch writes the same counts
    again and an interrupted write is finished before the next start."""
    tables.recover_path_rewrites(spark, target_path, staging_root)
    counts = stream.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))

    def _replace(batch: DataFrame, batch_id: int) -> None:
        tables.rewrite_path_partitions(spark, target_path, batch, staging_root=staging_root)

    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace)
    run_until_caught_up(writer, checkpoint)


def transform_stream(stream: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A stored-nowhere view over a stream, shared by several consumers (each
    consumer runs its own query with its own checkpoint)."""
    return stream.transform(fn)
