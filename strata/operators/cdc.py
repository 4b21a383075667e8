"""Change-data capture: turning a feed of changes into current state (type 1)
or a version history (type 2).

Rules shared by every function here:

* changes are ordered by the sequence column, whatever order they arrive in;
  a NULL sequence value is an error;
* changes with equal key and sequence value collapse to the greatest by the
  remaining columns in order (NULL lowest), so the result does not depend on
  how the input is split into batches;
* intervals are half-open ``[valid_from, valid_to)`` with ``valid_to`` NULL for
  the open version.

Per-key results are computed with grouped ``max`` of structs where possible, so
partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.conform import keep_greatest

VALID_FROM, VALID_TO = "valid_from", "valid_to"
_DELETE = "_cdc_delete"


def require_sequence(df: DataFrame, sequence: str) -> DataFrame:
    """Fail the job on a NULL sequence value, checked as rows are read. A
    filter, so that no projection pruning (a bare count) can skip it."""
    checked = F.when(
        F.col(sequence).isNull(), F.raise_error(F.lit(f"change with NULL {sequence}"))
    ).otherwise(F.lit(True))
    return df.where(checked.cast("boolean"))


def collapse_ties(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """One change per (key, sequence value): the greatest by the remaining
    columns in order."""
    rest = [c for c in df.columns if c not in keys and c != sequence]
    return keep_greatest(df, [*keys, sequence], rest)


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """Type 1: per key, the change with the greatest sequence value (ties by
    the remaining columns); a newer change replaces every column, NULLs
    included, and an older one has no effect."""
    df = require_sequence(df, sequence)
    rest = [c for c in df.columns if c not in keys and c != sequence]
    return keep_greatest(df, keys, [sequence, *rest])


def scd1(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    *,
    deletes: Column | None = None,
    truncates: Column | None = None,
    ignore_null_updates: bool = False,
    columns: Sequence[str] | None = None,
    except_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Current state per key from a set of changes.

    ``deletes``: a change for which it holds removes the key when it is the
    key's latest change. ``truncates``: every change at or before the latest
    flagged change is discarded, across all keys. ``ignore_null_updates``: a
    NULL in a newer change keeps the previous non-NULL value. ``columns`` /
    ``except_columns`` choose the stored columns; all columns still break ties.
    ``deletes`` and ``ignore_null_updates`` can't be combined.
    """
    if deletes is not None and ignore_null_updates:
        raise ValueError("deletes and ignore_null_updates can't be combined")
    if truncates is not None:
        # Everything at or before the latest truncate is discarded first, so
        # only surviving changes must carry a sequence value.
        cut = df.where(F.coalesce(truncates, F.lit(False))).agg(F.max(sequence)).first()[0]
        df = df.where(~F.coalesce(truncates, F.lit(False)))
        if cut is not None:
            df = df.where(F.col(sequence) > F.lit(cut))
    df = require_sequence(df, sequence)
    if ignore_null_updates:
        result = _latest_non_null(collapse_ties(df, keys, sequence), keys, sequence)
    elif deletes is not None:
        marked = df.withColumn(_DELETE, F.coalesce(deletes, F.lit(False)))
        rest = [c for c in df.columns if c not in keys and c != sequence]
        latest = keep_greatest(marked, keys, [sequence, *rest])
        result = latest.where(~F.col(_DELETE)).drop(_DELETE)
    else:
        result = latest_per_key(df, keys, sequence)
    return _choose_columns(result, keys, columns, except_columns)


def _latest_non_null(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c != sequence]
    aggs = [F.max(sequence).alias(sequence)]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(sequence))).alias(c) for c in rest]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def _choose_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None,
    except_columns: Sequence[str] | None,
) -> DataFrame:
    if columns is not None:
        keep = [*keys, *[c for c in columns if c not in keys]]
        return df.select(*keep)
    if except_columns is not None:
        return df.drop(*except_columns)
    return df


def scd2(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    *,
    track: Sequence[str] | None = None,
    track_except: Sequence[str] | None = None,
    deletes: Column | None = None,
    columns: Sequence[str] | None = None,
    except_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Version history per key with ``valid_from`` and ``valid_to``.

    By default every stored column (the sequence column included) is tracked,
    so every distinct change opens a version. With ``track``, a version opens
    at a key's first change and at every change whose tracked columns differ
    (NULL-safe) from the previous change; the other columns take the value of
    the version's latest change. A change flagged by ``deletes`` closes the open
    version and opens none.

    The history of a key is computed from all of its changes, so a late change
    splits the interval it falls in or revives a collapsed version.
    ``track_except`` tracks all columns but the named ones and the sequence
    column. ``columns`` / ``except_columns`` choose the stored columns.
    ``deletes`` can't be combined with tracked columns.
    """
    if track_except is not None:
        if track is not None:
            raise ValueError("give either track or track_except")
        track = [c for c in df.columns if c not in {*keys, *track_except, sequence}]
    if deletes is not None and track is not None:
        raise ValueError("deletes can't be combined with tracked columns")
    if columns is not None:
        columns = [*columns, VALID_FROM, VALID_TO]
    return _choose_columns(_versions(df, keys, sequence, track, deletes), keys, columns, except_columns)


def _versions(
    df: DataFrame, keys: Sequence[str], sequence: str, track: Sequence[str] | None, deletes: Column | None
) -> DataFrame:
    df = collapse_ties(require_sequence(df, sequence), keys, sequence)
    by_key = Window.partitionBy(*keys).orderBy(F.col(sequence))
    if deletes is not None:
        df = df.withColumn(_DELETE, F.coalesce(deletes, F.lit(False)))
        df = df.withColumn(VALID_TO, F.lead(sequence).over(by_key))
        df = df.where(~F.col(_DELETE)).drop(_DELETE)
        return df.withColumn(VALID_FROM, F.col(sequence)).select(
            *[c for c in df.columns if c != VALID_TO], VALID_FROM, VALID_TO
        )
    if track is None:
        out = df.withColumns(
            {VALID_FROM: F.col(sequence), VALID_TO: F.lead(sequence).over(by_key)}
        )
        return out
    return _tracked_history(df, keys, sequence, track, by_key)


def _tracked_history(
    df: DataFrame, keys: Sequence[str], sequence: str, track: Sequence[str], by_key: Window
) -> DataFrame:
    cols = df.columns
    tracked = F.struct(*[F.col(c) for c in track])
    previous = F.lag(tracked).over(by_key)
    opens = F.when(previous.isNull(), 1).when(~previous.eqNullSafe(tracked), 1).otherwise(0)
    numbered = df.withColumn("_opens", opens).withColumn(
        "_version", F.sum("_opens").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    others = [c for c in cols if c not in keys and c not in track and c != sequence]
    latest = F.max(F.struct(F.col(sequence), *[F.col(c) for c in others])).alias("_latest")
    versions = numbered.groupBy(*keys, "_version").agg(
        F.min(sequence).alias(VALID_FROM),
        *[F.first(c).alias(c) for c in track],
        latest,
    )
    versions = versions.withColumn(
        VALID_TO, F.lead(VALID_FROM).over(Window.partitionBy(*keys).orderBy(F.col(VALID_FROM)))
    )
    return versions.select(
        *[
            F.col(f"_latest.{c}").alias(c) if (c in others or c == sequence) else F.col(c)
            for c in cols
        ],
        VALID_FROM,
        VALID_TO,
    )


def as_changes(history: DataFrame) -> DataFrame:
    """Stored rows back as the changes they came from: the latest change of type
    1, or all changes of a history that tracks every column."""
    return history.drop(VALID_FROM, VALID_TO)
