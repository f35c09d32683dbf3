"""Keyed upserts without a MERGE statement, incremental and replayed.

Plain Parquet tables refuse ``MERGE INTO``, so an upsert is an ordinary Spark job over the
partitions a batch touches: read them, drop the rows whose key the batch brings (an anti join),
add the batch's rows and write the partitions back with a dynamic overwrite.  This is correct
because every merge key here determines its partition (race-keyed tables are bucketed by
``race_id``, standings by ``race_year``, and both are part of the keys).

SQL ``MERGE`` rules hold: a NULL key part never matches, so such a row is always inserted and
never replaced; other stored rows stay.

The same semantics can also be computed for a whole run of batches in one pass
(:func:`replay_upserts`, :func:`replay_column_merge`): the state after upserting batches in
date order is, per key, the rows of the latest batch that carried the key.  A history rebuild
then costs one shuffle on the key instead of one job per batch.

Corrections scattered over all races touch every partition, so that each small batch rewrites the
whole table.  Loads of many batches therefore let a table gather upserts
(:attr:`StoredTable.gather`): a batch then writes its own rows only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.replay import any_null, replay_upserts
from paddock.operators.tables import RACE_BUCKET, StoredTable
from paddock.session import materialize


def replay_column_merge(
    batches: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    keep_cols: Sequence[str],
    load_time: Column | None = None,
    batch_col: str = "file_date",
    created_col: str = "created_date",
    updated_col: str = "updated_date",
) -> DataFrame:
    """State after merging each batch in order with "update some columns when matched".

    The first batch holding a key inserts it (``keep_cols`` come from it, with ``created_col``);
    every later batch updates ``update_cols`` and sets ``updated_col``, so those come from the
    latest batch and ``updated_col`` is NULL exactly for keys seen in one batch only.  Each
    batch must hold a key at most once.  One aggregation on the key, combined map-side.
    """
    now = load_time if load_time is not None else F.current_timestamp()
    keyed = batches.where(~any_null(keys))
    first = F.min_by(F.struct(*keep_cols), F.col(batch_col))
    last = F.max_by(F.struct(*update_cols), F.col(batch_col))
    merged = keyed.groupBy(*keys).agg(
        first.alias("_first"), last.alias("_last"), F.count(F.lit(1)).alias("_n"))
    out = merged.select(
        *keys,
        *[F.col(f"_first.{c}").alias(c) for c in keep_cols],
        *[F.col(f"_last.{c}").alias(c) for c in update_cols],
        now.cast("timestamp").alias(created_col),
        F.when(F.col("_n") > 1, now.cast("timestamp")).alias(updated_col),
    )
    unkeyed = batches.where(any_null(keys)).select(
        *keys, *keep_cols, *update_cols,
        now.cast("timestamp").alias(created_col),
        F.lit(None).cast("timestamp").alias(updated_col),
    )
    return out.unionByName(unkeyed)


def upsert_rows(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    redo_batch: str | None = None,
    batch_col: str = "file_date",
    sort_by: Sequence[str] | None = None,
    materialize_source: bool = False,
    touched: list | None = None,
    many_batches: bool = True,
    restore: DataFrame | None = None,
    undo: bool = False,
) -> None:
    """Upsert ``source`` into ``table`` on ``keys``: matched rows are replaced, new keys are
    inserted, all other stored rows stay.  Creates the table on first load.

    ``source`` may hold several batches; they are applied in ``batch_col`` order in one pass.
    ``redo_batch`` re-applies a batch that may have been written in part: rows with a NULL key
    that this batch inserted are dropped first, as they would otherwise be inserted twice.
    ``materialize_source`` saves the source once when it is costly to recompute (such as a batch
    found in a large raw store), since listing touched partitions and the write both read it.
    ``touched`` lists the partitions the source writes when the caller already knows them.
    ``many_batches=False`` says the source is one batch, which needs no replay among batches.
    ``restore`` re-applies ``redo_batch`` from the state before it: every stored row of that
    batch is dropped and ``restore`` (the rows the batch replaced, saved before its first
    application) is put back before the upsert.  ``undo`` has the table save those rows, for
    :meth:`StoredTable.replaced_by`.
    """
    table.finish_rewrites()
    dealt_out = RACE_BUCKET in source.columns
    if many_batches:
        source = replay_upserts(source, [*keys, RACE_BUCKET] if dealt_out else keys, batch_col)
    sort_cols = list(sort_by or keys)
    if not table.exists():
        table.replace(source, sort_cols, dealt_out)
        return
    if (table.gather or undo) and redo_batch is None:
        table.keep_aside(source, undo)
        if not table.gather:
            table.take_in()
        return
    table.take_in()
    if materialize_source:
        source = materialize(source)
    if touched is None:
        touched = table.touched_partitions(source)
    if touched is not None and not touched:
        return
    target = table.read_partitions(touched)
    if restore is not None and redo_batch is not None:
        target = target.where(~F.col(batch_col).eqNullSafe(F.lit(redo_batch)))
        back = restore.select(*table.columns)
        if touched is not None and table.partition_by is not None:
            back = back.where(table.partition_value().isin([v for v in touched if v is not None]))
        # A saved row whose key is still stored was never replaced (the earlier attempt
        # stopped before writing): keep the stored copy only.
        back = back.join(target.select(*keys).distinct(), list(keys), "left_anti")
        target = target.unionByName(back, allowMissingColumns=True)
    elif redo_batch is not None:
        target = target.where(~(any_null(keys) & (F.col(batch_col) == F.lit(redo_batch))))
    kept = target.join(source.select(*keys).where(~any_null(keys)).distinct(), list(keys), "left_anti")
    table.replace_partitions(kept.unionByName(source, allowMissingColumns=True), sort_cols)


def merge_columns(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    load_time: Column,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
) -> None:
    """MERGE on ``keys`` that, on a match, sets only ``update_cols`` and ``updated_col``, and on
    no match inserts the row with ``created_col`` and a NULL ``updated_col``.  Nothing is
    deleted.  ``source`` holds each key at most once.

    A target row whose ``created_col`` equals ``load_time`` was inserted by this same load (a
    re-run after a stop), so a match leaves it as inserted and the re-run changes nothing.
    """
    table.finish_rewrites()
    src = source.select(*[c for c in table.columns if c not in (created_col, updated_col)])
    now = load_time.cast("timestamp")
    if not table.exists():
        table.replace(src.withColumn(created_col, now).withColumn(updated_col, F.lit(None).cast("timestamp")),
                      list(keys))
        return
    if table.gather:
        src = materialize(src)  # read for the partitions and for the merge
    touched = table.touched_partitions(src)
    if touched is not None and not touched:
        return
    target = table.read_stored() if touched is None else table.read_partitions(touched)
    t = target.select(*table.columns, F.lit(True).alias("_t"))
    s = src.select(*[F.col(c).alias(f"_s_{c}") for c in src.columns], F.lit(True).alias("_s"))
    cond = reduce(lambda a, b: a & b, [t[k] == s[f"_s_{k}"] for k in keys])
    # Gathered upserts hold the merged rows alone, otherwise the others are written back too.
    j = t.join(s, cond, "right_outer" if table.gather else "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    only_s = F.col("_t").isNull()
    cols = []
    for c in table.columns:
        if c == created_col:
            cols.append(F.when(only_s, now).otherwise(F.col(c)).alias(c))
        elif c == updated_col:
            same_load = F.col(created_col) == now
            cols.append(F.when(only_s, F.lit(None).cast("timestamp"))
                        .when(matched & ~same_load, now)
                        .otherwise(F.col(c)).alias(c))
        elif c in update_cols:
            cols.append(F.when(F.col("_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(only_s, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
    if table.gather:
        table.keep_aside(j.select(*cols))
    else:
        table.replace_partitions(j.select(*cols), list(keys))
