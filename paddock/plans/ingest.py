"""Load raw feeds into the processed layer: snapshots by overwrite, facts by keyed upsert.

Two entry points per feed:

* ``load_*`` jobs write one batch (or a run of batches) into a stored table, as a weekly load
  does.  Snapshot feeds replace their table; fact feeds upsert into a table partitioned by race.
* :func:`processed_as_of` computes what a table holds after loading every batch up to a date,
  in one pass over the raw history, without writing.  Rebuilds, audits and reports over the
  whole history start from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.upsert import replay_upserts, upsert_rows
from paddock.plans.conform import CONFORM, FACT_KEYS, with_lineage
from paddock.plans.layers import Layers
from paddock.sources.feeds import FEEDS


def processed_rows(raw: DataFrame, feed: str, data_source: str = "",
                   load_time: Column | None = None) -> DataFrame:
    """Raw rows of one or more batches in the processed table's shape, with lineage."""
    return with_lineage(CONFORM[feed](raw), data_source, load_time)


def processed_as_of(feeds, feed: str, file_date: str, data_source: str = "",
                    load_time: Column | None = None) -> DataFrame:
    """The processed ``feed`` table as it stands after loading every batch up to ``file_date``.

    A snapshot table is just that batch's snapshot.  A fact table is the set-based replay of
    all batches' upserts: per key, the rows of the latest batch that carried it, plus every
    row whose key has a NULL part.  ``file_date`` of each row is the batch that last wrote it.
    """
    if FEEDS[feed].snapshot:
        return processed_rows(feeds.batch(feed, file_date), feed, data_source, load_time)
    kept = CONFORM[feed](feeds.batches_upto(feed, file_date))
    return with_lineage(replay_upserts(kept, FACT_KEYS[feed]), data_source, load_time)


def load_snapshot(layers: Layers, raw_batch: DataFrame, feed: str, data_source: str = "",
                  load_time: Column | None = None) -> None:
    """Replace a snapshot table with one batch; earlier snapshots leave no trace.

    An empty batch leaves an empty table.  The races table is stored partitioned by season,
    and seasons absent from the batch are dropped with the rest.
    """
    table = layers.table(feed)
    table.replace(processed_rows(raw_batch, feed, data_source, load_time))


def load_facts(layers: Layers, raw_batches: DataFrame, feed: str, data_source: str = "",
               load_time: Column | None = None, redo_batch: str | None = None,
               many_batches: bool = False, restore: DataFrame | None = None,
               undo: bool = False) -> None:
    """Upsert one batch, or a run of batches in date order, into a fact table.

    Creates the table on first load.  Only the race partitions the batch touches are read and
    rewritten.  ``redo_batch`` re-applies a batch whose earlier attempt may have been cut short.
    """
    keys = FACT_KEYS[feed]
    if many_batches and not layers.table(feed).exists():
        raw_batches = layers.table(feed).deal_out(raw_batches)
    rows = processed_rows(raw_batches, feed, data_source, load_time)
    # Rows sorted by batch inside each file keep Parquet row-group statistics on file_date
    # tight, so a report that reads one batch of the table skips most row groups.
    upsert_rows(layers.table(feed), rows, keys, redo_batch=redo_batch,
                sort_by=["file_date", *keys], materialize_source=True,
                many_batches=many_batches, restore=restore, undo=undo)


def load_feed(layers: Layers, feeds, feed: str, file_date: str, data_source: str = "",
              load_time: Column | None = None, redo: bool = False) -> None:
    """Load batch ``file_date`` of ``feed`` from a raw store into the processed layer."""
    raw = feeds.batch(feed, file_date)
    if FEEDS[feed].snapshot:
        load_snapshot(layers, raw, feed, data_source, load_time)
    else:
        load_facts(layers, raw, feed, data_source, load_time, file_date if redo else None)


def load_history(layers: Layers, feeds, feed: str, file_date: str, since: str | None = None,
                 data_source: str = "", load_time: Column | None = None) -> None:
    """Catch a table up: load every batch after ``since`` up to ``file_date`` in one job.

    For a fact feed, the run of batches is replayed in date order inside one upsert, which is
    the same table a batch-by-batch load gives, at the cost of one job.  A snapshot feed only
    needs its latest batch.
    """
    if FEEDS[feed].snapshot:
        load_snapshot(layers, feeds.batch(feed, file_date), feed, data_source, load_time)
        return
    raw = feeds.batches_upto(feed, file_date)
    if since is not None:
        raw = raw.where(F.col("file_date") > F.lit(since))
    load_facts(layers, raw, feed, data_source, load_time, many_batches=True)
