"""Properties: the one-pass replay equals a brute-force sequential MERGE, and results do not
depend on how the input is ordered or partitioned; plans keep work on the JVM."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.operators.upsert import replay_upserts
from paddock.plans import reports
from paddock.sources.feeds import TableFeeds
from tests.support import normalized

# Made-up batches: (batch, key part a, key part b, value); None parts never match.
ROW = st.tuples(st.integers(1, 4), st.sampled_from([1, 2, None]), st.sampled_from([1, 2, 3]),
                st.integers(0, 5))


def merge_by_hand(rows):
    """Sequential MERGE in batch order: replace stored rows whose key the batch brings, insert
    the batch, never match a NULL key part."""
    table = []
    for b in sorted({r[0] for r in rows}):
        batch = [r for r in rows if r[0] == b]
        keys = {(r[1], r[2]) for r in batch if r[1] is not None and r[2] is not None}
        table = [r for r in table if (r[1], r[2]) not in keys] + batch
    return Counter(table)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=30))
def test_replay_equals_sequential_merge(spark, rows):
    df = spark.createDataFrame(rows, "file_date int, a int, b int, v int")
    got = Counter(tuple(r) for r in replay_upserts(df, ("a", "b")).collect())
    assert got == merge_by_hand(rows)


class ShuffledFeeds(TableFeeds):
    """The same feeds, read in a different order and partitioning."""

    def all(self, feed):
        return super().all(feed).repartition(7).sortWithinPartitions("file_date", ascending=False)


def test_reports_ignore_input_order(spark, odd_dir):
    plain, shuffled = TableFeeds(spark, odd_dir), ShuffledFeeds(spark, odd_dir)
    last = plain.latest_date()
    for build in (reports.race_results_as_of, reports.calculated_race_results_as_of):
        a = build(plain, last).drop("created_date", "updated_date")
        b = build(shuffled, last).drop("created_date", "updated_date")
        assert normalized(r.asDict() for r in a.collect()) == normalized(r.asDict() for r in b.collect())


def test_upsert_target_read_prunes_partitions(spark, sf_dir, scratch_dir):
    from paddock.plans.ingest import load_feed
    from paddock.plans.layers import Layers

    feeds = TableFeeds(spark, sf_dir)
    layers = Layers(spark, scratch_dir)
    load_feed(layers, feeds, "results", feeds.dates()[0])
    plan = layers.table("results").read_partitions([0])._jdf.queryExecution().executedPlan().toString()
    import re

    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "race_bucket" in filters and "= 0" in filters


def test_repeats_and_upserts_of_facts_share_a_shuffle(spark, sf_dir):
    from paddock.plans.ingest import processed_as_of

    for feed in ("lap_times", "pit_stops", "qualifying", "results"):
        df = processed_as_of(TableFeeds(spark, sf_dir), feed, "2025-12-31")
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1, feed
