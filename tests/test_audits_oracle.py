"""Audits and batch validation against reference SQL over the raw tables."""

from __future__ import annotations

import pytest
from paddock.plans import audits
from tests.support import assert_same_rows


@pytest.mark.parametrize("feed,sql", [("drivers", audits.DRIVER_CHANGES_SQL),
                                      ("circuits", audits.CIRCUIT_CHANGES_SQL)])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_snapshot_changes_of_other_feeds(spark, sf_dir, odd_dir, feed, sql, which):
    from paddock.sources.feeds import TableFeeds

    raw = sf_dir if which == "sf" else odd_dir
    feeds = TableFeeds(spark, raw)
    dates = feeds.dates()
    got = audits.dimension_changes(feeds.batch(feed, dates[0]), feeds.batch(feed, dates[-1]), feed)
    assert_same_rows(got, sql, raw)
