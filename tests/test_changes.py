"""Change-feed laws: idempotent merge, order independence, slicing does not matter."""

from __future__ import annotations

import os

import pytest

from rowsmith.operators.changes import classify_changes, merge_changes
from rowsmith.sources.tables import badge_awards, badge_deltas
from tests.compare import normalized


def _bag(df):
    return sorted(normalized([tuple(r) for r in df.collect()]), key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def inputs(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return badge_awards(spark, d), badge_deltas(spark, d)


def test_merge_twice_changes_nothing(inputs):
    snap, feed = inputs
    once = merge_changes(snap, feed)
    assert _bag(merge_changes(once, feed)) == _bag(once)


def test_merge_ignores_feed_row_order_and_grouping(inputs):
    snap, feed = inputs
    shuffled = feed.repartition(7).sortWithinPartitions("arrived_at", ascending=False)
    assert _bag(merge_changes(snap, shuffled)) == _bag(merge_changes(snap, feed))


def test_classification_does_not_depend_on_slicing(inputs):
    snap, feed = inputs
    coarse = classify_changes(snap, feed)
    fine = classify_changes(snap, feed, slice_size=3)
    assert _bag(fine) == _bag(coarse)
