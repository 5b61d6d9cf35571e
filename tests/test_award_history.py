"""The history of the award table against a plain replay of its events."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from rowsmith.operators.changes import merge_changes
from rowsmith.operators.history import as_of, row_versions
from rowsmith.plans import award_history as A
from rowsmith.sources.tables import badge_awards, badge_deltas
from tests import brute as B
from tests.compare import normalized

COLUMNS = ["_Id", "_UserId", "_Name", "_Date", "_Class", "_TagBased"]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def bag(rows) -> Counter:
    return Counter(normalized([tuple(r) for r in rows]))


def replay(awards: list[dict], feed: list[dict]) -> list[tuple]:
    held, closed = defaultdict(list), []
    for r in awards:
        held[r["_Id"]].append((tuple(r[c] for c in COLUMNS), None, None))
    for e in sorted({e["seq"]: e for e in feed}.values(), key=lambda e: e["seq"]):
        row, before = tuple(e[c] for c in COLUMNS), held[e["_Id"]] if e["_Id"] is not None else []
        if e["change"] not in ("upsert", "delete") or (e["change"] == "upsert" and [v[0] for v in before] == [row]):
            continue
        closed += [(*v[0], *v[1:], e["seq"], e["arrived_at"]) for v in before]
        held[e["_Id"]] = [(row, e["seq"], e["arrived_at"])] if e["change"] == "upsert" else []
    return closed + [(*v[0], *v[1:], None, None) for versions in held.values() for v in versions]


def test_versions_equal_a_replay(spark, tables):
    got = A.award_history_job(spark, tables).collect()
    assert bag(got) == bag(replay(B.rows(tables, "badge_awards"), B.rows(tables, "badge_deltas")))


def test_deliveries_in_any_order_and_twice(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    awards, feed, path = badge_awards(spark, folder), badge_deltas(spark, folder), f"{tmp_path}/history"
    A.create_history(awards, path, feed.limit(0))
    assert bag(A.awards_as_of(spark, path, 0).collect()) == bag(awards.collect())
    for part in ("delivery_id > 13", "delivery_id <= 13", "delivery_id > 20"):
        A.add_delivery(spark, path, feed.where(part))
    stored = spark.read.parquet(f"{path}/versions").select(*COLUMNS, *A.H.BOUNDS)
    assert bag(stored.collect()) == bag(replay(B.rows(folder, "badge_awards"), B.rows(folder, "badge_deltas")))
    middle = feed.approxQuantile("seq", [0.5], 0.0)[0]
    assert bag(A.awards_as_of(spark, path, int(middle)).select(*COLUMNS).collect()) == bag(
        merge_changes(awards, feed.where(f"seq <= {int(middle)}")).select(*COLUMNS).collect())


def test_a_key_changed_in_many_slices(spark):
    rows = [(s, None, "delete" if s % 5 == 0 else "upsert", 1, None if s % 5 == 0 else s // 2) for s in range(1, 30)]
    events = spark.createDataFrame(rows, "seq long, arrived_at timestamp, change string, _Id long, n int")
    snapshot = spark.createDataFrame([(1, 0), (1, 0), (None, 3)], "_Id long, n int")
    one, many = (row_versions(snapshot, events, slice_size=size) for size in (1 << 20, 3))
    assert bag(one.collect()) == bag(many.collect())
    assert bag(as_of(many, 12).collect()) == bag([(1, 6), (None, 3)])
