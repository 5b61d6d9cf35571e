"""Streaming jobs give the batch answer for any micro-batch split, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rowsmith.operators.changes import latest_events, merge_changes
from rowsmith.specs import BADGE_AWARDS, BADGE_DELTAS
from rowsmith.streaming import change_merge, daily_counts, xml_ingest, year_table
from tests.compare import normalized

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _ts(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


# Small made-up snapshot: a NULL id, an exact repeat, an id shared by two awards.
SNAPSHOT = [
    (1, 10, "Teacher", _ts(-400), 3, False),
    (1, 11, "Student", _ts(-300), 3, False),
    (2, 12, "Editor", _ts(-200), 2, False),
    (2, 12, "Editor", _ts(-200), 2, False),
    (None, 13, "Orphan", None, None, None),
    (3, -1, " N/A ", _ts(-100), 4, True),
]

# Feed deliveries; each inner list lands as one file. Events for id 1 arrive out of
# seq order across files, seq 5 is re-sent, and seq 9 has an unknown change.
DELIVERIES = [
    [(4, 1, 2.0, "upsert", 1, 20, "New", _ts(1.5), 1, True),
     (5, 1, 2.1, "delete", 2, None, None, None, None, None)],
    [(3, 2, 9.0, "upsert", 1, 21, "Older", _ts(-20), 2, False),
     (5, 2, 9.1, "delete", 2, None, None, None, None, None),
     (6, 2, 9.2, "upsert", 7, 22, "Fresh", _ts(8.5), 3, False)],
    [(7, 3, 16.0, "delete", 99, None, None, None, None, None),
     (8, 3, 16.1, "upsert", 2, 23, "Back", None, 2, None),
     (9, 3, 16.2, "rename", 3, 24, "x", _ts(16), 1, True)],
]


def _feed_row(r):
    seq, delivery, arrive_days, change, id_, user, name, date, cls, tag = r
    return (seq, delivery, _ts(arrive_days), change, id_, user, name, date, cls, tag)


def _land(spark, landing, deliveries, start=0):
    for i, rows in enumerate(deliveries, start=start):
        df = spark.createDataFrame([_feed_row(r) for r in rows], BADGE_DELTAS)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"d{i:03d}"))


def _bag(rows):
    return sorted(normalized([tuple(r) for r in rows]), key=repr)


def test_merge_stream_matches_batch_across_restart(spark, scratch):
    base = os.path.join(scratch, "base")
    spark.createDataFrame(SNAPSHOT, BADGE_AWARDS).write.parquet(base)
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))

    _land(spark, landing, DELIVERIES[:2])
    change_merge.start_merge_stream(spark, landing, state, ckpt).awaitTermination()
    _land(spark, landing, DELIVERIES[2:], start=2)
    change_merge.start_merge_stream(spark, landing, state, ckpt).awaitTermination()

    feed = spark.createDataFrame([_feed_row(r) for d in DELIVERIES for r in d], BADGE_DELTAS)
    want = merge_changes(spark.read.parquet(base), feed).collect()
    got = change_merge.merged_table(spark, base, state).collect()
    assert _bag(got) == _bag(want)
    # id 1 ends with seq 4 (upsert "New") even though seq 3 arrived later.
    assert [r._Name for r in got if r._Id == 1] == ["New"]


def test_replayed_batch_gives_the_same_state(spark, scratch):
    state = os.path.join(scratch, "state")
    batch = spark.createDataFrame([_feed_row(r) for r in DELIVERIES[0]], BADGE_DELTAS)
    change_merge.fold_batch(spark, batch, state, 0)
    first = change_merge.read_state(spark, state).collect()
    change_merge.fold_batch(spark, batch, state, 0)
    assert _bag(change_merge.read_state(spark, state).collect()) == _bag(first)


def test_daily_counts_stream(spark, scratch):
    landing, work, ckpt = (os.path.join(scratch, n) for n in ("landing", "work", "ckpt"))
    _land(spark, landing, DELIVERIES[:1])
    daily_counts.start_daily_counts_stream(spark, landing, work, ckpt).awaitTermination()
    _land(spark, landing, DELIVERIES[1:], start=1)
    daily_counts.start_daily_counts_stream(spark, landing, work, ckpt).awaitTermination()
    got = daily_counts.recount(spark, work).collect()
    # Counted: seq 4 (day +1, arrived day 2), seq 6 (day +8, arrived +9.2).
    # Late: seq 3 (day -20, arrived +9). Not counted: deletes, NULL date, unknown change.
    want = [(_ts(1.5).date(), 1, 1), (_ts(8.5).date(), 1, 1)]
    assert _bag(got) == _bag(want)
    # Deadlines are +9 and +16 days; the last arrival (+16.2) has passed both.
    assert _bag(daily_counts.finalized_days(spark, work).collect()) == _bag(want)


def test_final_days_equal_the_recount_in_any_arrival_order(spark, scratch):
    landing, work, ckpt = scratch + "/landing", scratch + "/work", scratch + "/ckpt"
    for start, deliveries in enumerate(reversed([[d] for d in DELIVERIES])):
        _land(spark, landing, deliveries, start=start)
        daily_counts.start_daily_counts_stream(spark, landing, work, ckpt).awaitTermination()
    daily_counts.close_feed(spark, work)
    want = _bag(daily_counts.recount(spark, work).collect())
    assert want and _bag(daily_counts.finalized_days(spark, work).collect()) == want


def test_merge_does_not_need_success_files(spark, scratch):
    conf = spark._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        feed = spark.createDataFrame([_feed_row(r) for r in DELIVERIES[0]], BADGE_DELTAS)
        change_merge.fold_batch(spark, feed, scratch + "/state", 0)
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert change_merge.read_state(spark, scratch + "/state").count() > 0


# Made-up dump files for the test; the second one is cut off mid-element.
FILE_A = [
    "\ufeff<?xml version=\"1.0\" encoding=\"utf-8\"?>",
    "<badges>",
    '  <row Id="1" UserId="5" Name="Q &amp; A" Date="2010-01-02T03:04:05.678" Class="3" TagBased="False" />',
    '  <row Id="2" UserId="6" Name="a & b" Class="2" />',
    "",
    "</badges>",
]
FILE_B = [
    "<?xml version=\"1.0\"?>",
    "<badges>",
    '  <row Id="3" Name="x&#9;" Date="2011-05-06" Class="gold" TagBased="TRUE" />',
    '  <row Id="4" Name="cut',
]


def _write_dump(root, name, lines, crlf=False):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + end)


def test_xml_folder_stream_ingests_each_file_once(spark, scratch):
    landing, rows, quarantine, ckpt = (os.path.join(scratch, n) for n in ("in", "rows", "q", "ck"))
    _write_dump(landing, "site-a/x/Badges.xml", FILE_A, crlf=True)
    xml_ingest.start_xml_ingest_stream(spark, landing, rows, quarantine, ckpt).awaitTermination()
    _write_dump(landing, "site-b/x/Badges.xml", FILE_B)
    xml_ingest.start_xml_ingest_stream(spark, landing, rows, quarantine, ckpt).awaitTermination()
    # The same name landing again is not read again.
    _write_dump(landing, "site-b/x/Badges.xml", FILE_B)
    xml_ingest.start_xml_ingest_stream(spark, landing, rows, quarantine, ckpt).awaitTermination()

    got = xml_ingest.ingested_rows(spark, rows).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r._Id) for r in got] == [
        ("site-a/x/Badges.xml", 3, 1),
        ("site-b/x/Badges.xml", 3, 3),
    ]
    assert got[0]._Name == "Q & A" and got[1]._Name == "x\t" and got[1]._Class is None
    assert got[1]._TagBased is True
    bad = xml_ingest.quarantined_lines(spark, quarantine).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no) for r in bad] == [("site-a/x/Badges.xml", 4), ("site-b/x/Badges.xml", 4)]
    assert bad[0].line.endswith("\r")


def _files(table):
    found = [os.path.join(d, f) for d, _, names in os.walk(table + "/years") for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def _without_year(df):
    return _bag(df.drop("badge_year").collect())


def test_compaction_folds_the_log_once_and_in_any_split(spark, scratch):
    base, state, table = scratch + "/base", scratch + "/state", scratch + "/table"
    snapshot = spark.createDataFrame(SNAPSHOT, BADGE_AWARDS)
    snapshot.write.parquet(base)
    year_table.create_year_table(snapshot, table)
    for i, rows in enumerate(DELIVERIES):
        change_merge.fold_batch(spark, spark.createDataFrame([_feed_row(r) for r in rows], BADGE_DELTAS), state, i)
        compacted = change_merge.compact(spark, state, table)
        assert _without_year(compacted) == _without_year(change_merge.merged_table(spark, base, state))
    before = _files(table)
    assert _bag(change_merge.compact(spark, state, table).collect()) == _bag(compacted.collect())
    assert _files(table) == before


def test_a_fold_rewrites_only_touched_years(spark, scratch):
    # Made-up awards: two in 2025 of which one is deleted, the only one of 2024, one without a date.
    def award(id_, date):
        return (id_, 5, "Editor", date, 3, False)

    day = {y: dt.datetime(y, 5, 1, tzinfo=dt.timezone.utc) for y in (2023, 2024, 2025)}
    rows = [award(1, day[2025]), award(2, day[2025]), award(3, day[2024]), award(4, None), award(None, day[2023])]
    table = scratch + "/table"
    year_table.create_year_table(spark.createDataFrame(rows, BADGE_AWARDS), table)
    before = _files(table)

    def fold(*events):
        feed = [(seq, 1, T0, change, *award(id_, date)) for seq, change, id_, date in events]
        year_table.fold_changes(spark, table, spark.createDataFrame(feed, BADGE_DELTAS))
        return sorted(((r._Id, r.badge_year) for r in year_table.read_year_table(spark, table).collect()), key=repr)

    want = sorted([(2, 2025), (3, 2025), (4, None), (None, 2023)], key=repr)
    assert fold((11, "delete", 1, None), (12, "upsert", 3, day[2025])) == want
    new = {f for f in _files(table) if f not in before}
    assert new and all("badge_year=2025" in f for f in new)
    assert before.items() <= _files(table).items()
    # An older event that arrives late, and events sent again, write no year anew.
    written = _files(table)
    assert fold((10, "upsert", 1, day[2024]), (12, "upsert", 3, day[2025])) == want
    assert {f for f in _files(table) if f not in written and "badge_year=" in f} == set()


def test_a_fold_cut_off_before_its_end_is_done_again(spark, scratch, monkeypatch):
    table = scratch + "/table"
    year_table.create_year_table(spark.createDataFrame(SNAPSHOT, BADGE_AWARDS), table)
    before = _without_year(year_table.read_year_table(spark, table))
    feed = spark.createDataFrame([_feed_row(r) for d in DELIVERIES for r in d], BADGE_DELTAS)
    with monkeypatch.context() as patch:
        patch.setattr(year_table, "_write_fold", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            year_table.fold_changes(spark, table, feed)
    assert _without_year(year_table.read_year_table(spark, table)) == before
    year_table.fold_changes(spark, table, feed)
    want = merge_changes(spark.createDataFrame(SNAPSHOT, BADGE_AWARDS), feed)
    assert _without_year(year_table.read_year_table(spark, table)) == _without_year(want)


def test_stream_keeps_the_stored_table_merged_across_restart(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    year_table.create_year_table(spark.createDataFrame(SNAPSHOT, BADGE_AWARDS), table)
    for start, stop in ((0, 2), (2, len(DELIVERIES))):
        _land(spark, landing, DELIVERIES[start:stop], start=start)
        change_merge.start_table_stream(spark, landing, table, ckpt).awaitTermination()
        feed = spark.createDataFrame([_feed_row(r) for d in DELIVERIES[:stop] for r in d], BADGE_DELTAS)
        want = merge_changes(spark.createDataFrame(SNAPSHOT, BADGE_AWARDS), feed)
        assert _without_year(year_table.read_year_table(spark, table)) == _without_year(want)
    # What is left beside the table: no events, and one number per id for the last fold of each run.
    assert os.listdir(f"{table}/events") == []
    newest = sorted(os.listdir(f"{table}/applied"))[-1]
    assert spark.read.parquet(f"{table}/applied/{newest}").count() == latest_events(feed).count()
