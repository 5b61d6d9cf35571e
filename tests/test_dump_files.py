"""Which dump files are read, how they are named, and what a failed publish leaves behind."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.parsing import parse_long
from rowsmith.functions.temporal import render_utc
from rowsmith.sources import parquet_store
from rowsmith.sources.dump_files import read_numbered_lines
from rowsmith.streaming.xml_ingest import ingested_rows, start_xml_ingest_stream

ROW = '<row Id="{}" UserId="1" Name="Teacher" Date="2020-01-02T03:04:05.000" Class="3" TagBased="False" />'


def write_dump(folder, name: str, award: int, age_days: int = 0) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_text(f"<badges>\n{ROW.format(award)}\n</badges>\n")
    landed = time.time() - age_days * 86_400
    os.utime(path, (landed, landed))


def test_file_names_are_as_on_disk(spark, tmp_path, monkeypatch):
    write_dump(tmp_path / "my site+1%", "Badges.xml", 1)
    monkeypatch.chdir(tmp_path)
    for root in (str(tmp_path), f"file://{tmp_path}"):
        assert {r.file_name for r in read_numbered_lines(spark, root, root).collect()} == {"my site+1%/Badges.xml"}


def test_stream_reads_files_with_old_dates(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("in", "rows", "bad", "state")]
    write_dump(tmp_path / "in" / "a", "Badges.xml", 1)
    start_xml_ingest_stream(spark, *folders).awaitTermination()
    write_dump(tmp_path / "in" / "b", "Badges.xml", 2, age_days=30)
    write_dump(tmp_path / "in" / "c", "Badges.xml", 3, age_days=2)
    start_xml_ingest_stream(spark, *folders).awaitTermination()
    assert sorted(r._Id for r in ingested_rows(spark, folders[1]).collect()) == [1, 2, 3]


def test_failed_publish_keeps_the_old_table(spark, tmp_path, monkeypatch):
    path, old = str(tmp_path / "table"), spark.range(5)
    parquet_store.publish_and_verify(old, path, old.schema)
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        parquet_store.publish_and_verify(failing, path, old.schema)
    monkeypatch.setattr(parquet_store, "count_rows", lambda frame: -1)
    with pytest.raises(parquet_store.RowCountMismatch):
        parquet_store.publish_and_verify(spark.range(9), path, old.schema)
    assert spark.read.parquet(path).count() == 5


def test_a_final_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("12", "12\n")], "a string, b string").select(parse_long("a"), parse_long("b")).first()
    assert tuple(row) == (12, None)


def test_utc_text_in_an_hour_that_the_session_repeats(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.sql("SELECT timestamp'2024-11-03 06:30:00.000001Z' AS t").select(render_utc("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2024-11-03 06:30:00.000001"


def test_lines_of_a_split_file_are_numbered_where_they_are(spark, tmp_path):
    (tmp_path / "a").mkdir()
    for name, count in (("a/Badges.xml", 5000), ("Badges.xml", 10)):
        (tmp_path / name).write_text("".join(f"line {i} {'x' * (i % 50)}\n" for i in range(1, count + 1)))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        numbered = read_numbered_lines(spark, str(tmp_path), str(tmp_path))
        assert numbered.rdd.getNumPartitions() > 5
        assert all(r.line.startswith(f"line {r.line_no} ") for r in numbered.collect())
        assert {r.file_name: r["count"] for r in numbered.groupBy("file_name").count().collect()} == {
            "a/Badges.xml": 5000, "Badges.xml": 10}
        plan = numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
