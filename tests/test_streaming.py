"""Feed streams over several files: de-duplication across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import compare
import pytest
from pyspark.sql import functions as F

from caselens.plans.reference_sql import (STREAM_DEDUP_FEED, STREAM_HOURLY_COUNTS,
                                          STREAM_LATE_LINES, STREAM_WORD_COUNTS)
from caselens.session import run_folder
from caselens.sources.corpus import FEED_SCHEMA
from caselens.streaming import feed as fd

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _msg(msg_id, sent_min, recv_min, body, doc="1"):
    sent = None if sent_min is None else T0 + dt.timedelta(minutes=sent_min)
    return (msg_id, sent, T0 + dt.timedelta(minutes=recv_min),
            f'<doc id="{doc}" url="u" title="t">{body}</doc>')


# Made-up feed rows, split over three arrival files. Message 2 is redelivered in a
# later file; message 5 is redelivered within one file; message 6 has no send time.
FILES = [
    [_msg(1, 0, 1, "alpha beta", "AU1"), _msg(2, 5, 6, "beta gamma"), _msg(3, 10, 200, "late one")],
    [_msg(4, 61, 62, "delta", "AU4"), _msg(2, 5, 90, "beta gamma"), _msg(5, 70, 71, "eps")],
    [_msg(5, 70, 75, "eps"), _msg(6, None, 130, "no time"), _msg(7, 125, 126, "bad url= id")],
]


@pytest.fixture()
def feed_folder(spark):
    folder = run_folder(spark, "feed-input")
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def _reference(spark, folder, sql):
    local = folder.replace("file:", "")
    con = compare.duckdb_connection(local)
    con.execute(f"CREATE VIEW feed_lines AS SELECT * FROM read_parquet('{local}/part*/*.parquet')")
    return compare.duck_rows(con, sql)


def _stream_input(folder):
    return f"{folder}/part*"


def test_dedup_over_batches_matches_reference(spark, feed_folder):
    out = run_folder(spark, "dedup-test")
    got = fd.dedup_feed(spark, _stream_input(feed_folder), out, max_files_per_trigger=1)
    assert compare.diff(compare.spark_rows(got), _reference(spark, feed_folder, STREAM_DEDUP_FEED)) is None
    kept = {r.msg_id: r.received_at for r in got.collect()}
    assert kept[2] == T0 + dt.timedelta(minutes=6)
    assert kept[5] == T0 + dt.timedelta(minutes=71)


def test_restart_neither_loses_nor_repeats(spark):
    folder = run_folder(spark, "feed-growing")
    out = run_folder(spark, "restart-test")
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
        got = fd.word_counts(spark, _stream_input(folder), out, max_files_per_trigger=1)
    expected = _reference(spark, folder, STREAM_WORD_COUNTS)
    assert compare.diff(compare.spark_rows(got), expected) is None
    # Running again with nothing new changes nothing.
    again = fd.word_counts(spark, _stream_input(folder), out)
    assert compare.diff(compare.spark_rows(again), expected) is None


def test_late_and_hourly(spark, feed_folder):
    late = fd.late_lines(spark, _stream_input(feed_folder), run_folder(spark, "late-test"), 1)
    assert compare.diff(compare.spark_rows(late), _reference(spark, feed_folder, STREAM_LATE_LINES)) is None
    assert {r.msg_id for r in late.collect()} == {3}
    hourly = fd.hourly_counts(spark, _stream_input(feed_folder), run_folder(spark, "hourly-test"),
                              max_files_per_trigger=1)
    assert compare.diff(compare.spark_rows(hourly),
                        _reference(spark, feed_folder, STREAM_HOURLY_COUNTS)) is None
    total = hourly.agg(F.sum("messages")).first()[0]
    assert total == 6


def test_replayed_batch_is_idempotent(spark):
    proc = fd.FeedProcessor(spark, run_folder(spark, "replay-test"), {"word_counts": fd.message_word_counts})
    for rows, batch_id in ((FILES[0], 0), (FILES[0], 0), (FILES[1], 1)):
        proc.process(spark.createDataFrame(rows, FEED_SCHEMA), batch_id)
    counts = dict(proc.read("word_counts", fd.WORD_COUNT_SCHEMA).groupBy("word").agg(F.sum("n")).collect())
    assert (counts["alpha"], counts["beta"]) == (1, 3)


@pytest.mark.parametrize("name", ["stream_dedup_feed", "stream_word_counts", "stream_hourly_counts",
                                  "stream_late_lines", "stream_quality_counts"])
def test_real_feed_with_a_restart_midway(spark, sf001, name):
    from caselens.plans.reference_sql import REFERENCE_SQL
    from caselens.sources.corpus import read_table
    feed = read_table(spark, sf001, "feed_lines")
    weights = read_table(spark, sf001, "model_weights").where("model = 'm_presence_20k'")
    rows = feed.orderBy("received_at", "msg_id").collect()
    folder = run_folder(spark, "feed-split")
    out = run_folder(spark, f"restart-{name}")
    runners = {
        "stream_dedup_feed": lambda p: fd.dedup_feed(spark, p, out, 1),
        "stream_word_counts": lambda p: fd.word_counts(spark, p, out, 1),
        "stream_hourly_counts": lambda p: fd.hourly_counts(spark, p, out, max_files_per_trigger=1),
        "stream_late_lines": lambda p: fd.late_lines(spark, p, out, 1),
        "stream_quality_counts": lambda p: fd.quality_counts(spark, p, weights, out, 1),
    }
    chunk = len(rows) // 4 + 1
    for part in range(4):
        spark.createDataFrame(rows[part * chunk:(part + 1) * chunk], FEED_SCHEMA).coalesce(1) \
            .write.parquet(f"{folder}/part{part}")
        if part == 1:
            runners[name](_stream_input(folder)).collect()
    got = runners[name](_stream_input(folder))
    con = compare.duckdb_connection(sf001)
    assert compare.diff(compare.spark_rows(got), compare.duck_rows(con, REFERENCE_SQL[name])) is None


def test_old_files_are_read(spark):
    folder, out = run_folder(spark, "feed-old").replace("file:", ""), run_folder(spark, "old-test")
    spark.createDataFrame(FILES[0], FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part0")
    fd.dedup_feed(spark, _stream_input(folder), out)
    spark.createDataFrame(FILES[1], FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part1")
    eight_days_ago = time.time() - 8 * 86_400
    for name in os.listdir(f"{folder}/part1"):
        os.utime(f"{folder}/part1/{name}", (eight_days_ago, eight_days_ago))
    assert {r.msg_id for r in fd.dedup_feed(spark, _stream_input(folder), out).collect()} == {1, 2, 3, 4, 5}
