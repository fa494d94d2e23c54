"""Streaming jobs: resuming after a stop neither loses nor repeats rows."""

import datetime
import os

from pyspark.sql import functions as F

from tallyloom.operators import logs as L
from tallyloom.streaming import jobs, keyed_table

T0 = datetime.datetime(2026, 3, 2, 12, 0, 0)
SCHEMA = "entry_id long, received_at timestamp, logged_at timestamp, line string"


def _write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _rows(start, count, late_minutes=0):
    out = []
    for i in range(start, start + count):
        t = T0 + datetime.timedelta(minutes=i)
        out.append((i, t, t - datetime.timedelta(minutes=late_minutes), f"10.0.0.{i % 3} get /p 200 1"))
    return out


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def test_requests_per_ip_resumes_without_double_counting(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    table, ckpt, quarantine = (os.path.join(scratch, x) for x in ("table", "ckpt", "quarantine"))
    # Made-up log rows, including a duplicate delivery and a malformed line.
    first = _rows(0, 10) + [(100, T0, T0, "only-an-ip")]
    _write_batch(spark, src, "a", first)
    for q in jobs.start_requests_per_ip(_stream(spark, src), table, ckpt, quarantine, once=True):
        q.awaitTermination()
    second = _rows(10, 5) + [_rows(3, 1)[0]]
    _write_batch(spark, src, "b", second)
    for q in jobs.start_requests_per_ip(_stream(spark, src), table, ckpt, quarantine, once=True):
        q.awaitTermination()
    got = {r.ip: r.n for r in keyed_table.current(spark, table, ["ip"]).collect()}
    batch = spark.createDataFrame(first + second, SCHEMA)
    expected = {r.ip: r.n for r in L.requests_per_key(L.parse_access_log(batch).accepted, ["ip"]).collect()}
    assert got == expected
    assert spark.read.parquet(quarantine).count() == 1


def test_log_dedupe_writes_each_record_once(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _write_batch(spark, src, "a", _rows(0, 6))
    jobs.start_log_dedupe(_stream(spark, src), out, ckpt, once=True).awaitTermination()
    _write_batch(spark, src, "b", _rows(4, 6))
    jobs.start_log_dedupe(_stream(spark, src), out, ckpt, once=True).awaitTermination()
    ids = [r.entry_id for r in spark.read.parquet(out).collect()]
    assert sorted(ids) == list(range(10))


def test_windows_close_and_late_rows_are_bounded(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _write_batch(spark, src, "a", _rows(0, 30))
    jobs.start_ip_windows(_stream(spark, src), out, ckpt, once=True).awaitTermination()
    # A row that is hours late arrives after the watermark moved on.
    late = [(999, T0 + datetime.timedelta(hours=3), T0, "10.0.0.0 get /p 200 1")]
    _write_batch(spark, src, "b", late)
    jobs.start_ip_windows(_stream(spark, src), out, ckpt, once=True).awaitTermination()
    closed = spark.read.parquet(out)
    rows = closed.unionByName(jobs.open_ip_windows(spark, ckpt))
    assert rows.agg(F.sum("n")).first()[0] == 30
    assert rows.groupBy("ip", "window_start").count().where("count > 1").count() == 0


def test_follower_counts_resume_and_match_batch(spark, scratch):
    from tallyloom.operators import graph as GR
    schema = "line_id long, line string"
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first = [(1, "A:B,C,B"), (2, "B:A"), (3, "nocolon")]
    second = [(4, "C:A,B"), (5, "A:B"), (6, "D:")]
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, name))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        for q in jobs.start_follower_counts(stream, table, ckpt, os.path.join(scratch, "q"), once=True):
            q.awaitTermination()
    got = sorted(map(tuple, jobs.follower_counts_table(spark, table).collect()))
    batch = spark.createDataFrame(first + second, schema)
    expected = GR.follower_counts(GR.follow_edges(GR.parse_follow_lines(batch).accepted))
    assert got == sorted(map(tuple, expected.collect()))


def test_keyed_table_snapshots_bound_reads(spark, scratch):
    path = os.path.join(scratch, "table")
    sink = keyed_table.upsert_sink(path, ["k"], snapshot_every=2)
    schema = "k string, v long"
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)]]):
        sink(spark.createDataFrame(rows, schema), batch_id)
    assert keyed_table.latest_snapshot(spark, path) == 2
    got = sorted(map(tuple, keyed_table.current(spark, path, ["k"]).collect()))
    assert got == [("a", 2), ("b", 5), ("c", 1)]
    before = sorted(map(tuple, keyed_table.current(spark, path, ["k"], before_batch=2).collect()))
    assert before == [("a", 2), ("b", 1)]


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    path = os.path.join(scratch, "table")
    sink = keyed_table.upsert_sink(path, ["k"], snapshot_every=2, combine=keyed_table.added)
    for batch_id, v in [(0, 1), (1, 10), (1, 10), (2, 100), (2, 100), (3, 1000)]:
        sink(spark.createDataFrame([("a", v)], "k string, v long"), batch_id)
    got = keyed_table.current(spark, path, ["k"], combine=keyed_table.added)
    assert [tuple(r) for r in got.collect()] == [("a", 1111)]


def test_windows_count_a_backlog_read_in_any_order(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for start in (120, 60, 0):  # the newest file comes first
        _write_batch(spark, src, f"from-{start}", _rows(start, 60, late_minutes=9))
    jobs.start_ip_windows(_stream(spark, src), out, ckpt, once=True).awaitTermination()
    rows = spark.read.parquet(out).unionByName(jobs.open_ip_windows(spark, ckpt))
    assert rows.agg(F.sum("n")).first()[0] == 180


def test_word_counts_resume(spark, scratch):
    schema = "path string, line string"
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for name, rows in (("a", [("d/f1", "red blue red")]), ("b", [("d/f1", "red"), ("d/f2", "blue")])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, name))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        jobs.start_word_counts(stream, table, ckpt, once=True).awaitTermination()
    got = keyed_table.current(spark, table, ["word", "file"]).select("word", "file", "n").collect()
    assert sorted(map(tuple, got)) == [("blue", "f1", 1), ("blue", "f2", 1), ("red", "f1", 3)]


def test_current_follows_ignore_late_changes(spark, scratch):
    schema = "change_id long, changed_at timestamp, follower string, followee string, action string"
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    at = lambda minute: T0 + datetime.timedelta(minutes=minute)
    first = [(1, at(5), "a", "b", "unfollow"), (2, at(1), "a", "c", "follow"), (2, at(1), "a", "c", "follow"),
             (3, at(1), "a", "a", "follow"), (4, at(1), None, "b", "follow"), (5, at(3), "b", "a", "follow")]
    second = [(6, at(4), "a", "b", "follow"), (7, at(3), "b", "a", "unfollow"), (8, at(9), "a", "c", "mute")]
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, name))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        jobs.start_current_follows(stream, table, ckpt, once=True).awaitTermination()
    assert [tuple(r) for r in jobs.current_follows_table(spark, table).collect()] == [("a", "c", at(1))]


def test_ip_sessions_resume_and_join_with_late_records(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    at = lambda minute: T0 + datetime.timedelta(minutes=minute)
    row = lambda entry, minute, ip="a": (entry, at(500), at(minute), f"{ip} get /")
    deliveries = [[row(1, 0), row(2, 30), row(3, 85), row(4, 0, "b"), (9, at(500), at(0), "broken")],
                  [row(5, 58), row(2, 30), row(6, 200)],  # 58 joins two sessions
                  [row(7, 140), row(5, 58)]]
    for n, rows in enumerate(deliveries):
        _write_batch(spark, src, str(n), rows)
        for query in jobs.start_ip_sessions(_stream(spark, src), table, ckpt, os.path.join(scratch, "bad"), once=True):
            query.awaitTermination()
        seen = {r[0]: r for part in deliveries[: n + 1] for r in part}
        found = sorted(tuple(r) for r in jobs.ip_sessions_table(spark, table).collect())
        assert found == [
            [("a", at(0), at(30), 2), ("a", at(85), at(85), 1), ("b", at(0), at(0), 1)],
            [("a", at(0), at(85), 4), ("a", at(200), at(200), 1), ("b", at(0), at(0), 1)],
            [("a", at(0), at(85), 4), ("a", at(140), at(140), 1), ("a", at(200), at(200), 1), ("b", at(0), at(0), 1)]][n]
        assert sum(r[3] for r in found) == len(seen) - 1
    assert [r.entry_id for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()] == [9]
