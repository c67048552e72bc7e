"""Streams: caps hold across restarts, live tables stay exact, copies pass once.

Messages are made up for the test: files of four lines land in a folder and
are read one file per micro-batch.
"""

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.schema import MESSAGE_SCHEMA
from postlens.session import new_work_dir
from postlens.streaming.capture import capture_progress, capture_stream, progress_history, read_capture
from postlens.streaming.dedup import start_duplicate_filter
from postlens.streaming.deletions import start_deletions
from postlens.streaming.live import decoded, live_table, read_live_table, start_change_log
from postlens.streaming.source import run_to_end
from postlens.sources.messages import decode_lines

RUN = 20240101000000
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _post(i, lang, pid=None):
    return json.dumps(
        {"id_str": str(pid if pid is not None else i), "created_at": "Mon Jan 01 00:00:%02d +0000 2024" % (i % 60),
         "text": "rail strike now" if i % 2 else "nothing here", "lang": lang}
    )


def _land(spark, folder, file_no, rows):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={file_no:03d}")


def _file_rows(file_no, start_id):
    out = []
    for j in range(4):
        i = start_id + j
        value = _post(i, "en" if i % 3 else "fr") if i % 5 else '{"limit":{"track":1}}'
        out.append((i, RUN, T0 + dt.timedelta(seconds=i), value))
    return out


@pytest.fixture()
def landing(spark):
    work = new_work_dir(spark, "test-landing")
    return work


def _runs(spark, cap):
    return spark.createDataFrame(
        [(RUN, "file_%d.txt" % RUN, ["rail strike"], cap)],
        "run_id bigint, capture_name string, track array<string>, max_messages bigint",
    )


def _source(spark, landing):
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/part=*")


def test_capture_cap_holds_across_restart(spark, landing):
    out, cp = f"{landing}/captures", f"{landing}/_cp"
    runs = _runs(spark, 10)
    _land(spark, landing, 0, _file_rows(0, 0))
    _land(spark, landing, 1, _file_rows(1, 4))
    run_to_end(capture_stream(_source(spark, landing), runs, out, cp))
    assert read_capture(spark, out).count() == 8
    _land(spark, landing, 2, _file_rows(2, 8))
    _land(spark, landing, 3, _file_rows(3, 12))
    run_to_end(capture_stream(_source(spark, landing), runs, out, cp))
    stored = read_capture(spark, out)
    assert stored.count() == 10
    assert sorted(r.msg_id for r in stored.collect()) == list(range(10))
    per_batch = [r.n_stored for r in progress_history(spark, out).orderBy("batch_id").collect()]
    assert per_batch == [4, 8, 10, 10]
    final = capture_progress(spark, out, runs).collect()
    assert final[0].n_stored == 10 and final[0].pct == 100.0


def test_running_counts_need_no_second_copy_of_the_lines(spark, landing, monkeypatch):
    out, cached = f"{landing}/captures", []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    runs = _runs(spark, 6).union(spark.createDataFrame([(1, "full.txt", ["a"], 0), (2, "all.txt", ["a"], None)], _runs(spark, 6).schema))
    for k in range(3):
        other = [(100 + 10 * k + i, 1 + i % 3, T0, "x") for i in range(6)]  # run 3 has no row in the table of runs
        _land(spark, landing, k, _file_rows(k, 4 * k) + other)
    run_to_end(capture_stream(_source(spark, landing), runs, out, f"{landing}/_cp"))
    assert sum("value" in columns for columns in cached) == 3
    counts = sorted((r.batch_id, r.run_id, r.n_stored) for r in progress_history(spark, out).collect())
    assert counts == [(k, run, n) for k in range(3) for run, n in ((2, 2 * k + 2), (3, 2 * k + 2), (RUN, min(4 * k + 4, 6)))]
    stored = {r.run_id: r["count"] for r in read_capture(spark, out).groupBy("run_id").count().collect()}
    assert stored == {2: 6, 3: 6, RUN: 6}


def test_capture_keeps_values_unchanged(spark, landing):
    out, cp = f"{landing}/captures", f"{landing}/_cp"
    odd_values = ["  ", "", "{\"id_str\":\"9\"}\r", "café été"]
    rows = [(i, RUN, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(odd_values)]
    _land(spark, landing, 0, rows)
    run_to_end(capture_stream(_source(spark, landing), _runs(spark, None), out, cp))
    got = sorted((r.msg_id, r.value) for r in read_capture(spark, out).collect())
    assert got == [(i, v) for i, v in enumerate(odd_values)]


def test_keyword_capture_filters_then_caps(spark, landing):
    out, cp = f"{landing}/captures", f"{landing}/_cp"
    for f in range(3):
        _land(spark, landing, f, _file_rows(f, 4 * f))
    run_to_end(capture_stream(_source(spark, landing), _runs(spark, 3), out, cp, keywords=True))
    ids = sorted(r.msg_id for r in read_capture(spark, out).collect())
    # Odd ids carry the tracked phrase; multiples of five are notices.
    assert ids == [1, 3, 7]


def test_live_counts_exact_after_restart(spark, landing):
    table, cp = f"{landing}/table", f"{landing}/_cp"
    _land(spark, landing, 0, _file_rows(0, 0))
    agg, keys = live_table(decoded(_source(spark, landing)), "language")
    run_to_end(start_change_log(agg, table, cp))
    _land(spark, landing, 1, _file_rows(1, 4))
    _land(spark, landing, 2, _file_rows(2, 8))
    agg, keys = live_table(decoded(_source(spark, landing)), "language")
    run_to_end(start_change_log(agg, table, cp))
    got = {r.lang: r.c for r in read_live_table(spark, table, keys, agg.schema).collect()}
    batch = spark.read.parquet(f"{landing}/part=*")
    want = {
        r.lang: r.c
        for r in decode_lines(batch).where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("c")).collect()
    }
    assert got == want


def test_duplicate_filter_passes_each_post_once(spark, landing):
    out, cp = f"{landing}/kept", f"{landing}/_cp"
    rows0 = [
        (1, RUN, T0 + dt.timedelta(seconds=5), _post(1, "en", pid=77)),
        (2, RUN, T0 + dt.timedelta(seconds=1), _post(2, "en", pid=77)),
        (3, RUN, T0 + dt.timedelta(seconds=2), _post(3, "en", pid=78)),
    ]
    rows1 = [(4, RUN, T0 + dt.timedelta(seconds=9), _post(4, "en", pid=77))]
    _land(spark, landing, 0, rows0)
    _land(spark, landing, 1, rows1)
    posts = decode_lines(_source(spark, landing), keep=("run_id", "msg_id", "received_at"))
    run_to_end(start_duplicate_filter(posts, out, cp))
    got = sorted((r.id_str, r.msg_id, r.batch_id) for r in spark.read.parquet(out).collect())
    assert got == [("77", 2, 0), ("78", 3, 0)]
    # A later copy after a restart is not passed again.
    _land(spark, landing, 2, [(5, RUN, T0 + dt.timedelta(seconds=20), _post(5, "en", pid=78)),
                              (6, RUN, T0 + dt.timedelta(seconds=21), _post(6, "en", pid=79))])
    posts = decode_lines(_source(spark, landing), keep=("run_id", "msg_id", "received_at"))
    run_to_end(start_duplicate_filter(posts, out, cp))
    got = sorted((r.id_str, r.msg_id) for r in spark.read.parquet(out).collect())
    assert got == [("77", 2), ("78", 3), ("79", 6)]


def test_manifest_names_capture_folders(spark, landing):
    from postlens.streaming.capture import read_manifest

    out, cp = f"{landing}/captures", f"{landing}/_cp"
    _land(spark, landing, 0, _file_rows(0, 0))
    run_to_end(capture_stream(_source(spark, landing), _runs(spark, None), out, cp))
    row = read_manifest(spark, out).first()
    assert spark.read.parquet(row.capture_path).count() == 4


def test_take_first_holds_across_restart(spark, landing):
    from postlens.streaming.capture import take_first

    out, cp = f"{landing}/firsts", f"{landing}/_cp"
    _land(spark, landing, 0, _file_rows(0, 0))
    _land(spark, landing, 1, _file_rows(1, 4))
    q = take_first(_source(spark, landing), 10).writeStream.format("parquet").option("checkpointLocation", cp)
    run_to_end(q.trigger(availableNow=True).start(out))
    assert spark.read.parquet(out).count() == 8
    _land(spark, landing, 2, _file_rows(2, 8))
    _land(spark, landing, 3, _file_rows(3, 12))
    q = take_first(_source(spark, landing), 10).writeStream.format("parquet").option("checkpointLocation", cp)
    run_to_end(q.trigger(availableNow=True).start(out))
    assert spark.read.parquet(out).count() == 10


def _stamp(t):
    return t.strftime("%a %b %d %H:%M:%S +0000 %Y")


def test_minute_windows_drop_rows_behind_the_watermark(spark, landing):
    from postlens.streaming.windows import minute_windows

    out, cp = f"{landing}/windows", f"{landing}/_cp"

    def line(i, minute, second=0):
        posted = T0 + dt.timedelta(minutes=minute, seconds=second)
        return (i, RUN, T0 + dt.timedelta(hours=1, seconds=i), json.dumps({"id_str": str(i), "created_at": _stamp(posted)}))

    # Batch 0: minutes 0, 0, 1 and 30; the watermark moves to minute 20.
    _land(spark, landing, 0, [line(1, 0), line(2, 0, 30), line(3, 1), line(4, 30)])
    # Batch 1: minute 31 counts.  Late rows are compared with the previous
    # batch's watermark, so from batch 2 on, minute 5 is dropped.
    _land(spark, landing, 1, [line(6, 31)])
    _land(spark, landing, 2, [line(5, 5)])
    counted = minute_windows(decoded(_source(spark, landing)), lateness="10 minutes")
    q = counted.writeStream.format("parquet").outputMode("append").option("checkpointLocation", cp)
    run_to_end(q.trigger(availableNow=True).start(out))
    got = {(r.window_start.minute, r["count"]) for r in spark.read.parquet(out).collect()}
    assert (0, 2) in got and (1, 1) in got
    assert all(m != 5 for m, _ in got)


def test_text_capture_stream_feeds_live_counts(spark, landing):
    from postlens.streaming.source import stream_text_lines

    from tests.test_edge_capture import EDGE_LINES

    folder, table, cp = f"{landing}/text", f"{landing}/table", f"{landing}/_cp"
    spark.createDataFrame([(v,) for v in EDGE_LINES], "value string").coalesce(1).write.text(folder)
    agg, keys = live_table(decoded(stream_text_lines(spark, folder)), "language")
    run_to_end(start_change_log(agg, table, cp))
    got = sorted((r.lang, r.c) for r in read_live_table(spark, table, keys, agg.schema).collect())
    assert got == [("en", 2), ("tr", 1), ("und", 1)]


SPLITS = st.lists(st.integers(1, 9), min_size=1, max_size=6)


@settings(max_examples=4, deadline=None)
@given(SPLITS, st.integers(0, 5))
def test_capture_is_independent_of_batches_and_restarts(spark, sizes, restart_after):
    """Made-up lines of three runs, landed in arrival order as files of random sizes."""
    landing = new_work_dir(spark, "test-capture-splits")
    out, cp = f"{landing}/captures", f"{landing}/_cp"
    runs = spark.createDataFrame(
        [(1, "file_1.txt", ["a"], 5), (2, "file_2.txt", ["a"], 12), (3, "file_3.txt", ["a"], None)],
        "run_id bigint, capture_name string, track array<string>, max_messages bigint",
    )
    lines = [(i, 1 + i % 3, T0 + dt.timedelta(seconds=i), f"line {i}") for i in range(30)]
    expected = sorted(
        r[0] for run, cap in ((1, 5), (2, 12), (3, None)) for r in [x for x in lines if x[1] == run][: cap or 30]
    )
    pos, files = 0, []
    for n in sizes + [30]:
        if pos >= 30:
            break
        files.append(lines[pos : pos + n])
        pos += n
    for k, rows in enumerate(files):
        _land(spark, landing, k, rows)
        if k == restart_after or k == len(files) - 1:
            run_to_end(capture_stream(_source(spark, landing), runs, out, cp))
    got = sorted(r.msg_id for r in read_capture(spark, out).collect())
    assert got == expected


def test_text_capture_feeds_the_report(spark, landing):
    from postlens.plans.report import report_capture_files, report_row_counts
    from postlens.streaming.capture import capture_files

    from tests.test_edge_capture import EDGE_LINES

    out, cp = f"{landing}/captures", f"{landing}/_cp"
    rows = [(i, RUN, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(EDGE_LINES)]
    _land(spark, landing, 0, rows)
    run_to_end(capture_stream(_source(spark, landing), _runs(spark, None), out, cp, fmt="text"))
    folder = capture_files(out, "file_%d.txt" % RUN)
    got = sorted(tuple(r) for r in report_capture_files(spark, folder, f"{landing}/report").collect())
    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    want = sorted(tuple(r) for r in report_row_counts(decode_lines(batch)).collect())
    assert got == want


def test_each_deleted_post_is_reported_once(spark, landing):
    day = lambda n, hours=0: T0 + dt.timedelta(days=n, hours=hours)
    post = lambda i, n: json.dumps({"id_str": i, "created_at": f"Mon Jan {1 + n:02d} 00:00:00 +0000 2024"})
    notice = lambda i: json.dumps({"delete": {"status": {"id_str": i}}})
    files = [
        [(day(0), post("a", 0)), (day(0), post("late notice", 0)), (day(1), notice("b"))],
        [(day(2), post("b", 1)), (day(2), notice("b")), (day(2), notice("unknown"))],  # its first notice came before it
        [(day(3), notice("a")), (day(4), notice("a")), (day(4), post("a", 0)), (day(5), post("before", 5))],
        [(day(6), notice("a")), (day(7), post("just", 0)), (day(7), notice("just")), (day(7, 1), notice("late notice"))],
        [(day(8, 1), post("late post", 1)), (day(8), notice("late post")), (day(8), '{"id_str":"undated"}'), (day(9), notice("undated"))],
    ]
    for no, rows in enumerate(files):
        _land(spark, landing, no, [(10 * no + i, RUN, at, value) for i, (at, value) in enumerate(rows)])
        if no in (1, 2, 4):  # one query over two files, then restarts
            run_to_end(start_deletions(_source(spark, landing), f"{landing}/deleted", f"{landing}/_cp"))
    found = [(r.id_str, r.deleted_at.astimezone(dt.timezone.utc)) for r in spark.read.parquet(f"{landing}/deleted").orderBy("id_str").collect()]
    assert found == [("a", day(3)), ("b", day(1)), ("just", day(7))]
