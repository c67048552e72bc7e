"""Inputs in the shapes that large tables have: folders of part files, long ids, odd lines, big caps."""

import json
from datetime import timedelta
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.functions.text import parse_created_at
from postlens.plans import quality
from postlens.schema import POST_SCHEMA
from postlens.sources.messages import decode_lines, line_kind, post_text
from postlens.streaming.capture import first_lines, room_ends


@pytest.fixture(scope="module")
def both_layouts(spark, sf001, tmp_path_factory):
    """300 lines as one stored file and as a folder of part files."""
    found = []
    lines = spark.read.parquet(f"{sf001}/messages.parquet").orderBy("msg_id").limit(300)
    for parts in (1, 4):
        folder = str(tmp_path_factory.mktemp("tables"))
        lines.repartition(parts).write.parquet(f"{folder}/messages.parquet")
        spark.read.parquet(f"{sf001}/capture_runs.parquet").write.parquet(f"{folder}/capture_runs.parquet")
        found.append(folder)
    single = next(Path(found[0], "messages.parquet").glob("part-*"))
    flat = tmp_path_factory.mktemp("flat")
    (flat / "messages.parquet").write_bytes(single.read_bytes())
    spark.read.parquet(f"{found[0]}/capture_runs.parquet").write.parquet(f"{flat}/capture_runs.parquet")
    return str(flat), found[1]


@pytest.mark.parametrize("name", ["stream_language_counts", "stream_parse_posts", "stream_duplicate_filter", "capture_stream"])
def test_streams_read_files_and_folders_alike(spark, both_layouts, name):
    single, folder = (sorted(map(str, getattr(jobs, name)(spark, tables).collect())) for tables in both_layouts)
    assert single == folder and len(single) > 5


LINES = {
    '{"id_str":"1","text":"a"}': "post",
    ' {"id_str":"1","text":"a"} ': "post",
    '{"id_str":"1"} trailing': "broken",
    '{"id_str":"1"}{"id_str":"2"}': "broken",
    '{"id_str":"1"},{"id_str":"2"}': "broken",
    "{'id_str':'1'}": "broken",
    '{"id_str":"1","user":{"friends_count":NaN}}': "broken",
    '{"id_str":"1","te': "broken",
    '["id_str"]': "broken",
    "12": "broken",
    '{"limit":{"track":1}}': "notice",
    "": "blank",
    " 　": "blank",
}


def test_only_one_complete_object_is_a_line(spark):
    lines = spark.createDataFrame(list(LINES.items()), "value string, expected string")
    rows = lines.select("value", "expected", line_kind("value").alias("kind"), post_text("value").alias("text")).collect()
    assert {r.value: r.kind for r in rows} == LINES
    assert sum(r.text == "a" for r in rows) == 2
    assert decode_lines(lines, keep=()).where("id_str is not null").count() == 2


def test_a_capture_without_lines(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/messages.parquet").limit(0).write.parquet(f"{tmp_path}/messages.parquet")
    assert jobs.capture_rejects(spark, str(tmp_path)).count() == 0
    assert jobs.ingest_capture(spark, str(tmp_path)).count() == 0


def test_caps_cut_inside_a_second(spark):
    lines = spark.range(20_000).select(
        F.col("id").alias("msg_id"),
        (F.col("id") % 2).alias("run_id"),
        F.timestamp_seconds(F.floor(F.pmod(F.xxhash64("id"), F.lit(900)) / 3)).alias("received_at"),
        F.when(F.col("id") % 2 == 0, 5_000).otherwise(0).alias("room"),
    )
    kept = [r.msg_id for r in first_lines(lines).select("msg_id").collect()]
    expected = [r.msg_id for r in lines.where("run_id = 0").orderBy("received_at", "msg_id").limit(5_000).collect()]
    assert sorted(kept) == sorted(expected)


def test_lines_stay_in_place_while_caps_are_found(spark):
    """Planned for a billion lines, not run: no join may shuffle them."""
    lines = spark.range(10**9).selectExpr("id msg_id", "id % 9 run_id", "timestamp_seconds(id) received_at", "string(id) value", "5L room")
    assert "SortMergeJoin" not in first_lines(lines)._jdf.queryExecution().toString()


def test_caps_with_odd_lines(spark):
    """No arrival time comes first, repeated ids count each, and runs without a cap or row keep all."""
    rows = [(1, 1, 5, 2), (2, 1, None, 2), (3, 1, 4, 2), (4, 2, 1, 3), (4, 2, 1, 3), (4, 2, 1, 3), (4, 2, 1, 3)]
    rows += [(5, 3, 1, None), (5, 3, None, None), (6, None, 1, None), (7, 4, 1, 1), (8, 5, 1, 0), (9, 6, 2, 9), (None, 6, 2, 9)]
    lines = spark.createDataFrame(rows, "msg_id bigint, run_id bigint, at bigint, room bigint")
    kept = first_lines(lines.select("msg_id", "run_id", F.timestamp_seconds("at").alias("received_at"), "room")).collect()
    assert sorted((r.run_id or 0, r.msg_id or 0) for r in kept) == [(0, 6), (1, 2), (1, 3), (2, 4), (2, 4), (2, 4), (3, 5), (3, 5), (4, 7), (6, 0), (6, 9)]


def test_where_caps_fall_can_be_found_once_and_handed_on(spark):
    lines = spark.range(12).selectExpr("id msg_id", "id % 2 run_id", "timestamp_seconds(id div 4) received_at", "if(id % 2 = 0, 3L, 9L) room")
    ends = room_ends(lines)
    assert [tuple(r) for r in ends.collect()] == [(0, 1, 1)]
    assert sorted(r.msg_id for r in first_lines(lines, ends).collect()) == sorted(r.msg_id for r in first_lines(lines).collect()) == [0, 1, 2, 3, 4, 5, 7, 9, 11]
    # Not looked for again: with no run full, all lines stay.
    assert first_lines(lines, ends.where("false")).count() == 12


def test_versions_are_compared_by_value(spark):
    posts = [{"id_str": "1", "entities": e} for e in (None, {"hashtags": None}, {"hashtags": []})]
    posts += [{"id_str": "2", "lang": "en"}, {"id_str": "2", "source": "en"}, {"id_str": "2", "lang": "en"}]
    rows = spark.createDataFrame([(json.dumps(p),) for p in posts], "value string").select(F.from_json("value", POST_SCHEMA).alias("p")).select("p.*")
    found = {r.id_str: (r.n_rows, r.n_versions) for r in quality.duplicate_deliveries(rows).collect()}
    assert found == {"1": (3, 3), "2": (3, 2)}


@pytest.fixture
def shuffled_parts(spark, sf001, tmp_path):
    """The stored messages in four part files of which the last to arrive is the first file."""
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    rows = messages.orderBy("received_at", "msg_id").collect()
    quarter = len(rows) // 4 + 1
    for i in (3, 1, 2, 0):
        part = spark.createDataFrame(rows[i * quarter : (i + 1) * quarter], messages.schema)
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/messages.parquet")
    (tmp_path / "capture_runs.parquet").symlink_to(f"{sf001}/capture_runs.parquet")
    return tmp_path


def use_small_batches(monkeypatch, folder: Path) -> None:
    monkeypatch.setattr(jobs, "MAX_BATCH_BYTES", sum(f.stat().st_size for f in folder.glob("messages.parquet/*.parquet")) // 3)


@pytest.mark.parametrize("name", ["capture_stream", "keyword_capture", "stream_duplicate_filter", "collect_and_report"])
def test_small_batches_follow_arrival_not_file_times(spark, shuffled_parts, monkeypatch, name):
    rows = lambda: sorted(map(str, getattr(jobs, name)(spark, str(shuffled_parts)).collect()))
    whole = rows()
    use_small_batches(monkeypatch, shuffled_parts)
    assert rows() == whole


def test_minute_windows_drop_only_posts_that_arrive_late(spark, shuffled_parts):
    posts = decode_lines(spark.read.parquet(f"{shuffled_parts}/messages.parquet"), keep=("received_at", "msg_id"))
    timed = posts.select("received_at", "msg_id", parse_created_at("created_at").alias("at")).where("at is not null").orderBy("received_at", "msg_id").collect()
    latest = accumulate((row.at for row in timed), max)
    on_time = sum(row.at >= top - timedelta(minutes=10) for row, top in zip(timed, latest))
    counted = jobs.stream_minute_windows(spark, str(shuffled_parts)).agg(F.sum("count")).first()[0]
    assert 0 < on_time <= counted <= len(timed)
