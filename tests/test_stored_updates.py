"""Stored tables that later calls correct: the post archive and the profile history.  All messages are made up."""

import datetime as dt
import json

from postlens.plans.archive import update_archive
from postlens.schema import MESSAGE_SCHEMA
from postlens.session import new_work_dir

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def lines(spark, *values):
    """``(msg_id, run_id, minute of arrival, object or text)`` as messages."""
    rows = [(i, run, T0 + dt.timedelta(minutes=minute), value if isinstance(value, str) else json.dumps(value)) for i, run, minute, value in values]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def deletion(post: str) -> dict:
    return {"delete": {"status": {"id_str": post}}}


def kept(archive) -> dict:
    return {r.id_str: (r.text, r.lang, r.run_id, r.msg_id) for r in archive.collect()}


def test_archive_keeps_last_copies_and_forgets_deleted_posts(spark):
    store = new_work_dir(spark, "test-archive")
    first = lines(
        spark,
        (1, 1, 0, {"id_str": "a", "text": "old", "lang": "en"}),
        (2, 1, 5, {"id_str": "a", "text": None}),  # received last, so kept with its nulls
        (3, 1, 5, {"id_str": "b", "text": "delete me later"}),
        (4, 1, 1, deletion("c")),
        (5, 1, 2, {"id_str": "c", "text": "comes after its notice"}),
        (6, 1, 3, {"id_str": "d", "delete": {"status": {"id_str": "a"}}}),  # a post, no notice
        (7, 1, 3, '{"delete":{"status":{"id_str":"a"}}'),  # cut off
        (8, 1, 3, {"delete": {"status": {}}}),
    )
    expected = {"a": (None, None, 1, 2), "b": ("delete me later", None, 1, 3), "d": (None, None, 1, 6)}
    assert kept(update_archive(first, store)) == expected
    assert kept(update_archive(first, store)) == expected
    second = lines(spark, (9, 2, 9, deletion("b")), (10, 2, 9, {"id_str": "c", "text": "again"}), (11, 2, 1, {"id_str": "a", "text": "earlier"}))
    assert kept(update_archive(second, store)) == {k: v for k, v in expected.items() if k != "b"}
