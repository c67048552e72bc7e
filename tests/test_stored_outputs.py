"""Written outputs: partition replacement, report re-runs and the quarantine."""

import os

from pyspark.sql import functions as F
from postlens.plans.report import post_report
from postlens.session import new_work_dir
from postlens.sources import read_table


def test_report_rerun_replaces_results_and_touches_nothing_else(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    out = new_work_dir(spark, "test-report")
    first = sorted(tuple(r) for r in post_report(posts, out).collect())
    local = out.replace("file:", "")
    if os.path.isdir(os.path.dirname(local)):
        os.makedirs(os.path.join(local, "notes"), exist_ok=True)
        with open(os.path.join(local, "notes", "keep.txt"), "w") as fh:
            fh.write("not part of the report")
    second = sorted(tuple(r) for r in post_report(posts, out).collect())
    assert first == second
    assert dict(first)["langs"] == posts.where(F.col("lang").isNotNull()).select("lang").distinct().count()
    if os.path.isdir(local):
        assert os.path.exists(os.path.join(local, "notes", "keep.txt"))
        assert os.path.isdir(os.path.join(local, "series", "langs"))
        assert len(os.listdir(os.path.join(local, "series"))) == 10


def test_report_validates_its_input(spark):
    import pytest

    flat = spark.createDataFrame([("en",)], "lang string")
    with pytest.raises(ValueError, match="user.id_str"):
        post_report(flat, new_work_dir(spark, "test-bad-report"))


def test_report_with_persisted_input_matches(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    plain = sorted(tuple(r) for r in post_report(posts, new_work_dir(spark, "test-report-a")).collect())
    cached = sorted(
        tuple(r) for r in post_report(posts, new_work_dir(spark, "test-report-b"), persist=True).collect()
    )
    assert plain == cached


def test_report_on_empty_input_gives_ten_zeros(spark):
    from postlens.schema import POST_SCHEMA

    empty = spark.createDataFrame([], POST_SCHEMA)
    rows = post_report(empty, new_work_dir(spark, "test-empty-report")).collect()
    assert len(rows) == 10 and all(r.n_rows == 0 for r in rows)


def test_row_counts_without_writing_match_the_report(spark, sf001):
    from postlens.plans.report import report_row_counts

    posts = read_table(spark, sf001, "posts")
    written = sorted(tuple(r) for r in post_report(posts, new_work_dir(spark, "test-report-c")).collect())
    assert sorted(tuple(r) for r in report_row_counts(posts).collect()) == written


def test_report_series_equal_those_of_the_posts(spark, sf001):
    from postlens.plans import geo, series

    posts, out = read_table(spark, sf001, "posts"), new_work_dir(spark, "test-report-series")
    post_report(posts, out)
    from_posts = {
        "langs": series.top_languages,
        "country": series.top_countries,
        "Tweets_Distribution_in_USA": series.location_shares,
        "people_tweets_most": series.top_authors,
        "people_with_most_friends": series.top_friend_authors,
        "hashtags_distribution": series.hashtag_shares,
        "tweets_distributionPerMinute": series.minute_series,
        "devices": series.top_clients,
        "verified_users": series.verified_shares,
        "GPS_locations": geo.geo_projection,
    }
    for name, make in from_posts.items():
        stored = [tuple(r) for r in spark.read.parquet(f"{out}/series/{name}").collect()]
        assert sorted(stored, key=repr) == sorted((tuple(r) for r in make(posts).collect()), key=repr), name
