"""The eight-line edge capture: five posts, a notice, a blank and a cut-off line.

All rows are made up for the test.
"""

import math

import pytest
from pyspark.sql import functions as F

from postlens.functions import client_label, latitude, longitude
from postlens.operators import coverage_totals, missing_count
from postlens.plans import analyses, geo, series
from postlens.schema import POST_SCHEMA
from postlens.sources import read_posts

EDGE_LINES = [
    '{"id_str":"1","created_at":"Sun Jan 07 23:59:10 +0000 2024","text":"Spark is fast","lang":"en","source":"<a href=\\"https://example.com/a\\">Phone</a>","user":{"id_str":"10","screen_name":"ash","location":"Ohio, USA","friends_count":100,"verified":false},"place":{"country_code":"US"},"coordinates":{"coordinates":[-75.5,40.5]},"entities":{"hashtags":[{"text":"Data"},{"text":"Data"},{"text":"data"}]}}',
    '{"id_str":"2","created_at":"Mon Jan 08 05:06:00 +0000 2024","text":"sparkling water","lang":"en","source":"<a href=\\"https://example.com/a\\">Phone</a>","user":{"id_str":"10","screen_name":"ash","location":"Ohio, USA","friends_count":90,"verified":false},"place":null,"coordinates":null,"entities":{"hashtags":[]}}',
    '{"id_str":"3","created_at":"Mon Jan 08 05:06:30 +0000 2024","text":"#SPARK!","lang":"tr","source":"<a href=\\"https://example.com/b\\">Phone</a>","user":{"id_str":"20","screen_name":"birch","location":"USA ","friends_count":500,"verified":true},"place":{"country_code":"TR"},"coordinates":{"coordinates":[-180.0,85.0]},"entities":{"hashtags":[{"text":"I\u015f\u0131k"},{"text":null}]}}',
    '{"id_str":"4","created_at":"Mon Jan 08 05:06:30 +0000 2024","text":"data gets big","lang":"und","source":"<a href=\\"https://example.com/c\\"> Web </a>","user":{"id_str":"20","screen_name":"birch","location":"usa","friends_count":501,"verified":true},"place":{"country_code":null},"coordinates":{"coordinates":null},"entities":null}',
    '{"id_str":"5","created_at":"Tue Jan 09 05:06:59 +0000 2024","text":"big news","lang":null,"source":"web","user":{"id_str":"30","screen_name":"cedar","location":"JERUSALEM","friends_count":null,"verified":false},"place":{"country_code":""},"coordinates":{"coordinates":[29.0]},"entities":{"hashtags":[{"text":"Data"}]}}',
    '{"limit":{"track":7}}',
    "",
    '{"id_str":"8","created_at":',
]


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "capture.txt"
    path.write_text("\n".join(EDGE_LINES) + "\n", encoding="utf-8")
    return read_posts(spark, str(path)).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_reads_seven_rows(edge):
    assert edge.count() == 7
    assert edge.where(F.col("id_str").isNull()).count() == 2


def test_language_counts(edge):
    assert rows(analyses.language_counts(edge)) == [("en", 2), ("tr", 1), ("und", 1)]


def test_country_counts_and_coverage(edge):
    assert rows(analyses.country_counts(edge)) == [("", 1), ("TR", 1), ("US", 1)]
    assert rows(coverage_totals(edge, F.col("place.country_code"))) == [(3, 4, 7)]
    assert rows(missing_count(edge, F.col("place.country_code"))) == [(4,)]


def test_geo_points_and_pairs(edge):
    pts = sorted(rows(analyses.geo_points(edge)), key=repr)
    assert sorted([([-75.5, 40.5],), ([-180.0, 85.0],), (None,), ([29.0],)], key=repr) == pts
    pairs = analyses.geo_points(edge).select(longitude("coordinates"), latitude("coordinates"))
    assert sorted(rows(pairs), key=repr) == sorted(
        [(-75.5, 40.5), (-180.0, 85.0), (None, None), (29.0, None)], key=repr
    )


def test_location_counts(edge):
    assert rows(analyses.location_counts(edge)) == [("Ohio, USA", 2), ("JERUSALEM", 1), ("USA ", 1)]


def test_author_post_counts(edge):
    assert rows(analyses.author_post_counts(edge)) == [("10", 2), ("20", 2), ("30", 1)]


def test_authors_by_friends_text_recency(edge):
    assert rows(analyses.authors_by_friends(edge, "text")) == [
        ("birch", 501),
        ("birch", 500),
        ("ash", 100),
        ("cedar", None),
    ]


def test_authors_by_friends_time_recency(edge):
    assert rows(analyses.authors_by_friends(edge, "time")) == [
        ("birch", 501),
        ("birch", 500),
        ("ash", 90),
        ("cedar", None),
    ]


def test_hashtag_counts(edge):
    assert rows(analyses.hashtag_counts(edge)) == [("Data", 3), ("I\u015f\u0131k", 1), ("data", 1)]


def test_minute_counts(edge):
    assert rows(analyses.minute_counts(edge)) == [(None, 2), ("05:06", 4), ("23:59", 1)]


def test_client_counts_then_label(edge):
    labelled = analyses.client_counts(edge).select(client_label("source"), "total_count")
    assert rows(labelled) == [("Phone", 2), ("Phone", 1), (" Web ", 1), (None, 1)]


def test_verified_counts(edge):
    assert rows(analyses.verified_counts(edge)) == [(None, 2), (False, 3), (True, 2)]


def test_mercator_check_points(spark):
    pts = spark.createDataFrame(
        [([-180.0, -80.0],), ([0.0, 0.0],), ([-75.5, 40.5],), ([180.0, 80.0],)],
        "coordinates array<double>",
    ).select(F.struct("coordinates").alias("coordinates"))
    got = [(round(r.x, 1), round(r.y, 1)) for r in geo.geo_projection(pts).collect()]
    want = [(0.0, 0.0), (18808020.5, 14585266.4), (10919100.8, 19221089.9), (37616041.0, 29170532.8)]
    for g, w in zip(got, want):
        assert math.isclose(g[0], w[0], abs_tol=0.11) and math.isclose(g[1], w[1], abs_tol=0.11)


def test_shares_sum_to_100(edge):
    for make in (series.location_shares, series.hashtag_shares, series.verified_shares):
        total = sum(r.pct for r in make(edge).collect())
        assert math.isclose(total, 100.0, rel_tol=1e-9)


def test_empty_capture(spark, tmp_path):
    path = tmp_path / "empty.txt"
    path.write_text("", encoding="utf-8")
    empty = read_posts(spark, str(path))
    for _, analysis in analyses.REPORT_ANALYSES:
        assert analysis(empty).count() == 0
    assert rows(coverage_totals(empty, F.col("place.country_code"))) == [(0, 0, 0)]


def test_sparse_capture(spark, tmp_path):
    path = tmp_path / "sparse.txt"
    path.write_text('{"place":null,"entities":{"hashtags":[]}}\n', encoding="utf-8")
    sparse = read_posts(spark, str(path), schema=POST_SCHEMA)
    assert analyses.country_counts(sparse).count() == 0
    assert analyses.hashtag_counts(sparse).count() == 0
