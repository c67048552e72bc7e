"""Invariants, approximations, keyword rules and plan shapes."""

import pytest
from pyspark.sql import functions as F

from postlens.functions import phrase_matches, word_list
from postlens.operators import sort_by_key, sort_by_measure, top_k
from postlens.plans import analyses, approx
from postlens.sources import read_table
from tests.oracle import duck


@pytest.fixture(scope="module")
def posts(spark, sf01):
    return read_table(spark, sf01, "posts")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def any_posts(spark, data_root, request):
    import os

    return read_table(spark, os.path.join(data_root, request.param), "posts")


def test_counts_sum_to_row_count(posts):
    n = posts.count()
    assert analyses.minute_counts(posts).agg(F.sum("count")).first()[0] == n
    assert analyses.verified_counts(posts).agg(F.sum("count")).first()[0] == n
    nulls = posts.where(F.col("lang").isNull()).count()
    assert analyses.language_counts(posts).agg(F.sum("c")).first()[0] + nulls == n


def test_duplicating_rows_doubles_counts(posts):
    single = {r.lang: r.c for r in analyses.language_counts(posts).collect()}
    double = {r.lang: r.c for r in analyses.language_counts(posts.unionAll(posts)).collect()}
    assert double == {k: 2 * v for k, v in single.items()}


def test_repartitioning_changes_nothing(posts):
    a = analyses.hashtag_counts(posts).collect()
    b = analyses.hashtag_counts(posts.repartition(13)).collect()
    assert a == b


def test_sorts(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 5), ("c", None)], "k string, n bigint")
    assert [tuple(r) for r in sort_by_measure(df, "n", "k").collect()] == [(None, 5), ("a", 2), ("b", 2), ("c", None)]
    assert [r.k for r in sort_by_key(df, "k").collect()] == [None, "a", "b", "c"]
    assert [tuple(r) for r in top_k(df, "n", "k", k=2).collect()] == [(None, 5), ("a", 2)]


def test_word_rules(spark):
    df = spark.createDataFrame(
        [("Rail-Strike today",), ("strike on the rail",), ("#railstrike",), ("RAIL strike!",), ("rails strike",)],
        "text string",
    )
    got = df.select(phrase_matches(word_list("text"), word_list(F.lit("rail strike"))).alias("m")).collect()
    assert [r.m for r in got] == [True, True, False, True, False]


def test_approx_distinct_within_five_percent(posts, sf01):
    con = duck(sf01)
    exact_a = con.execute('SELECT COUNT(DISTINCT "user".id_str) FROM posts').fetchall()[0][0]
    exact_h = con.execute("SELECT COUNT(DISTINCT t) FROM (SELECT unnest(entities.hashtags).text t FROM posts)").fetchall()[0][0]
    assert abs(approx.approx_distinct_authors(posts).first()[0] - exact_a) <= 0.05 * exact_a
    assert abs(approx.approx_distinct_hashtags(posts).first()[0] - exact_h) <= 0.05 * exact_h


def test_approx_top_hashtags_bounds(any_posts):
    posts = any_posts
    exact = {r.hashtags: r["count"] for r in analyses.hashtag_counts(posts).collect()}
    n = sum(exact.values())
    e = 0.001 * n
    ranked = sorted(exact.values(), reverse=True)
    tenth = ranked[9] if len(ranked) >= 10 else 0
    got = approx.approx_top_hashtags(posts).collect()
    assert len(got) == min(10, len(exact))
    names = {r.hashtags for r in got}
    for r in got:
        assert abs(r.est_count - exact[r.hashtags]) <= e
        assert exact[r.hashtags] >= tenth - 2 * e
    for tag, c in exact.items():
        if c > tenth + 2 * e:
            assert tag in names


def test_approx_quantiles_rank_bounds(any_posts):
    posts = any_posts
    counts = sorted(r["count"] for r in analyses.author_post_counts(posts).collect())
    a = len(counts)
    for r in approx.approx_author_activity_quantiles(posts).collect():
        lo, hi = int((r.quantile - 0.01) * a), -(-int((r.quantile + 0.01) * a * 1000) // 1000)
        allowed = set(counts[max(lo - 1, 0): min(hi + 1, a)])
        assert r.posts in allowed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(posts):
    for _, analysis in analyses.REPORT_ANALYSES:
        plan = _plan(analysis(posts))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_rows_limit_each_task_before_the_shuffle(posts):
    df = analyses.authors_by_friends(posts)
    df.collect()
    assert _plan(df).count("WindowGroupLimit") >= 2


def test_daily_ranking_limits_each_task_before_the_day_shuffle(posts):
    # A busy day with many distinct tags must not reach one task whole.
    from postlens.plans import breakdowns

    plan = _plan(breakdowns.daily_top_hashtags(posts))
    day_shuffle = plan.index("Exchange hashpartitioning(day")
    # The tree prints from the root down, so the partial limit follows its exchange.
    assert "WindowGroupLimit" in plan[:day_shuffle]
    assert "WindowGroupLimit" in plan[day_shuffle:]


def test_top_k_is_take_ordered(posts):
    from postlens.plans import series

    df = series.top_languages(posts)
    df.collect()
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()
