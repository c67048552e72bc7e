"""Column expressions against plain-Python versions on generated inputs.

All strings are generated for the test.
"""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions import client_label, decimal_hour, minute_of_day, phrase_matches, word_list
from postlens.sources.messages import line_kind


def py_kind(value: str) -> str:
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", value):
        return "blank"
    try:
        obj = json.loads(value)
    except ValueError:
        return "broken"
    if not isinstance(obj, dict):
        return "broken"
    return "notice" if obj.get("id_str") is None else "post"


def py_label(source: str):
    i = source.find(">")
    if i < 0:
        return None
    j = source.find("</a>", i + 1)
    if j < 0:
        return None
    return source[i + 1 : j] or None


def py_words(text: str) -> list[str]:
    import unicodedata

    out, cur = [], []
    for ch in text.lower():
        cat = unicodedata.category(ch)
        if cat[0] in ("L", "M", "N") or ch == "_":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


LINES = st.one_of(
    st.sampled_from(["", " ", "\r", "\t \r", "{}", "[]", "null", "12", '"x"', '{"limit":{"track":3}}',
                     '{"delete":{"status":{"id_str":"5"}}}', '{"id_str":null}', '{"id_str":"7","text":"a"}',
                     '{"id_str":"8"', '{"created_at":"Mon', '{"id_str":"9","user":{"id_str":"1"}}']),
    st.builds(lambda d: json.dumps(d), st.dictionaries(st.sampled_from(["id_str", "text", "lang"]),
                                                        st.one_of(st.none(), st.text(max_size=5)), max_size=3)),
    st.builds(lambda s, k: s[:k], st.just('{"id_str":"11","text":"cut off here"}'), st.integers(1, 35)),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=30))
def test_line_kind_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.k for r in df.select(line_kind("value").alias("k")).collect()]
    assert got == [py_kind(v) for v in values]


SOURCES = st.one_of(
    st.sampled_from(["web", "", "<a>x</a>", '<a href="u">Phone</a>', "<a href='u'> Web </a>", "a>b</a>c</a>",
                     "<a href=u>", "</a>", ">>", "x>y", '<a href="u">multi\nline</a>']),
    st.builds(lambda a, b: f'<a href="https://c.example/{a}">{b}</a>', st.text(max_size=4), st.text(max_size=6)),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(SOURCES, min_size=1, max_size=30))
def test_client_label_matches_python(spark, sources):
    df = spark.createDataFrame([(s,) for s in sources], "source string")
    got = [r.l for r in df.select(client_label("source").alias("l")).collect()]
    assert got == [py_label(s) for s in sources]


TEXTS = st.text(
    alphabet=st.sampled_from(
        list("abcRAILstrike _-#!.,'0159") + ["\u00e9", "\u00c9", "\u00e7", "\u65e5", "\u0301", "\u0130", "\u0131"]
    ),
    max_size=30,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20), st.sampled_from(["rail strike", "Strike", "\u00e9", "e\u0301", "a_b", "#!"]))
def test_phrase_matching_matches_python(spark, texts, phrase):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = df.select(
        word_list("text").alias("w"),
        phrase_matches(word_list("text"), word_list(F.lit(phrase))).alias("m"),
    ).collect()
    pw = py_words(phrase)
    for t, r in zip(texts, out):
        assert r.w == py_words(t)
        assert r.m == (bool(pw) and all(w in py_words(t) for w in pw))


@pytest.mark.parametrize(
    "created, minute, hour",
    [
        ("Mon Mar 04 05:06:30 +0000 2024", "05:06", 5.1),
        ("Mon Mar 04 23:59:59 +0000 2024", "23:59", 23 + 59 / 60),
        ("short", "", None),
        ("Mon Mar 04 5:6", "5:6", None),
        (None, None, None),
    ],
)
def test_minute_and_hour(spark, created, minute, hour):
    df = spark.createDataFrame([(created,)], "c string")
    r = df.select(minute_of_day("c").alias("m")).select("m", decimal_hour("m").alias("h")).first()
    assert r.m == minute
    assert (r.h is None and hour is None) or abs(r.h - hour) < 1e-9


def py_history(rows):
    """Plain-Python profile versions: rows are (author, t, pid, name, loc, verified)."""
    from itertools import groupby

    def key(r):
        a, t, pid, name, loc, ver = r
        return (a, t, pid is None, pid if pid is not None else 0, name is None, name or "", loc is None, loc or "",
                ver is None, ver if ver is not None else False)

    out = []
    for author, group in groupby(sorted(rows, key=key), key=lambda r: r[0]):
        versions = []
        for r in group:
            prof = (r[3], r[4], r[5])
            if versions and versions[-1][0] == prof:
                versions[-1][2] += 1
            else:
                versions.append([prof, r[1], 1])
        for i, (prof, start, n) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.append((author, *prof, start, end, n))
    return sorted(out, key=repr)


HISTORY_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),
        st.integers(0, 40),
        st.one_of(st.none(), st.integers(1, 5)),
        st.sampled_from(["n1", "n2", None]),
        st.sampled_from(["here", None]),
        st.sampled_from([True, False, None]),
    ),
    min_size=1,
    max_size=60,
)


FRIEND_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(0, 4)),
        st.sampled_from([None, "9", "10", "11"]),
        st.one_of(st.none(), st.integers(0, 5)),
    ),
    min_size=1,
    max_size=40,
)


def py_friend_changes(rows):
    by_author = {}
    for author, t, pid, fc in rows:
        if author is not None and t is not None:
            by_author.setdefault(author, []).append((t, pid or "", fc))
    out = []
    for author, rs in by_author.items():
        first = min(rs, key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))
        last = max(rs, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0))
        change = None if first[2] is None or last[2] is None else last[2] - first[2]
        out.append((author, len(rs), first[0], last[0], first[2], last[2], change))
    return sorted(out, key=repr)


CLIENT_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from([None, "web", '<a href="x">Phone</a>', '<a href="y">Web</a>', "<a>bot</a>"]),
    ),
    min_size=1,
    max_size=40,
)


def py_author_clients(rows):
    by_author = {}
    for author, source in rows:
        if author is not None:
            by_author.setdefault(author, []).append(source)
    out = []
    for author, sources in by_author.items():
        counts = {}
        for s in sources:
            if s is not None:
                counts[s] = counts.get(s, 0) + 1
        if counts:
            main = min(counts, key=lambda s: (-counts[s], s))
            main_n = counts[main]
            share = main_n / len(sources)
        else:
            main, main_n, share = None, None, None
        label = None if main is None else py_label(main)
        out.append((author, len(sources), len(counts), main, label, main_n, share))
    return sorted(out, key=repr)
