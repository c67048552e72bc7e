"""Networks of copied texts, likely countries and held-back posts against plain Python.  All rows are made up."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from postlens.plans.countries import country_estimates, estimate_countries
from postlens.plans.topics import copy_networks
from postlens.schema import POST_SCHEMA
from postlens.session import new_work_dir


def post(number, author=None, text=None, location=None, code=None):
    user = author is not None and {"id_str": author, "location": location} or None
    return {"id_str": str(number), "text": text, "user": user, "place": None if code is None else {"country_code": code}}


def test_networks_reach_through_chains_and_hot_texts(spark):
    chain = [post(n, f"c{n + side:03}", f"Text, number {n}!") for n in range(40) for side in (0, 1)]
    crowd = [post(100 + n, f"h{n:03}", "Buy  now" if n % 2 else "buy NOW!!") for n in range(300)]
    alone = [post(900, "x", "mine"), post(901, "x", "mine"), post(902, "y", "RT @z: Buy now"), post(903, "y", "?!"), post(904, "z", None), post(905)]
    rows = chain + crowd + alone
    found = copy_networks(spark.createDataFrame(rows + rows[:50], POST_SCHEMA), new_work_dir(spark, "test_networks"))
    expected = {(f"c{n:03}", "c000", 41, 1 if n in (0, 40) else 2) for n in range(41)} | {(f"h{n:03}", "h000", 300, 1) for n in range(300)}
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_no_copied_text_gives_no_network(spark):
    for rows in ([], [post(1, "a", "one"), post(2, "b", "two")]):
        assert copy_networks(spark.createDataFrame(rows, POST_SCHEMA), new_work_dir(spark, "test_networks")).collect() == []


def usual(rows, key):
    found = {}
    for row in rows:
        if row["place"] and row["place"]["country_code"] and key(row):
            found.setdefault(key(row), Counter())[row["place"]["country_code"]] += 1
    return {k: min(codes, key=lambda code: (-codes[code], code)) for k, codes in found.items()}


def test_likely_countries(spark):
    pick = random.Random(3).choice
    rows = [post(n, pick([None, "a", "b", "c", "d", "e"]), None, pick([None, "", "Rome", "rome", "Rome "]), pick([None] * 9 + ["", "IT", "FR", "DE"])) for n in range(400)]
    of_author = lambda row: row["user"] and row["user"]["id_str"]
    of_location = lambda row: row["user"] and row["user"]["location"]
    rows = [{**row, "place": None} if of_author(row) == "e" else row for row in rows]
    authors, locations = usual(rows, of_author), usual(rows, of_location)
    expected = {}
    for row in rows:
        tag = row["place"] and row["place"]["country_code"]
        options = [(tag, "tag"), (authors.get(of_author(row)), "author"), (locations.get(of_location(row)), "location")]
        expected[row["id_str"]] = next(((code, basis) for code, basis in options if code), (None, None))
    estimated = estimate_countries(spark.createDataFrame(rows, POST_SCHEMA))
    assert {r["id_str"]: (r["country_code"], r["basis"]) for r in estimated.collect()} == expected
    assert {basis for _, basis in expected.values()} == {"tag", "author", "location", None}
    assert {(r[0], r[1]): r[2] for r in country_estimates(estimated).collect()} == Counter(expected.values())


def test_posts_of_a_hot_author_or_location_are_spread(spark):
    hot = [post(n, "bot", None, "Rome") for n in range(2000)] + [post(n, f"a{n}", None, "Rome") for n in range(2000, 3000)]
    rows = spark.createDataFrame(hot + [post(n) for n in range(3000, 4000)] + [post(4000, "bot", None, None, "IT"), post(4001, "b", None, "Rome", "FR")], POST_SCHEMA)
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        found = estimate_countries(rows).groupBy(F.spark_partition_id().alias("task"), "country_code", "basis").count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    tasks, countries = Counter(), Counter()
    for row in found:
        tasks[row["task"]] += row["count"]
        countries[row["country_code"], row["basis"]] += row["count"]
    assert countries == {("IT", "author"): 2000, ("FR", "location"): 1000, (None, None): 1000, ("IT", "tag"): 1, ("FR", "tag"): 1}
    assert max(tasks.values()) < 1000
