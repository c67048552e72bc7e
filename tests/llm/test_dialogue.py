"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

import heapq
import random
import re

import pytest

from postlens.llm.dialogue import cheapest_edits, diagnose, repaired

SCHEMA = "conv_id bigint, turn bigint, role string, text string, mark string, place int"


def plain_edits(symbols: str) -> tuple:
    """The cheapest edits by trying them in order of (cost, letters)."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        state = (at, roles[-1:])
        # Equal cost and state: the first to come has the smaller letters.
        if state in done or not re.match("s?(ua)*u?$", roles):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 5, letters + "I", at, roles + role))
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, roles))
            if symbol != "-":
                cut = 5 if symbol.isupper() else 0
                heapq.heappush(queue, (cost + cut, letters + "K", at + 1, roles + symbol.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + cut + 1, letters + "R", at + 1, roles + role))
    raise AssertionError("no edits lead to a sound conversation")


def test_cheapest_edits():
    draw = random.Random(3)
    for _ in range(3000):
        kinds = draw.choice(["suao-", "ua", "uaUA-", "suaoSUAO-", "u", "s"])
        symbols = "".join(draw.choice(kinds) * draw.choice([1, 1, 2, 5]) for _ in range(draw.randint(0, 6)))
        assert cheapest_edits(symbols) == plain_edits(symbols), symbols


def test_long_runs():
    cost, audit = cheapest_edits("u" * 100_001)
    assert (cost, len(audit)) == (50_002, 100_001)


def plain_diagnosis(turns: list) -> tuple:
    seen, symbols, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n\v\f\r")
        fault = "blank" if not end else "duplicate" if (role or "", text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role or "", text))
        initial = (role or "o")[0] if (role or "o")[0] in "sua" else "o"
        symbols += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        if fault:
            counts[fault] += 1
    pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(turns, turns[1:])]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts.values(), sum(pair not in ("su", "ua", "au") for pair in pairs), symbols


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(8)
    texts = ["Yes.", "No!", "Why", " \t\n", "", None, "Ends in space. \n", " ", "x." * 500]
    made = {}
    for conv in range(60):
        numbers = sorted(draw.sample(range(30), draw.randint(1, 12)))
        rows = [(n, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]), draw.choice([*texts, f"Turn {n}."])) for n in numbers]
        if conv % 5 == 0:
            rows.insert(0, (None, "user", "Early."))
        if conv % 3 == 0:
            rows.insert(1, rows[0])  # repeated rows
        made[conv] = rows
    return made


def test_diagnosis_and_repair(spark, turns, folder):
    rows = [(conv, *row, "mark", 1) for conv, found in turns.items() for row in found]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    diagnose(table).write.parquet(folder)
    plans = spark.read.parquet(folder)
    got = {r.conv_id: r for r in plans.collect()}
    mended = {}
    for r in repaired(table, plans).collect():
        mended.setdefault(r.conv_id, []).append(r)
    assert got.keys() == turns.keys()
    for conv, found in turns.items():
        *counts, symbols = plain_diagnosis(found)
        r = got[conv]
        assert [r.gaps, r.blank, r.duplicate, r.truncated, r.illegal] == counts
        assert (r.cost, r.audit) == plain_edits(symbols)
        after = mended.get(conv, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(x.role[0] for x in after))
        assert [x.place for x in after] == list(range(1, len(after) + 1))
        left = [text for (_, _, text), edit in zip(found, r.audit.replace("I", "")) if edit != "D"]
        assert [x.text for x in after if x.text] == left
        assert len(after) == len(left) + r.audit.count("I")


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert diagnose(none).collect() == [] == repaired(none, diagnose(none)).collect()
