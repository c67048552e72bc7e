"""Repair of chat logs whose turns are damaged or out of order.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  The cheapest edits to get there are found by dynamic programming
over three things a turn can be followed by.  Turns that look alike to it (same role,
same fault) form runs; the costs of a run are one min-plus matrix raised to its
length, made from cached powers of two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from io import StringIO
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs; a truncated turn that stays costs ``CUT`` more.
REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5

NEVER = 1 << 60
#: After nothing, after a system turn, after a user's turn, after an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more pair-forming turn.
NEXT = (USER, USER, ASSISTANT, USER)

#: What ends a whole sentence, and what counts as white space.
ENDS, SPACE = [".", "!", "?"], " \t\n\v\f\r"

#: Symbols of turns: the first letter of a role that can stay (``o``: none) and, in
#: capitals, the same for truncated turns; ``-`` for turns that must go.
GONE = "-"


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Every edit of one turn in ``state`` with its cost and the state it leads to."""
    yield "D", DELETE, state
    if symbol != GONE:
        role, cut = symbol.lower(), CUT if symbol.isupper() else 0
        if role == "s" and state == EMPTY:
            yield "K", cut, SYSTEM
        elif role == ("a" if state == USER else "u"):
            yield "K", cut, NEXT[state]
        yield "R", REROLE + cut, NEXT[state]


def _inserts(state: int, most: int = 2) -> Iterator[tuple[str, int, int]]:
    """No, one or two inserted turns; a third would lead back to where one does."""
    for n in range(most + 1):
        yield "I" * n, INSERT * n, state
        state = NEXT[state]


@lru_cache
def _steps(symbol: str) -> tuple:
    """By state: all ways over one turn, as letters, cost and next state, in the order of their letters."""
    ways = [[(a + b, x + y, after) for a, x, between in _inserts(state) for b, y, after in _edits(symbol, between)] for state in range(4)]
    return tuple(tuple(sorted(found)) for found in ways)


#: By state: the ways to end a conversation.
LAST = tuple(tuple(sorted((a, x) for a, x, after in _inserts(state) if after in (EMPTY, ASSISTANT))) for state in range(4))


@lru_cache(4096)
def _power(symbol: str, exponent: int) -> tuple:
    """The least cost from state to state over ``2**exponent`` turns of one kind."""
    if exponent == 0:
        return tuple(tuple(min((cost for _, cost, after in _steps(symbol)[a] if after == b), default=NEVER) for b in range(4)) for a in range(4))
    half = _power(symbol, exponent - 1)
    return tuple(tuple(min(half[a][m] + half[m][b] for m in range(4)) for b in range(4)) for a in range(4))


def _before_run(symbol: str, length: int, costs: tuple) -> tuple:
    """What is left to pay, by state, before a run whose end leaves ``costs`` to pay."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            costs = tuple(min(row[b] + costs[b] for b in range(4)) for row in _power(symbol, exponent))
    return costs


@lru_cache(1 << 12)
def _unrolled(symbol: str, length: int, costs: tuple, state: int) -> tuple[str, int]:
    """The letters of the cheapest edits through a run, the first by ASCII, and the state after it."""
    if length == 1:
        ways = _steps(symbol)[state]
        least = min(cost + costs[after] for _, cost, after in ways)
        return next((letters, after) for letters, cost, after in ways if cost + costs[after] == least)
    half = length // 2
    first, state = _unrolled(symbol, length - half, _relative(_before_run(symbol, half, costs)), state)
    second, state = _unrolled(symbol, half, costs, state)
    return first + second, state


def _relative(costs: tuple) -> tuple:
    """Costs less the smallest: choices depend on nothing else, so few differ and caches serve."""
    least = min(costs)
    return tuple(cost - least for cost in costs)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The least cost and the edits of a conversation given as one symbol a turn.

    Edits are Keep, Rerole, Delete and Insert by their initials; of equally cheap ones
    the first by ASCII is taken.
    """
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    costs = tuple(min(cost for _, cost in ways) for ways in LAST)
    paid, after = 0, []
    for symbol, length in reversed(runs):
        after.append(costs)
        costs = _before_run(symbol, length, costs)
        paid += min(costs)
        costs = _relative(costs)
    audit, state = [], EMPTY
    total = paid + costs[EMPTY]
    for symbol, length in runs:
        letters, state = _unrolled(symbol, length, after.pop(), state)
        audit.append(letters)
    return total, "".join(audit) + min(LAST[state], key=lambda way: (way[1], way[0]))[0]


def streamed(rows: DataFrame, begin: Callable, columns: str) -> DataFrame:
    """Feed the rows of each conversation, which lie side by side, to an object that ``begin(conv_id)`` makes.

    Its ``add(*values)`` takes a row without the ``conv_id`` in front, its ``end()``
    nothing; both give rows of ``columns``, so that no conversation is held as a whole.
    """
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])

    def batch_of(found: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*found), schema)], schema)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, current, found = None, None, []
        for batch in batches:
            for conv_id, *values in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != conversation:
                    found += current.end() if current else []
                    conversation, current = conv_id, begin(conv_id)
                found += current.add(*values)
            if found:
                yield batch_of(found)
                found = []
        if current and (found := current.end()):
            yield batch_of(found)

    return rows.mapInArrow(stream, columns)


class _Diagnosis:
    """Counts the faults of one conversation and plans its repair from one letter a turn."""

    def __init__(self, conv_id):
        self.conv_id, self.symbols, self.last = conv_id, StringIO(), None
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first_turn = self.last_turn = None
        self.distinct = 0

    def add(self, turn, initial, blank, cut, seen, copies) -> list:
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
            self.distinct += 1
        self.illegal += copies - 1 + (self.last is not None and self.last + initial not in ("su", "ua", "au"))
        self.last = initial
        gone = copies if blank or seen else copies - 1
        self.blank += copies if blank else 0
        self.duplicate += 0 if blank else gone
        if gone < copies:
            self.truncated += cut
            role = initial if initial in ("s", "u", "a") else "o"
            self.symbols.write(role.upper() if cut else role)
        self.symbols.write(GONE * gone)
        return []

    def end(self) -> list:
        cost, audit = cheapest_edits(self.symbols.getvalue())
        gaps = self.last_turn - self.first_turn + 1 - self.distinct if self.distinct else 0
        return [(self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit)]


class _Repair:
    """Applies planned edits, which come first, to the turns of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.audit, self.at, self.place, self.last = conv_id, "", 0, 0, ""

    def _put(self, role, text) -> tuple:
        role = role or ("assistant" if self.last == "u" else "user")
        self.last, self.place = role[0], self.place + 1
        return self.conv_id, self.place, role, text

    def _inserted(self) -> list:
        found = []
        while self.audit[self.at : self.at + 1] == "I":
            found.append(self._put(None, ""))
            self.at += 1
        return found

    def add(self, is_turn, role, text) -> list:
        if not is_turn:
            self.audit = text
            return []
        found, edit = self._inserted(), self.audit[self.at]
        self.at += 1
        if edit != "D":
            found.append(self._put(role if edit == "K" else None, text))
        return found

    def end(self) -> list:
        return self._inserted()


def _marked(turns: DataFrame) -> DataFrame:
    """``turns`` without nulls in role and text, and with a ``mark`` that only equal ones share."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("mark", F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256))


def _together(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation in one task, in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def diagnose(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and the cheapest edits that mend it.

    ``turns`` holds ``conv_id`` and ``turn`` (bigint), ``role`` and ``text``; other
    columns are not read.  Turns are taken in order, null ones first and those of one
    number by a hash of role and text.  A turn's first fault counts: ``blank`` (white
    space alone, or null), ``duplicate`` (role and text were there before) or
    ``truncated`` (doesn't end in a full stop, exclamation or question mark).  Blank and
    duplicate turns must go.  ``gaps`` counts missing turn numbers, ``illegal``
    neighbouring turns whose roles can't follow each other.  ``audit`` holds the edits by
    their initials: Keep, Rerole, Delete, Insert.

    Only hashes and flags are shuffled, equal turns of one number as one row.
    """
    end = F.rtrim("text", F.lit(SPACE))
    flags = [F.substring("role", 1, 1).alias("initial"), (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(ENDS)).alias("cut")]
    rows = _marked(turns).select("conv_id", "turn", "mark", *flags).groupBy("conv_id", "turn", "mark", "initial", "blank", "cut").agg(F.count("*").alias("copies"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "mark").orderBy("turn")) > 1
    rows = _together(rows.withColumn("seen", seen), "turn", "mark").select("conv_id", "turn", "initial", "blank", "cut", "seen", "copies")
    counts = ", ".join(f"{name} bigint" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return streamed(rows, _Diagnosis, f"conv_id bigint, {counts}, audit string")


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits that ``diagnose`` planned (``conv_id, place, role, text``).

    A conversation's rows lie side by side in the order of their ``place``, which counts
    from one.  Its edits travel ahead of its turns, so that a task holds no more of a
    conversation than one letter a turn, however long it is.
    """
    none = F.lit(None).cast("string")
    heads = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("bigint").alias("turn"), none.alias("mark"), none.alias("role"), F.col("audit").alias("text"))
    rows = heads.unionByName(_marked(turns).withColumn("is_turn", F.lit(True)))
    return streamed(_together(rows, "is_turn", "turn", "mark").select("conv_id", "is_turn", "role", "text"), _Repair, "conv_id bigint, place bigint, role string, text string")
