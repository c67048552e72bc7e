"""Finding secrets in every version of every text, scanning each content once.

A ledger remembers which contents (*blobs*, named by their SHA-256) were scanned
under which version of the rules, and what was found.  A run scans only pairs of
blob and rule version that the ledger lacks; findings are joined back to every
row that holds the blob.  Copies, unchanged files and earlier runs cost nothing.
All work is done by Spark's own expressions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.paths import read_parquet_or_empty


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters at least."""

    kind: str
    pattern: str
    group: int
    least: int


KEY_LINE = r"-----{} [A-Z ]{{0,30}}PRIVATE KEY(?: BLOCK)?-----"
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    # To its end line or, where that is missing, as far as whole lines of base64 follow.
    Rule("private_key", KEY_LINE.format("BEGIN") + r"(?:[A-Za-z0-9+/=:,.\\\s-]{0,16384}?" + KEY_LINE.format("END") + r"|(?:\s{1,4}[A-Za-z0-9+/=]{40,}){0,200}+)", 0, 1),
    # Tokens that providers mark by a prefix: code hosts, chat, payment, mail, maps, packages.
    Rule("provider", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{50,}|glpat-[A-Za-z0-9_-]{20,}|xox[abeprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}|AIza[A-Za-z0-9_-]{35}|npm_[A-Za-z0-9]{36}|pypi-[A-Za-z0-9_-]{50,})", 0, 1),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    Rule("url_password", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{0,64}:[^\s/@]{1,128}@", 0, 1),
)
MARK, OTHER_MARK = "\x01", "\x02"


def version_of(rules: tuple[Rule, ...]) -> str:
    """A name for the rules that changes with any of them."""
    return hashlib.sha256(repr([tuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def matches(text: Column, rule: Rule) -> Column:
    """Lengths of the stretches between and within matches, by turns, each with whether it is a finding."""
    clean = F.translate(text, MARK, OTHER_MARK)  # no rule matches either mark
    cut = F.split(F.regexp_replace(clean, rule.pattern, f"{MARK}$0{MARK}"), MARK, -1)

    def stretch(part: Column, i: Column) -> Column:
        found = (i % 2 == 1) & (F.length(F.regexp_extract(part, rule.pattern, rule.group)) >= rule.least)
        return F.struct(F.length(part).alias("size"), found.alias("found"))

    return F.when(text.rlike(rule.pattern), F.transform(cut, stretch))


def scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings in ``blobs`` (``blob, text``): ``blob, kind, start, end`` in code points, the end exclusive."""
    by_rule = F.array(*[F.struct(F.lit(rule.kind).alias("kind"), matches(F.col("text"), rule).alias("parts")) for rule in rules])
    found = blobs.select("blob", F.explode(by_rule).alias("r")).where("r.parts is not null")
    parts = found.select("blob", "r.kind", F.posexplode("r.parts").alias("place", "part"))
    end = F.sum("part.size").over(Window.partitionBy("blob", "kind").orderBy("place"))
    placed = parts.withColumn("end", end).where("part.found")
    return placed.select("blob", "kind", (F.col("end") - F.col("part.size")).alias("start"), "end")


def find_secrets(history: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's secrets: ``doc_id, blob`` and ``spans``, an array of ``start, kind, end`` by start and then by rule.

    ``ledger`` is a folder that later runs may share: they scan only new content,
    or all of it once after a rule changed.  Rows without findings have an empty
    array.  Null texts count as empty.  Repeated rows and rows with null ids stay;
    other columns are not read.  A run that fails leaves no blob marked as scanned
    whose findings are missing.
    """
    spark, version = history.sparkSession, version_of(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    tagged = history.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    scanned, findings = f"{ledger}/scanned/rules={version}", f"{ledger}/findings/rules={version}"

    seen = read_parquet_or_empty(spark, scanned, "blob string")
    unseen = tagged.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left_anti")
    scan(unseen, rules).write.mode("append").parquet(findings)
    tagged.select("blob").distinct().join(seen, "blob", "left_anti").write.mode("append").parquet(scanned)

    order = F.array_position(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("kind"))
    found = spark.read.schema("blob string, kind string, start bigint, end bigint").parquet(findings).distinct()
    spans = found.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("spans"))
    none = F.array().cast("array<struct<start: bigint, order: bigint, end: bigint, kind: string>>")
    return tagged.drop("text").join(spans, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def without_spans(text: Column, spans: Column, instead: str) -> Column:
    """``text`` with every stretch that ``spans`` cover replaced by ``instead``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        fresh = span["start"] >= state["at"]  # one that overlaps the last only lengthens it
        done = F.when(fresh, F.concat(state["done"], between, F.lit(instead))).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda state: F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
