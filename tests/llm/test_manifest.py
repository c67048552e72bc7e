"""The Merkle manifest against a tree built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from postlens.llm.manifest import folded, merkle_proofs, row_hash


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list, fan_out: int) -> tuple:
    """The top of ``nodes`` and for each the (before, after) of every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // fan_out * fan_out
            paths[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + fan_out])))
        nodes, at = [sha("".join(nodes[i : i + fan_out])) for i in range(0, len(nodes), fan_out)], [place // fan_out for place in at]
    return nodes[0], paths


def plain_manifest(rows: list, fan_out: int) -> tuple:
    """Root and sorted (id, leaf, subroot, path) of (id, source, text) rows."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, source, text in rows:
        groups.setdefault(source, []).append(((i is not None, i or 0), sha(field(i) + field(source) + field(text)), i))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf for _, leaf, _ in sorted(groups[name])], fan_out) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names], fan_out)
    found = []
    for name, above in zip(names, upper):
        top, paths = trees[name]
        found += [(i, leaf, top, path + above) for (_, leaf, i), path in zip(sorted(groups[name]), paths)]
    return root, sorted(found, key=repr)


@pytest.mark.parametrize("fan_out, n, sources", [(2, 60, 5), (3, 200, 2), (16, 700, 40), (16, 3, 1), (16, 1, 1)])
def test_proofs_equal_a_plain_tree(spark, folder, fan_out, n, sources):
    draw = random.Random(n)
    names = [None, "", *(f"sé{i}" for i in range(sources))][-sources - (sources > 1) * 2 :]
    rows = [(draw.choice([i, i, None, 7]), names[0] if i % 3 else draw.choice(names), draw.choice(["a", None, "", "é" * 9, str(i)])) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(4)
    # Columns whose names the operator uses inside must come through as they are.
    leaves = table.select("doc_id", "source", row_hash([F.col("doc_id"), F.col("source"), F.col("text")]).alias("leaf"), F.lit(5).alias("place"), F.lit("x").alias("tree"))
    found = merkle_proofs(leaves, folder, fan_out=fan_out)
    got = found.withColumn("again", folded(F.col("leaf"), F.col("path"))).collect()
    root, expected = plain_manifest(rows, fan_out)
    assert {r.root for r in got} == {r.again for r in got} == {root}
    assert {(r.place, r.tree) for r in got} == {(5, "x")}
    assert sorted([(r.doc_id, r.leaf, r.subroot, [tuple(s) for s in r.path]) for r in got], key=repr) == expected


def test_a_changed_row_leads_elsewhere(spark, folder):
    rows = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), row_hash([F.col("id")]).alias("leaf"))
    found = merkle_proofs(rows, folder).withColumn("again", folded(F.sha2("leaf", 256), F.col("path")))
    assert found.where("again = root").count() == 0


def test_an_empty_table_has_no_rows(spark, folder):
    rows = spark.createDataFrame([], "doc_id bigint, source string, leaf string")
    assert merkle_proofs(rows, folder).collect() == []
