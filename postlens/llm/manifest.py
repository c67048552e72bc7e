"""Merkle manifest of a dataset: one root hash that vouches for every row.

Rows are leaves.  Those of one group (such as a source) lie side by side, and every
run of ``fan_out`` neighbours is hashed into one parent until one hash is left, the
group's subroot; the subroots form a tree of their own with the root on top.  A row
is proved unchanged by its siblings on the way up, without any other row's content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def field(value: Column) -> Column:
    """A value as text that can't run into its neighbours: its length in bytes, a colon and itself; ``-`` for null."""
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_hash(values: list[Column]) -> Column:
    """The leaf of a row: SHA-256 of its values, in hexadecimal."""
    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to over the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _placed(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` and the tree's ``size``.

    Sorted ranges are written as one file each, so a row's place is its place in the
    file and the number of rows in earlier files; no tree has to fit into one task.
    """
    nodes.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)
    stored = nodes.sparkSession.read.parquet(folder)
    part = F.struct(F.split("_metadata.file_name", "-")[1].cast("int").alias("number"), F.col("_metadata.file_name").alias("name"))
    rows = stored.select("*", part.alias("part"), F.col("_metadata.row_index").alias("line"))
    parts = rows.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return rows.join(starts, ["tree", "part"]).select(*nodes.columns, (F.col("line") + F.col("shift")).alias("place"), "size")


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` with their ``run`` and the hashes ``before`` and ``after`` them in it."""
    rows = nodes.withColumn("run", F.floor(F.col("place") / fan_out))
    slot, length = F.col("place") % fan_out, F.least(F.lit(fan_out), F.col("size") - F.col("run") * fan_out)
    run = Window.partitionBy("tree", "run").orderBy("place")
    before = [F.when(slot >= i, F.lag("node", i).over(run)) for i in range(fan_out - 1, 0, -1)]
    after = [F.when(slot + i < length, F.lead("node", i).over(run)) for i in range(1, fan_out)]
    return rows.select("*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _grown(nodes: DataFrame, folder: str, fan_out: int) -> list[DataFrame]:
    """All levels of the trees whose lowest nodes are ``nodes``; the last holds one node of each tree."""
    levels, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        first = _with_siblings(levels[-1].select("tree", "place", "size", "node"), fan_out).where(F.col("place") % fan_out == 0)
        parent = F.when(F.col("size") > 1, F.sha2(F.concat("node", "after"), 256)).otherwise(F.col("node"))
        above = first.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / fan_out).alias("size"), parent.alias("node"))
        above.write.parquet(f"{folder}/level-{len(levels)}")
        levels.append(nodes.sparkSession.read.parquet(f"{folder}/level-{len(levels)}"))
        most = -(-most // fan_out)
    return levels


def _with_paths(levels: list[DataFrame], top: DataFrame, fan_out: int) -> DataFrame:
    """The lowest nodes with all that ``top`` tells of their tree, and their siblings put before its ``path``."""
    above = levels[-1].join(top, "tree")
    for level in reversed(levels[:-1]):
        told = above.select("tree", F.col("place").alias("run"), *[c for c in top.columns if c != "tree"])
        joined = _with_siblings(level, fan_out).join(told, ["tree", "run"])
        step = F.array(F.struct("before", "after"))
        above = joined.withColumn("path", F.when(F.col("size") > 1, F.concat(step, "path")).otherwise(F.col("path")))
    return above


def merkle_proofs(rows: DataFrame, folder: str, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf", fan_out: int = 16) -> DataFrame:
    """``rows`` with their group's ``subroot``, the ``root`` of all and the ``path`` that proves them.

    Leaves (``leaf_col``, as made by ``row_hash``) ascend by id in each group, null ids
    first and equal ids by leaf; groups ascend by name, the null group first.  ``path``
    holds, level by level, the hashes before and after the row's own node, for
    ``folded``.  A group's lone leaf is its subroot, and a lone subroot the root.  All
    columns of ``rows`` are kept, whatever their names; an empty table has no root and
    gives no rows.  ``folder`` takes the levels of the tree.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    leaves = rows.select(F.col(group_col).alias("name"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node"), field(F.col(group_col)).alias("tree"), others)
    levels = _grown(_placed(leaves, ["name", "id", "node"], f"{folder}/leaves"), f"{folder}/groups", fan_out)
    names = levels[0].where("place = 0").select("tree", "name")
    subroots = levels[-1].select("tree", "node").join(names, "tree").select(F.lit("").alias("tree"), F.col("tree").alias("group"), "name", "node")
    upper = _grown(_placed(subroots, ["name", "node"], f"{folder}/subroots"), f"{folder}/root", fan_out)
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    root = upper[-1].select("tree", F.col("node").alias("root"), nothing.alias("path"))
    proved = _with_paths(upper, root, fan_out).select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    return _with_paths(levels, proved, fan_out).select("row.*", "subroot", "root", "path")
