"""Packing documents into training sequences that keep to a mixture of sources.

All tokens of a source form one long queue.  The corpus is cut into groups of
sequences that each take the mixture's share of every queue, so groups can be filled
side by side.  Cuts fall where running fractions of the queues round down, which
carries each group's deficit over to the next.  Within a group, sequences are filled
by deficit round-robin: every source earns its share of each sequence and saves up
until its turn comes, when a whole document is taken.  Only the last document of a
sequence is cut, and goes on in the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.encoding import encoded_lists, id_width, plain_strings

#: Rows of the table of queue positions up to which it is sent to every executor, about 40 MB.
SMALL_TABLE = 500_000


def fill_sequences(source: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Place items, given in queue order by source, in sequences of ``length`` tokens.

    Returns each piece's item, first token in it, tokens, sequence and offset there.
    All sequences but the last are full.
    """
    names, source = np.unique(source, return_inverse=True)
    queues = np.split(np.argsort(source, kind="stable"), np.cumsum(np.bincount(source, minlength=len(names)))[:-1])
    share = np.bincount(source, sizes, len(names)) / max(1, sizes.sum())
    deficit, taken = share * length, np.zeros(len(names), np.int64)
    pieces, row, offset = [], 0, 0
    for _ in range(len(sizes)):
        turn = int(deficit.argmax())
        item, start = int(queues[turn][taken[turn]]), 0
        left = int(sizes[item])
        while left:
            if offset == length:
                row, offset = row + 1, 0
                deficit += share * length
            n = min(left, length - offset)
            pieces.append((item, start, n, row, offset))
            start, left, offset = start + n, left - n, offset + n
        deficit[turn] -= sizes[item]
        taken[turn] += 1
        if taken[turn] == len(queues[turn]):
            deficit[turn] = -np.inf
    return tuple(np.array(pieces, np.int64).reshape(-1, 5).T)


def mixture_phases(weights: dict[str | None, float]) -> tuple[list[float], Column]:
    """When sources run dry if each is drawn on in proportion to its size times its weight (1 if not given), and that weight."""
    if any(weight <= 0 for weight in weights.values()):
        raise ValueError("weights must be above zero, as all tokens are packed")
    ends = sorted({1 / weight for weight in [1.0, *weights.values()]})
    weight = F.lit(1.0)
    for name, own in weights.items():
        weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(own))).otherwise(weight)
    return ends, weight


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    folder: str,
    end_id: int,
    length: int = 2048,
    group_tokens: int = 2_097_152,
    mixture: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pieces of documents, each with its place in a training sequence of ``length`` tokens.

    Every text is encoded and closed with ``end_id``.  One row per piece: ``doc_id,
    start`` (tokens of its document before it), ``length, doc_tokens, sequence_id,
    offset, ids`` (little-endian unsigned 32-bit).  Sequences are full but for the last
    of each group of about ``group_tokens``, so at most one token in a thousand is
    padding; their numbers ascend and may skip some.

    Each group holds the sources in the proportions of the whole corpus.  ``mixture``
    changes that: a source with weight 2 comes twice as often, until it has run dry and
    the others go on among themselves; sources without a weight have 1.

    ``folder`` takes the encoded documents.  A null text is empty and becomes its
    closing id alone; a null source is a source of its own; repeated rows are
    packed each; an empty table gives no pieces; other columns are not read.
    """
    spark, width = docs.sparkSession, id_width(tokenizer_json)
    size = np.dtype(width).itemsize
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, used = TaskContext.get().partitionId(), {}
        for batch in batches:
            sources, first, counts, ids = batch.column(2).to_pylist(), [], [], []
            for source, own in zip(sources, encoded_lists(plain_strings(batch.column(1)), tokenizer_json, end_id)):
                first.append(used.get(source, 0))
                used[source] = first[-1] + len(own)
                counts.append(len(own))
                ids.append(own.astype(width).tobytes())
            columns = [batch.column(0), pa.array(sources, pa.string()), pa.array([part] * len(ids), pa.int32())]
            columns += [pa.array(first, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "source", "part", "first", "doc_tokens", "ids"])

    chosen = docs.select(F.col(id_col), F.col(text_col), F.col(source_col).cast("string"))
    chosen.mapInArrow(encode, f"doc_id {kind}, source string, part int, first bigint, doc_tokens bigint, ids binary").write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    # Where each written part begins in the queue of each source: a few numbers a part.
    queue = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = encoded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    parts = parts.select("source", "part", "n", F.coalesce(F.sum("n").over(queue), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("source")).alias("all"))
    parts.write.parquet(f"{folder}/queues")
    parts = spark.read.parquet(f"{folder}/queues")
    rows, sources = parts.agg(F.count("*"), F.countDistinct(F.struct("source"))).first()
    # A phase lasts until the next source runs dry, and takes one stretch of each queue.
    ends, weight = mixture_phases(mixture or {})
    reached = lambda t: F.floor(F.col("all") * F.least(F.lit(1.0), weight * F.lit(t)))
    bounds = [F.lit(0).cast("bigint"), *map(reached, ends[:-1]), F.col("all")]
    phases = F.array(*[F.struct(F.lit(i).alias("phase"), low.alias("from"), high.alias("to")) for i, (low, high) in enumerate(zip(bounds, bounds[1:]))])
    parts = parts.select("source", "part", "n", "before", F.inline(phases)).where("from < to")
    sizes = {row.phase: int(row.n) for row in parts.select("source", "phase", (F.col("to") - F.col("from")).alias("n")).distinct().groupBy("phase").agg(F.sum("n").alias("n")).collect()}
    groups = [max(1, round(sizes.get(i, 0) / group_tokens)) for i in range(len(ends))]
    first_group = [sum(groups[:i]) for i in range(len(ends))]
    at_phase = lambda numbers: F.element_at(F.array(*map(F.lit, numbers)), F.col("phase") + 1).cast("bigint")
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("at"), "before", "from", "to", at_phase(groups).alias("groups"), at_phase(first_group).alias("first_group"))
    joined = encoded.join(F.broadcast(parts) if rows <= SMALL_TABLE else parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))

    # Group g of a phase takes tokens floor(size * g / groups) and on from each stretch.  Products pass 64 bits on large corpora.
    wide = "cast({} as decimal(20, 0)) * cast(groups as decimal(12, 0))"
    starts = joined.withColumns({"begin": F.col("before") + F.col("first"), "size": F.col("to") - F.col("from")}).withColumn("end", F.expr("begin + doc_tokens"))
    starts = starts.where("begin < to and end > from").withColumns({"low": F.expr("greatest(begin, from) - from"), "high": F.expr("least(end, to) - from")})
    of = lambda token: F.expr(f"({wide.format(f'({token} + 1)')} - 1) div size")
    cut = starts.withColumn("group", F.explode(F.sequence(of("low"), of("high - 1"))))
    edge = lambda g: F.expr(f"cast(size as decimal(20, 0)) * {g} div groups")
    cut = cut.withColumns({"low": F.expr("from") + F.greatest("low", edge("`group`")), "high": F.expr("from") + F.least("high", edge("(`group` + 1)"))})
    cut = cut.selectExpr("first_group + `group` as `group`", "source", "low", "doc_id", "low - begin as start", "doc_tokens", f"substring(ids, cast((low - begin) * {size} + 1 as int), cast((high - low) * {size} as int)) as ids")
    most = max(sizes.get(i, 0) // n for i, n in enumerate(groups))
    per_group = -(-(most + 1 + sources) // length)  # each queue's share may round up

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending"), ("low", "ascending")])
        ids = [np.frombuffer(x, width).astype("<u4") for x in table["ids"].to_pylist()]
        sources = np.unique(np.array([repr(x) for x in table["source"].to_pylist()]), return_inverse=True)[1]
        item, begin, n, row, offset = fill_sequences(sources, np.array([len(x) for x in ids]), length)
        piece_ids = [ids[i][b : b + k].tobytes() for i, b, k in zip(item, begin, n)]
        sequence = row + table["group"][0].as_py() * per_group
        columns = [table["doc_id"].take(item), pa.array(table["start"].to_numpy()[item] + begin), pa.array(n), table["doc_tokens"].take(item)]
        columns += [pa.array(sequence), pa.array(offset), pa.array(piece_ids, pa.binary())]
        return pa.table(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return cut.groupBy("group").applyInArrow(fill, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
