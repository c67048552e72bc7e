"""Token ids stored in as few whole bytes as each needs.

A token file is a Parquet folder with one row per document in ascending id
order.  Ids are replaced by their rank in the corpus, the most frequent first,
so that most take one byte.  ``data`` holds each rank's low bytes and nothing
else; ``control`` holds, two bits a rank, how many bytes that is.  Keeping the
lengths apart lets a reader find every rank by table lookups instead of testing
each byte.  The ranks' ids lie beside the documents as a small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.encoding import encoded_lists, id_width, plain_strings

#: Bytes of the four ranks that each control byte describes.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of a list of ranks."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack_ranks`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, close it with ``end_id`` and write all as token files below ``folder``.

    Texts are encoded once, into ``folder/encoded``; ranks come from the counts
    of all ids in it.  Null texts are empty, so they hold ``end_id`` alone.
    Repeated ids are kept, in any order among themselves; null ids come first.
    An empty table gives empty files.  Other columns are not read.
    """
    spark, width = docs.sparkSession, id_width(tokenizer_json)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = encoded_lists(plain_strings(batch.column(1)), tokenizer_json, end_id)
            yield pa.record_batch([batch.column(0), pa.array([x.astype(width).tobytes() for x in lists], pa.binary())], ["doc_id", "ids"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.bincount(np.frombuffer(ids.as_py(), width))
                if len(own) > len(counts):
                    own, counts = counts, own
                counts[: len(own)] += own
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])

    docs.select(id_col, text_col).mapInArrow(encode, f"doc_id {kind}, ids binary").write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    counts = encoded.select("ids").mapInArrow(tally, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per token of the vocabulary at most, whatever the corpus holds.
    ranked = [row.id for row in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(ranked)), "rank bigint, id bigint").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            lists = [rank_of[np.frombuffer(ids.as_py(), width)] for ids in batch.column(1)]
            sizes = np.array([len(x) for x in lists], np.int64)
            first = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            packed = [pack_ranks(x) for x in lists]
            columns = [pa.array(np.full(len(lists), part, np.int32)), pa.array(first), batch.column(0), pa.array(sizes)]
            columns += [pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1)]
            yield pa.record_batch(columns, ["part", "first", "doc_id", "n_tokens", "control", "data"])

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    stored = ordered.mapInArrow(pack, f"part int, first bigint, doc_id {kind}, n_tokens bigint, control binary, data binary")
    stored.write.option("compression", "zstd").parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their ids (``doc_id, start, n_tokens, ids``) from token files.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{folder}/documents")
    id_of = np.array([row.id for row in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], "<u4")
    # One number for each written part, to continue the count from part to part.
    sizes = stored.groupBy("part").agg(F.max(F.col("first") + F.col("n_tokens")).alias("n")).orderBy("part").collect()
    before = dict(zip([row.part for row in sizes], np.cumsum([0, *(row.n for row in sizes)]).tolist()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")))
            ids = [id_of[unpack_ranks(*row)].tobytes() for row in rows]
            start = [before[part] + first for part, first in zip(batch.column("part").to_pylist(), batch.column("first").to_pylist())]
            columns = [batch.column("doc_id"), pa.array(start, pa.int64()), batch.column("n_tokens"), pa.array(ids, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    kind = stored.schema["doc_id"].dataType.simpleString()
    return stored.mapInArrow(unpack, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
