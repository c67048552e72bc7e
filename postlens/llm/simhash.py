"""Near-duplicate documents by fingerprints that differ in few bits.

Two fingerprints within distance d have a fingerprint halfway between them, at
most d/2 bits from both.  So every fingerprint emits all variants within half
the distance, and near ones meet on a common variant: no fingerprint is compared
with all others.  Few fingerprints lie that near to one variant, which bounds
every group whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators import connected_components

SEED = 42


def fingerprint(text: str, words: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles."""
    parts = text.encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and white space only
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(map(len, parts), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[min(words, len(ends)) - 1 :])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of every text as a signed 64-bit number (``doc_id, fingerprint``)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "", words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sign, f"doc_id {kind}, fingerprint bigint")


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` that connect all of the ``fingerprint`` values within ``max_bits`` of each other."""
    half = -(-max_bits // 2)
    masks = [sum(1 << bit for bit in bits) for k in range(half + 1) for bits in combinations(range(64), k)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    variants = distinct.select("fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(mask)) for mask in masks])).alias("variant"))
    if max_bits % 2 == 0:
        # All that meet on a variant are within max_bits: one link each connects them.
        hub = F.min("fingerprint").over(Window.partitionBy("variant"))
        met = variants.withColumn("hub", hub).where("hub <> fingerprint").select(F.col("hub").alias("a"), F.col("fingerprint").alias("b"))
    else:
        other = variants.select("variant", F.col("fingerprint").alias("a"))
        met = other.join(variants, "variant").where("a < fingerprint").select("a", F.col("fingerprint").alias("b"))
    return met.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, folder: str, words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and group (``doc_id, fingerprint, component_id``).

    Documents are linked if their fingerprints differ in ``max_bits`` bits at
    most; ``component_id`` is the smallest id that links reach.  Equal
    fingerprints are one node, so thousands of copies cost no more than one.
    Texts without words, empty and null ones too, have the fingerprint zero and
    are linked like any other.  Repeated rows stay; a null id stays null and
    names no group; other columns are not read.  ``folder`` takes the
    intermediate tables.
    """
    spark = docs.sparkSession
    fingerprints(docs, words, id_col, text_col).write.parquet(f"{folder}/fingerprints")
    signed = spark.read.parquet(f"{folder}/fingerprints")
    signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    stars = connected_components(near_links(distinct.select("fingerprint"), max_bits), f"{folder}/links")
    rooted = distinct.join(stars, distinct["fingerprint"] == stars["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    rooted.join(groups, "root").select("fingerprint", "component_id").write.parquet(f"{folder}/groups")
    return signed.join(spark.read.parquet(f"{folder}/groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")
