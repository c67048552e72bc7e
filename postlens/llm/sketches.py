"""Document fingerprints that keep the smallest hashes of a text's word shingles.

Since a hash is as likely to be small in one text as in another, the smallest
hashes of two texts' union are a fair sample of it: the share that both texts
hold estimates their resemblance.  Sketches merge, so the sketch of a whole is
made from the sketches of its parts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.encoding import batches_of, plain_strings
from postlens.llm.words import coded_words

SPACE = r"[\t-\r\x{85}\p{Z}]+"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def sketches(texts: pa.Array, k: int, words: int) -> list[np.ndarray]:
    """The ``k`` smallest distinct shingle hashes of every text, ascending."""
    distinct, codes, counts = coded_words(pc.utf8_lower(texts), SPACE)
    word_hash = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), np.uint64, len(distinct))[codes]
    rolled = np.zeros(len(codes), np.uint64)
    for i in range(words):
        later = word_hash[i:]
        rolled[: len(later)] = rolled[: len(later)] * np.uint64(0x9E3779B97F4A7C15) + later
    rolled = _mixed(rolled)
    found, end = [], 0
    for n in counts.tolist():
        start, end = end, end + n
        if 0 < n < words:  # too short for a shingle: all words are one
            own = np.array([xxhash.xxh64_intdigest(word_hash[start:end].tobytes())], np.uint64)
        else:
            own = rolled[start : max(start, end - words + 1)]
        own = np.unique(own)
        found.append(own[:k])
    return found


def merged(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int) -> float:
    """Estimated share of all shingles of two texts that both hold; 1 if neither has any."""
    union = merged(a, b, k)
    if not len(union):
        return 1.0
    return float((np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)).mean())


def distinct_shingles(a: np.ndarray, k: int) -> float:
    """Estimated number of distinct shingles, exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) / (float(a[-1]) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, k: int) -> float:
    """Estimated share of the first text's shingles that the second also holds."""
    size = distinct_shingles(a, k)
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k) / size) if size else 1.0


def as_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def document_fingerprints(docs: DataFrame, k: int = 128, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sketch of every text, as base64 of its hashes (``doc_id, fingerprint, shingles``).

    Words are lower-cased and split at white space.  ``shingles`` estimates how
    many distinct ones the text has.  Null texts count as empty and have an empty
    sketch; repeated rows stay; other columns are not read.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for part in batches_of(plain_strings(batch.column(1))) for x in sketches(part, k, words)]
            columns = [batch.column(0), pa.array([as_text(x) for x in found], pa.string())]
            yield pa.record_batch([*columns, pa.array([distinct_shingles(x, k) for x in found], pa.float64())], ["doc_id", "fingerprint", "shingles"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sketch, f"doc_id {kind}, fingerprint string, shingles double")


def with_next_text(docs: DataFrame, compare: Callable, columns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply ``compare(ids, texts, next_texts)`` to every document and the one that follows by id.

    After the last document comes the first.  ``compare`` takes Arrow arrays and
    returns a record batch of ``columns``.  Texts are shuffled once, into ranges
    of ids; the last document of a range meets the first of the next in a second,
    small step.  Null ids come first, equal ids are ordered by text, null texts
    count as empty; a lone document follows itself.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lowest, highest, nulls = chosen.agg(F.min("id"), F.max("id"), F.count_if(F.col("id").isNull())).first()
    lowest = None if nulls else lowest
    # A fixed number of ranges, so that both readers below see the same ones.
    ranges = chosen.repartitionByRange(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            at = 0
            for texts in batches_of(plain_strings(batch.column(1))):
                ids, at = batch.column(0).slice(at, len(texts)), at + len(texts)
                if held:
                    ids, texts = pa.concat_arrays([held[0], ids]), pa.concat_arrays([held[1], texts])
                if len(texts) > 1:
                    yield compare(ids[:-1], texts[:-1], texts[1:])
                held = ids[-1:], texts[-1:]

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = TaskContext.get().partitionId(), []
        order = lambda row: (row[0] is not None, row[0] or 0, row[1])
        for batch in batches:
            place = pc.sort_indices(batch.column(0), null_placement="at_start")
            for end in (place[:1], place[-1:]) if len(batch) else ():
                ids = batch.column(0)
                same = pc.equal(ids, ids[end[0].as_py()]) if ids[end[0].as_py()].is_valid else pc.is_null(ids)
                own = batch.filter(pc.fill_null(same, False))
                rows += zip(own.column(0).to_pylist(), plain_strings(own.column(1)).to_pylist())
            rows = [min(rows, key=order), max(rows, key=order)] if rows else rows
        if rows:
            (first, text), (last, last_text) = rows
            found = [(part, True, first, text), (-1 if last == highest else part + 1, False, last, last_text)]
            found += [(-1, True, first, text)] * (first == lowest)
            links, follows, ids, texts = zip(*found)
            arrays = [pa.array(links, pa.int32()), pa.array(follows), pa.array(ids, batch.column(0).type), pa.array(texts, pa.string())]
            yield pa.record_batch(arrays, ["link", "follows", "id", "text"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield compare(batch.column(0), plain_strings(batch.column(1)), plain_strings(batch.column(2)))

    inner = ranges.sortWithinPartitions("id", "text").mapInArrow(within, columns)
    ends = ranges.mapInArrow(edges, f"link int, follows boolean, id {kind}, text string")
    last, following = F.when(~F.col("follows"), F.struct("id", "text")), F.when(F.col("follows"), F.col("text"))
    met = ends.groupBy("link").agg(F.max(last).alias("last"), F.max(following).alias("next")).where("last is not null and next is not null")
    return inner.union(met.select("last.id", "last.text", "next").mapInArrow(across, columns))


def edited_fingerprints(docs: DataFrame, k: int = 128, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one.

    A text is edited by putting the beginning of the next document, by id, in
    place of its second half.  Per document: its length in code points, both
    fingerprints, the edited text's SHA-256, and the resemblance of the
    document's fingerprint to the edited text's (``near_edited``) and to the next
    document's (``near_next``).
    """

    def compare(ids: pa.Array, texts: pa.Array, following: pa.Array) -> pa.RecordBatch:
        edited, sizes = [], []
        for text, after in zip(texts.to_pylist(), following.to_pylist()):
            half = len(text) // 2
            sizes.append(len(text))
            edited.append(text[: len(text) - half] + after[:half])
        own = sketches(pa.concat_arrays([texts, following[-1:]]), k, words)
        new = sketches(pa.array(edited, pa.large_string()), k, words)
        digests = [hashlib.sha256(text.encode("utf-8")).hexdigest() for text in edited]
        same = following[:-1].equals(texts[1:])
        after = own[1:] if same else sketches(following, k, words)
        near = [[resemblance(a, b, k) for a, b in zip(own, others)] for others in (new, after)]
        values = [ids, sizes, digests, [as_text(x) for x in own[:-1]], [as_text(x) for x in new], *near]
        return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in values], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_text(docs, compare, columns, id_col, text_col)
