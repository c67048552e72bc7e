"""Text quality by a factorisation machine over words, structure and metadata.

The machine scores single features and all their pairs.  A pair's weight is the
product of two short vectors, so the sum over all pairs of n features follows
from sums over the n features alone: half of the squared sum less the sum of
squares.  Scoring a text therefore takes time linear in its distinct words.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.encoding import batches_of, plain_strings
from postlens.llm.words import coded_words

SPACE = r"[\t-\r\x{85}\p{Z}]+"
BUCKETS = 1 << 16
PART_BYTES = 1_000_000
STATISTICS = ("constant", "log size", "upper", "digits", "spaces", "lines", "marks", "rare marks", "other scripts", "word size", "distinct", "repeated")


def _statistics(texts: pa.Array, counts: np.ndarray, distinct: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Structure of each text as shares and logarithms, one row per text."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode("utf-8", "replace"), np.uint8)
    kind = np.zeros(256, np.uint8)
    kind[65:91], kind[48:58], kind[32], kind[10] = 1, 2, 3, 4
    kind[[ord(c) for c in ".,;:'\"-()?!"]] = 5
    kind[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 6
    kind[128:] = 7
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shares = np.bincount(owner * 8 + kind[data], minlength=len(sizes) * 8).reshape(-1, 8)[:, 1:] / np.maximum(sizes, 1)[:, None]
    words = np.maximum(counts, 1)
    rest = [np.minimum(sizes / words, 40) / 10, distinct / words, repeats / words]
    scale = np.array([1, 5, 1, 10, 5, 5, 1])
    return np.column_stack([np.ones(len(sizes)), np.log1p(sizes) / 10, np.minimum(shares * scale, 3), *rest])


def features(texts: pa.Array, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all texts in a row (their numbers and values), and how many each text has.

    A text's words are hashed into ``BUCKETS`` numbers; statistics and metadata
    have the numbers after them.
    """
    words, codes, counts = coded_words(pc.utf8_lower(texts), SPACE)
    bucket = np.fromiter((xxhash.xxh32_intdigest(w) for w in words), np.int64, len(words)) % BUCKETS
    owner = np.repeat(np.arange(len(texts)), counts)
    again = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    keys, times = np.unique(owner * BUCKETS + bucket[codes] if len(codes) else np.zeros(0, np.int64), return_counts=True)
    row = keys // BUCKETS
    distinct = np.bincount(row, minlength=len(texts))
    weight = np.sqrt(times)
    norm = np.sqrt(np.bincount(row, weight**2, len(texts)))
    dense = np.column_stack([_statistics(texts, counts, distinct, np.bincount(owner[1:][again], minlength=len(texts))), metadata])
    numbers = np.concatenate([keys % BUCKETS, np.tile(BUCKETS + np.arange(dense.shape[1]), len(texts))])
    values = np.concatenate([weight / norm[row], dense.ravel()])
    order = np.argsort(np.concatenate([row, np.repeat(np.arange(len(texts)), dense.shape[1])]), kind="stable")
    return numbers[order], values[order], distinct + dense.shape[1]


class FactorisationMachine:
    """Weights of single features and, by short vectors, of all pairs."""

    def __init__(self, size: int, factors: int = 8, seed: int = 7):
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (size, factors)).astype(np.float32)

    def margins(self, numbers: np.ndarray, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, and the summed vectors from which they follow."""
        starts = np.cumsum(counts) - counts
        scaled = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), starts)
        return np.add.reduceat(self.weights[numbers] * values, starts) + pairs / 2, sums

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 15, batch: int = 128, rate: float = 0.05, decay: float = 1e-5, enough: float = 0.003) -> None:
        """Logistic regression by AdaGrad over rows of (numbers, values, label).

        Ends after ``epochs`` passes, or once a pass errs by ``enough`` on average.
        """
        order, seen_w, seen_v = np.random.default_rng(1), np.full(len(self.weights), 1e-6), np.full(self.vectors.shape, 1e-6, np.float32)
        for _ in range(epochs):
            shuffled, missed = order.permutation(len(rows)), 0.0
            for at in range(0, len(rows), batch):
                chosen = [rows[i] for i in shuffled[at : at + batch]]
                numbers, values = (np.concatenate([row[i] for row in chosen]) for i in (0, 1))
                counts = np.array([len(row[0]) for row in chosen])
                margin, sums = self.margins(numbers, values, counts)
                wrong = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - [row[2] for row in chosen]
                missed += np.abs(wrong).sum()
                error = np.repeat((wrong / len(chosen)).astype(np.float32), counts) * values
                # Entries of one feature side by side, so that their steps are sums of runs.
                by_feature = np.argsort(numbers, kind="stable")
                used, first = np.unique(numbers[by_feature], return_index=True)
                own = np.repeat(np.arange(len(counts)), counts)[by_feature]
                error, values = error[by_feature], values[by_feature]
                step_w = np.add.reduceat(error, first) + decay * self.weights[used]
                pull = np.add.reduceat(error[:, None] * sums[own], first)
                step_v = pull + (decay - np.add.reduceat(error * values, first))[:, None] * self.vectors[used]
                seen_w[used] += step_w**2
                seen_v[used] += step_v**2
                self.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
                self.vectors[used] -= rate * step_v / np.sqrt(seen_v[used])
            if missed <= enough * len(rows):
                break


@lru_cache(maxsize=1)
def _machine(stored: bytes) -> FactorisationMachine:
    return pickle.loads(stored)


def _metadata(columns: list[str]) -> Column:
    """Numeric columns on a logarithmic scale, 0 where null."""
    sizes = [F.coalesce(F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) / 10, F.lit(0.0)) for c in columns]
    return F.array(*sizes).cast("array<double>").alias("metadata")


def _inputs(docs: DataFrame, id_col: str, text_col: str, metadata: list[str]) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), _metadata(metadata))


def described(batches: Iterator[pa.RecordBatch], texts_of: Callable[[pa.RecordBatch], pa.Array], width: int) -> Iterator[tuple[pa.RecordBatch, tuple]]:
    """The rows of ``batches`` in order, with the features of their texts.

    They come in slices of about ``PART_BYTES`` of text, as features take many times a
    text's memory.  The column ``metadata`` holds ``width`` numbers a row.
    """
    for batch in batches:
        at = 0
        for texts in batches_of(texts_of(batch), PART_BYTES):
            part = batch.slice(at, len(texts))
            metadata = part.column("metadata").flatten().to_numpy(zero_copy_only=False).reshape(len(part), width)
            yield part, features(plain_strings(texts), metadata)
            at += len(texts)


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int, id_col: str, text_col: str, metadata: list[str]) -> FactorisationMachine:
    """Learn from up to ``max_docs`` labelled documents, chosen by a hash of their ids."""
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs).dropDuplicates(["doc_id"])
    width = len(metadata)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (numbers, values, counts) in described(batches, lambda b: b.column("text"), width):
            cuts = np.cumsum(counts)[:-1]
            parts = [[x.tobytes() for x in np.split(a, cuts)] for a in (numbers.astype("<i4"), values.astype("<f4"))]
            yield pa.record_batch([pa.array(parts[0], pa.binary()), pa.array(parts[1], pa.binary()), batch.column("label")], ["numbers", "vals", "label"])

    chosen = _inputs(docs, id_col, text_col, metadata).join(F.broadcast(sample), "doc_id").select("doc_id", "text", "metadata", "label")
    rows = chosen.mapInArrow(describe, "numbers binary, vals binary, label int").collect()
    machine = FactorisationMachine(BUCKETS + len(STATISTICS) + width)
    machine.fit(sorted(((np.frombuffer(r[0], "<i4"), np.frombuffer(r[1], "<f4"), r[2]) for r in rows), key=lambda r: (len(r[0]), r[0].tobytes())))
    return machine


def _known(labels: DataFrame, learn_from: Column, label_col: str) -> DataFrame:
    known = labels.where(learn_from & F.col(label_col).isNotNull() & F.col("doc_id").isNotNull())
    return known.select("doc_id", F.col(label_col).cast("int").alias("label"))


def _scores(stored: bytes, described_texts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    margin, _ = _machine(stored).margins(*described_texts)
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    max_docs: int = 8_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: tuple[str, ...] = ("n_chars",),
) -> DataFrame:
    """How likely each text is of good quality (``doc_id, score, predicted``).

    ``labels`` holds ``doc_id`` and a label of 0 or 1.  The machine learns from up
    to ``max_docs`` of the rows of ``labels`` that ``learn_from`` selects, a bound
    that holds on any corpus, and scores every whole text.  ``metadata`` names
    numeric columns to use where ``docs`` has them.  Null texts count as empty and
    get a score like any other, null metadata and labels are ignored, repeated
    rows stay.  Without labels all scores are 0.5.
    """
    metadata = [c for c in metadata if c in docs.columns]
    stored = pickle.dumps(fit_quality(docs, _known(labels, learn_from, label_col), max_docs, id_col, text_col, metadata))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in described(batches, lambda b: b.column("text"), len(metadata)):
            scores = _scores(stored, found)
            yield pa.record_batch([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return _inputs(docs, id_col, text_col, metadata).mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, max_docs: int = 8_000, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores ``threshold`` or more.

    Scores are those of ``quality_scores``, learned from all labels; rows are
    filtered where they are scored, without a join.
    """
    metadata = [c for c in metadata if c in docs.columns]
    stored = pickle.dumps(fit_quality(docs, _known(labels, F.lit(True), "quality"), max_docs, "doc_id", "text", metadata))
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), _metadata(metadata))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in described(batches, lambda b: b.column("row").field(names.index("text")), len(metadata)):
            good = pa.array(_scores(stored, found) >= threshold)
            yield pa.RecordBatch.from_struct_array(batch.column("row").filter(good))

    return rows.mapInArrow(keep, docs.schema)
