"""Documents that hold benchmark items, verbatim, reworded or told anew.

Passages and items become TF-IDF vectors over the items' words, in the few directions
in which passages differ most.  These come from a randomised singular value
decomposition, computed over all passages in Spark tasks.  Passages whose vector points
the way of an item's are candidates, whatever the order of their words.  A candidate
holds the item if enough of the item's words stand there in the same order and its
answer is there too.

Few directions can't tell thousands of items apart, so a second search proposes every
passage that has an item's rarest words: no verbatim item is missed, however many there are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from postlens.llm.encoding import batches_of, plain_strings
from postlens.llm.words import coded_words

BETWEEN = r"[^\p{L}\p{M}\p{N}]+"
SMALLEST = 16
#: So many of an item's rarest words a passage must have before their order is compared.
SHARED = 3


class Limits(NamedTuple):
    """When a passage counts as an item.

    ``order`` of the item's words stand in it in order; or ``some_order`` of them and
    ``answer`` of the answer's words; or ``few_order`` and the answer, if the cosine of
    their vectors is ``near`` or more.
    """

    order: float = 0.8
    some_order: float = 0.6
    answer: float = 0.8
    few_order: float = 0.4
    near: float = 0.6


class Items:
    """Benchmark items as lists of word numbers; 0 is every word that no item has."""

    def __init__(self, ids: list, texts: list[str]):
        words, codes, counts = coded_words(pc.utf8_lower(pa.array(texts, pa.large_string())), BETWEEN)
        used = np.unique(codes)
        self.number = {words[code]: i + 1 for i, code in enumerate(used.tolist())}
        numbers = np.searchsorted(used, codes) + 1
        kept = [(i, own) for i, own in zip(ids, np.split(numbers, np.cumsum(counts)[:-1])) if len(own)]
        self.ids, self.words = [i for i, _ in kept], [own for _, own in kept]
        # The answer is what an item ends with: its last sentence.
        last = [len(re.findall(r"[^\W_]+", re.split(r"[.!?:\n]+\s+", text.strip())[-1])) for text, n in zip(texts, counts) if n]
        self.answers = [own[-max(1, min(n, len(own))) :] for own, n in zip(self.words, last)]

    def __len__(self) -> int:
        return len(self.number) + 1


def window_sizes(lengths: np.ndarray) -> np.ndarray:
    """The smallest power of two, from ``SMALLEST``, that holds each length."""
    return np.maximum(SMALLEST, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(int))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Starts of passages half as long again as ``size`` and half a size apart: each run of ``size`` words lies in one."""
    return np.arange(0, max(1, len(words) - size // 2), size // 2)


class PassageVectors:
    """The summed vectors of the telling words in any passage, as differences of running sums."""

    def __init__(self, words: np.ndarray, vectors: np.ndarray, telling: np.ndarray):
        self.places = np.flatnonzero(telling[words])
        self.running = np.zeros((len(self.places) + 1, vectors.shape[1]), vectors.dtype)
        np.cumsum(vectors[words[self.places]], axis=0, out=self.running[1:])

    def __call__(self, starts: np.ndarray, length: int) -> np.ndarray:
        return self.running[np.searchsorted(self.places, starts + length)] - self.running[np.searchsorted(self.places, starts)]


def word_weights(items: Items, held: np.ndarray, n_docs: int) -> np.ndarray:
    """Inverse document frequencies of the items' words.

    Words in over a tenth of many documents tell nothing and weigh nothing, except
    in items that hardly have others.
    """
    idf = np.log((1 + n_docs) / (1 + held)) + 0.01
    common = held > max(50, n_docs / 10)
    for own in items.words:
        if (~common[own]).sum() < 4:
            common[own] = False
    idf[common], idf[0] = 0, 0
    return idf


def in_order(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, all of the item's positions at once as bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for word in passage.tolist():
        if met := free & places.get(word, 0):
            free = (free + met | free - met) & full
    return len(item) - free.bit_count()


def directions(passages: DataFrame, items: Items, idf: np.ndarray, rank: int, size: int) -> np.ndarray:
    """Leading directions of TF-IDF vectors, by a randomised singular value decomposition.

    The rows are all passages and the items, which together weigh as much.  Both
    products with the rows' matrix are sums over rows, so tasks return matrices
    as small as the items' vocabulary.
    """

    def product(lists: list[np.ndarray], base: np.ndarray, square: bool, size: int | None) -> np.ndarray:
        total = np.zeros((rank if square else len(idf), rank))
        for words in lists:
            places = np.flatnonzero(idf[words])
            starts = windows(words, size) if size else np.zeros(1, int)
            near = PassageVectors(words, base, idf > 0)(starts, (size or len(words)) * 3 // 2)
            if square:
                total += near.T @ near
            elif len(places):
                # A word takes the vectors of all passages that it lies in.
                running = np.concatenate([np.zeros((1, rank)), np.cumsum(near, axis=0)])
                first = np.searchsorted(starts + (size or len(words)) * 3 // 2, places, "right")
                np.add.at(total, words[places], running[np.searchsorted(starts, places, "right")] - running[first])
        return total

    def summed(base: np.ndarray, square: bool) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum((product([np.frombuffer(x.as_py(), "<u4") for x in batch.column(0)], base, square, size) for batch in batches), np.zeros((1, rank)))
            rows = np.flatnonzero(np.abs(total).sum(axis=1))
            yield pa.record_batch([pa.array(rows), pa.array(list(total[rows]), pa.list_(pa.float64()))], ["row", "sums"])

        parts = passages.select("words").mapInArrow(multiply, "row bigint, sums array<double>")
        out = np.zeros((rank if square else len(idf), rank))
        for row, *sums in parts.groupBy("row").agg(*[F.sum(F.col("sums")[i]) for i in range(rank)]).collect():
            out[row] = sums
        own = product(items.words, base, square, None)
        return out + own * (np.abs(out).sum() / max(np.abs(own).sum(), 1e-12) or 1)

    random = np.random.default_rng(3).normal(size=(len(idf), rank))
    basis, _ = np.linalg.qr(summed(random * idf[:, None], False) * idf[:, None])
    _, turn = np.linalg.eigh(summed(basis * idf[:, None], True))
    return basis @ turn


class RareWords:
    """Finds all passages that may hold one of ``items``, by the items' rarest words.

    If ``least`` of an item's n words must stand in a passage, at most n - ``least``
    are missing there.  So of any n - ``least`` + ``SHARED`` words, ``SHARED`` are there.
    """

    def __init__(self, items: list[np.ndarray], held: np.ndarray, share: float):
        least = [max(1, math.ceil(share * len(own) - 1e-9)) for own in items]
        self.shared = np.minimum(least, SHARED)
        rarest = [own[np.argsort(held[own], kind="stable")][: len(own) - n + m] for own, n, m in zip(items, least, self.shared)]
        kinds = [np.unique(own, return_counts=True) for own in rarest]
        self.item = np.repeat(np.arange(len(items)), [len(own) for own, _ in kinds])
        self.times = np.concatenate([n for _, n in kinds])
        words = np.concatenate([own for own, _ in kinds])
        self.by_word = np.argsort(words, kind="stable")
        self.first = np.searchsorted(words[self.by_word], np.arange(len(held) + 1))

    def __call__(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of passages among ``windows(words, size)``, and the item that each may hold."""
        n = self.first[words + 1] - self.first[words]
        places = np.flatnonzero(n)
        n = n[places]
        entries = self.by_word[np.repeat(self.first[words[places]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        # A passage is three steps long, so each word lies in up to three; it counts once in each.
        step = np.unique(np.repeat(places // (size // 2), n) * len(self.item) + entries)
        keys = np.unique(np.concatenate([step - i * len(self.item) for i in range(3)]))
        passage, entries = np.divmod(keys, len(self.item))
        inside = (passage >= 0) & (passage < len(windows(words, size)))
        passage, entries = passage[inside], entries[inside]
        if not len(passage):
            return passage, entries
        item = self.item[entries]
        starts = np.flatnonzero(np.diff(passage, prepend=-1) | np.diff(item, prepend=-1))
        enough = starts[np.add.reduceat(self.times[entries], starts) >= self.shared[item[starts]]]
        return passage[enough], item[enough]


def rare_words(items: Items, held: np.ndarray, limits: Limits) -> dict[int, tuple[np.ndarray, RareWords]]:
    """For each size of passage, the items searched for in it and their rare words."""
    sizes = window_sizes(np.array([len(x) for x in items.words]))
    chosen = {size: np.flatnonzero(sizes == size) for size in np.unique(sizes).tolist()}
    share = min(limits.order, limits.some_order)
    return {size: (own, RareWords([items.words[i] for i in own], held, share)) for size, own in chosen.items()}


def near_passages(passages: np.ndarray, items: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a passage and an item whose vectors have a cosine of at least ``least``, with it."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
    length = np.linalg.norm(passages, axis=1)
    step = max(1, 4_000_000 // len(items))
    for i in range(0, len(passages), step):
        products = passages[i : i + step] @ items.T
        w, c = np.nonzero(products >= np.maximum(least * length[i : i + step], 1e-9)[:, None])
        found.append((w + i, c, products[w, c] / length[w + i]))
    return tuple(map(np.concatenate, zip(*found)))


def search(batch: pa.RecordBatch, items: Items, rare: dict[int, tuple[np.ndarray, RareWords]], vectors: np.ndarray, own_vectors: np.ndarray, limits: Limits) -> list[tuple]:
    """Items in the documents of a batch: row, item, cosine, shares in order and of the answer, first word.

    ``vectors`` are those of words, ``own_vectors`` those of items, of length one.
    """
    lists = [np.frombuffer(x.as_py(), "<u4") for x in batch.column(1)]
    gap = np.zeros(max(rare) * 3 // 2, np.uint32)
    ends = np.cumsum([len(x) + len(gap) for x in lists])
    words = np.concatenate([y for x in lists for y in (x, gap)])
    passage_vectors = PassageVectors(words, vectors, vectors.any(axis=1))
    best: dict[tuple[int, int], tuple] = {}
    for size, (chosen, find) in rare.items():
        starts = windows(words, size)
        latent = passage_vectors(starts, size * 3 // 2)
        near = near_passages(latent, own_vectors[chosen], limits.near)
        candidates = {(w, c): cosine for w, c, cosine in zip(*(x.tolist() for x in near))}
        for w, c in zip(*(x.tolist() for x in find(words, size))):
            if (w, c) not in candidates:
                candidates[w, c] = float(latent[w] @ own_vectors[chosen[c]] / max(np.linalg.norm(latent[w]), 1e-12))
        for (w, c), cosine in candidates.items():
            item, passage = items.words[chosen[c]], words[starts[w] : starts[w] + size * 3 // 2]
            order = in_order(item, passage) / len(item)
            key = int(np.searchsorted(ends, starts[w] + np.argmax(passage > 0), "right")), int(chosen[c])
            if order < (limits.few_order if cosine >= limits.near else limits.some_order) or order <= best.get(key, (0, 0))[1]:
                continue
            answer, there = Counter(items.answers[chosen[c]].tolist()), Counter(passage.tolist())
            answered = (answer & there).total() / answer.total()
            if order >= limits.order or answered >= limits.answer:
                before = int(ends[key[0]]) - len(lists[key[0]]) - len(gap)
                best[key] = cosine, order, answered, max(0, int(starts[w]) - before)
    return [(row, items.ids[item], *found) for (row, item), found in best.items()]


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    folder: str,
    limits: Limits = Limits(),
    rank: int = 64,
    block: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item (``doc_id, item_id, cosine, in_order, answer, first_word``), one row per pair.

    ``benchmark`` has ``item_id`` and ``text``; about ``block`` items at a time
    are searched for in all documents, so what tasks hold is bounded.  Word counts
    and the ``rank`` directions cover all documents, and every whole text is
    searched.  Null and empty texts and items match nothing, repeated rows are each
    reported, an empty table gives no rows, other columns are not read.  ``folder``
    takes documents as lists of word numbers.
    """
    spark = docs.sparkSession
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    columns = f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, in_order double, answer double, first_word bigint"
    filled = benchmark.where("text is not null").select("item_id", "text")
    blocks = -(-filled.count() // block)
    found = spark.createDataFrame([], columns)
    for i in range(blocks):
        rows = filled.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()
        items = Items([row.item_id for row in rows], [row.text for row in rows])
        if items.words:
            found = found.union(_search_block(docs, items, f"{folder}/block-{i}", limits, rank, id_col, text_col, columns, benchmark.schema["item_id"].dataType))
    return found


def _search_block(docs: DataFrame, items: Items, folder: str, limits: Limits, rank: int, id_col: str, text_col: str, columns: str, item_kind: DataType) -> DataFrame:
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for part in batches_of(plain_strings(batch.column(1))):
                words, codes, counts = coded_words(pc.utf8_lower(part), BETWEEN)
                numbers = np.fromiter((items.number.get(w, 0) for w in words), np.uint32, len(words))
                lists += [x.tobytes() for x in np.split(numbers[codes], np.cumsum(counts)[:-1])]
            yield pa.record_batch([batch.column(0), pa.array(lists, pa.binary())], ["doc_id", "words"])

    docs.select(id_col, text_col).mapInArrow(number, f"doc_id {kind}, words binary").write.option("compression", "zstd").parquet(f"{folder}/words")
    numbered = spark.read.parquet(f"{folder}/words")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(items), np.int64)
        for batch in batches:
            for own in batch.column(0):
                counts[np.unique(np.frombuffer(own.as_py(), "<u4"))] += 1
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["word", "n"])

    # One row per word of the items at most.
    held = np.zeros(len(items))
    for row in numbered.select("words").mapInArrow(tally, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect():
        held[row.word] = row.n
    idf = word_weights(items, held, numbered.count())

    typical = int(np.median(window_sizes(np.array([len(x) for x in items.words]))))
    axes = directions(numbered, items, idf, min(rank, len(idf)), typical)

    vectors, rare = (axes * idf[:, None]).astype(np.float32), rare_words(items, held, limits)
    own_vectors = np.array([vectors[own].sum(axis=0) for own in items.words])
    own_vectors /= np.maximum(np.linalg.norm(own_vectors, axis=1, keepdims=True), 1e-12)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                if rows := search(part, items, rare, vectors, own_vectors, limits):
                    place, *values = zip(*rows)
                    kinds = [to_arrow_type(item_kind), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
                    yield pa.record_batch([part.column(0).take(pa.array(place)), *map(pa.array, values, kinds)], ["doc_id", "item_id", "cosine", "in_order", "answer", "first_word"])

    return numbered.mapInArrow(find, columns)
