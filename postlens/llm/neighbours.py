"""Nearest vectors by a forest of hash strings.

Every tree gives each vector a string of bits, each telling the side of a random
plane it lies on, and keeps the strings sorted, so that those with a common prefix
lie together.  A query goes down each tree to the longest prefix that it shares with
other vectors, then up all trees at once: shorter prefixes bring more candidates.  How
far it has to go up follows from the neighbours found so far, since near vectors share
a prefix with a known chance.  At the empty prefix every vector is a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a hash string.
BITS = 32

#: Vectors that a task searches at once, and queries that all tasks get at once, in bytes.
PART_BYTES, BLOCK_BYTES = 64 << 20, 16 << 20


class _Found:
    """The nearest vectors found so far for some queries, ties with the last included."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, slack: float):
        self.vectors, self.ids, self.queries, self.own, self.k = vectors, ids, queries, own, k
        # Products summed in different orders differ by less than this.
        self.slack = slack
        self.last = np.full(len(queries), -np.inf)
        self.pairs, self.scores = np.empty(0, np.int64), np.empty(0)
        self.new: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Note which of the vectors ``columns`` may be among the nearest of the queries ``rows``."""
        scores = self.queries[rows] @ self.vectors[columns].T
        scores[self.own[rows, None] == self.ids[columns]] = -np.inf
        least = self.last[rows]
        if len(columns) > self.k:
            fresh = np.flatnonzero(least == -np.inf)
            least[fresh] = np.partition(scores[fresh], -self.k, axis=1)[:, -self.k]
        i, j = np.nonzero((scores >= least[:, None] - self.slack) & (scores > -np.inf))
        self.new.append((rows[i] * len(self.ids) + columns[j], scores[i, j]))

    def settle(self) -> None:
        """Keep the nearest of all that was noted."""
        pairs, first = np.unique(np.concatenate([self.pairs, *(p for p, _ in self.new)]), return_index=True)
        scores, self.new = np.concatenate([self.scores, *(s for _, s in self.new)])[first], []
        rows = pairs // len(self.ids)
        order = np.lexsort((-scores, rows))
        starts = np.searchsorted(rows[order], np.arange(len(self.queries) + 1))
        full = np.flatnonzero(np.diff(starts) >= self.k)
        self.last[full] = scores[order[starts[full] + self.k - 1]]
        near = scores >= self.last[rows] - self.slack
        self.pairs, self.scores = pairs[near], scores[near]

    def nearest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, vector id and score of the nearest, ties to smaller ids."""
        rows, columns = self.pairs // len(self.ids), self.pairs % len(self.ids)
        parts = [slice(i, i + 65536) for i in range(0, len(rows), 65536)]
        # One order of summing for all, so that equal vectors have equal scores.
        scores = np.concatenate([np.empty(0), *((self.queries[rows[p]] * self.vectors[columns[p]]).sum(axis=1) for p in parts)])
        order = np.lexsort((self.ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k
        return rows[kept], self.ids[columns[kept]], scores[kept]


class Forest:
    """Sorted hash strings of some vectors in ``trees`` trees, for searches by largest inner product.

    One more component makes all vectors equally long, which turns the order of inner
    products into one of angles.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int = 0):
        self.ids, self.vectors = ids, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * BITS))
        codes = self._strings(vectors, np.sqrt(np.maximum(self.longest**2 - lengths**2, 0)))
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=0)

    def _strings(self, vectors: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The hash string of every vector in every tree, as a number."""
        found = []
        for i in range(0, len(vectors), 4096):
            side = vectors[i : i + 4096] @ self.planes[:-1] + rest[i : i + 4096, None] * self.planes[-1]
            found.append(np.packbits(side > 0, axis=1).view(">u4").astype(np.int64))
        return np.concatenate(found)

    def _ranges(self, codes: np.ndarray, prefix: int) -> tuple[np.ndarray, np.ndarray]:
        """Where in each tree the vectors lie that share ``prefix`` bits with each query."""
        low = codes >> (BITS - prefix) << (BITS - prefix)
        high = low + (1 << (BITS - prefix))
        find = lambda ends: np.stack([self.codes[:, t].searchsorted(ends[:, t]) for t in range(ends.shape[1])], axis=1)
        return find(low), find(high)

    def _prefix_for(self, scores: np.ndarray, queries: np.ndarray, missed: float) -> np.ndarray:
        """The longest prefix that a vector as near as ``scores`` shares with the query in some tree, but for a chance of ``missed``."""
        angles = np.arccos(np.clip(scores / (self.longest * np.linalg.norm(queries, axis=1)), -1, 1))
        a_bit = np.clip(1 - angles / np.pi, 1e-9, 1 - 1e-9)
        return np.floor(np.log(1 - missed ** (1 / self.codes.shape[1])) / np.log(a_bit))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, missed: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest ``k`` vectors found for each query: its row, their ids and scores.

        A query's ``own`` id is no candidate.  Of the true nearest, a share of
        ``missed`` isn't found on average, or less.
        """
        found = _Found(self.vectors, self.ids, queries, own, k, 1e-12 * self.longest * max(1e-300, np.abs(queries).sum(axis=1).max()))
        codes = self._strings(queries, np.zeros(len(queries)))
        upto = np.full(len(queries), BITS)
        everything = np.arange(len(self.ids))
        for prefix in range(BITS, -1, -2):
            due = np.flatnonzero(upto >= prefix)
            starts, stops = self._ranges(codes[due], prefix)
            sizes = (stops - starts).sum(axis=1)
            # Overlapping ranges that hold as much as the whole are no shortcut.
            whole = due[(sizes >= len(self.ids)) | (prefix == 0)]
            for i in range(0, len(whole), 512):
                for j in range(0, len(everything), 8192):
                    found.compare(whole[i : i + 512], everything[j : j + 8192])
                found.settle()
            upto[whole] = -1
            some = (upto[due] >= 0) & (sizes >= k + 2 * codes.shape[1])
            due, starts, stops = due[some], starts[some], stops[some]
            for t in range(codes.shape[1]):
                by_range = np.argsort(starts[:, t], kind="stable")
                for same in np.split(by_range, np.flatnonzero(np.diff(starts[by_range, t])) + 1):
                    for i in range(0, len(same), 512):
                        a, b = starts[same[0], t], stops[same[0], t]
                        for j in range(a, b, 8192):
                            found.compare(due[same[i : i + 512]], self.order[j : min(b, j + 8192), t])
                found.settle()
            # Go on only where the neighbours found so far don't settle it.
            known = found.last[due] > -np.inf
            needed = np.where(known, self._prefix_for(np.where(known, found.last[due], 0), queries[due], missed), prefix - 2)
            upto[due] = np.where(needed >= prefix, -1, needed)
        return found.nearest()


def _without_surplus(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows to search: of equal vectors, those with the ``k`` smallest ids are enough."""
    random = np.random.default_rng(1).integers(1 << 62, size=vectors.shape[1], dtype=np.int64) | 1
    hashes = (vectors.view(np.int64) * random).sum(axis=1)
    order = np.lexsort((ids, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
    starts = np.flatnonzero(new)
    place = np.arange(len(order)) - starts[np.cumsum(new) - 1]
    return np.sort(order[place < k])


def _arrays(table: pa.Table | pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of two columns, those of each length together."""
    ids, lists = table.column(0), table.column(1)
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes, ids = np.asarray(lists.value_lengths()), np.asarray(ids)
    found = []
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        found.append((ids[own], np.asarray(lists.take(pa.array(own)).flatten(), dtype=np.float64).reshape(-1, size)))
    return found


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and holds only finite numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(finite & F.exists(vector_col, lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, folder: str, k: int = 20, missed: float = 0.05, trees: int = 24, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query (``query_id, rank, vec_id, score``).

    Both tables hold an id (bigint) and a vector; other columns are not read.  Vectors
    with a query's own id are no candidates for it.  Null and zero vectors and those
    with null or infinite components take no part, and only vectors of equal length are
    compared.  Equal scores go to the smaller id; queries that share an id count once;
    with fewer than ``k`` candidates all are found.  Each task builds forests over what
    it reads, 64 MB at a time.  ``missed`` bounds the expected share of true neighbours
    that are not found.

    Queries go to all tasks in blocks of about 16 MB; ``folder`` takes the result of
    each.  Vectors are never shuffled, only each task's ``k`` best for a query.
    """
    spark = vectors.sparkSession
    chosen = lambda rows: usable(rows, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    asked = chosen(queries).dropDuplicates(["id"])
    n_blocks = -(-(asked.agg(F.sum(F.size("vector") * 8)).first()[0] or 1) // BLOCK_BYTES)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    for i in range(n_blocks):
        block = spark.sparkContext.broadcast(_arrays(asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == i).toArrow()))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for part in _parts(batches):
                for ids, rows in _arrays(part):
                    for own, wanted in block.value:
                        if wanted.shape[1] == rows.shape[1]:
                            kept = _without_surplus(ids, rows, k + 1)
                            found, near, scores = Forest(ids[kept], rows[kept], trees).search(wanted, own, k, missed)
                            yield pa.record_batch([pa.array(own[found]), pa.array(near), pa.array(scores)], ["query_id", "vec_id", "score"])

        found = chosen(vectors).mapInArrow(search, "query_id bigint, vec_id bigint, score double")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/block={i}")
        block.unpersist()
    return spark.read.parquet(folder).drop("block")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to tables of about ``PART_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PART_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)
