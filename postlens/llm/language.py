"""Telling the language of a text from its words, and of unknown words from their letters."""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.encoding import batches_of, plain_strings
from postlens.llm.words import coded_words

NO_LETTERS = r"[^\p{L}\p{M}]+"
LONGEST = 5


def grams(word: str, n: int) -> list[str]:
    """Runs of ``n`` characters of a word whose ends are marked."""
    marked = f"_{word}_"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def count_words(docs: DataFrame, rows: Column, max_docs: int, max_entries: int, id_col: str, text_col: str, lang_col: str) -> list:
    """The most frequent words and character runs of each language in up to ``max_docs`` of its rows that ``rows`` selects."""
    labelled = docs.where(rows & F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    # First within 64 parts of a language, so that no task sorts all ids of a frequent one.
    sample = labelled.select("id", "lang", F.xxhash64("id").alias("hash")).withColumn("part", F.pmod("hash", F.lit(64)))
    for group in (["lang", "part"], ["lang"]):
        first = Window.partitionBy(*group).orderBy("hash", "id")
        sample = sample.withColumn("place", F.row_number().over(first)).where(F.col("place") <= max_docs)
    # Ids alone, ``max_docs`` of each language at most: small enough for every executor, so that no text is shuffled.
    texts = labelled.join(F.broadcast(sample.select("id", "lang").distinct()), ["id", "lang"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], Counter] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs.tolist()):
                own = batch.column(0).filter(pa.array(langs == lang))
                distinct, codes, _ = coded_words(pc.utf8_lower(plain_strings(own)), NO_LETTERS)
                for word, n in zip(distinct, np.bincount(codes, minlength=len(distinct)).tolist()):
                    if n:
                        counts.setdefault((lang, 0), Counter())[word] += n
        for (lang, _), words in list(counts.items()):
            for size in range(1, LONGEST + 1):
                runs = counts[lang, size] = Counter()
                for word, n in words.items():
                    for gram in grams(word, size):
                        runs[gram] += n
        rows = [(lang, size, key, n) for (lang, size), found in counts.items() for key, n in found.items()]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.string(), pa.int32(), pa.string(), pa.int64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "size", "key", "n"])

    counted = texts.select("text", "lang").mapInArrow(tally, "lang string, size int, key string, n bigint")
    counted = counted.groupBy("lang", "size", "key").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "key")
    return counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= max_entries).select("lang", "size", "key", "n").collect()


class LanguageModel:
    """Log frequencies of words and character runs by language.

    A known word scores by how frequent it is in each language.  An unknown one
    backs off to its runs of five characters, then to shorter ones, until some
    are known.
    """

    def __init__(self, counts: list, max_words: int = 200_000):
        self.langs = sorted({row[0] for row in counts})
        self.max_words, self.scored = max_words, {}
        place = {lang: i for i, lang in enumerate(self.langs)}
        raw = [{} for _ in range(LONGEST + 1)]
        total = np.ones((LONGEST + 1, len(self.langs)))
        for lang, size, key, n in counts:
            raw[size].setdefault(key, np.zeros(len(self.langs)))[place[lang]] = n
            total[size, place[lang]] += n
        # One floor for all: where little was read of a language, unseen words don't look likelier.
        most = total.max(axis=1, initial=1)
        self.known = [{key: np.log(np.maximum(n / all_n, 0.1 / top)) for key, n in table.items()} for table, all_n, top in zip(raw, total, most)]

    def word(self, word: str) -> np.ndarray:
        """The word's score by language."""
        if (found := self.known[0].get(word)) is not None:
            return found
        for size in range(LONGEST, 0, -1):
            runs = [x for gram in grams(word, size) if (x := self.known[size].get(gram)) is not None]
            if runs:
                return np.mean(runs, axis=0)
        return np.zeros(len(self.langs))

    def score(self, texts: pa.Array) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability."""
        distinct, codes, counts = coded_words(pc.utf8_lower(texts), NO_LETTERS)
        if len(self.scored) > self.max_words:
            self.scored = {}
        for word in distinct:
            if word not in self.scored:
                self.scored[word] = self.word(word)
        table = np.array([self.scored[word] for word in distinct]).reshape(len(distinct), len(self.langs))
        sums = np.zeros((len(counts) + 1, len(self.langs)))
        ends = np.concatenate([[0], np.cumsum(counts)])
        running = np.zeros((len(codes) + 1, len(self.langs)))
        np.cumsum(table[codes], axis=0, out=running[1:])
        sums = running[ends[1:]] - running[ends[:-1]]
        found = []
        letters = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        for row, n, has_letter in zip(sums, counts.tolist(), letters):
            if not n or not self.langs or not has_letter:
                found.append(("und", 0.0))
                continue
            best = int(np.argmax(row))
            found.append((self.langs[best], 1.0 / math.fsum(np.exp(np.maximum(row - row[best], -700.0)))))
        return found


@lru_cache(maxsize=1)
def _model(counts: bytes) -> LanguageModel:
    """The worker's model, kept between tasks."""
    return LanguageModel(pickle.loads(counts))


def detect_language(
    docs: DataFrame,
    learn_from: Column,
    max_docs: int = 3_000,
    max_entries: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The likeliest language of every text (``doc_id, lang_pred, score``).

    The model is learned from up to ``max_docs`` rows of each language among those that
    ``learn_from`` selects, chosen by a hash of their ids, and keeps ``max_entries`` words and as
    many character runs of each length per language; both bounds hold on any
    corpus, and every whole text is scored.  ``score`` is the language's
    probability.  Null texts and texts without letters are ``und`` with score 0,
    as are all if there is nothing to learn from.  Repeated rows stay; languages
    and ids are never inputs of a prediction.
    """
    counts = pickle.dumps([tuple(row) for row in count_words(docs, learn_from, max_docs, max_entries, id_col, text_col, lang_col)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(counts)
        for batch in batches:
            found = [x for part in batches_of(plain_strings(batch.column(1))) for x in model.score(part)]
            columns = [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
