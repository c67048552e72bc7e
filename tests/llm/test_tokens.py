"""Token counts, token files and packed sequences against the tokenizer library."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postlens.llm.packing import fill_sequences, pack_documents
from postlens.llm.token_counts import token_counts
from postlens.llm.token_files import pack_ranks, read_token_files, unpack_ranks, write_token_files
from postlens.llm.transducer import TokenCounter

END = 1


def library_ids(tokenizer: str, texts: list) -> list[list[int]]:
    found = Tokenizer.from_str(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [x.ids for x in found]


def test_counts_equal_the_library(docs, texts, byte_level):
    rows = {r.doc_id: r for r in token_counts(docs, byte_level, limit=100).collect()}
    for i, (text, ids) in enumerate(zip(texts, library_ids(byte_level, texts))):
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), len(ids), len(ids) > 100)


@pytest.fixture(scope="module")
def counter(byte_level):
    return TokenCounter(byte_level), Tokenizer.from_str(byte_level)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(" \n\t'strevlmdLx19!?é日 .-")))
def test_counts_of_any_text(counter, text):
    assert counter[0].count([text])[0] == len(counter[1].encode(text, add_special_tokens=False).ids)


def test_counts_survive_a_restart_of_the_machine(byte_level, texts):
    small = TokenCounter(byte_level)
    small.pieces.max_states = 5
    full = [t or "" for t in texts]
    assert [int(small.count([t])[0]) for t in full] == [len(x) for x in library_ids(byte_level, full)]


def test_counts_of_long_unbroken_texts(byte_level):
    draw = random.Random(4)
    made = ["".join(draw.choices("abcdefgh", k=30_000)), "é" * 5000, "12" * 5000, "a b " * 300 + "z" * 700]
    expected = [len(x) for x in library_ids(byte_level, made)]
    assert TokenCounter(byte_level).count(made).tolist() == expected
    small = TokenCounter(byte_level)
    small.pieces.max_states = 50
    assert small.count(made).tolist() == expected


def test_other_tokenizers_are_refused(word_level):
    with pytest.raises(ValueError):
        TokenCounter(word_level)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_ranks_round_trip(ranks):
    assert unpack_ranks(*pack_ranks(np.array(ranks, "<u4")), len(ranks)).tolist() == ranks


def test_token_files_round_trip(spark, docs, texts, word_level, folder):
    write_token_files(docs, word_level, folder, END)
    rows, start = {r.doc_id: r for r in read_token_files(spark, folder).collect()}, 0
    for i, ids in enumerate(library_ids(word_level, texts)):
        assert rows[i].start == start
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == [*ids, END]
        start += rows[i].n_tokens


@pytest.mark.parametrize("shares", [[1] * 20, [1000, 1], [5, 3, 1, 1], [1] * 2000])
def test_sequences_hold_whole_documents_in_the_mixture(shares):
    draw = np.random.default_rng(len(shares))
    source = draw.permutation(np.repeat(np.arange(len(shares)), np.array(shares) * max(1, 4000 // sum(shares))))
    sizes = draw.integers(300, 900, len(source))
    item, start, n, row, offset = fill_sequences(source, sizes, 2048)
    assert np.median(n) > 300 and len(n) < 1.5 * len(source)
    full = np.bincount(row, n)
    assert (full[:-1] == 2048).all() and 0 < full[-1] <= 2048
    # At any point each source has had its share, but for about a document.
    due = np.outer(np.cumsum(full), np.bincount(source, sizes) / sizes.sum())
    had = np.zeros((len(full), len(shares)))
    np.add.at(had, (row, source[item]), n)
    assert np.abs(np.cumsum(had, axis=0) - due)[:-1].max() < 4 * 2048


@pytest.mark.parametrize("group_tokens", [3_000, 10**9])
def test_packing_places_each_token_once(docs, texts, byte_level, folder, group_tokens):
    pieces = pack_documents(docs, byte_level, folder, END, length=256, group_tokens=group_tokens).collect()
    expected = {i: [*ids, END] for i, ids in enumerate(library_ids(byte_level, texts))}
    found, sequences = {i: [] for i in expected}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) and p.doc_tokens == len(expected[p.doc_id])
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == expected
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256


def test_empty_tables(spark, empty, byte_level, folder):
    assert token_counts(empty, byte_level).count() == 0
    assert pack_documents(empty, byte_level, f"{folder}-a", END).count() == 0
    write_token_files(empty, byte_level, f"{folder}-b", END)
    assert read_token_files(spark, f"{folder}-b").count() == 0


def test_digest_of_ids_is_that_of_their_bytes(spark):
    from pyspark.sql import functions as F

    ids = np.array([5, 70_000], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)


def test_a_source_with_more_weight_comes_earlier(spark, byte_level, folder):
    rows = [(i, "one two three four " * 20, "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    pieces = pack_documents(docs, byte_level, folder, END, length=256, group_tokens=2000, mixture={"a": 3.0}).toPandas()
    pieces["a"] = pieces.doc_id % 2 == 0
    by_sequence = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    before = by_sequence.length.cumsum() <= by_sequence.length.sum() * 0.6
    assert by_sequence[before & by_sequence.a].length.sum() / by_sequence[before].length.sum() == pytest.approx(0.75, abs=0.05)
    assert not by_sequence[by_sequence.length.cumsum() > by_sequence.length.sum() * 0.75].a.any()
    with pytest.raises(ValueError):
        pack_documents(docs, byte_level, f"{folder}-b", END, mixture={"a": 0})
