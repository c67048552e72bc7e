"""Near duplicates and text fingerprints against brute force."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from postlens.llm import simhash, sketches
from postlens.operators import connected_components


def plain_fingerprint(text: str, n: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(nodes: list, linked) -> dict:
    """Smallest reachable node by repeated passes over all pairs."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r.fingerprint % 2**64 for r in simhash.fingerprints(docs).collect()}
    assert rows == {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_all_near_fingerprints_are_linked(spark, folder, max_bits):
    draw = random.Random(max_bits)
    found = {draw.getrandbits(64) for _ in range(12)}
    for base in list(found):
        for _ in range(6):  # chains that drift away bit by bit
            base ^= sum(1 << draw.randrange(64) for _ in range(draw.randint(1, 3)))
            found.add(base % 2**64)
    signed = sorted(x - (1 << 64) if x >> 63 else x for x in found)
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint bigint")
    stars = connected_components(simhash.near_links(table, max_bits), folder)
    got = {x: x for x in signed} | {r.node: r.root for r in stars.collect()}
    assert got == roots(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_bits)


def test_groups_of_copies(docs, texts, folder):
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, folder).collect()}
    prints = [plain_fingerprint(t, 3) for t in texts]
    assert rows == roots(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)


def test_components_of_a_long_chain_and_a_star(spark, folder):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(5, 5), (7, 6), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), folder)
    assert {r.node: r.root for r in found.collect()} == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}


def shingles(text: str) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_edited_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in sketches.edited_fingerprints(docs, k=64).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[i].n_chars == len(text)
        for estimate, other in ((rows[i].near_edited, edited), (rows[i].near_next, after)):
            a, b = shingles(text), shingles(other)
            assert abs(estimate - (len(a & b) / len(a | b) if a | b else 1)) < 0.25
    assert rows[0].fingerprint == rows[40].fingerprint


def test_sketches_merge_and_estimate(docs):
    import pyarrow as pa

    words = [str(i) for i in range(3000)]
    whole, part = sketches.sketches(pa.array([" ".join(words), " ".join(words[:1500])], pa.large_string()), 256, 5)
    assert sketches.distinct_shingles(whole, 256) == pytest.approx(2996, rel=0.2)
    assert sketches.containment(part, whole, 256) == pytest.approx(1, abs=0.2)
    assert sketches.containment(whole, part, 256) == pytest.approx(0.5, abs=0.15)
    assert (sketches.merged(part, whole, 256) == whole).all()
    assert (sketches.from_text(sketches.as_text(whole)) == whole).all()


def test_empty_and_single_tables(docs, empty, folder):
    assert simhash.near_duplicates(empty, folder).count() == 0
    assert sketches.edited_fingerprints(empty).count() == 0
    assert sketches.document_fingerprints(docs).where(F.col("shingles") == 0).count() == 3  # empty, null and one space
    assert sketches.edited_fingerprints(docs.where("doc_id = 3")).first().near_next == 1.0
