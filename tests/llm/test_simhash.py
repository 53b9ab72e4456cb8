"""SimHash fingerprints and their components, compared with all pairs."""

from __future__ import annotations

import itertools
import random

import xxhash

from attendlens.llm import simhash


def plain_fingerprint(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, radius):
    """The smallest node that links lead to, by comparing all pairs."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(nodes, 2):
            if (a ^ b).bit_count() <= radius and lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return lowest


def test_fingerprints_count_bits_of_all_shingles(monkeypatch):
    draw = random.Random(3)
    monkeypatch.setattr(simhash, "COUNTED", 16)
    for size in (1, 2, 3, 4, 50):
        text = " ".join(draw.choice(["Red", "green", "BLUE", "ñandú"]) for _ in range(size))
        assert simhash.fingerprint(text) == plain_fingerprint(text)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_some_mask_leaves_out_any_three_bits():
    for bits in ((1 << 64) - 1, 0b1111, 0b1011010011 << 40):
        masks = simhash.covering_masks(bits)
        places = [1 << k for k in range(64) if bits >> k & 1]
        assert all(masks)
        assert all(any(not (a | b | c) & m for m in masks) for a, b, c in itertools.combinations(places, 3))


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    # Buckets of over four members are split, some of them several times.
    monkeypatch.setattr(simhash, "COMPARED", 4)
    draw = random.Random(9)
    nodes = {draw.getrandbits(64) for _ in range(20)}
    for centre in list(nodes)[:4]:
        flips = [1 << draw.randrange(64) for _ in range(9)]
        nodes |= {centre ^ sum(f for f in set(draw.sample(flips, draw.randint(0, 6)))) for _ in range(60)}
    nodes = [n - (1 << 64) if n >> 63 else n for n in nodes]
    links = simhash.fingerprint_links(spark.createDataFrame([(n,) for n in nodes], "node long")).collect()
    unsigned = {n: n % (1 << 64) for n in nodes}
    expected = components(sorted(unsigned.values()), 3)
    found = {n: n for n in unsigned.values()}
    for _ in nodes:
        before = dict(found)
        for u, v in links:
            a, b = unsigned[u], unsigned[v]
            assert (a ^ b).bit_count() <= 3
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            break
    assert found == expected


def test_components_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HOT_PART", 3)
    same = "the quick brown fox jumps over the lazy dog"
    rows = [(5, same), (3, same.upper()), (None, same), (7, None), (6, " "), (9, "something else entirely here"), (9, same)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS rows")
    found = sorted(map(tuple, simhash.simhash_components(docs).select("doc_id", "component_id", "fingerprint").collect()), key=str)
    groups = sorted((row[0] or 0, row[1]) for row in found)
    assert groups == [(0, 3), (3, 3), (5, 3), (6, 6), (7, 6), (9, 3), (9, 9)]
    assert {row[2] for row in found if row[0] in (6, 7)} == {"0" * 16}
    assert simhash.simhash_components(docs.limit(0)).count() == 0
