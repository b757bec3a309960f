"""Fingerprints and groups of near duplicates against plain versions."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from chartledger.llm import simhash
from chartledger.llm.components import component_roots


def plain_components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = text.split()
    parts = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_their_definition():
    for text in ("", "one", "one two", "a b c d e f a b c", "é ü ñ x", " ".join(map(str, range(70_000)))):
        assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)
    assert simhash.fingerprint(b"A b C") == simhash.fingerprint(b"a B c") and simhash.fingerprint(None) == 0


def test_components_of_chains_stars_and_loops(spark):
    random.seed(5)
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (1, 0)]
    links += [(random.randrange(200, 400), random.randrange(200, 400)) for _ in range(150)]
    nodes = {n for link in links for n in link}
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "x long, y long")).collect()}
    assert {n: got.get(n, n) for n in nodes} == plain_components(links, nodes)
    assert component_roots(spark.createDataFrame([], "x long, y long")).count() == 0


def test_links_join_all_fingerprints_within_three_bits(spark, monkeypatch):
    """Random ones, chains of near ones, and crowds under one half that are filed again."""
    random.seed(3)
    flip = lambda x, n: x ^ sum(1 << b for b in random.sample(range(64), n))
    prints = {random.getrandbits(64) for _ in range(300)}
    for base in list(prints)[:60]:
        prints |= {flip(base, n) for n in (1, 2, 3, 3, 4)}
    center = random.getrandbits(64)
    prints |= {center ^ (random.getrandbits(32) & random.getrandbits(32) & random.getrandbits(32)) for _ in range(500)}
    prints |= {center ^ (1 << 40) ^ (random.getrandbits(32) & random.getrandbits(32) & random.getrandbits(32)) for _ in range(200)}
    prints = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    own = np.array(prints)
    near = np.bitwise_count(own[:, None] ^ own[None, :]) <= 3
    want = plain_components([(prints[i], prints[j]) for i, j in np.argwhere(near)], prints)
    for group in (simhash.GROUP, 20):
        monkeypatch.setattr(simhash, "GROUP", group)
        links = [(r.a, r.b) for r in simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()]
        assert all((a ^ b).bit_count() <= 64 for a, b in links)
        assert plain_components(links, prints) == want


def test_one_document_of_each_group_stays(make_docs, odd_rows):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [*odd_rows, (20, text, "a"), (21, text, "b"), (22, text.replace("word7 ", "wordy "), "c"), (23, "quite another text", "c"), (4, "twice but different", "b")]
    docs = make_docs(rows)
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    # Null and empty texts have one fingerprint.
    got = sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in kept.collect())
    assert [(a, b) for a, b, _ in got if b != 22] == [(False, 1), (False, 3), (False, 4), (False, 4), (False, 20), (False, 23), (True, 0)]
    assert simhash.keep_one_each(docs.limit(0)).collect() == []
    groups = simhash.near_groups(docs).where(F.col("doc_id").isin(20, 21)).select("component").distinct().collect()
    assert [g.component for g in groups] == [20]
