"""Ranked search, nearest vectors and the conversation tree against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from chartledger.llm import neighbours, search, trie

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, k):
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n, every = len(counted), sum(size for _, _, size in counted)
    df = Counter(w for _, c, _ in counted for w in c)
    out = []
    for item, text in set(items):
        asked = Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for i, c, size in counted:
            m = 75 + 25 * size * n // every
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w, times in asked.items() if c[w]
            )
            if score:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark, make_docs, odd_rows, monkeypatch):
    """Once in large shards, once in small ones and with the queries in many blocks."""
    random.seed(4)
    words = [f"w{k}" for k in range(300)] + ["Über", "STRASSE", "x1"]
    rare = lambda: words[min(int(random.expovariate(0.03)), len(words) - 1)]
    texts = [" ".join(rare() for _ in range(random.choice((3, 20, 200)))) for _ in range(900)]
    rows = [*odd_rows, *((100 + k, t, "a") for k, t in enumerate(texts)), *((5000 + k, texts[0], "b") for k in range(40))]
    items = [(k, " ".join(rare() for _ in range(12))) for k in range(30)]
    items += [(30, texts[0]), (31, ""), (32, None), (33, "never seen"), (34, "w1 w1 w1 W2"), (34, "w1 w1 w1 W2"), (None, "w250 w251")]
    docs, queries = make_docs(rows), spark.createDataFrame(items, "item_id long, text string")
    want = plain_search([(i, t) for i, t, _ in rows], items, 20)
    for shard, query_bytes in ((search.SHARD, search.QUERY_BYTES), (50, 700)):
        monkeypatch.setattr(search, "SHARD", shard)
        got = search.search(docs, queries, query_bytes=query_bytes)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == want
    assert search.search(docs.limit(0), queries).count() == 0 and search.search(docs, queries.limit(0)).count() == 0


def opened(texts, queries):
    """The index of some texts in this process, and the queries by term number."""
    known: dict[bytes, int] = {}
    asked = [Counter(known.setdefault(w.encode(), len(known)) for w in q.split()) for q in queries]
    counts = [Counter(known[w.encode()] for w in t.split() if w.encode() in known) for t in texts]
    rows = search.shard_rows(
        list(range(len(texts))), [len(t.split()) for t in texts], [len(c) for c in counts], [t for c in counts for t in c], [n for c in counts for n in c.values()]
    )
    df = np.array([sum(t in c for c in counts) for t in range(len(known))])
    weights = np.floor(1000 * np.log((2 * len(texts) + 2) / (2 * df + 1))).astype(np.int64)
    return search.Shard(rows, weights, len(texts), sum(len(t.split()) for t in texts)), asked


def test_blocks_without_candidates_stay_compressed():
    random.seed(1)
    texts = [" ".join(["common"] * random.randint(0, 3) + ["filler"] * random.randint(5, 60)) for _ in range(8000)]
    for k in range(40):
        texts[k * 7] += " rare"
    shard, (query,) = opened(texts, ["rare common"])
    score, ids = shard.search(query, 20, 0)
    assert len(ids) >= 20 and all("rare" in texts[i] for i in ids)
    common = max(query, key=lambda t: shard.lists[t]["n"])
    read = sum(term == common for term, _ in shard.blocks)
    assert 0 < read < len(shard.lists[common]["data"])


def plain_nearest(rows, ids, k):
    """For each of ``ids``, the ids of the nearest other vectors."""
    own, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for q in ids:
        score = np.where(own == q, -np.inf, x @ x[own == q][0])
        out[q] = [int(i) for i in own[np.lexsort((own, -score))[:k]] if i != q]
    return out


def test_nearest_vectors_are_found(spark):
    """Clusters, near copies, exact copies and very different lengths."""
    chance = np.random.default_rng(2)
    x = chance.normal(size=(3000, 24)) + 3 * chance.normal(size=(12, 24))[chance.integers(12, size=3000)]
    x[:900] = x[0] + 0.01 * chance.normal(size=(900, 24))
    x[900:930] = x[900]
    x[2000:] *= chance.uniform(0.2, 5, size=(1000, 1))
    rows = [(k, [float(np.float32(c)) for c in v]) for k, v in enumerate(x)]
    odd = [(4000, None), (4020, [0.0] * 24), (4040, [None] * 24), (4060, [math.nan] * 24), (4080, [math.inf] * 24), (4100, [1.0]), (None, [1.0] * 24)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    got = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).collect()
    want = plain_nearest(rows, range(0, 3000, 20), 20)
    found = defaultdict(list)
    got.sort(key=lambda r: (r.query_id, r.rank))
    assert got == sorted(got, key=lambda r: (r.query_id, -r.score, r.vec_id)), "ties go to the smaller id"
    for r in got:
        found[r.query_id].append(r.vec_id)
        assert abs(r.score - np.dot(rows[r.query_id][1], rows[r.vec_id][1])) < 1e-9 * max(1, abs(r.score))
    assert found.keys() == want.keys() and all(len(f) == len(set(f)) == 20 for f in found.values())
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.95 * 20 * len(want)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert neighbours.nearest(few.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(few, F.lit(False)).count() == 0


def test_probing_retrieves_every_code_within_the_radius():
    chance = np.random.default_rng(3)
    x = chance.normal(size=(4000, 32))
    codes = neighbours.Codes(x, float(np.linalg.norm(x, axis=1).max()))
    block = neighbours.Block(np.arange(len(x)), x, codes)
    near = x[0] + 0.35 * chance.normal(size=(300, 32))
    own = codes.codes(block.directions)
    for code in codes.codes(codes.centered(near))[:50]:
        distance = np.bitwise_count(own ^ code).sum(axis=1)
        seen = np.empty(0, np.int64)
        for t in range(4):
            seen = np.union1d(seen, block.under(((code[:, None] ^ neighbours.SHELLS[t]) + block.base[:, None]).ravel()))
            assert np.isin(np.flatnonzero(distance < neighbours.TABLES * (t + 1)), seen).all()


def plain_tree(conversations):
    """Rows by (depth, smallest member)."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out, below = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own, kids = members[path], [below[c] for c in children[path]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below[path] = sum(k[0] for k in kids) or 1, sum(k[1] for k in kids) + (len(own) - 1) * words
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out[len(path), min(own)] = parent, len(own), len(kids), *below[path], hashlib.sha256(ends.encode()).hexdigest()
    return out


def test_tree_of_conversations_equals_its_definition(spark):
    """Made-up turns: logs that hold each other, copies, a long conversation, odd rows and conversations without turns."""
    random.seed(6)
    say = lambda: (random.choice(("user", "assistant")), random.choice(("a b", "b", "", "c\td  e", "ü")))
    conversations = {c: [say() for _ in range(random.randrange(7))] for c in range(200)}
    long = [("user", f"turn {k}") for k in range(300)]
    conversations |= {1000 + k: long[: 25 * k] for k in range(13)} | {2000 + k: long[:5] for k in range(50)} | {3000: []}
    rows = [(c, None if k == 0 else k, role or None, text or None, "x", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x", 1))
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, keys string, depth int")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = plain_tree(conversations)
    for group in (trie.GROUP, 14):
        got = trie.prefix_nodes(turns, every, group).collect()
        assert {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in got} == want
        assert len(got) == len(want)
    assert trie.prefix_nodes(turns.limit(0)).count() == 0
    only = trie.prefix_nodes(turns.where("conv_id = 2000")).orderBy("depth").collect()
    assert [r.depth for r in only] == [0, 1, 2, 3, 4, 5] and only[0].n_leaves == 1
