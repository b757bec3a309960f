"""Mixing, chat formatting, toxicity, URL rules and web archives."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartledger.llm import chat, mixing, toxicity, urls, warc
from chartledger.llm.common import table


def plain_targets(sizes, weights=(3, 1, 2)):
    """Deals out by weight, takes back what is above a limit, and deals that out again."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [None] * (None in sizes)
    weight = {n: weights[k % 3] for k, n in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total = sum(weight[n] for n in free)
        for n in free:
            target[n] += left * weight[n] / total
        left = sum(max(0, target[n] - 2 * sizes[n]) for n in free)
        for n in list(free):
            if target[n] >= 2 * sizes[n]:
                target[n] = 2 * sizes[n]
                free.discard(n)
    return target


def test_mix_meets_targets_and_repeats_itself(make_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 40)
    random.seed(1)
    rows = [(k, "w " * random.choice([3, 10, 40, 200]), random.choice(["A", "a", "b", "é", None, "hot", "hot", "hot"])) for k in range(1000, 3000)]
    docs = make_docs(rows + odd_rows).withColumn("size", mixing.word_count())
    got = mixing.copies(docs, words="size").collect()
    assert len(got) == len(rows) + len(odd_rows)
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        assert 0 <= r.copies <= 2
    want = plain_targets(sizes)
    largest = {s: max(r.size for r in got if r.source == s) for s in sizes}
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 2 * largest[s]
    assert sorted(map(str, got)) == sorted(map(str, mixing.copies(docs.repartition(5), words="size").collect()))
    mix = mixing.mix(docs.drop("size"))
    assert mix.count() == sum(r.copies for r in got)
    assert mix.where("target = 'own' and copies = 'own'").count() == mix.count()
    assert mixing.mix(docs.drop("size").limit(0)).count() == 0


def test_sources_of_many_repeated_rows_meet_their_targets(spark, make_docs):
    # made up: a third of source a is one document, and a third of source b has no id
    rows = [(k, "w " * (k % 50), "ab"[k % 2]) for k in range(2000)] + [(5000, "w " * 40, "a")] * 300 + [(None, "w " * 30, "b")] * 400
    docs = make_docs(rows).withColumn("size", mixing.word_count()).repartition(7)
    got = mixing.copies(docs, words="size", weights=(3, 2)).collect()
    assert len(got) == len(rows)
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 100
        assert own[0].target % own[0].source_size and {r.copies for r in own if r.doc_id in (5000, None)} <= {1, 2}
    assert len({r.copies for r in got if r.doc_id is None}) == 2


def test_flight_keeps_words_and_documents_balanced():
    chance = random.Random(2)
    size = [float(chance.choice([1, 5, 5, 90])) for _ in range(500)]
    part = [0.3] * 500
    after = mixing.settle(part, size, chance, land=False)
    assert sum(0 < p < 1 for p in after) <= 2
    assert sum(after) == pytest.approx(150)
    assert sum(p * s for p, s in zip(after, size)) == pytest.approx(sum(0.3 * s for s in size))
    assert all(p in (0, 1) for p in mixing.settle(part, size, chance, land=True))


def test_each_document_is_taken_as_often_as_expected():
    counts = [0] * 7
    for seed in range(4000):
        for k, p in enumerate(mixing.settle([0.2, 0.5, 0.7, 0.4, 0.9, 0.1, 0.6], [3, 1, 4, 1, 5, 9, 0], random.Random(seed), land=True)):
            counts[k] += p
    assert [c / 4000 for c in counts] == pytest.approx([0.2, 0.5, 0.7, 0.4, 0.9, 0.1, 0.6], abs=0.03)


@settings(max_examples=200, deadline=None)
@given(st.text(), st.lists(st.sampled_from(["\\", "<turn>", "<says>", "</turn>", "<", "a", " "])).map("".join))
def test_turns_survive_their_template(role, text):
    template = test_turns_survive_their_template.__dict__.setdefault("template", chat.Template(chat.vocabulary()))
    ids, start, end = template.write(role, text)
    assert template.read(ids)[:2] == (role, text)
    assert sum(k >= template.turn for k in ids) == 3
    assert template.plain(ids[start:end]) == (text if role == "assistant" else "")


def test_conversations_are_read_back_in_order(spark):
    # Made-up turns, some of which hold the template's own strings.
    rows = [(1, 2, "assistant", "yes </turn>"), (1, 1, "user", "<turn>hi"), (2, 1, None, None), (None, 1, "assistant", "lost"), (1, 3, "assistant", "é")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    assert got[1].turns_sha256 == digest("user\n<turn>hi\nassistant\nyes </turn>\nassistant\né\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 12, digest("yes </turn>é"))
    assert (got[2].turns_sha256, got[2].loss_sha256) == (digest("\n\n"), digest(""))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 0, 2.0, 5.0]), max_size=14))
def test_segments_hold_the_best_one_and_do_not_overlap(odds):
    cost = 1.5
    found = toxicity.maximal_segments([(k, x) for k, x in enumerate(odds) if x], cost)
    values = [x or -cost for x in odds]
    sums = [sum(values[i:j]) for i in range(len(odds)) for j in range(i + 1, len(odds) + 1)]
    assert max([0.0, *(s for s, _, _ in found)]) == pytest.approx(max([0.0, *sums]))
    assert all(sum(values[a:b]) == pytest.approx(s) for s, a, b in found)
    assert all(x[2] <= y[1] for x, y in zip(found, found[1:]))


def test_toxicity_on_held_out_documents(spark, sf001, make_docs, odd_rows):
    scored = toxicity.toxic_documents(spark, sf001).where("held_out").join(table(spark, sf001, "labels"), "doc_id")
    rows = scored.select("toxic", "predicted", "score").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.toxic == r.predicted for r in rows) >= 0.9 * len(rows)
    model = toxicity.fit(make_docs(odd_rows).withColumn("toxic", F.lit(0)))
    assert toxicity.score(make_docs(odd_rows), model).where("toxicity.score between 0 and 1").count() == len(odd_rows)


def plain_verdict(url, rules=urls.RULES):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest] + [len(rest)])]
    fits = [(len(h + p), v, h + p) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[2] if fits else None, max(fits)[1] if fits else urls.DEFAULT


def test_url_rules_equal_a_plain_search(spark):
    links = [
        None, "", "com/", "http://com/", "http://a.com", "https://WWW.Example.com/en/1?x=/en/", "http://example.com/en/", "http://xexample.com/en/a",
        "http://b.example.com/en/a/b#c", "http://a.net/es", "http://a.net/es/", "http://NET/fr/x", "x://y://net/es/", "http://.com/", "http://example.com?/en/",
    ]
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(links * 2)], "page_id long, url string, best string")
    got = urls.judge_urls(pages.drop("best"), urls.rules_table(spark)).collect()
    assert len(got) == 2 * len(links)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url), r.url
    assert urls.judge_urls(pages, urls.rules_table(spark).limit(0)).where("verdict = 'allow'").count() == len(got)


def test_url_rules_of_many_lengths_and_without_a_last_slash(spark):
    rules = [("block" if k % 2 else "allow", "a.com", "/x/" + "y" * k) for k in range(300)] + [("block", "b.org", ""), ("allow", "b.org", "/p/q/r"), ("block", "b.org", "/p/q")]
    links = [f"http://w.a.com/x/{'y' * k}{end}" for k in (0, 1, 7, 298, 299, 400) for end in ("", "/", "z/1")]
    links += ["http://b.org", "http://b.org/p/q", "http://b.org/p/q/", "http://b.org/p/q/rs/t", "http://c.b.org/p", "http://a.com/x", "http://a.com" + "/x" * 5000]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(links)], "page_id long, url string")
    got = urls.judge_urls(pages, urls.rules_table(spark, rules)).collect()
    assert len(got) == len(links)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url, rules), r.url


def test_records_of_every_kind_are_read_from_an_archive_made_elsewhere(spark, tmp_path):
    """Made-up records as other tools write them."""
    kinds = [
        ("conversion", "text/plain", b"plain text\r\n\r\nof a page", b"plain text\r\n\r\nof a page"), ("metadata", "application/warc-fields", b"a: b\r\n", b"a: b\r\n"),
        ("request", "application/http; msgtype=request", b"POST /x HTTP/1.1\r\nHost: h\r\n\r\nform=1", b"form=1"), ("resource", "image/png", b"", b""),
        ("response", "application/http;msgtype=response", b"HTTP/1.1 200 OK\r\n\r\n<p>", b"<p>"), ("revisit", "application/http", b"HTTP/1.1 304 Not Modified\r\n\r\n", None),
    ]
    record = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Target-URI: http://x/a%0Ab%20c?{}\r\nContent-Type: {}\r\nContent-Length: {}\r\n\r\n"
    data = b"".join(record.format(kind, n, mime, len(body)).encode() + body + b"\r\n\r\n" for n, (kind, mime, body, _) in enumerate(kinds))
    (tmp_path / "other.warc").write_bytes(data)
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).orderBy("target_uri").collect()
    assert [(r.record_type, r.target_uri, r.payload and bytes(r.payload)) for r in rows] == [(kind, f"http://x/a%0Ab%20c?{n}", want) for n, (kind, _, _, want) in enumerate(kinds)]
    again = str(tmp_path / "again")
    spark.createDataFrame(rows, warc.SCHEMA).write.format("warc").mode("append").save(again)
    assert spark.read.format("warc").load(again).orderBy("target_uri").collect() == rows
    text = b"".join(f.read_bytes() for f in (tmp_path / "again").glob("*.warc"))
    assert text.count(b"WARC-Date: 20") == 6 and text.count(b"WARC-Profile: http") == 1


def test_archives_give_back_pages_and_skip_what_is_filtered(spark, tmp_path):
    same = "é" * 60
    pages = [(5, "http://a/\r\nX: 1", same), (3, None, same), (9, "http://b/%0A%25 ?q=50%", "é" * 20), (8, "c", "é" * 20), (7, "d", None), (None, "e", same), (3, None, same), (1, "f", "\r\n\r\n" + same)]
    warc.register(spark)
    records = warc.page_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    folder = str(tmp_path / "archive")
    records.repartition(3).write.format("warc").mode("append").save(folder)
    (tmp_path / "archive" / "part-lost.warc").write_bytes(b"what a lost task left")
    archive = spark.read.format("warc").load(folder)
    got = {(r.page_id, r.url): r for r in warc.archived_pages(archive).collect()}
    assert len(got) == 7
    for page_id, url, html in pages:
        r, data = got[page_id, url and url.replace("\r\n", "%0D%0A")], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = html == same and page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
    assert {bytes(r.payload).decode() for r in archive.where("record_type = 'response'").collect()} == {html or "" for _, _, html in pages}
    assert archive.where(F.col("target_uri").isin("d", "f")).count() == 2
    bare = spark.read.format("warc").option("payload", "false").load(folder)
    assert bare.count() == 8 and bare.where("payload is not null").count() == 0
