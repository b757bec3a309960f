"""Title matching, linked groups, top lists and safe totals on small made-up tables, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from chartledger.operators.groups import linked_groups
from chartledger.plans import safe_totals, title_matching
from chartledger.streaming import overdue


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_typed_titles_find_what_comparing_all_pairs_finds(spark):
    random.seed(8)
    word = lambda n: "".join(random.choice("abé ") for _ in range(n))
    texts = {word(random.choice((2, 3, 4, 5, 6, 9, 14))) for _ in range(250)} | {"aaaaaaaaaaaa", "aaaaaaaaaaaaaa"}
    works = [(t, f"w{random.randrange(150)}") for t in texts for _ in range(random.choice((1, 1, 2)))]
    typed = {t[:1] + t[2:] for t in texts} | {word(7) for _ in range(60)} | {t[:-1] + "xé" for t in texts} | {"", "a"}
    got = title_matching.match_texts(spark.createDataFrame([(t,) for t in [*typed, None]], "typed_text string"), spark.createDataFrame(works, "text string, work_id string"))
    want = set()
    for t in typed:
        near = [(edits(t, text), work) for text, work in works]
        least = min(near)[0]
        best = {work for d, work in near if d == least} if least <= 2 else ()
        want |= {(t, work, least, len(best)) for work in best} or {(t, None, None, 0)}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_groups_follow_long_chains_and_shared_values(spark):
    links = [(f"t{k:03}", v) for k in range(60) for v in (f"v{k}", f"v{k + 1}")] + [(f"u{k}", "all") for k in range(40)] + [("alone", "own"), ("none", None), (None, "all")]
    got = {r.thing: r.group_id for r in linked_groups(spark.createDataFrame(links, "thing string, shared string"), "thing", "shared").collect()}
    assert got == {f"t{k:03}": "t000" for k in range(60)} | {f"u{k}": "u0" for k in range(40)} | {"alone": "alone"}


def test_no_recipient_can_work_out_a_single_competitor(spark):
    """Subtracts every visible figure from the total above it."""
    random.seed(10)
    codes = ["a", "b", "c", "d", None]
    cells = {(w, random.choice(["x", "y", "z", None]), random.choice(codes)): random.choice((0, 5, 7, 11)) for w in range(120) for _ in range(random.randint(1, 7))}
    recipients = {"r1": ["a"], "r2": ["b", "c"], "r3": []}
    frame = spark.createDataFrame([(*k, v) for k, v in cells.items()], "period_key int, distributor string, code string, revenue int")
    got = safe_totals.safe_totals(frame, spark.createDataFrame(list(recipients.items()), "recipient string, codes array<string>")).collect()
    for r, own in recipients.items():
        for week in range(120):
            rows = [g for g in got if (g.recipient, g.period_key) == (r, week)]
            rivals = lambda ds: {(c) for (w, d, c), v in cells.items() if w == week and d in ds and c not in own and v}
            hidden = [g.distributor for g in rows if g.level and g.total_revenue is None]
            assert all(len(rivals([g.distributor])) != 1 for g in rows if g.level and g.total_revenue is not None)
            (total,) = [g for g in rows if not g.level]
            assert total.total_revenue is None or len(rivals(hidden)) != 1
            assert total.own_revenue == sum(v for (w, _, c), v in cells.items() if w == week and c in own)


def test_a_late_load_keeps_its_single_row(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    loads = [(1054, "T", "D", 20250301, at(2, 9), at(9, 1)), (1054, "T", "D", 20250302, at(3, 13), at(3, 13)), (1054, "T", "D", 20250304, at(5, 12), at(5, 12))]
    frame = spark.createDataFrame(loads, "country_id int, grain string, feed string, period_key int, first_at timestamp, last_at timestamp")
    weeks = spark.createDataFrame([], "country_id int, app_id int, period_key int, end_date date")
    got = sorted((r.period_key, r.due_at) for r in overdue.overdue_loads(frame, weeks).collect())
    # The 2nd came an hour late, the 3rd and the 5th to 7th never; the 8th is not due yet.
    assert got == [(20250300 + d, at(d + 1, 12)) for d in (2, 3, 5, 6, 7)]
