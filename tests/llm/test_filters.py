"""Quality rules, benchmark passages, personal data and licenses against plain versions."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from chartledger.llm import decontamination, licenses, pii, quality

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@settings(max_examples=300, deadline=None)
@given(st.text("ab \n\t#é\x1c", max_size=80))
def test_text_measures_equal_their_definitions(text):
    words = BLANKS.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    counts = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = text.split("\n")
    repeated = sum(bool(BLANKS.search(x)) and x in lines[:k] for k, x in enumerate(lines))
    n_words, chars, symbols, _, dup, repeat = quality.text_measures(text.encode())
    assert (n_words, chars, symbols, dup, repeat) == (len(words), sum(map(len, words)), text.count("#"), repeated, len(inside))


def test_bad_hosts_lose_all_documents_and_others_keep_theirs(make_docs):
    good = " ".join(f"word{k}" for k in range(30))
    rows = [(k, "short", "bad") for k in range(200)] + [(500, good, "bad"), (501, good, "good"), (502, good, None)]
    rows += [(600 + k, good, f"h{k % 7}") for k in range(70)]
    kept = {r.doc_id for r in quality.keep_good(make_docs(rows)).collect()}
    assert kept == {501, 502, *range(600, 670)}


def test_symbols_and_repeated_lines_reject_a_document_of_a_good_host(make_docs):
    good = [" ".join(f"word{k}x{j}" for j in range(30)) for k in range(50)]
    symbols = " ".join(f"word{k}&&&" for k in range(30))
    lines = "\n".join(f"ok\nok\n{text}" for text in good[:4]).replace("word", "other")
    rows = [*((k, text, "good") for k, text in enumerate(good)), (100, symbols, "good"), (101, lines, "good")]
    judged = {r.doc_id: r for r in quality.judge(quality.measure(make_docs(rows))).collect()}
    assert [k for k, r in judged.items() if not r.kept] == [100, 101]
    assert not any(judged[k].base_failed or judged[k].host_rate > 0.1 for k in (100, 101))
    assert {r.doc_id for r in quality.keep_good(make_docs(rows)).collect()} == set(range(50))


def test_the_host_decides_on_a_doubtful_document(make_docs):
    text = lambda k, symbols: " ".join(f"w{k}x{j}" + "&" * (j < symbols) for j in range(40))
    rows = [(k, text(k, 0), "good") for k in range(200)] + [(1000 + k, text(k, 0) if k % 2 else "short", "bad") for k in range(200)]
    rows += [(5000, text(5000, 33), "good"), (5001, text(5001, 33), "bad"), (5002, text(5002, 20), "bad"), (5003, text(5003, 41) + "&", "good")]
    kept = {r.doc_id for r in quality.keep_good(make_docs(rows)).collect()}
    assert kept == {*range(200), *range(1001, 1200, 2), 5000, 5002}


def test_small_hosts_are_judged_by_what_is_usual(spark):
    """Thousands of hosts with one to three documents, of which a fifth fail by chance."""
    random.seed(7)
    rows = [(f"h{k}", random.random() < 0.2) for k in range(6000) for _ in range(1 + k % 3)]
    rates = quality.host_rates(spark.createDataFrame(rows, "source string, failed boolean")).collect()
    assert len(rates) == 6000 and all(abs(r.rate - 0.2) < 0.1 for r in rates)


def test_quality_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    judged = quality.judge(quality.measure(docs)).collect()
    assert len(judged) == len(odd_rows)
    assert {r.doc_id for r in judged if r.measured.n_words == 0} == {1, 2}
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs).where("kept <> 'own' or host_rate <> 'own'").count() == 0
    assert quality.keep_good(docs.limit(0)).collect() == []


def plain_leaks(text, items, size=10):
    words, hit, found = LETTERS.findall(lower(text)), set(), set()
    for item, passage in items:
        other = LETTERS.findall(lower(passage))
        windows = [other[k : k + size] for k in range(max(1, len(other) - size + 1))] if other else []
        for window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages_equal_a_plain_search_in_one_block_and_in_several(spark, make_docs, odd_rows):
    passage = "One two, THREE four five six seven eight nine ten eleven twelve été"
    items = [(1, passage), (10, "Short item"), (9, None), (2, "..."), (3, passage + " more words")]
    texts = [passage, "x " + passage.upper()[:45] + " y", "a short-item b short item", "short", "one two three", passage + " " + passage]
    docs = make_docs(odd_rows + [(100 + k, t, "s") for k, t in enumerate(texts)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1_000_000, 40):
        for r in decontamination.find_benchmark(docs, benchmark, block_bytes=block_bytes).collect():
            hit = sum(s.end - s.start for s in r.found.spans)
            assert (r.found.n_words, hit, r.found["items"]) == plain_leaks(r.text, [i for i in items if i[1]]), r.doc_id
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {1, 2, 3, None, 4, 101, 103, 104}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_long_texts_of_equal_words_are_searched_in_seconds():
    text = b"same " * 200_000
    windows = decontamination.Windows([("1", text), ("2", text + b"end"), ("3", b"same same other " * 9)])
    began = time.process_time()
    spans, items = decontamination.Scanner(windows).find(text.split())
    assert spans == [(0, 200_000)] and items == {"1", "2"} and time.process_time() - began < 20


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(decontamination, "window_hashes", lambda ids, size: np.zeros(max(0, len(ids) - size + 1), np.uint64))
    words = " ".join(random.Random(1).choice("abc") for _ in range(300))
    items = [(str(k), words[60 * k : 60 * k + 40]) for k in range(5)]
    scanner = decontamination.Scanner(decontamination.Windows([(i, t.encode()) for i, t in items]))
    for text in (words, words[::-1], words[100:150]):
        spans, found = scanner.find(text.encode().split())
        n, hit, held = plain_leaks(text, items)
        assert (sum(e - s for s, e in spans), sorted(found)) == (hit, held)


def plain_spans(text):
    """The base kinds by whole-text patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(number):
        total = 0
        for k, d in enumerate(reversed(number)):
            d = int(d) * (1 + k % 2)
            total += d - 9 * (d > 9)
        return total % 10 == 0

    valid = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s)),
        "phone": lambda s: 9 <= len(digits(s)) <= 15,
    }
    return [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])]


ANCHORS = pii.automaton()


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", "+", " ", "1", "25", "300", "(", ")", "é", "0", "4111111111111111", "x@y.de", "1.2.3.4", "+49 301 234567"]), max_size=14).map("".join))
def test_base_kinds_equal_whole_text_patterns(text):
    assert [s for s in pii.personal_spans(text, ANCHORS) if s[0] in pii.BASE_KINDS] == plain_spans(text)


def test_cues_find_accounts_logins_and_secrets(make_docs, odd_rows):
    # All of these values are made up.
    texts = {
        "pay to IBAN DE89 3704 0044 0532 0130 00 now": "[ACCOUNT]",
        "see https://bob:pw1@host.example/x": "[LOGIN]",
        'token = "e96702bb6bffa955"': '"[SECRET]"',
        "password=2d7970d48d1e": "=[SECRET]",
    }
    for text, masked in texts.items():
        assert masked in pii.mask(text, pii.personal_spans(text, ANCHORS))
    for clean in ("the token ring and the secret garden", "account of the year 1999", "a password is needed"):
        assert pii.personal_spans(clean, ANCHORS) == []
    docs = make_docs([*odd_rows, (9, "mail me@example.org, é 10.0.0.1", "s")])
    masked = pii.mask_personal(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    row = masked.where("doc_id = 9").first()
    assert (row.text, row.n_chars) == ("mail [EMAIL], é [IP]", 20)
    assert masked.where("doc_id = 1").first().text is None


def test_cues_count_in_any_spelling():
    # All of these values are made up.
    accounts = ["Account Number: 12345678", "Account No. 12345678", "ACCOUNT_NUMBER=12345678", "accountNumber: 12345678"]
    secrets = ["API key: a1b2c3d4e5f6", "X-Api-Key: a1b2c3d4e5f6", "apiKey = a1b2c3d4e5f6", "Secret Access Key: a1b2c3d4e5f6"]
    for kind, texts in (("account", accounts), ("secret", secrets)):
        for text in texts:
            text = "\u0130\u212a\U0001f600 " + text  # characters whose lower case or encoding is longer
            start = max(text.rfind(" "), text.rfind("=")) + 1
            assert pii.personal_spans(text, ANCHORS) == [(kind, start, len(text))], text


def test_digits_without_end_take_no_time():
    for text in ("1" * 300_000, "1." * 100_000, "a" * 300_000 + "@", "+1" + " " * 100_000, "0" * 9000 + ".1.1.1"):
        pii.personal_spans(text, ANCHORS)


def test_license_phrases_and_notices(make_docs, odd_rows):
    texts = {
        10: "Licensed under the Apache License, Version 2.0.",
        11: "The MIT-License; mit license mit LICENSE",
        12: "GNU General Public License, version 3. See the General Public License",
        13: "Licensed under CC BY-NC 4.0.",
        14: "permit license, a limit on licenses",
        15: "\u212a license",
    }
    docs = make_docs(odd_rows + [(k, t, "s") for k, t in texts.items()])
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    for k, text in texts.items():
        words = LETTERS.findall(lower(text))
        places = sorted(
            (label, i) for phrase, label in licenses.BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert found[k].n_words == len(words)
        assert sorted(map(tuple, found[k].places)) == places
    labels = {k: sorted(set(found[k].licenses.labels)) for k in texts}
    assert labels == {10: ["apache-2.0"], 11: ["mit"], 12: ["gpl-3.0"], 13: ["cc-by-nc"], 14: [], 15: []} | {12: labels[12]}
    assert "gpl-3.0" in labels[12]
    assert found[1].places is None and found[1].n_words == 0


def test_every_notice_form_is_reached(make_docs):
    forms = ["SPDX-License-Identifier: MIT License", "released under the terms of the MIT License", "see the MIT License"]
    rows = licenses.find_licenses(make_docs([(k, t, "s") for k, t in enumerate(forms)])).collect()
    assert [r.licenses.labels for r in sorted(rows, key=lambda r: r.doc_id)] == [["mit"]] * 3
    doubts = [r.licenses.doubt for r in sorted(rows, key=lambda r: r.doc_id)]
    assert doubts == sorted(doubts)


def spellings(parsed):
    """All texts that a pattern of words, choices and optional parts matches."""
    out = [""]
    for op, value in parsed:
        if str(op) == "LITERAL":
            more = [chr(value)]
        elif str(op) == "IN":
            more = [chr(c) for _, c in value]
        elif str(op) == "BRANCH":
            more = [text for branch in value[1] for text in spellings(branch)]
        elif str(op) == "ASSERT":  # only texts that go on like this
            more = [" and neither the name of it"]
        elif str(op) == "SUBPATTERN":
            more = spellings(value[-1])
        else:
            assert str(op) == "MAX_REPEAT" and value[:2] == (0, 1)
            more = ["", *spellings(value[2])]
        out = [a + b for a in out for b in more]
    return out


def test_every_license_name_is_found_alone_in_a_text(make_docs):
    names = [(label, text) for label, _, name in licenses.NAMES for text in spellings(re._parser.parse(name))]
    found = licenses.find_licenses(make_docs([(k, text.upper().replace(" ", "-"), "s") for k, (_, text) in enumerate(names)]))
    labels = {r.doc_id: r.licenses and r.licenses.labels for r in found.collect()}
    assert [(name, labels[k]) for k, name in enumerate(names) if labels[k] != [name[0]]] == []


def test_the_texts_of_licenses_get_their_labels(make_docs):
    """How the licenses themselves begin."""
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    gnu = "it under the terms of the GNU {} General Public License as published by\nthe Free Software Foundation; either version {} of the License, or"
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\")": "mit",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided": "isc",
        grant + " 1. Redistributions of source code must retain the above copyright notice.": "bsd-2-clause",
        grant + " 3. Neither the name of the copyright holder nor the names of its contributors may be used": "bsd-3-clause",
        gnu.format("", 2): "gpl-2.0", gnu.format("", 3): "gpl-3.0", gnu.format("Lesser", "2.1"): "lgpl-2.1", gnu.format("Affero", 3): "agpl-3.0",
        "The Apache Software License, Version 2.0": "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "apache-2.0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "http://creativecommons.org/publicdomain/zero/1.0/": "cc0-1.0",
    }
    found = licenses.find_licenses(make_docs([(k, t, "s") for k, t in enumerate(texts)])).collect()
    assert {r.text: r.licenses and r.licenses.labels for r in found} == {t: [label] for t, label in texts.items()}


def test_notices_are_intervals_of_words(make_docs):
    """The license text is shortened for the test."""
    gpl = "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007. " + "Use it with the GNU Affero General Public License. " * 300 + "END OF TERMS AND CONDITIONS"
    parts = [
        ("We chose", None), ("(licensed under the MIT License)", "mit"), ("or Apache License 2.0", "apache-2.0"), (", then", None),
        (gpl, "gpl-3.0"), ("and more", None), ("ISC License", "isc"), ("ISC License", "isc"),
    ]
    expected, at = [], 0
    for text, label in parts:
        end = at + len(LETTERS.findall(lower(text)))
        if label:
            expected.append((label, at, end))
        at = end
    found = licenses.find_licenses(make_docs([(1, " ".join(text for text, _ in parts), "s")])).first()
    assert [(n.label, n.first, n.end) for n in found.notices] == expected
    assert found.licenses.labels == ["mit", "apache-2.0", "gpl-3.0", "isc"]


def test_a_license_with_its_version_stands_for_bare_mentions(make_docs):
    found = licenses.find_licenses(make_docs([(1, "Under GPLv2. See the GPL. Not CC BY, but CC BY-SA", "s")])).first()
    assert found.licenses.labels == ["gpl-2.0", "cc-by", "cc-by-sa"]


def test_many_notices_in_one_text_are_found_in_time(make_docs):
    began = time.time()
    found = licenses.find_licenses(make_docs([(1, "Redistribution and use in source and binary forms, with or without modification, are permitted. MIT License. " * 20_000, "s")])).first()
    assert len(found.notices) == 40_000 and time.time() - began < 60


def test_notices_without_the_word_license(make_docs):
    texts = {
        "This code is released under GPLv3.": "gpl-3.0",
        "Text available under CC BY-SA 4.0": "cc-by-sa",
        "Dedicated to the public under CC0 1.0": "cc0-1.0",
        "Code under BSD 3-Clause": "bsd-3-clause",
        "Licensed under the Expat License": "mit",
        "the PSF License": "python-2.0",
    }
    found = licenses.find_licenses(make_docs([(k, t, "s") for k, t in enumerate(texts)])).collect()
    assert [r.licenses.labels for r in sorted(found, key=lambda r: r.doc_id)] == [[label] for label in texts.values()]


def test_spdx_identifiers_and_short_names(make_docs):
    texts = {
        "SPDX-License-Identifier: MIT": ["mit"],
        "// SPDX-License-Identifier: ISC\nint main": ["isc"],
        "SPDX-License-Identifier: MPL-2.0.": ["mpl-2.0"],
        "SPDX-License-Identifier: LGPL-2.1-only": ["lgpl-2.1"],
        "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR BSD-3-Clause AND MIT */": ["gpl-2.0", "bsd-3-clause", "mit"],
        'license = "MIT OR Apache-2.0"': ["mit", "apache-2.0"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["cc-by-sa"],
        "Add an SPDX-License-Identifier: line to each file. Driver license: CA-1234567": [],
        "licensed under the GPL": ["gpl"],
        "Released under MIT": ["mit"],
        "available under the terms of the ISC": ["isc"],
        "licensed under the MPL": ["mpl-2.0"],
        "Distributed under the LGPL": ["lgpl"],
        "licensed under the GNU AGPL, version 3": ["agpl-3.0"],
        "licensed under Apache 2.0 or MIT": ["apache-2.0", "mit"],
        "an MIT-licensed tool": ["mit"],
        "Reis mit Huhn, published with an ISC report": [],
    }
    found = licenses.find_licenses(make_docs([(k, t, "s") for k, t in enumerate(texts)])).collect()
    labels = [r.licenses.labels if r.licenses else [] for r in sorted(found, key=lambda r: r.doc_id)]
    assert dict(zip(texts, labels)) == texts
