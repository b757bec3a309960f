"""Finding and masking personal data.

One pass of an Aho-Corasick automaton over a text finds anchors: at-signs,
plus signs, the `://` of addresses and words, in any case, that announce an
account or a secret. At each anchor a small parser reads outwards and checks the whole.
IP addresses and card numbers start at their first digit.

Kinds, in the order in which spans are listed: email, ip, card (valid Luhn
digit), phone, login (user and password in an address), account (after a cue
such as IBAN or account number), secret (the value after password, token or
api key). Spans count code points; the end is exclusive. A text that is null
or empty has none. Other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.common import table

KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind: string, start: long, end: long>>"

# In lower case. Words of a cue may also be joined by one of JOINTS, as in API-Key and apiKey.
ACCOUNT_CUES = ("iban", "account number", "account no", "account", "acct", "acct no", "konto", "kontonummer", "cuenta", "compte")
SECRET_CUES = ("password", "passwd", "passphrase", "secret", "token", "api key", "access key", "secret key", "private key")
JOINTS = (" ", "_", "-", "")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s:/?#@]+:[^\s/?#@]+@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"[\s.:=#]{1,4}([A-Za-z]{0,2}[0-9](?:[\x20-]?[A-Za-z0-9]){5,40})")
SECRET = re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9/+_.~=-]{8,})")
NOT_DIGITS = re.compile("[^0-9]+")

# Twice each digit, its digits added, as the Luhn check asks.
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    own = [int(d) for d in digits]
    return (sum(own[-1::-2]) + sum(DOUBLED[d] for d in own[-2::-2])) % 10 == 0


def iban(text: str) -> bool:
    """Whether an account number with a country code has valid check digits."""
    code = re.sub(r"[\x20-]", "", text).upper()
    return len(code) >= 15 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def automaton() -> ahocorasick.Automaton:
    """Anchors, to be sought in lower-case text, and the kind of parser that each one starts."""
    found = ahocorasick.Automaton()
    for anchor, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(anchor, kind)
    for cues, kind in ((ACCOUNT_CUES, "account"), (SECRET_CUES, "secret")):
        for cue in cues:
            for joint in JOINTS:
                found.add_word(cue.replace(" ", joint), kind)
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """``text`` with A-Z in lower case; every position stays the same."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def _phone(text: str, at: int, free: int) -> tuple[int, int] | None:
    found = PHONE.match(text, at)
    return found.span() if found else None


def _login(text: str, at: int, free: int) -> tuple[int, int] | None:
    found = LOGIN.match(text, at + 1)
    return found.span() if found else None


def _account(text: str, at: int, free: int) -> tuple[int, int] | None:
    found = ACCOUNT.match(text, at + 1)
    if not found:
        return None
    # Read on only while groups hold digits; words after the number aren't part of it.
    end = found.start(1)
    for group in re.finditer(r"[\x20-]?([A-Za-z0-9]+)", found[1]):
        if not any(c.isdigit() for c in group[1]):
            break
        end = found.start(1) + group.end()
    value = text[found.start(1) : end]
    digits = sum(c.isdigit() for c in value)
    return (found.start(1), end) if digits >= 6 and (not value[:2].isalpha() or iban(value)) else None


def _secret(text: str, at: int, free: int) -> tuple[int, int] | None:
    found = SECRET.match(text, at + 1)
    return found.span(1) if found and any(c.isdigit() for c in found[1]) else None


PARSERS = {"email": _email, "phone": _phone, "login": _login, "account": _account, "secret": _secret}


def personal_spans(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start; spans of one kind do not overlap."""
    if not text:
        return []
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)
    for at, kind in anchors.iter(_lower(text)):
        if at < free[kind]:
            continue
        span = PARSERS[kind](text, at, free[kind])
        if span:
            free[kind] = span[1]
            if kind != "phone" or 9 <= len(NOT_DIGITS.sub("", text[span[0] : span[1]])) <= 15:
                found[kind].append(span)
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found["ip"].append(m.span())
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(m.span())
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
            end = stop
        elif stop > end:
            end = stop
    return "".join([*out, text[end:]])


def _spans(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    anchors = automaton()
    for texts in parts:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in personal_spans(t, anchors)] for t in texts], dtype=object)


def _masked(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    anchors = automaton()
    for texts in parts:
        yield pd.Series([t if not t else mask(t, personal_spans(t, anchors)) for t in texts], dtype=object)


def find_personal(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with an array ``personal`` of (kind, start, end)."""
    return docs.withColumn("personal", F.pandas_udf(_spans, SPANS)(text))


def mask_personal(docs: DataFrame) -> DataFrame:
    """All documents, personal data replaced by its kind, ``n_chars`` counted anew."""
    masked = docs.withColumn("text", F.pandas_udf(_masked, "string")("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Which documents hold personal data, and where?"""
    found = find_personal(table(spark, location, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("personal", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined("personal").alias("spans")
    )
