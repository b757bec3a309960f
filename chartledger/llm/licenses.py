"""Finding license notices in texts with ordered signature rules.

Only texts that hold one of the rules' keywords are searched. They are reduced
to lower-case words and scanned once with all rules, which stand in order of
priority: whole license texts first, then names behind an introduction such as
`licensed under`, then bare names. Each match is an interval of words. The
first rule that fits at a word takes its interval, and what lies within is not
reported again: `apache license version 2 0` yields one label, and the licenses
that the text of the GPL names are not those of the document.

Tags such as `SPDX-License-Identifier: MIT OR GPL-2.0-only` and `license =
"ISC"` hold SPDX identifiers, which are read from the text itself; each gives
its own label, without `-only` and `-or-later`. A label without a version is
left out where the same license is found with one.

Three basic phrases are located as well; their labels always stay. Null and
empty texts have no words and no labels. Repeated rows are scanned alike, very
long texts whole. Other columns pass through; added
ones replace those of the same name.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.common import LETTER_WORD, UPPER, table

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# License texts: label, keyword, and pattern over lower-case words, from the opening words to the last that tell the license.
# The distances are above the length of the longest published version.
GNU_END = (
    "end of terms and conditions(?: how to apply .{0,6000}?(?:follow the gnu agpl|"
    "instead of this license(?: but first .{0,100}?why not lgpl html)?))?"
)
GRANT = "redistribution and use in source and binary forms with or without modification are permitted"
TEXTS = (
    ("gpl-3.0", "general public", "gnu general public license version 3 29 june 2007 .{0,50000}?" + GNU_END),
    ("gpl-2.0", "general public", "gnu general public license version 2 june 1991 .{0,50000}?" + GNU_END),
    ("agpl-3.0", "affero general", "gnu affero general public license version 3 19 november 2007 .{0,50000}?" + GNU_END),
    ("lgpl-2.1", "lesser general", "gnu lesser general public license version 2 1 february 1999 .{0,50000}?" + GNU_END),
    ("lgpl-3.0", "lesser general", "gnu lesser general public license version 3 29 june 2007 .{0,20000}?choose that version for the library"),
    ("apache-2.0", "apache", "apache license version 2 0 january 2004 .{0,20000}?end of terms and conditions"),
    ("mpl-2.0", "mozilla public", "mozilla public license version 2 0 1 definitions .{0,30000}?as defined by the mozilla public license v 2 0"),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3-clause", "redistribution and use", GRANT + " .{0,2000}?neither the names? of"),
    ("bsd-2-clause", "redistribution and use", GRANT),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
)
# Names: label, keywords, and pattern over lower-case words; longer names stand before those they hold.
# Every text that the pattern matches has one of the keywords, each from the start of a word.
NAMES = (
    ("cc-by-nc-nd", "creativecommons org", r"creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons org", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org", r"creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org", r"creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org", r"creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org", r"creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons org", r"creativecommons org publicdomain zero(?: 1 0)?"),
    ("agpl-3.0", "affero general", r"(?:gnu )?affero general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3"),
    ("agpl", "affero general", r"(?:gnu )?affero general public license"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2 1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public license"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:version |v ?)?2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license"),
    ("apache-2.0", "apache", r"apache (?:software )?license (?:version |v ?)?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license (?:version |v ?)?1 1"),
    ("apache-2.0", "apache 2", r"apache 2(?: 0)?"),
    ("mit", "mit license|expat license|x11 license", r"(?:mit|expat|x11) license"),
    ("bsd-2-clause", "bsd|freebsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsd", "bsd", r"bsd license"),
    ("0bsd", "0bsd", r"0bsd"),
    ("isc", "isc license", r"isc license"),
    ("mpl-1.1", "mozilla public", r"mozilla public license (?:version |v ?)?1 1"),
    ("mpl-2.0", "mozilla public", r"mozilla public license(?: (?:version |v ?)?2(?: 0)?)?"),
    ("epl-1.0", "eclipse public", r"eclipse public license (?:version |v ?)?1(?: 0)?"),
    ("epl-2.0", "eclipse public", r"eclipse public license(?: (?:version |v ?)?2(?: 0)?)?"),
    ("cddl", "development and distribution", r"common development and distribution license"),
    ("cpl-1.0", "common public", r"common public license"),
    ("eupl", "european union public", r"european union public licen[cs]e"),
    ("artistic-2.0", "artistic license", r"artistic license(?: 2 0)?"),
    ("bsl-1.0", "boost software", r"boost software license"),
    ("busl-1.1", "business source", r"business source license"),
    ("zlib", "zlib license|zlib libpng license", r"zlib(?: libpng)? license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license"),
    ("odbl", "open database", r"open (?:data commons )?open database license|open database license"),
    ("postgresql", "postgresql license", r"postgresql license"),
    ("python-2.0", "python license|python software foundation license|psf license", r"(?:python software foundation|psf|python) license"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa"),
    ("cc-by-nc", "cc by", r"cc by nc"),
    ("cc-by-nd", "cc by", r"cc by nd"),
    ("cc-by-sa", "cc by", r"cc by sa"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("public-domain", "public domain", r"public domain"),
)
UNDER = r"under (?:the )?(?:terms of )?(?:the )?"
# How notices introduce a name, from the surest, and how sure each one is.
INTRODUCED = (
    (r"(?:dual )?licensed " + UNDER, 0.95),
    (r"(?:released|distributed|published|available|dedicated) (?:under|to) (?:the )?(?:terms of )?(?:the )?", 0.9),
)
MENTIONED = (r"(?:subject to|governed by|see) (?:the )?(?:terms of )?(?:the )?", 0.7)
WHOLE_TEXT, BARE = 0.98, 0.4
# Short names that mean something else in most texts; they count only where a notice introduces them.
SHORT_NAMES = (
    ("mit", "mit ", r"mit"),
    ("isc", "isc ", r"isc"),
    ("mpl-1.1", "mpl", r"mpl ?(?:version |v ?)?1 1"),
    ("mpl-2.0", "mpl", r"mpl(?: ?(?:version |v ?)?2(?: 0)?)?"),
    ("epl-1.0", "epl", r"epl ?(?:version |v ?)?1(?: 0)?"),
    ("epl-2.0", "epl", r"epl(?: ?(?:version |v ?)?2(?: 0)?)?"),
    ("bsd", "bsd ", r"bsd"),
    ("apache", "apache ", r"apache"),
)


def _any(rules) -> str:
    return "|".join(pattern for *_, pattern in rules)


_INTRODUCTION = "|".join(pattern for pattern, _ in INTRODUCED)
#: A name that follows a match, as in `under Apache 2.0 or MIT`.
_NEXT = rf"(?!^)\G (?:or|and) (?:the )?(?:{_any(NAMES)}|{_any(SHORT_NAMES)})"
#: All rules in order of priority; a match holds the blank before its first word.
SIGNATURES = (
    rf"(?s)(?: (?:{_any(TEXTS)}|(?:{_INTRODUCTION})(?:{_any(NAMES)}|{_any(SHORT_NAMES)})|(?:{MENTIONED[0]})?(?:{_any(NAMES)})|"
    rf"(?:{_any(SHORT_NAMES)}) licen[cs]ed)|{_NEXT})(?= )"
)

# SPDX identifiers in lower case: those without a version, and the shapes of all others.
UNVERSIONED = (
    "mit|mit-0|mit-cmu|isc|0bsd|zlib|unlicense|wtfpl|postgresql|ncsa|curl|openssl|x11|hpnd|json|ruby|vim|beerware|libpng|"
    "libtiff|ftl|ijg|icu|info-zip|ms-pl|ms-rl|sleepycat|tcl|w3c|fsfap|blessing|cecill-b|cecill-c"
)
IDENTIFIER = (
    rf"(?:{UNVERSIONED}|bsd-[1-4]-clause(?:-[a-z0-9]+){{0,6}}|"
    r"[a-z][a-z0-9]*(?:-[a-z]+){0,4}-[0-9]+(?:\.[0-9]+[a-z]?){1,3}(?:-[a-z0-9]+){0,6})\+?(?![a-z0-9-])"
)
TAG = (
    r"(?<![a-z0-9])(?:spdx-license-identifier|licen[cs]e)[\"']?[ \t]*[:=][ \t\"'(]*" + IDENTIFIER
    + rf"(?:[ \t)]+(?:or|and)[ \t(]+{IDENTIFIER}|[ \t)]+with[ \t]+[a-z0-9.-]+)*+"
)
IN_TAG = rf"(?:[:=][ \t\"'(]*|[ \t)](?:or|and)[ \t(]+)({IDENTIFIER})"
TAG_SURE = 0.98


def _gate() -> str:
    """A pattern found in every text that holds a notice, whatever stands between its words.

    Short names are sought behind ``UNDER`` only: their other forms hold
    `licensed` or follow another notice.
    """
    words = {word for _, keywords, _ in TEXTS + NAMES for word in keywords.split("|") if not re.search("licen[sc]e", word)}
    short = "|".join(sorted({keyword.strip() for _, keyword, _ in SHORT_NAMES}))
    found = "|".join([*sorted(words), f"{UNDER}(?:{short})"]).replace(" ", "[^0-9a-z]+")
    return f"(?i)licen[sc]e|(?<![0-9a-z])(?:{found})"


#: A text without a match holds no notice.
KEYWORDS = _gate()
#: Every notice holds one of these; they are quicker to look for.
HINTS = ("licen", "gpl", "apache", "bsd", "cc", "wtfpl", "permission", "redistribution", "unencumbered", "commons", "domain", "under")


def _plain(lowered: F.Column) -> F.Column:
    """Words between single blanks, with one at either end."""
    return F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(lowered, F.lit(f"({LETTER_WORD})")), " "), F.lit(" "))


def _tag_labels(tags: F.Column) -> F.Column:
    """The labels of all identifiers in SPDX tags; rules don't tell the versions of some licenses apart, nor do these."""

    def label(identifier: F.Column) -> F.Column:
        bare = F.regexp_replace(identifier, r"(?:\+|-only|-or-later|-with-.*)$", "")
        return F.regexp_replace(bare, r"^(cc-by[a-z-]*|gfdl|cddl|eupl|odbl)-[0-9].*$", "$1")

    return F.transform(F.flatten(F.transform(tags, lambda tag: F.regexp_extract_all(tag, F.lit(IN_TAG), F.lit(1)))), label)


def _first(cases) -> F.Column:
    """The value of the first case whose condition holds."""
    (condition, value), *others = cases
    chosen = F.when(condition, F.lit(value))
    for condition, value in others:
        chosen = chosen.when(condition, F.lit(value))
    return chosen


def _label(match: F.Column) -> F.Column:
    """The license that a match names: its last words are the name, unless it is a license text."""
    texts = [(match.rlike(rf"(?s)^ (?:{pattern})\z"), label) for label, _, pattern in TEXTS]
    names = [(match.rlike(rf" (?:{pattern})\z"), label) for label, _, pattern in NAMES]
    return _first(texts + names + [(match.rlike(rf" (?:{pattern})(?: licen[cs]ed)?\z"), label) for label, _, pattern in SHORT_NAMES])


def _sure(match: F.Column) -> F.Column:
    """How sure a match is, by its introduction."""
    introduced = [(match.rlike(f"^ (?:{pattern})"), sure) for pattern, sure in (*INTRODUCED, MENTIONED)]
    short = match.rlike(rf"^ (?:(?:or|and) .*|(?:{_any(SHORT_NAMES)}) licen[cs]ed)\z")
    return _first([(match.rlike(rf"(?s)^ (?:{_any(TEXTS)})\z"), WHOLE_TEXT), *introduced, (short, MENTIONED[1]), (F.lit(True), BARE)])


def _marked(pattern: str) -> F.Column:
    """The words of a text, those around each match of ``pattern`` marked."""
    return F.split(F.regexp_replace("_plain_words", pattern, "\x01$0\x02"), " ")


def _intervals(pattern: str) -> F.Column:
    """(words, first, end) of each match of ``pattern``, which starts with a blank; words count from 0, ``end`` is the one after."""
    # The text starts with a blank too, so that the mark before word k stands in part k, and the mark behind it in part k + 1.
    at = lambda mark: F.array_compact(F.transform("_parts", lambda part, k: F.when(F.contains(part, F.lit(mark)), k.cast("long"))))
    found = F.regexp_extract_all("_plain_words", F.lit(pattern), F.lit(0))
    return F.zip_with(found, F.arrays_zip(at("\x01").alias("first"), at("\x02").alias("end")), lambda words, place: F.struct(words.alias("words"), place["first"].alias("first"), place["end"].alias("end")))


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``places``, ``notices`` and ``licenses``.

    ``places``: (label, word) of each basic phrase, words counted from 0.
    ``notices``: (label, sure, first, end) of each match of the rules, from its
    first word to the one after its last.
    ``licenses``: the different ``labels`` of notices and SPDX tags, and
    ``doubt``, the chance that none of them holds.
    """
    lowered = F.translate(F.col(text), UPPER, UPPER.lower())
    hinted = reduce(or_, (F.contains(F.col("_lower"), F.lit(hint)) for hint in HINTS))
    held = (
        docs.withColumn("n_words", F.coalesce(F.regexp_count(text, F.lit(LETTER_WORD)), F.lit(0)).cast("long"))
        .withColumn("_lower", F.lower(text))
        .withColumn("_plain_words", F.when(hinted & F.col(text).rlike(KEYWORDS), _plain(lowered)))
        .drop("_lower")
    )
    tagged = F.contains(F.col("_plain_words"), F.lit(" license")) | F.contains(F.col("_plain_words"), F.lit(" licence"))
    tags = F.when(tagged, F.regexp_extract_all(lowered, F.lit(TAG), F.lit(0))).otherwise(F.array().cast("array<string>"))
    known = F.col("_plain_words").isNotNull()

    def places(phrase: str, label: str) -> F.Column:
        starts = F.transform(_marked(f" {phrase}(?= )"), lambda part, k: F.when(F.contains(part, F.lit("\x01")), F.struct(F.lit(label).alias("label"), k.cast("long").alias("word"))))
        return F.array_compact(starts)

    notices = F.transform(_intervals(SIGNATURES), lambda m: F.struct(_label(m["words"]).alias("label"), _sure(m["words"]).alias("sure"), m["first"].alias("first"), m["end"].alias("end")))
    held = (
        held.withColumn("_tag_labels", _tag_labels(tags)).withColumn("_parts", F.when(known, _marked(SIGNATURES)))
        .withColumn("places", F.when(known, F.flatten(F.array(*(places(*item) for item in BASE.items())))))
        .withColumn("notices", F.when(known, notices))
        .withColumn("_labels", F.array_distinct(F.concat("_tag_labels", "notices.label")))
    )
    versioned = lambda label: F.exists("_labels", lambda other: F.regexp_like(F.substring_index(other, "-", -1), F.lit("^[0-9]")) & (F.concat(label, F.lit("-"), F.substring_index(other, "-", -1)) == other))
    doubt = F.aggregate("notices.sure", F.pow(F.lit(1 - TAG_SURE), F.size("_tag_labels")), lambda left, sure: left * (1 - sure))
    licenses = F.struct(F.filter("_labels", lambda label: ~versioned(label)).alias("labels"), doubt.alias("doubt"))
    return held.withColumn("licenses", F.when(known, licenses)).drop("_plain_words", "_parts", "_tag_labels", "_labels")


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Under which licenses do documents say they stand?"""
    found = find_licenses(table(spark, location, "documents").select("doc_id", "text"))
    none = F.array().cast("array<string>")
    base = F.coalesce("places.label", none)
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        named(base).alias("base_labels"), named(F.concat(base, F.coalesce("licenses.labels", none))).alias("labels"),
        F.coalesce(1 - F.col("licenses.doubt"), F.lit(0.0)).alias("score"),
    )
