"""License notices in running text, exact phrases and near misses alike.

A notice with up to k edits, cut into k + 1 parts, holds at least one part
unchanged. So the parts are looked up as plain strings, and only the text
around a hit is compared with the whole notice, with a bounded number of
errors. The result is the same as comparing every place.
"""

from __future__ import annotations

import functools

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.columns import with_python_columns

# Phrases whose exact places are counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Short notices that are also found with a few edits, with their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "licensed under the apache license": "apache",
    "licensed under the mit license": "mit",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# One edit is allowed for every so many characters of a notice.
CHARACTERS_PER_EDIT = 10

# Digits, a-z and all bytes outside ASCII belong to words; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


@functools.lru_cache(maxsize=1)
def _patterns() -> list[tuple[str, int, list[tuple[bytes, int]], regex.Pattern, str]]:
    """(notice, edits, its parts with their places, matcher, label) for every notice."""
    out = []
    for notice, label in NOTICES.items():
        edits = len(notice) // CHARACTERS_PER_EDIT
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        parts = [(notice[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        # The borders stand outside the edits, so the best match is sought among whole words only.
        matcher = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}(?= )".encode())
        out.append((notice, edits, parts, matcher, label))
    return out


def starts_of(phrase: bytes, words: bytes) -> list[int]:
    """Word numbers at which the phrase's words stand; `words` has one space around every word."""
    needle, out, at, number, counted = b" " + phrase + b" ", [], words.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        number += words.count(b" ", counted, at)
        counted = at
        out.append(number)
        at = words.find(needle, at + 1)
    return out


def _apart(found: list[tuple]) -> list[tuple]:
    """The matches (start, end, edits, label, text) that describe their places best, without overlaps.

    A notice that holds another one and more than its edits explain goes first;
    among the others the one with the fewest edits for its length does.
    """
    def held(f, g):
        return g[0] <= f[0] and f[1] <= g[1] and (g[1] - g[0]) - (f[1] - f[0]) > g[2]

    groups, reach = [], 0
    for f in sorted(found):
        if f[0] >= reach:
            groups.append([])
        groups[-1].append(f)
        reach = max(reach, f[1])
    out = []
    for group in groups:
        while group:
            best = min((f for f in group if not any(held(f, g) for g in group)),
                       key=lambda f: (f[2] / (f[1] - f[0]), f[0] - f[1], f[3]))
            out.append(best)
            group = [f for f in group if f[1] <= best[0] or f[0] >= best[1]]
    return out


def fuzzy_spans(words: bytes) -> list[tuple[str, str, int, int, int]]:
    """(label, matched text, first word, number of words, edits) of every notice found, without overlaps."""
    found = set()
    for notice, edits, parts, matcher, label in _patterns():
        windows = set()
        for part, place in parts:
            at = words.find(part)
            while at >= 0:
                windows.add(max(0, at - place - edits))
                at = words.find(part, at + 1)
        for start in windows:
            m = matcher.search(words, start, min(len(words), start + len(notice) + 3 * edits + 1))
            if m:
                found.add((m.start(), m.end(), sum(m.fuzzy_counts), label, m[0]))
    out, first, counted = [], -1, 0  # one space stands before every word
    for start, end, edits, label, text in sorted(_apart(list(found))):
        first += words.count(b" ", counted, start)
        counted = start
        out.append((label, text.decode("utf-8", "replace"), first, text.count(b" ") + 1, edits))
    return out


SCAN = ("n_words long, places array<struct<label:string,first:long>>, "
        "spans array<struct<label:string,text:string,first:long,words:long,edits:long>>")


def scan_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with n_words, the exact `places` of the phrases and the `spans` of notices with up to a few edits.

    The whole text is scanned; a null text counts as empty and has no places.
    Words are numbered from 0. Repeated rows give equal results.
    """
    def scan(value):
        words = (value or "").encode().translate(_WORD_BYTES).split()
        joined = b" " + b" ".join(words) + b" "
        places = [{"label": label, "first": n} for phrase, label in PHRASES.items()
                  for n in starts_of(phrase.encode(), joined)]
        spans = [dict(zip(("label", "text", "first", "words", "edits"), s)) for s in fuzzy_spans(joined)]
        return len(words), places, spans

    return with_python_columns(docs, text, SCAN, lambda: lambda texts: list(zip(*map(scan, texts))))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document: exact phrases, and those of near misses beside them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = scan_notices(docs)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, fuzzy = F.col("places.label"), F.col("spans.label")
    closeness = F.transform("spans", lambda s: 1 - s["edits"] / F.greatest(F.length(s["text"]), F.lit(1)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.first").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, fuzzy)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(closeness), F.lit(0.0))).alias("score"),
        "spans")
