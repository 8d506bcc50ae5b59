"""Language of texts from several kinds of evidence, joined by Bayes' rule.

The text itself gives a likelihood per language from its letter triples. The
declared language, the address suffix and the host add theirs: how often each
declaration or suffix goes with each language is counted over all texts, and a
host's own distribution is smoothed towards its suffix's, and that one towards
the whole collection's. All counts are grouped aggregations.
"""

from __future__ import annotations

import functools
import pkgutil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.columns import with_python_columns
from pricetide.session import staged

BUCKETS = 1 << 15
# The letter model is fitted on at most so many texts of every declared language.
TEXTS_PER_LANGUAGE = 500
SURE = 0.5
# Neighbouring triples repeat each other's evidence: a text counts as so many independent ones at most.
INDEPENDENT_TRIPLES = 40.0
SMOOTHING = 5.0

# Bytes outside ASCII belong to letters; A-Z count as a-z, everything else separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def triples(text: str | None) -> np.ndarray:
    """Numbers of the text's letter triples, word borders included; none for a text without letters."""
    data = np.frombuffer(b" " + b" ".join((text or "").encode().translate(_LETTERS).split()) + b" ", dtype=np.uint8)
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64)
    x = data.astype(np.uint32)
    mixed = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA77)) ^ (x[2:] * np.uint32(0xC2B2AE3D))
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.int64)


@functools.lru_cache(maxsize=1)
def language_codes() -> dict[str, str]:
    """Every language code of ISO 639, with the shortest code of the same language."""
    entries = pkgutil.get_data(__package__, "languages.txt").decode().split()
    return {code: short or code for code, _, short in (e.partition("=") for e in entries)}


def fit_letters(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """(languages, log-probability of every triple in each) from the declared languages of a random sample.

    `texts` has text and declared. Languages are all known codes that are
    declared, however rarely. What a language's texts leave open is filled in
    from the triples of all languages: much with few texts, little with many.
    """
    declared = texts.where("declared RLIKE '^[a-z]{2,3}$'")
    known = language_codes()
    sizes = {r.declared: r["count"] for r in declared.groupBy("declared").count().collect() if r.declared in known}
    languages = sorted({known[code] for code in sizes})
    if not languages:
        return [], np.zeros((0, BUCKETS), dtype=np.float32)
    number = {code: languages.index(known[code]) for code in sizes}
    totals = np.bincount([number[code] for code in sizes], weights=list(sizes.values()))
    odds = F.create_map(*[F.lit(x) for code in sizes for x in (code, min(1.0, per_language / float(totals[number[code]])))])
    draw = F.pmod(F.xxhash64("text", "declared"), F.lit(1_000_003)) / 1_000_003.0
    sample = declared.where(F.col("declared").isin(list(sizes))).where(draw < F.element_at(odds, F.col("declared")))

    def count(batches):
        sums = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, name in zip(batch.column(0), batch.column(1).to_pylist()):
                sums[number[name]] += np.bincount(triples(text.as_py()), minlength=BUCKETS)
        language, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"language": language.astype(np.int32), "bucket": bucket.astype(np.int32),
                                          "n": sums[language, bucket]})

    sums = sample.select("text", "declared").mapInArrow(count, "language int, bucket int, n long") \
        .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((len(languages), BUCKETS))
    table[sums["language"].to_numpy(dtype=int), sums["bucket"].to_numpy(dtype=int)] = sums["n"].to_numpy(dtype=float)
    common = table.sum(axis=0) + 0.5
    table += (np.count_nonzero(table, axis=1)[:, None] + 1) * (common / common.sum())
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _log_shares(counts: Column, parent: Column) -> Column:
    """Log of the counts' shares, smoothed towards the distribution `parent` (in logs)."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.zip_with(counts, parent, lambda n, p: F.log((n + SMOOTHING * F.exp(p)) / (total + SMOOTHING)))


def identify(texts: DataFrame, languages: list[str], letters: np.ndarray) -> DataFrame:
    """`texts` without text, with language, probability and kept.

    `texts` has text and the evidence declared, suffix and host, each of which
    may be null and then says nothing. A text without letters has no language
    (null, probability 0) and is not kept, nor is one whose best language is
    less than `SURE`. Repeated rows count as often as they occur.
    """
    n = len(languages)
    if not n:
        return texts.drop("text").select("*", F.lit(None).cast("string").alias("language"),
                                         F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))
    shared = texts.sparkSession.sparkContext.broadcast(letters)

    def start():
        def likelihood(text):
            t = triples(text)
            if not len(t):
                return None
            total = shared.value[:, t].sum(axis=1, dtype=np.float64)
            return (total - total.max()) * min(1.0, INDEPENDENT_TRIPLES / len(t))
        return lambda rows: [[likelihood(t) for t in rows]]

    scored = with_python_columns(texts, "text", "likelihood array<double>", start).drop("text")
    best = F.array_position(F.col("likelihood"), F.array_max("likelihood")).cast("int") - 1
    scored = staged(scored.withColumn("best", best), "text-likelihoods")
    known = scored.where("best IS NOT NULL")

    def counts(name, *key):
        """Texts of every language per `key`, as a list in column `name`."""
        found = known.groupBy(*key, "best").agg(F.count("*").cast("double").alias("n")).groupBy(*key).agg(
            F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("found"))
        return found.select(*key, F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(
            F.try_element_at("found", i), F.lit(0.0))).alias(name))

    even = F.array_repeat(F.lit(-float(np.log(n))), n)
    overall = counts("all_counts").select(_log_shares(F.col("all_counts"), even).alias("overall"))  # one row
    seen = scored.crossJoin(F.broadcast(overall))

    # P(suffix's languages) and P(host's languages), each smoothed towards the wider one.
    suffixes = counts("suffix_counts", "suffix").where("suffix IS NOT NULL")
    hosts = counts("host_counts", "host").where("host IS NOT NULL")
    marks = counts("declared_counts", "declared").where("declared IS NOT NULL")
    seen = seen.join(suffixes, "suffix", "left").join(hosts, "host", "left").join(marks, "declared", "left")
    none = F.array_repeat(F.lit(0.0), n)
    seen = seen.withColumn("by_suffix", _log_shares(F.coalesce("suffix_counts", none), F.col("overall")))
    seen = seen.withColumn("prior", _log_shares(F.coalesce("host_counts", none), F.col("by_suffix")))
    # P(declared | language) differs from P(language | declared) by the language's overall share.
    says = F.zip_with(_log_shares(F.coalesce("declared_counts", none), F.col("overall")), F.col("overall"),
                      lambda a, b: a - b)
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    seen = seen.withColumn("posterior", add(add(F.col("likelihood"), F.col("prior")), says))
    top = F.array_max("posterior")
    mass = F.aggregate("posterior", F.lit(0.0), lambda s, x: s + F.exp(x - top))
    names = F.array(*map(F.lit, languages))
    return seen.select(*[c for c in texts.columns if c != "text"],
                       F.get(names, F.array_position("posterior", top).cast("int") - 1).alias("language"),
                       F.coalesce(1 / mass, F.lit(0.0)).alias("probability")) \
        .withColumn("kept", F.col("language").isNotNull() & (F.col("probability") >= SURE))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents' texts with their declared language and their source as host; they have no address."""
    return docs.select("doc_id", "text", F.nullif(F.lower(F.regexp_extract("lang", r"^\s*([A-Za-z]+)", 1)), F.lit("")).alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.col("source").cast("string").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Pages' texts without markup, with the language that the html tag declares, address suffix and host."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    plain = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    blank = lambda c: F.nullif(c, F.lit(""))
    return pages.select("page_id", plain.alias("text"),
                        blank(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1))).alias("declared"),
                        blank(F.regexp_extract(host, r"\.([^.]+)$", 1)).alias("suffix"), blank(host).alias("host"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document from its text, declared language and source."""
    texts = document_evidence(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return identify(texts, *fit_letters(texts)).select("doc_id", "language", "probability", "kept")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page from its text, html tag, address suffix and host."""
    texts = page_evidence(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return identify(texts, *fit_letters(texts)).select("page_id", "language", "probability", "kept", "declared", "host")
