"""Text quality rules with cutoffs whose false rejections are bounded.

Counts of symbols, repeated lines and repeated phrases give three rates per
document. For every language and rate, labelled good texts show how many a
cutoff would wrongly reject, and an exact binomial test tells whether the true
share is below the limit. Cutoffs are tested from the loosest to the strictest
and only until the first failure, so the order needs no correction; the error
probability is divided among all languages and rates. Of the cutoffs that
passed, the one that best tells bad texts from good ones is used. A language
with too few labelled texts gets no cutoff and loses nothing.

All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.session import staged

RATES = ("symbol_rate", "line_rate", "phrase_rate")
LEVELS = 20  # cutoffs are multiples of 1 / LEVELS
FALSE_REJECTIONS = 0.02  # of the good texts of a language, over all rates together
ERROR_PROBABILITY = 0.05

SPACE = " \t\n\x0b\f\r"


def text_counts(docs: DataFrame) -> DataFrame:
    """`docs` (with text) and the counts of each whole text; a null text counts as empty.

    n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines
    (those equal to an earlier line) and n_repeat_words (words inside 3-word
    phrases that occur at least twice in the text).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = lambda c: F.size(c).cast("long")
    out = docs.withColumn("_words", F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")) \
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0))
    out = out.select(
        *docs.columns, size("_words").alias("n_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        size("_lines").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    # Phrases by hash, each with its place; equal ones stand side by side after sorting.
    h = F.col("_hashes")
    later = lambda c, n: F.slice(c, n + 1, F.greatest(F.size(c) - n, F.lit(0)))
    phrases = F.zip_with(F.zip_with(h, later(h, 1), lambda a, b: F.xxhash64(a, b)), later(h, 2),
                         lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    out = out.withColumn("_phrases", F.slice(phrases, 1, F.greatest(F.size(h) - 2, F.lit(0)))).drop("_hashes")
    placed = F.transform("_phrases", lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_phrases")) < F.size("_phrases"), F.sort_array(placed)))
    s = F.col("_sorted")
    after = F.zip_with(s, later(s, 1), lambda a, b: F.when(a["p"] == b["p"], F.array(a["i"], b["i"])))
    out = out.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.filter(after, lambda x: x.isNotNull())))))
    p = F.col("_places")
    # Each repeated phrase covers three words, less where the next one starts earlier.
    covered = F.aggregate(F.zip_with(p, later(p, 1), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))),
                          F.lit(0), lambda total, n: total + n)
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")) \
        .drop("_words", "_lines", "_phrases", "_sorted", "_places")


def rates(counts: DataFrame) -> DataFrame:
    """`counts` with symbols per character and the shares of repeated lines and of repeated words."""
    share = lambda part, whole: F.coalesce(F.least(F.try_divide(part, whole), F.lit(1.0)), F.lit(0.0))
    return counts.withColumns({"symbol_rate": share(F.col("n_symbols"), F.col("word_chars")),
                               "line_rate": share(F.col("n_dup_lines"), F.col("n_lines")),
                               "phrase_rate": share(F.col("n_repeat_words"), F.col("n_words"))})


def at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most `k` hits in `n` draws with probability `p`, summed exactly in logarithms."""
    start = n * F.log(F.lit(1 - p))
    add = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))
    steps = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))

    def step(state, i):
        term = state["term"] + F.log((n - i + 1) / i * (p / (1 - p)))
        return F.struct(term.alias("term"), add(state["total"], term).alias("total"))

    return F.exp(F.aggregate(steps, F.struct(start.alias("term"), start.alias("total")), step, lambda s: s["total"]))


def cutoffs(labelled: DataFrame, limit: float = FALSE_REJECTIONS, error: float = ERROR_PROBABILITY) -> DataFrame:
    """A row per stratum with its cutoff for each rate; null where none is sure enough.

    `labelled` has stratum, quality (1 good, 0 bad) and the rates. A text is
    rejected if a rate is above its cutoff.
    """
    rows = labelled.select("stratum", "quality", F.explode(F.create_map(
        *[x for r in RATES for x in (F.lit(r), F.col(r))])).alias("rate", "value"))
    # A text of level n is above the cutoffs 0 to n - 1, each as a share of LEVELS.
    levels = rows.groupBy("stratum", "rate", F.ceil(F.col("value") * LEVELS).cast("int").alias("level")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    filled = levels.select("stratum", "rate").distinct().withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))).join(levels, ["stratum", "rate", "level"], "full") \
        .fillna(0, ["good", "bad"])
    group = Window.partitionBy("stratum", "rate")  # LEVELS + 1 rows
    looser = group.orderBy(F.desc("level"))
    tested = filled.select("stratum", "rate", "level", *[f(c).over(w).alias(f"{c}_{name}") for c in ("good", "bad")
                                                         for f, w, name in ((F.sum, looser, "lost"), (F.sum, group, "all"))])
    share = limit / len(RATES)
    strata = tested.select("stratum", "rate").distinct().groupBy().agg(F.count("*").alias("tests"))  # one row
    tested = tested.where("level > 0").join(F.broadcast(strata), F.lit(True))
    sure = F.when(F.col("good_lost") < F.col("good_all") * share,
                  at_most(F.col("good_lost"), F.col("good_all"), share) <= error / F.col("tests")).otherwise(False)
    gain = F.coalesce(F.try_divide("bad_lost", "bad_all"), F.lit(0.0)) - F.try_divide("good_lost", "good_all")
    passed = tested.withColumn("sure", sure).withColumn("sure", F.min("sure").over(looser)).where("sure") \
        .withColumn("gain", gain).where("gain > 0")
    best = passed.groupBy("stratum", "rate").agg(
        F.max_by((F.col("level") - 1) / LEVELS, F.struct("gain", "level")).alias("cutoff"))
    return best.groupBy("stratum").agg(*[F.max(F.when(F.col("rate") == r, F.col("cutoff"))).alias(f"{r}_cutoff")
                                         for r in RATES])


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, the counts, the rates, base_failed and kept for every row of `docs`.

    base_failed: fewer than 50 words, or over half of the words in repeated
    phrases. Null strata are one stratum. Labels with null ids or other values
    than 0 and 1 are left out; a document labelled twice counts once, as bad if
    any label says so.
    """
    chosen = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    counted = staged(rates(text_counts(chosen).drop("text")), "text-counts")
    marks = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    found = counted.withColumn("base_failed", (F.col("n_words") < 50)
                               | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    limits = cutoffs(found.where("NOT base_failed").join(marks, "doc_id"))
    above = [F.coalesce(F.col(r) > F.col(f"{r}_cutoff"), F.lit(False)) for r in RATES]
    return found.join(limits, "stratum", "left").withColumn(
        "kept", ~F.col("base_failed") & ~above[0] & ~above[1] & ~above[2])


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    return apply_rules(docs, spark.read.parquet(f"{base_dir}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *RATES)
