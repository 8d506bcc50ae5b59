"""Landed responses: deduplication, success classification and page counting.

A response is identified by (account_id, endpoint, run_date, seq); the landing
may write a response twice, and copies are identical. Paged feeds (catalogue
and prices) are read page after page until a page fails, a page is missing, or
a page carries no next-page token. Suggestion and tariff batches stand alone.

The page bound of a feed is computed with aggregates and one anti join on
(feed, seq) rather than a window over the whole feed, so a single account with
a huge catalogue does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide import schemas
from pricetide.functions.columns import local_midnight

RESPONSE_KEY = ["account_id", "endpoint", "run_date", "seq"]
FEED_KEY = ["account_id", "endpoint", "run_date"]
PAGED_ENDPOINTS = ("mappings", "offers")
BATCH_ENDPOINTS = ("suggestions", "tariffs")
SNAPSHOT_ENDPOINTS = PAGED_ENDPOINTS + BATCH_ENDPOINTS


# Python's and JavaScript's idea of JSON: text in double quotes only. Keys may repeat; the last one counts.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of the body"


def envelope(body: Column) -> Column:
    """Status and paging of a response body, without its items."""
    return F.from_json(body, schemas.ENVELOPE_STATUS, JSON_OPTIONS)


def whole_json(body: Column) -> Column:
    """Whether the whole text is one JSON value.

    It is read as the first of two list elements, so text after the value, or a
    second value, is an error too.
    """
    elements = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')), "array<string>", JSON_OPTIONS)
    return F.coalesce((F.size(elements) == 2) & (elements[1] == _END), F.lit(False))


def response_cause(http_status: Column, body: Column, env: Column) -> Column:
    """Outcome of one response: ok, transport, http_error, bad_body or error_status.

    `env` is the `envelope` of `body`. A field counts as present when it parsed
    to a value; only when it did not is the body scanned for the key itself (a
    JSON null value is still a present key).
    """
    keys = F.json_object_keys(body)
    has_status = F.when(env["status"].isNotNull(), F.lit(True)).otherwise(
        F.coalesce(F.array_contains(keys, "status"), F.lit(False)))
    has_result = F.when(env["result"].isNotNull(), F.lit(True)).otherwise(
        F.coalesce(F.array_contains(keys, "result"), F.lit(False)))
    is_error = F.coalesce(env["status"] == F.lit("ERROR"), F.lit(False))
    return (F.when(http_status.isNull(), F.lit("transport"))
            .when(http_status >= 400, F.lit("http_error"))
            .when(~has_status | ~whole_json(body), F.lit("bad_body"))
            .when(is_error, F.lit("error_status"))
            .when(~has_result, F.lit("bad_body"))
            .otherwise(F.lit("ok")))


def next_page_token(ok: Column, env: Column) -> Column:
    """`result.paging.nextPageToken` of a successful page when it is a non-empty string."""
    token = F.try_variant_get(F.try_parse_json(env["result"]["paging"]), "$.nextPageToken", "variant")
    text = F.try_variant_get(token, "$", "string")
    return F.when(ok & (F.schema_of_variant(token) == "STRING") & (F.length(text) > 0), text)


def with_outcome(responses: DataFrame) -> DataFrame:
    """`responses` with cause, ok, status and next_page_token; copies are kept."""
    df = responses.withColumn("env", envelope(F.col("body")))
    df = df.withColumn("cause", response_cause(F.col("http_status"), F.col("body"), F.col("env")))
    return df.withColumn("ok", F.col("cause") == "ok").withColumns({
        "status": F.col("env.status"), "next_page_token": next_page_token(F.col("ok"), F.col("env"))}).drop("env")


def response_status(responses: DataFrame) -> DataFrame:
    """Every landed row with its outcome, without the body.

    Columns: the response key, http_status, cause, ok, status,
    next_page_token, fetched_at, landed_at. Copies are kept.
    """
    return with_outcome(responses).select(*RESPONSE_KEY, "http_status", "cause", "ok", "status", "next_page_token",
                                          "fetched_at", "landed_at")


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per response key; copies are identical, so any copy is kept."""
    return responses.dropDuplicates(RESPONSE_KEY)


def successful_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response with ok, envelope status and next-page token."""
    st = response_status(responses).dropDuplicates(RESPONSE_KEY)
    return st.select("account_id", "endpoint", "run_date", "seq", "http_status", "ok", "status",
                     "next_page_token")


def feed_bounds(status_rows: DataFrame) -> DataFrame:
    """Per paged feed (account_id, endpoint, run_date): pages with seq < bound count.

    bound = min(first failed seq, first missing seq, first seq without a
    next-page token + 1). Also returns the pieces: first_failed, first_missing,
    last_page (first page without a token), and landed (distinct seqs).
    Takes rows of `response_status` (copies allowed).
    """
    st = status_rows.where(F.col("endpoint").isin(*PAGED_ENDPOINTS) & (F.col("seq") >= 0))
    # One row per landed page (copies folded); the three uses below share its shuffle.
    pages = st.groupBy(*FEED_KEY, "seq").agg(
        F.max(~F.col("ok")).alias("failed"),
        F.max(F.col("ok") & F.col("next_page_token").isNull()).alias("last"))
    stats = pages.groupBy(*FEED_KEY).agg(
        F.min(F.when(F.col("failed"), F.col("seq"))).alias("first_failed"),
        F.min(F.when(F.col("last"), F.col("seq"))).alias("last_page"),
        F.min("seq").alias("min_seq"),
    )
    present = pages.select(*FEED_KEY, "seq")
    has_next = present.select(*FEED_KEY, (F.col("seq") - 1).alias("seq"))
    gap_starts = present.join(has_next, FEED_KEY + ["seq"], "left_anti")
    gaps = gap_starts.groupBy(*FEED_KEY).agg((F.min("seq") + 1).alias("gap_at"))
    b = stats.join(gaps, FEED_KEY, "left")
    first_missing = F.when(F.col("min_seq") > 0, F.lit(0)).otherwise(F.col("gap_at"))
    return b.select(
        *FEED_KEY, "first_failed", "last_page", first_missing.alias("first_missing"),
        F.least(F.col("first_failed"), first_missing, F.col("last_page") + 1).alias("bound"))


def feed_pages(status_rows: DataFrame) -> DataFrame:
    """Responses that feed the snapshot: (account_id, endpoint, run_date, seq).

    Paged feeds keep their pages below the feed bound; batches count when they
    succeeded; other endpoints never count.
    """
    dedup = status_rows.where(F.col("ok") & F.col("endpoint").isin(*SNAPSHOT_ENDPOINTS)) \
        .select(*RESPONSE_KEY).distinct()
    bounds = feed_bounds(status_rows).select(*FEED_KEY, "bound")
    paged = dedup.where(F.col("endpoint").isin(*PAGED_ENDPOINTS)).join(bounds, FEED_KEY) \
        .where(F.col("seq") < F.col("bound")).select(*RESPONSE_KEY)
    batches = dedup.where(F.col("endpoint").isin(*BATCH_ENDPOINTS))
    return paged.unionByName(batches)


def late_flag(run_date: Column, landed_at: Column) -> Column:
    """True when a response landed after its run's market-time day was over."""
    return landed_at >= local_midnight(F.date_add(run_date, 1))


def late_landed_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses that landed after the end of their run date (market time)."""
    df = responses.select(*RESPONSE_KEY, "fetched_at", "landed_at") \
        .where(late_flag(F.col("run_date"), F.col("landed_at"))).dropDuplicates(RESPONSE_KEY)
    micros = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return df.withColumn("lateness_s", F.floor(micros / F.lit(1_000_000)).cast("long"))


def feed_health(responses: DataFrame) -> DataFrame:
    """Per (endpoint, run_date): landed rows, distinct responses split by outcome, late ones."""
    st = response_status(responses).withColumn("late", late_flag(F.col("run_date"), F.col("landed_at")))
    # Copies are identical, so cause and late are constant per key; grouping on
    # them keeps a hash aggregate (no string aggregation buffer).
    per_key = st.groupBy(*RESPONSE_KEY, "cause", "late").agg(F.count(F.lit(1)).alias("copies"))

    def n(cause):
        return F.count(F.when(F.col("cause") == cause, 1))

    return per_key.groupBy("endpoint", "run_date").agg(
        F.sum("copies").cast("long").alias("landed"),
        F.count(F.lit(1)).alias("distinct"),
        n("ok").alias("ok"), n("transport").alias("transport"), n("http_error").alias("http_error"),
        n("bad_body").alias("bad_body"), n("error_status").alias("error_status"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )


def page_chain_breaks(status_rows: DataFrame) -> DataFrame:
    """Paged feeds that stopped before a page without a next-page token.

    break_seq is the first seq not counted; cause is 'failed' when that page
    landed and failed, else 'missing'; counted pages; ignored distinct landed
    seqs above the break.
    """
    b = feed_bounds(status_rows)
    broken = b.where(~F.coalesce(F.col("bound") == F.col("last_page") + 1, F.lit(False)))
    present = status_rows.where(F.col("endpoint").isin(*PAGED_ENDPOINTS)).select(*FEED_KEY, "seq").distinct()
    ignored = present.join(broken.select(*FEED_KEY, "bound"), FEED_KEY) \
        .where(F.col("seq") > F.col("bound")).groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("ignored"))
    out = broken.join(ignored, FEED_KEY, "left")
    cause = F.when(F.coalesce(F.col("first_failed") == F.col("bound"), F.lit(False)), F.lit("failed")) \
        .otherwise(F.lit("missing"))
    return out.select(
        *FEED_KEY, F.col("bound").cast("int").alias("break_seq"), cause.alias("cause"),
        F.col("bound").cast("long").alias("counted"),
        F.coalesce(F.col("ignored"), F.lit(0)).cast("long").alias("ignored"))
