"""Landed API responses as typed rows, and the item rows of the four feeds.

`typed_responses` reads every JSON body: its outcome, next-page token and item
list become columns. `land_responses` keeps such rows in a table, so that later
jobs read columns and never see JSON again. The feeds work on typed rows from
either place: they keep the pages that count (paged feeds: below the feed bound;
batches: every success) and explode the lists with their positions. Copies of a
landed response yield identical items; item-level outputs drop them by their
key, and the per-product aggregations drop them inside the shuffle they need
anyway.

The feed bound table has one row per (account, endpoint, run date); adaptive
execution broadcasts it when it is small, otherwise it is a regular join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import schemas
from pricetide.functions.columns import item_order, vat_code, vat_rate
from pricetide.operators.responses import RESPONSE_KEY, SNAPSHOT_ENDPOINTS, feed_bounds, with_outcome
from pricetide.sources.sinks import if_written

RUN_KEY = ["account_id", "run_date"]


def _typed_offer(offer: Column) -> Column:
    sku, price = offer["marketSku"], offer["price"]
    valid = F.coalesce(sku.isNotNull() & (sku != 0) & (F.size(price) > 0), F.lit(False))
    raw_vat = price.getItem("vat")
    code = vat_code(raw_vat)
    unknown = valid & raw_vat.isNotNull() & (code.isNull() | vat_rate(code).isNull())
    return F.struct(sku.alias("product_id"), valid.alias("valid"),
                    price.getItem("value").try_cast("double").alias("price"),
                    price.getItem("discountBase").try_cast("double").alias("old_price"),
                    code.alias("vat_code"), unknown.alias("unknown_vat"))


# Per endpoint: the typed column, the envelope and list field it comes from, and how an element is read.
_LISTS = {
    "mappings": ("entries", schemas.MAPPINGS_ENVELOPE, "offerMappingEntries", lambda e: F.struct(
        e["mapping"]["marketSku"].alias("product_id"), e["offer"]["shopSku"].alias("offer_id"))),
    "offers": ("offers", schemas.OFFERS_ENVELOPE, "offers", _typed_offer),
    "suggestions": ("suggestions", schemas.SUGGESTIONS_ENVELOPE, "offers", lambda o: F.struct(
        o["marketSku"].alias("product_id"), o["priceSuggestion"].alias("items"))),
    "tariffs": ("tariffs", schemas.TARIFFS_ENVELOPE, "shopSkus", lambda o: F.struct(
        o["marketSku"].alias("product_id"), o["shopSku"].alias("offer_id"), o["tariffs"].alias("items"))),
}


def typed_responses(responses: DataFrame) -> DataFrame:
    """Landed rows with the columns of `schemas.PARSED_RESPONSES`; copies are kept.

    A list is null for failed responses, other endpoints and where the result
    has none. Columns that are not asked for are not parsed.
    """
    lists = {name: F.when(F.col("ok") & (F.col("endpoint") == endpoint),
                          F.transform(F.from_json("body", env)["result"][field], read))
             for endpoint, (name, env, field, read) in _LISTS.items()}
    return with_outcome(responses).withColumns(lists).select(*schemas.PARSED_RESPONSES.names)


def read_parsed(spark: SparkSession, path: str) -> DataFrame:
    """The table that `land_responses` keeps at `path`."""
    return spark.read.schema(schemas.PARSED_RESPONSES).parquet(path).select(*schemas.PARSED_RESPONSES.names)


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Add the responses that the table at `path` lacks, each once; returns the table.

    The table is partitioned by run date and endpoint, and only partitions that
    `responses` touch are compared. Of copies, the landing time of the first is
    kept. A run that stopped half-way is completed by the next one.
    """
    spark = responses.sparkSession
    new = responses
    if (table := if_written(read_parsed, spark, path)) is not None:
        days = [r.run_date for r in responses.select("run_date").distinct().collect()]
        new = new.join(table.where(F.col("run_date").isin(days)).select(*RESPONSE_KEY), RESPONSE_KEY, "left_anti")
    others = [c for c in schemas.PARSED_RESPONSES.names if c not in (*RESPONSE_KEY, "landed_at")]
    once = typed_responses(new).groupBy(*RESPONSE_KEY).agg(
        F.min("landed_at").alias("landed_at"), F.first(F.struct(*others)).alias("r")).select(*RESPONSE_KEY, "landed_at", "r.*")
    once.hint("rebalance", "run_date", "endpoint").write.mode("append").partitionBy("run_date", "endpoint").parquet(path)
    return read_parsed(spark, path)


def without_vat_flag(parsed: DataFrame) -> DataFrame:
    """Parsed responses as other jobs read them: offers hold what was sent, without the mark of unknown VAT codes."""
    sent = [f.name for f in schemas.PARSED_RESPONSES["offers"].dataType.elementType if f.name != "unknown_vat"]
    offers = F.transform("offers", lambda o: F.struct(*[o[name].alias(name) for name in sent]))
    return parsed.withColumn("offers", offers).drop("landed_at")


def counted_lists(typed: DataFrame, endpoint: str, bounds: DataFrame | None = None) -> DataFrame:
    """Successful responses of `endpoint` that count, with their item list as `items`.

    For paged endpoints `bounds` (from `feed_bounds`) limits the pages.
    """
    df = typed.where((F.col("endpoint") == endpoint) & F.col("ok"))
    if bounds is not None:
        b = bounds.where(F.col("endpoint") == endpoint).select(*RUN_KEY, "bound")
        # Only page keys meet the bounds by account; the item lists are dealt by page.
        counted = df.select(*RUN_KEY, "seq").join(b, RUN_KEY).where(F.col("seq") < F.col("bound"))
        df = df.join(counted.drop("bound"), [*RUN_KEY, "seq"], "left_semi")
    return df.select(*RUN_KEY, "seq", F.col(_LISTS[endpoint][0]).alias("items"))


def mapping_items(typed: DataFrame, bounds: DataFrame) -> DataFrame:
    """Catalogue entries of counted pages, copies included.

    Columns: account_id, run_date, seq, pos, ord, product_id (null when the
    entry has no mapping or marketSku), offer_id (shopSku as sent).
    """
    e = counted_lists(typed, "mappings", bounds).select(*RUN_KEY, "seq", F.posexplode("items").alias("pos", "e"))
    return e.select(*RUN_KEY, "seq", "pos", item_order(F.col("seq"), F.col("pos")).alias("ord"), "e.product_id", "e.offer_id")


def offer_items(typed: DataFrame, bounds: DataFrame) -> DataFrame:
    """Price offers of counted pages, copies included.

    valid: marketSku non-null and non-zero and `price` an object with at least
    one key (a null value still counts as a key). vat_rate is null when the
    offer is not valid or its code is unknown; unknown_vat flags a valid offer
    whose code is present but not a known one.
    """
    o = counted_lists(typed, "offers", bounds).select(*RUN_KEY, "seq", F.posexplode("items").alias("pos", "o"))
    rate = F.when(F.col("o.valid") & ~F.col("o.unknown_vat"), vat_rate(F.col("o.vat_code")))
    return o.select(*RUN_KEY, "seq", "pos", item_order(F.col("seq"), F.col("pos")).alias("ord"), "o.*",
                    rate.alias("vat_rate"))


def buybox_items(typed: DataFrame) -> DataFrame:
    """Priced BUYBOX suggestions (exact case) of successful batches, copies included."""
    o = counted_lists(typed, "suggestions").select(*RUN_KEY, "seq", F.posexplode("items").alias("pos", "o")) \
        .where((F.col("o.product_id") != 0) & (F.size("o.items") > 0))
    s = o.select(*RUN_KEY, "seq", "pos", "o.product_id", F.posexplode("o.items").alias("sub_pos", "s"))
    s = s.where((F.col("s.type") == "BUYBOX") & F.col("s.price").isNotNull())
    return s.select(*RUN_KEY, "seq", "pos", "sub_pos",
                    item_order(F.col("seq"), F.col("pos"), F.col("sub_pos")).alias("ord"),
                    "product_id", F.col("s.price").alias("recommended_price"))


def tariff_items(typed: DataFrame) -> DataFrame:
    """Tariffs of valid shop-SKU entries of successful batches, copies included.

    An entry is valid with a non-empty shopSku, a non-null non-zero marketSku
    and a non-empty tariff list. Every tariff type is kept.
    """
    o = counted_lists(typed, "tariffs").select(*RUN_KEY, "seq", F.posexplode("items").alias("pos", "o")) \
        .where((F.length("o.offer_id") > 0) & (F.col("o.product_id") != 0) & (F.size("o.items") > 0))
    t = o.select(*RUN_KEY, "seq", "pos", "o.product_id", "o.offer_id", F.posexplode("o.items").alias("sub_pos", "t"))
    return t.select(*RUN_KEY, "seq", "pos", "sub_pos",
                    item_order(F.col("seq"), F.col("pos"), F.col("sub_pos")).alias("ord"), "product_id", "offer_id", "t.*")


class Feeds:
    """The flattened feeds of some responses and their per-product reductions.

    Takes landed responses, whose bodies are then parsed wherever a feed is
    read, or rows that are parsed already (`read_parsed`, or staged rows of
    `typed_responses`). Jobs with several actions should give parsed rows. The
    reductions are built once per instance, so a snapshot and the issues of
    the same run share one plan.
    """

    def __init__(self, responses: DataFrame):
        from pricetide.operators import enrich

        self._enrich = enrich
        self.typed = typed_responses(responses) if "body" in responses.columns else responses
        self.status = self.typed.where(F.col("endpoint").isin(*SNAPSHOT_ENDPOINTS)) \
            .select(*RESPONSE_KEY, "ok", "next_page_token")
        self.bounds = feed_bounds(self.status)
        self.catalog_groups = enrich.catalog_groups(self.mappings())
        self.prices = enrich.latest_prices(self.offers())

    def mappings(self) -> DataFrame:
        return mapping_items(self.typed, self.bounds)

    def offers(self) -> DataFrame:
        return offer_items(self.typed, self.bounds)

    def buybox(self) -> DataFrame:
        return buybox_items(self.typed)

    def tariffs(self) -> DataFrame:
        return tariff_items(self.typed)

    def catalog(self) -> DataFrame:
        return self._enrich.account_catalog(None, self.catalog_groups)

    def rejected(self) -> DataFrame:
        return self._enrich.rejected_runs(self.catalog_groups, self.prices)
