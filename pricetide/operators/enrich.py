"""Per-product reductions of the flattened feeds.

The catalogue keeps the first entry of each product; every enrichment keeps
the last value that was set. All reductions are keyed by (account_id,
run_date, product_id) and combine before the shuffle, so the many entries of a
placeholder product do not meet in one task. Landed copies of an item are
identical and cannot change which one is first or last; only the counts take
distinct ordering keys, and plans that leave the counts out do not pay for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.columns import last_set, order_pos, order_seq

PRODUCT_KEY = ["account_id", "run_date", "product_id"]
RUN_KEY = ["account_id", "run_date"]


def catalog_entries(mapping_items: DataFrame) -> DataFrame:
    """One row per catalogue entry of counted pages (copies removed)."""
    return mapping_items.dropDuplicates(["account_id", "run_date", "seq", "pos"]).select(
        "account_id", "run_date", "seq", "pos", "product_id", "offer_id")


def catalog_groups(mapping_items: DataFrame) -> DataFrame:
    """First entry per (account, run, product id), the null product id included as its own group.

    The null group carries the first entry without a product id, which
    withholds the account run; keeping it here lets one aggregation serve both
    the catalogue and that check.
    """
    agg = mapping_items.groupBy(*PRODUCT_KEY).agg(
        F.min("ord").alias("first_ord"),
        F.min_by("offer_id", "ord").alias("offer_id"),
        F.count_distinct("ord").alias("entries"),
    )
    return agg.select(*PRODUCT_KEY, "offer_id", order_seq(F.col("first_ord")).alias("first_seq"),
                      order_pos(F.col("first_ord")).alias("first_pos"), "entries", "first_ord")


def account_catalog(mapping_items: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """First entry per (account, run, product): offer_id, first_seq, first_pos, entries."""
    groups = catalog_groups(mapping_items) if groups is None else groups
    return groups.where(F.col("product_id").isNotNull())


def price_offers(offer_items: DataFrame) -> DataFrame:
    """One row per offer of counted price pages (copies removed)."""
    return offer_items.dropDuplicates(["account_id", "run_date", "seq", "pos"]).select(
        "account_id", "run_date", "seq", "pos", "product_id", "valid", "price", "old_price",
        "vat_code", "vat_rate")


def latest_prices(offer_items: DataFrame) -> DataFrame:
    """Per product: last non-null price and old price, rate of the last valid offer, offer count.

    first_unknown_vat is the ordering key of the product's first valid offer
    with an unknown VAT code (null when none); it withholds the account run.
    """
    return offer_items.where("valid").groupBy(*PRODUCT_KEY).agg(
        last_set(F.col("price"), F.col("ord")).alias("price"),
        last_set(F.col("old_price"), F.col("ord")).alias("old_price"),
        F.max_by("vat_rate", "ord").alias("vat"),
        F.count_distinct("ord").alias("offers"),
        F.min(F.when(F.col("unknown_vat"), F.col("ord"))).alias("first_unknown_vat"),
    )


def latest_buybox(buybox_items: DataFrame) -> DataFrame:
    """Per product: the price of the last priced BUYBOX suggestion."""
    return buybox_items.groupBy(*PRODUCT_KEY).agg(F.max_by("recommended_price", "ord").alias("recommended_price"))


# Tariff types copied into the price table and the measure taken from each.
TARIFF_MEASURES = [
    ("FEE", "percent", "sales_percent"),
    ("FULFILLMENT", "amount", "fbo_fulfillment_amount"),
    ("AGENCY_COMMISSION", "percent", "equering_cost"),
]


def latest_tariffs(tariff_items: DataFrame) -> DataFrame:
    """Per (product, shop SKU): the last non-null measure of each of the three tariff types."""
    types = [t for t, _, _ in TARIFF_MEASURES]
    aggs = [last_set(F.when(F.col("type") == t, F.col(m)), F.col("ord")).alias(out)
            for t, m, out in TARIFF_MEASURES]
    return tariff_items.where(F.col("type").isin(*types)).groupBy(*PRODUCT_KEY, "offer_id").agg(*aggs)


def rejected_runs(groups: DataFrame, prices: DataFrame) -> DataFrame:
    """Withheld account runs from `catalog_groups` and `latest_prices`, with the first offending entry.

    'invalid_catalog': a counted catalogue entry without a product id.
    'unknown_vat': a valid offer whose VAT code is not a known one.
    Columns: account_id, run_date, reason, seq, pos.
    """
    bad_cat = groups.where(F.col("product_id").isNull()) \
        .select(*RUN_KEY, F.col("first_ord").alias("ord"), F.lit("invalid_catalog").alias("reason"))
    bad_vat = prices.where(F.col("first_unknown_vat").isNotNull()).groupBy(*RUN_KEY) \
        .agg(F.min("first_unknown_vat").alias("ord")).withColumn("reason", F.lit("unknown_vat"))
    both = bad_cat.unionByName(bad_vat)
    return both.select(*RUN_KEY, "reason", order_seq(F.col("ord")).alias("seq"),
                       order_pos(F.col("ord")).alias("pos"))


def rejected_account_runs(mapping_items: DataFrame, offer_items: DataFrame) -> DataFrame:
    """Withheld account runs computed from the flattened catalogue and price items."""
    return rejected_runs(catalog_groups(mapping_items), latest_prices(offer_items))


def duplicate_catalog_products(mapping_items: DataFrame) -> DataFrame:
    """Products listed under several entries: the kept shop SKU and how many entries were dropped."""
    cat = account_catalog(mapping_items).where(F.col("entries") >= 2).drop("first_ord")
    entries = mapping_items.where(F.col("product_id").isNotNull()) \
        .dropDuplicates(["account_id", "run_date", "ord"])
    offers = entries.where(F.col("offer_id").isNotNull()).select(*PRODUCT_KEY, "offer_id").distinct() \
        .groupBy(*PRODUCT_KEY).agg(F.count(F.lit(1)).alias("distinct_offers"))
    out = cat.join(offers, PRODUCT_KEY, "left")
    return out.select(*PRODUCT_KEY, F.col("offer_id").alias("kept_offer_id"),
                      (F.col("entries") - 1).alias("dropped"),
                      F.coalesce(F.col("distinct_offers"), F.lit(0)).cast("long").alias("distinct_offers"))


def offers_outside_catalog(mapping_items: DataFrame, offer_items: DataFrame) -> DataFrame:
    """Valid offers of products missing from the account's catalogue that run."""
    prices = latest_prices(offer_items)
    cat = account_catalog(mapping_items).select(*PRODUCT_KEY)
    out = prices.join(cat, PRODUCT_KEY, "left_anti")
    return out.select(*PRODUCT_KEY, "offers", F.col("price").alias("last_price"))
