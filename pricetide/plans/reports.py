"""Reports over the price history (the snapshots of every run date).

Each report is a function of a history DataFrame with the price table columns;
the `*_report` helpers at the bottom build the history from the landed tables.
All are grouped aggregations or joins on well-spread keys; the only windows
are over one account's dates or one product's dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.plans.snapshot import account_snapshots, chosen_accounts, issues_for, responses_of, run_dates
from pricetide.session import staged
from pricetide.sources.feeds import Feeds, typed_responses
from pricetide.sources.tables import Tables

AD = ["account_id", "date"]


def _nn(c):
    return F.count(F.col(c))


def account_run_coverage(history: DataFrame) -> DataFrame:
    """Per account and date: products and how many got each enrichment."""
    return history.groupBy(*AD).agg(
        F.count(F.lit(1)).alias("products"), _nn("price").alias("with_price"),
        _nn("old_price").alias("with_old_price"), _nn("vat").alias("with_vat"),
        _nn("recommended_price").alias("with_buybox"), _nn("sales_percent").alias("with_sales_percent"),
        _nn("fbo_fulfillment_amount").alias("with_fulfillment"), _nn("equering_cost").alias("with_equering"))


def vat_mix(history: DataFrame) -> DataFrame:
    """Per account, date and VAT rate (null included): products."""
    return history.groupBy(*AD, "vat").agg(F.count(F.lit(1)).alias("products"))


def fee_profile(history: DataFrame) -> DataFrame:
    """Per account and date: mean fees over products that have them, and priced products with a fee."""
    return history.groupBy(*AD).agg(
        F.avg("sales_percent").alias("avg_sales_percent"), F.avg("fbo_fulfillment_amount").alias("avg_fulfillment"),
        F.avg("equering_cost").alias("avg_equering"),
        F.count(F.when(F.col("price").isNotNull() & F.col("sales_percent").isNotNull(), 1)).alias("priced_with_fee"))


def buybox_gap(history: DataFrame) -> DataFrame:
    """Per account and date: products priced above, at or below the buy-box price, and the mean gap."""
    h = history.where(F.col("price").isNotNull() & F.col("recommended_price").isNotNull())
    p, r = F.col("price"), F.col("recommended_price")
    gap = F.when(r != 0, (p - r) / r * 100)
    return h.groupBy(*AD).agg(
        F.count(F.lit(1)).alias("compared"), F.count(F.when(p > r, 1)).alias("above"),
        F.count(F.when(p == r, 1)).alias("equal"), F.count(F.when(p < r, 1)).alias("below"),
        F.avg(gap).alias("mean_gap_pct"))


def product_proceeds(history: DataFrame) -> DataFrame:
    """What the seller keeps of each price after fees, at the current and at the buy-box price.

    A missing fee is unknown, not zero: fees and proceeds are then null.
    """
    def fees(price):
        return price * (F.col("sales_percent") + F.col("equering_cost")) / 100 + F.col("fbo_fulfillment_amount")

    price, buybox = F.col("price"), F.col("recommended_price")
    return history.where(price.isNotNull()).select(
        *AD, "product_id", "price", "recommended_price", fees(price).alias("fees"),
        (price - fees(price)).alias("proceeds"), (buybox - fees(buybox)).alias("buybox_proceeds"))


def sku_price_spread(history: DataFrame) -> DataFrame:
    """Per market SKU and date listed by two or more accounts: seller count and price spread."""
    h = history.where(F.col("product_id") != 0)
    g = h.groupBy("product_id", "date").agg(
        F.count(F.lit(1)).alias("sellers"), _nn("price").alias("priced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.avg("price").alias("avg_price"))
    return g.where(F.col("sellers") >= 2)


def suspicious_prices(history: DataFrame, factor: float = 5, min_peers: int = 3) -> DataFrame:
    """Prices more than `factor` times above or below the median of the other sellers' prices that day.

    A row's own price does not count. Leaving one price out moves the median by
    one place at most, so three prices from the middle of each product's day
    give the median for every row. They are found by counting equal prices first,
    which keeps a product that everybody sells from becoming one long list.
    """
    key = ["product_id", "date"]
    rows = staged(history.where("price IS NOT NULL AND product_id <> 0").select(*AD, "product_id", "offer_id", "price"), "prices")
    sellers = rows.groupBy(*key).agg(F.count("*").alias("sellers")).where(F.col("sellers") > max(min_peers, 1))
    equal = rows.groupBy(*key, "price").agg(F.count("*").alias("n"))
    equal = equal.withColumn("up_to", F.sum("n").over(Window.partitionBy(*key).orderBy("price"))).join(sellers, key)
    middle = F.floor(F.col("sellers") / 2)
    prices = [F.min(F.when(F.col("up_to") >= middle + i, F.col("price"))).alias(f"middle_{i}") for i in range(3)]
    judged = rows.join(equal.groupBy(*key, "sellers").agg(*prices), key)

    def of_others(i):
        return F.when(F.col("price") <= F.col(f"middle_{i}"), F.col(f"middle_{i + 1}")).otherwise(F.col(f"middle_{i}"))

    median = F.when(F.col("sellers") % 2 == 0, of_others(0)).otherwise((of_others(0) + of_others(1)) / 2)
    judged = judged.select(*AD, "product_id", "offer_id", "price", (F.col("sellers") - 1).alias("peers"), median.alias("peer_median"))
    direction = F.when(F.col("price") > factor * F.col("peer_median"), "high") \
        .when(F.col("price") * factor < F.col("peer_median"), "low")
    return judged.withColumn("direction", direction).where("direction IS NOT NULL")


def price_changes(history: DataFrame) -> DataFrame:
    """Products whose price, old price or VAT differ from their previous snapshot date."""
    w = Window.partitionBy("account_id", "product_id").orderBy("date")
    h = history.select("account_id", "product_id", "date", "price", "old_price", "vat")
    h = h.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("date", "price", "old_price", "vat")])
    changed = ~(F.col("price").eqNullSafe(F.col("prev_price")) & F.col("old_price").eqNullSafe(F.col("prev_old_price"))
                & F.col("vat").eqNullSafe(F.col("prev_vat")))
    return h.where(F.col("prev_date").isNotNull() & changed).select(
        "account_id", "product_id", "date", "prev_date", "price", "prev_price", "old_price", "prev_old_price",
        "vat", "prev_vat")


def catalog_churn(history: DataFrame) -> DataFrame:
    """Per account and date after its first: products, and products added and removed since the previous date."""
    per_date = history.groupBy(*AD).agg(F.count(F.lit(1)).alias("products"))
    w = Window.partitionBy("account_id").orderBy("date")
    dated = per_date.withColumn("prev_date", F.lag("date").over(w)) \
        .withColumn("next_date", F.lead("date").over(w))
    keys = history.select("account_id", "product_id", "date")
    links = dated.select("account_id", "date", "prev_date", "next_date")
    with_prev = keys.join(links, AD)
    prev_keys = keys.withColumnRenamed("date", "prev_date")
    added = with_prev.where(F.col("prev_date").isNotNull()) \
        .join(prev_keys, ["account_id", "product_id", "prev_date"], "left_anti") \
        .groupBy(*AD).agg(F.count(F.lit(1)).alias("added"))
    next_keys = keys.withColumnRenamed("date", "next_date")
    removed = with_prev.where(F.col("next_date").isNotNull()) \
        .join(next_keys, ["account_id", "product_id", "next_date"], "left_anti") \
        .groupBy("account_id", F.col("next_date").alias("date")).agg(F.count(F.lit(1)).alias("removed"))
    out = dated.where(F.col("prev_date").isNotNull()).join(added, AD, "left").join(removed, AD, "left")
    return out.select(*AD, "prev_date", "products", F.coalesce("added", F.lit(0)).cast("long").alias("added"),
                      F.coalesce("removed", F.lit(0)).cast("long").alias("removed"))


def approx_distinct_products_by_tenant(history: DataFrame, accounts: DataFrame, log_entries: int = 15) -> DataFrame:
    """Per tenant and date: estimated distinct market SKUs.

    A theta sketch holds up to 2^`log_entries` hashed values, so groups below
    that size are counted exactly and larger ones to within about 1 %.
    """
    h = history.join(accounts.select(F.col("id").alias("account_id"), F.col("client_id").alias("tenant_id")),
                     "account_id", "left")
    sketch = F.theta_sketch_agg("product_id", log_entries)
    return h.groupBy("tenant_id", "date").agg(F.theta_sketch_estimate(sketch).cast("long").alias("approx_products"))


def approx_price_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per account and date: exact count and approximate quartiles and 95th percentile of prices."""
    h = history.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.95], accuracy)
    g = h.groupBy(*AD).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(*AD, "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def tenant_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and run date: accounts chosen, accounts with rows, products written, issues."""
    t = Tables(spark, base_dir)
    chosen = chosen_accounts(t)
    dates = run_dates(t.responses())
    per_run = chosen.select("account_id", "tenant_id", F.explode(F.array(*[F.lit(d) for d in dates])
                                                                if dates else F.array().cast("array<date>"))
                            .alias("run_date"))
    feeds = Feeds(staged(typed_responses(responses_of(t, chosen)), "parsed-responses"))
    hist = account_snapshots(feeds, chosen).groupBy("account_id", F.col("date").alias("run_date")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    issues = issues_for(t, feeds, chosen, dates).groupBy("account_id", "run_date").agg(F.count(F.lit(1)).alias("iss"))
    j = per_run.join(hist, ["account_id", "run_date"], "left").join(issues, ["account_id", "run_date"], "left")
    return j.groupBy("tenant_id", "run_date").agg(
        F.count(F.lit(1)).alias("chosen"), F.count("rows").alias("refreshed"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("products"),
        F.coalesce(F.sum("iss"), F.lit(0)).cast("long").alias("issues"))
