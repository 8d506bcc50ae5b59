"""Seller accounts: from a refresh selector to the accounts a refresh processes.

Rules, in order:
  1. Candidates are registry rows whose status is exactly 'Active' and whose
     tenant matches the selector. Both filters run before the ranking, so a
     tenant-scoped run can keep an account that the 'all' run drops.
  2. Each candidate joins its non-null OAuth application ids (attribute 4).
     Per application id only the lowest candidate id survives; an account
     survives if it is the lowest for any of its ids.
  3. Each survivor takes the greatest non-null value of the token (3), the
     application id (4) and the campaign id (5). Survivors lacking one drop.
The ranking is an aggregate (min per application id), so a widely shared id
is combined map-side instead of ranked on one task. Token values are only
tested for presence inside the aggregate and never appear in any output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.columns import selector_predicate

TOKEN, APP_ID, CAMPAIGN = 3, 4, 5
CREDENTIAL_ATTRIBUTES = (TOKEN, APP_ID, CAMPAIGN)


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Registry rows whose status text is exactly 'Active'."""
    return accounts.where(F.col("status_1") == "Active")


def candidates(accounts: DataFrame, selector="all") -> DataFrame:
    """Active accounts of the selected tenants: account_id, tenant_id."""
    return active_accounts(accounts).where(selector_predicate(F.col("client_id"), selector)) \
        .select(F.col("id").alias("account_id"), F.col("client_id").alias("tenant_id"))


def credential_attributes(attrs: DataFrame) -> DataFrame:
    """Attribute rows of the token, application id and campaign id."""
    return attrs.where(F.col("attribute_id").isin(*CREDENTIAL_ATTRIBUTES))


def app_id_rows(attrs: DataFrame) -> DataFrame:
    """Distinct (account_id, app_id) pairs of non-null application ids."""
    return attrs.where((F.col("attribute_id") == APP_ID) & F.col("attribute_value").isNotNull()) \
        .select("account_id", F.col("attribute_value").alias("app_id")).distinct()


def candidate_app_ids(cands: DataFrame, attrs: DataFrame, scope_cols: list[str] | None = None) -> DataFrame:
    """Candidates joined to their application ids (optionally per scope)."""
    scope_cols = scope_cols or []
    return cands.select(*scope_cols, "account_id").join(app_id_rows(attrs), "account_id")


def app_id_owners(cands: DataFrame, attrs: DataFrame, scope_cols: list[str] | None = None) -> DataFrame:
    """Per application id: the lowest candidate id holding it and how many candidates share it."""
    scope_cols = scope_cols or []
    ca = candidate_app_ids(cands, attrs, scope_cols)
    return ca.groupBy(*scope_cols, "app_id").agg(
        F.min("account_id").alias("owner_account_id"),
        F.count(F.lit(1)).alias("sharing_accounts"))


def ranking_survivors(cands: DataFrame, attrs: DataFrame, scope_cols: list[str] | None = None) -> DataFrame:
    """Candidates that hold the lowest id for at least one of their application ids."""
    scope_cols = scope_cols or []
    ca = candidate_app_ids(cands, attrs, scope_cols)
    owners = ca.groupBy(*scope_cols, "app_id").agg(F.min("account_id").alias("account_id"))
    return owners.select(*scope_cols, "account_id").distinct()


def credential_summary(attrs: DataFrame) -> DataFrame:
    """Per account: has_token, oauth_client_id and campaign_id (greatest non-null values).

    The token value itself is reduced to a presence flag.
    """
    a = credential_attributes(attrs).where(F.col("attribute_value").isNotNull())
    v, aid = F.col("attribute_value"), F.col("attribute_id")
    return a.groupBy("account_id").agg(
        (F.count(F.when(aid == TOKEN, F.lit(1))) > 0).alias("has_token"),
        F.max(F.when(aid == APP_ID, v)).alias("oauth_client_id"),
        F.max(F.when(aid == CAMPAIGN, v)).alias("campaign_id"),
    )


def resolve_scoped(cands: DataFrame, attrs: DataFrame, scope_cols: list[str] | None = None) -> DataFrame:
    """Ranking survivors with complete credentials, per scope.

    Columns: scope columns, account_id, tenant_id, oauth_client_id, campaign_id.
    """
    scope_cols = scope_cols or []
    surv = ranking_survivors(cands, attrs, scope_cols)
    tenants = cands.select("account_id", "tenant_id").distinct()
    creds = credential_summary(attrs).where(
        F.col("has_token") & F.col("oauth_client_id").isNotNull() & F.col("campaign_id").isNotNull())
    return surv.join(creds, "account_id").join(tenants, "account_id") \
        .select(*scope_cols, "account_id", "tenant_id", "oauth_client_id", "campaign_id")


def resolve_accounts(accounts: DataFrame, attrs: DataFrame, selector="all") -> DataFrame:
    """Accounts a refresh with `selector` processes: account_id, tenant_id, oauth_client_id, campaign_id."""
    return resolve_scoped(candidates(accounts, selector), attrs)


def incomplete_credentials(accounts: DataFrame, attrs: DataFrame, selector="all") -> DataFrame:
    """Ranking survivors that lack a token or a campaign id."""
    surv = ranking_survivors(candidates(accounts, selector), attrs)
    creds = credential_summary(attrs)
    out = surv.join(creds, "account_id", "left").select(
        "account_id",
        (~F.coalesce(F.col("has_token"), F.lit(False))).alias("missing_token"),
        F.col("campaign_id").isNull().alias("missing_campaign"))
    return out.where(F.col("missing_token") | F.col("missing_campaign"))


def shared_app_accounts(accounts: DataFrame, attrs: DataFrame, selector="all") -> DataFrame:
    """Candidates that are the lowest id for none of their application ids.

    Columns: account_id, oauth_client_id (its greatest application id),
    owner_account_id (lowest candidate holding that id).
    """
    cands = candidates(accounts, selector)
    surv = ranking_survivors(cands, attrs)
    losers = candidate_app_ids(cands, attrs).join(surv, "account_id", "left_anti")
    greatest = losers.groupBy("account_id").agg(F.max("app_id").alias("app_id"))
    owners = app_id_owners(cands, attrs).select("app_id", "owner_account_id")
    return greatest.join(owners, "app_id").select(
        "account_id", F.col("app_id").alias("oauth_client_id"), "owner_account_id")


def credential_conflicts(attrs: DataFrame) -> DataFrame:
    """(account, attribute) pairs of 3, 4, 5 stored with two or more distinct values.

    chosen_value is the greatest value (the one a refresh uses); null for tokens.
    """
    a = credential_attributes(attrs).where(F.col("attribute_value").isNotNull()) \
        .select("account_id", "attribute_id", "attribute_value").distinct()
    g = a.groupBy("account_id", "attribute_id").agg(
        F.count(F.lit(1)).alias("values"), F.max("attribute_value").alias("chosen_value"))
    return g.where(F.col("values") >= 2).select(
        "account_id", "attribute_id", "values",
        F.when(F.col("attribute_id") != TOKEN, F.col("chosen_value")).alias("chosen_value"))


def ordered_attributes(accounts: DataFrame, attrs: DataFrame, selector="all") -> DataFrame:
    """Credential attribute rows of the ranking survivors, sorted; token values blanked."""
    surv = ranking_survivors(candidates(accounts, selector), attrs)
    rows = credential_attributes(attrs).join(surv, "account_id", "left_semi")
    return rows.select(
        "account_id", "attribute_id",
        F.when(F.col("attribute_id") != TOKEN, F.col("attribute_value")).alias("attribute_value"),
    ).orderBy("account_id", "attribute_id")


def registry_status_audit(accounts: DataFrame) -> DataFrame:
    """Accounts skipped only because the status text is not exactly 'Active'."""
    s = F.col("status_1")
    norm = F.lower(F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    return accounts.where(s.isNotNull() & (s != "Active") & (norm == "active")) \
        .select("id", "client_id", "status_1")


def shared_campaign_ids(accounts: DataFrame, attrs: DataFrame, selector="all") -> DataFrame:
    """Campaign ids used by more than one chosen account.

    The price table is partitioned by (date, campaign id); accounts sharing a
    campaign id share partitions, so a refresh of one of them replaces rows of
    the other. Columns: campaign_id, accounts, first_account_id, last_account_id.
    """
    chosen = resolve_accounts(accounts, attrs, selector)
    g = chosen.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.min("account_id").alias("first_account_id"),
        F.max("account_id").alias("last_account_id"))
    return g.where(F.col("accounts") >= 2)

