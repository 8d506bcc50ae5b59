"""Plain-Python model of the refresh rules, used to check the Spark jobs.

It reads the tables into Python rows, parses each body with `json.loads` and
applies the rules with loops and dictionaries, one account run at a time.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

VAT = {2: 0.1, 5: 0.0, 6: 0.0, 7: 0.2}
KNOWN_VAT = set(VAT)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def resolve(accounts, attrs, selector="all"):
    def match(t):
        if selector == "all":
            return True
        if isinstance(selector, list):
            return t in selector
        return t == selector
    cands = {a["id"]: a["client_id"] for a in accounts if a["status_1"] == "Active" and match(a["client_id"])}
    owner = {}
    for r in attrs:
        if r["attribute_id"] == 4 and r["attribute_value"] is not None and r["account_id"] in cands:
            v = r["attribute_value"]
            owner[v] = min(owner.get(v, r["account_id"]), r["account_id"])
    survivors = set(owner.values())
    best = {}
    for r in attrs:
        if r["account_id"] in survivors and r["attribute_id"] in (3, 4, 5) and r["attribute_value"] is not None:
            k = (r["account_id"], r["attribute_id"])
            best[k] = max(best.get(k, r["attribute_value"]), r["attribute_value"])
    chosen, incomplete = {}, {}
    for a in survivors:
        tok, app, camp = best.get((a, 3)), best.get((a, 4)), best.get((a, 5))
        if tok is not None and app is not None and camp is not None:
            chosen[a] = {"tenant_id": cands[a], "oauth_client_id": app, "campaign_id": camp}
        else:
            incomplete[a] = (tok is None, camp is None)
    return chosen, incomplete, survivors


def parse(row):
    """(ok, envelope or None) of one response row."""
    st, body = row["http_status"], row["body"]
    if st is None or st >= 400 or body is None:
        return False, None
    try:
        env = json.loads(body)
    except ValueError:
        return False, None
    if not isinstance(env, dict) or "status" not in env or "result" not in env:
        return False, None
    if env["status"] == "ERROR":
        return False, None
    return True, env


def token(env):
    try:
        t = env["result"]["paging"]["nextPageToken"]
    except (KeyError, TypeError):
        return None
    return t if isinstance(t, str) and t != "" else None


def dedupe(responses):
    out = {}
    for r in responses:
        out.setdefault((r["account_id"], r["endpoint"], r["run_date"], r["seq"]), r)
    return out


def counted(responses):
    """{(account, endpoint, run_date): [(seq, envelope), ...]} of counted responses in seq order."""
    by_feed = {}
    for (a, ep, d, s), r in dedupe(responses).items():
        by_feed.setdefault((a, ep, d), {})[s] = r
    out = {}
    for (a, ep, d), pages in by_feed.items():
        keep = []
        if ep in ("mappings", "offers"):
            s = 0
            while s in pages:
                ok, env = parse(pages[s])
                if not ok:
                    break
                keep.append((s, env))
                if token(env) is None:
                    break
                s += 1
        elif ep in ("suggestions", "tariffs"):
            for s in sorted(pages):
                ok, env = parse(pages[s])
                if ok:
                    keep.append((s, env))
        out[(a, ep, d)] = keep
    return out


def _items(env, field):
    res = env.get("result")
    v = res.get(field) if isinstance(res, dict) else None
    return v if isinstance(v, list) else []


def _num(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def snapshot_of_run(feeds, a, d):
    """(rows, rejects) of one account run; rows are dicts keyed by product id."""
    entries = [(s, p, e) for s, env in feeds.get((a, "mappings", d), []) for p, e in enumerate(_items(env, "offerMappingEntries"))]
    rejects = []
    cat = {}
    for s, p, e in entries:
        m = e.get("mapping") if isinstance(e, dict) else None
        pid = m.get("marketSku") if isinstance(m, dict) else None
        if pid is None:
            rejects.append(("invalid_catalog", "mappings", s))
            continue
        if pid not in cat:
            off = e.get("offer") if isinstance(e.get("offer"), dict) else {}
            cat[pid] = {"product_id": pid, "offer_id": off.get("shopSku"), "price": None, "old_price": None,
                        "vat": None, "recommended_price": None, "sales_percent": None,
                        "fbo_fulfillment_amount": None, "equering_cost": None}
    unknown = None
    for s, env in feeds.get((a, "offers", d), []):
        for o in _items(env, "offers"):
            sku, price = o.get("marketSku"), o.get("price")
            if not sku or not isinstance(price, dict) or not price:
                continue
            code = price.get("vat")
            if code is not None and code not in KNOWN_VAT and unknown is None:
                unknown = ("unknown_vat", "offers", s)
            if sku in cat:
                row = cat[sku]
                if price.get("value") is not None:
                    row["price"] = _num(price["value"])
                if price.get("discountBase") is not None:
                    row["old_price"] = _num(price["discountBase"])
                row["vat"] = 0.0 if code is None else VAT.get(code)
    if unknown:
        rejects.append(unknown)
    for s, env in feeds.get((a, "suggestions", d), []):
        for o in _items(env, "offers"):
            sku, sugg = o.get("marketSku"), o.get("priceSuggestion")
            if not sku or not sugg:
                continue
            for x in sugg:
                if x.get("type") == "BUYBOX" and x.get("price") is not None and sku in cat:
                    cat[sku]["recommended_price"] = _num(x["price"])
    for s, env in feeds.get((a, "tariffs", d), []):
        for o in _items(env, "shopSkus"):
            shop, sku, tariffs = o.get("shopSku"), o.get("marketSku"), o.get("tariffs")
            if not (shop and sku and tariffs) or sku not in cat or cat[sku]["offer_id"] != shop:
                continue
            row = cat[sku]
            for t in tariffs:
                if t.get("type") == "FEE" and t.get("percent") is not None:
                    row["sales_percent"] = _num(t["percent"])
                if t.get("type") == "FULFILLMENT" and t.get("amount") is not None:
                    row["fbo_fulfillment_amount"] = _num(t["amount"])
                if t.get("type") == "AGENCY_COMMISSION" and t.get("percent") is not None:
                    row["equering_cost"] = _num(t["percent"])
    first = {}
    for reason, ep, s in rejects:
        first.setdefault(reason, (ep, s))
    return list(cat.values()), first, bool(entries)


def snapshot(folder, run_date, selector="all"):
    accounts, attrs = load(folder, "account_list"), load(folder, "account_service_data")
    responses = [r for r in load(folder, "responses") if r["run_date"] == run_date]
    chosen, incomplete, _ = resolve(accounts, attrs, selector)
    feeds = counted(responses)
    rows, issues = [], []
    for a, info in chosen.items():
        cat, rejects, has_entries = snapshot_of_run(feeds, a, run_date)
        if not has_entries:
            issues.append((a, run_date, "empty_catalog", "mappings", None))
        for reason, (ep, s) in rejects.items():
            issues.append((a, run_date, reason, ep, s))
        if not rejects:
            for r in cat:
                rows.append(dict(r, account_id=a, api_id=info["campaign_id"], shop_id=2, date=run_date))
    for (a, ep, d, s), r in dedupe(responses).items():
        if a in chosen and ep in ("mappings", "offers", "suggestions", "tariffs") and not parse(r)[0]:
            issues.append((a, run_date, "failed_response", ep, s))
    for a in incomplete:
        issues.append((a, run_date, "incomplete_credentials", None, None))
    return rows, issues


def same_number(x, y):
    if x is None or y is None:
        return x is None and y is None
    return math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)
