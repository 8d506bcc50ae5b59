"""A small hand-traced refresh: six accounts and the responses of two of them.

All values are made up for the tests. Expected results were traced by hand
through the refresh rules (first catalogue entry wins, last set value wins for
every enrichment, failed pages end their feed).
"""

from __future__ import annotations

import datetime as dt
import json

from pricetide import schemas

RUN = dt.date(2023, 1, 31)
FETCHED = dt.datetime(2023, 1, 31, 5, 0, 0)

ACCOUNTS = [
    (1, 10, "Active"), (2, 20, "Active"), (3, 20, "Active"),
    (4, 30, "Blocked"), (5, 30, "active"), (6, 40, "Active"),
]

ATTRIBUTES = [
    (1, 3, "tok-1"), (1, 4, "app-A"), (1, 5, "501"), (1, 9, "noise"),
    (2, 3, "tok-2"), (2, 4, "app-A"), (2, 5, "502"),
    (3, 3, "tok-3"), (3, 4, "app-B"), (3, 5, "503"),
    (4, 3, "tok-4"), (4, 4, "app-C"), (4, 5, "504"),
    (5, 3, "tok-5"), (5, 4, "app-D"), (5, 5, "505"),
    (6, 3, "tok-6"), (6, 5, "506"),
]


def _mapping(sku, msku):
    return {"offer": {"shopSku": sku}, "mapping": {"marketSku": msku}}


RESPONSES = [
    (1, "mappings", 0, {"status": "OK", "result": {"paging": {"nextPageToken": "p1"}, "offerMappingEntries": [
        _mapping("A", 100), _mapping("B", 101), _mapping("A2", 100)]}}),
    (1, "mappings", 1, {"status": "OK", "result": {"paging": {}, "offerMappingEntries": [
        _mapping("C", 102), _mapping("D", 103), _mapping("E", 104), _mapping("Z", 0)]}}),
    (1, "offers", 0, {"status": "OK", "result": {"paging": {"nextPageToken": "p1"}, "offers": [
        {"marketSku": 100, "price": {"value": 1000, "discountBase": 1200, "vat": 7}},
        {"marketSku": 101, "price": {"value": 500, "vat": 2}},
        {"marketSku": 102, "price": {}},
        {"marketSku": 999, "price": {"value": 1, "vat": 7}},
        {"marketSku": 0, "price": {"value": 5, "vat": 7}}]}}),
    (1, "offers", 1, {"status": "OK", "result": {"paging": {"nextPageToken": "p2"}, "offers": [
        {"marketSku": 100, "price": {"value": 950}},
        {"marketSku": 103, "price": {"value": 0, "vat": 6}},
        {"marketSku": 104, "price": {"value": None}}]}}),
    (1, "offers", 2, {"status": "ERROR", "errors": ["failed"]}),
    (1, "offers", 3, {"status": "OK", "result": {"paging": {}, "offers": [
        {"marketSku": 101, "price": {"value": 1}}]}}),
    (1, "suggestions", 0, {"status": "OK", "result": {"offers": [
        {"marketSku": 100, "priceSuggestion": [{"type": "BUYBOX", "price": 940}, {"type": "BUYBOX", "price": 930},
                                               {"type": "BUYBOX"}, {"type": "OTHER", "price": 990}]},
        {"marketSku": 101, "priceSuggestion": []},
        {"marketSku": 102, "priceSuggestion": [{"type": "BUYBOX", "price": 70}]}]}}),
    (1, "tariffs", 0, {"status": "OK", "result": {"shopSkus": [
        {"shopSku": "A", "marketSku": 100, "tariffs": [
            {"type": "FEE", "percent": 5, "amount": 47.5}, {"type": "FULFILLMENT", "amount": 60},
            {"type": "AGENCY_COMMISSION", "percent": 1, "amount": 9.5}, {"type": "OTHER", "amount": 3}]},
        {"shopSku": "A2", "marketSku": 100, "tariffs": [{"type": "FEE", "percent": 9}]},
        {"shopSku": "B", "marketSku": 101, "tariffs": [
            {"type": "FEE", "amount": 25}, {"type": "FULFILLMENT", "amount": 30},
            {"type": "FULFILLMENT", "amount": 35}]},
        {"shopSku": "D", "marketSku": 999, "tariffs": [{"type": "FEE", "percent": 7}]}]}}),
    (3, "mappings", 0, {"status": "OK", "result": {"paging": {}, "offerMappingEntries": []}}),
]

# (product_id, offer_id, price, old_price, vat, recommended_price, sales_percent, fulfillment, equering)
EXPECTED = [
    (100, "A", 950.0, 1200.0, 0.0, 930.0, 5.0, 60.0, 1.0),
    (101, "B", 500.0, None, 0.1, None, None, 35.0, None),
    (102, "C", None, None, None, 70.0, None, None, None),
    (103, "D", 0.0, None, 0.0, None, None, None, None),
    (104, "E", None, None, 0.0, None, None, None, None),
    (0, "Z", None, None, None, None, None, None, None),
]


def write_tables(spark, folder, accounts=None, attributes=None, responses=None):
    """Write the three landed tables as Parquet under `folder`."""
    accounts = ACCOUNTS if accounts is None else accounts
    attributes = ATTRIBUTES if attributes is None else attributes
    responses = RESPONSES if responses is None else responses
    spark.createDataFrame([(i, c, s, 1, f"shop {i}", FETCHED) for i, c, s in accounts], schemas.ACCOUNT_LIST) \
        .write.mode("overwrite").parquet(f"{folder}/account_list.parquet")
    spark.createDataFrame(attributes, schemas.ACCOUNT_SERVICE_DATA) \
        .write.mode("overwrite").parquet(f"{folder}/account_service_data.parquet")
    rows = []
    for r in responses:
        acc, ep, seq, body = r[:4]
        status = r[4] if len(r) > 4 else 200
        run = r[5] if len(r) > 5 else RUN
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((acc, ep, seq, status, text, run, FETCHED, FETCHED))
    spark.createDataFrame(rows, schemas.RESPONSES).write.mode("overwrite").parquet(f"{folder}/responses.parquet")
    return folder
