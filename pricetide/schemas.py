"""Explicit schemas of the landed tables, the API envelopes and the outputs.

All scans use these schemas instead of inference so that a missing column or a
type drift fails loudly and partition columns keep their declared types.
"""

from pyspark.sql import types as T

ACCOUNT_LIST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("status_1", T.StringType()),
    T.StructField("mp_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ACCOUNT_SERVICE_DATA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("attribute_id", T.IntegerType()),
    T.StructField("attribute_value", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

REFRESH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# --- API envelopes -----------------------------------------------------------
# Only the fields the snapshot reads are declared; from_json skips the rest.


def _envelope(result: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("status", T.StringType()),
        T.StructField("result", result),
    ])


# `paging` stays JSON text, so that a token that is not text can be told apart.
ENVELOPE_STATUS = _envelope(T.StructType([T.StructField("paging", T.StringType())]))

MAPPINGS_ENVELOPE = _envelope(T.StructType([
    T.StructField("offerMappingEntries", T.ArrayType(T.StructType([
        T.StructField("offer", T.StructType([T.StructField("shopSku", T.StringType())])),
        T.StructField("mapping", T.StructType([T.StructField("marketSku", T.LongType())])),
    ]))),
]))

# `price` is read as a map so that `{}` (no keys) and `{"value": null}` (one
# key) stay distinguishable; values are cast after the lookup.
OFFERS_ENVELOPE = _envelope(T.StructType([
    T.StructField("offers", T.ArrayType(T.StructType([
        T.StructField("marketSku", T.LongType()),
        T.StructField("price", T.MapType(T.StringType(), T.StringType())),
    ]))),
]))

SUGGESTIONS_ENVELOPE = _envelope(T.StructType([
    T.StructField("offers", T.ArrayType(T.StructType([
        T.StructField("marketSku", T.LongType()),
        T.StructField("priceSuggestion", T.ArrayType(T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("price", T.DoubleType()),
        ]))),
    ]))),
]))

TARIFFS_ENVELOPE = _envelope(T.StructType([
    T.StructField("shopSkus", T.ArrayType(T.StructType([
        T.StructField("shopSku", T.StringType()),
        T.StructField("marketSku", T.LongType()),
        T.StructField("tariffs", T.ArrayType(T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("percent", T.DoubleType()),
            T.StructField("amount", T.DoubleType()),
        ]))),
    ]))),
]))

# --- parsed responses --------------------------------------------------------
# One row per landed response with its items typed. `unknown_vat` marks a valid
# offer whose VAT code is not a known one, also where no integer can hold it.



def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


PARSED_RESPONSES = _struct(
    account_id=T.LongType(), endpoint=T.StringType(), run_date=T.DateType(), seq=T.IntegerType(),
    http_status=T.IntegerType(), ok=T.BooleanType(), status=T.StringType(), next_page_token=T.StringType(),
    landed_at=T.TimestampType(),
    entries=T.ArrayType(_struct(product_id=T.LongType(), offer_id=T.StringType())),
    offers=T.ArrayType(_struct(product_id=T.LongType(), valid=T.BooleanType(), price=T.DoubleType(),
                               old_price=T.DoubleType(), vat_code=T.IntegerType(), unknown_vat=T.BooleanType())),
    suggestions=T.ArrayType(_struct(product_id=T.LongType(), items=T.ArrayType(
        _struct(type=T.StringType(), price=T.DoubleType())))),
    tariffs=T.ArrayType(_struct(product_id=T.LongType(), offer_id=T.StringType(), items=T.ArrayType(
        _struct(type=T.StringType(), percent=T.DoubleType(), amount=T.DoubleType())))),
)

# --- outputs -----------------------------------------------------------------

PRICE_TABLE = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("old_price", T.DoubleType()),
    T.StructField("vat", T.DoubleType()),
    T.StructField("recommended_price", T.DoubleType()),
    T.StructField("sales_percent", T.DoubleType()),
    T.StructField("fbo_fulfillment_amount", T.DoubleType()),
    T.StructField("equering_cost", T.DoubleType()),
    T.StructField("api_id", T.StringType()),
    T.StructField("shop_id", T.IntegerType()),
    T.StructField("date", T.DateType()),
])

PRICE_COLUMNS = [f.name for f in PRICE_TABLE.fields]

ISSUES_TABLE = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("reason", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("scope", T.StringType()),
])

ISSUE_COLUMNS = ["account_id", "run_date", "reason", "endpoint", "seq"]
