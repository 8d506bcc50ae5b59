"""Column expressions: ordering keys, last-non-null, VAT decoding, local dates.

Everything here returns a `Column` built from `pyspark.sql.functions`, so it
stays inside whole-stage code generation; there is no Python UDF.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# VAT codes of the marketplace price API and the rate each stands for.
# An absent code also means 0.0; any other code is invalid.
VAT_RATES = {2: 0.1, 5: 0.0, 6: 0.0, 7: 0.2}

MARKET_TZ = "Europe/Moscow"

# The feed ordering key is seq * 2^64 + pos * 2^32 + sub_pos, as a decimal: each part
# may be any non-negative int, and the value still has a fixed width.
_ORDER = "decimal(38,0)"
_PART = 1 << 32


def item_order(seq: Column, pos: Column, sub_pos: Column | None = None) -> Column:
    """One number that sorts feed items as (seq, pos, sub_pos).

    A fixed-width ordering value lets `max_by`/`min_by` run as a hash
    aggregate; a struct ordering would force a sort aggregate.
    """
    part = F.lit(_PART).cast("decimal(10,0)")
    within = pos.cast("decimal(10,0)") * part + (F.lit(0) if sub_pos is None else sub_pos).cast("decimal(10,0)")
    return (seq.cast("decimal(10,0)") * part * part + within).cast(_ORDER)


def _upper(order: Column) -> Column:
    # seq and pos side by side in one long.
    return F.call_function("div", order, F.lit(_PART).cast(_ORDER))


def order_seq(order: Column) -> Column:
    """The seq part of an `item_order` key."""
    return F.shiftright(_upper(order), 32).cast("int")


def order_pos(order: Column) -> Column:
    """The pos part of an `item_order` key."""
    return _upper(order).bitwiseAND(_PART - 1).cast("int")


def last_set(value: Column, order: Column) -> Column:
    """Value of the row with the greatest `order` among rows where `value` is not null."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def vat_code(raw: Column) -> Column:
    """Integer VAT code from the raw JSON text of `price.vat` (7 and 7.0 alike); null for anything else."""
    d = raw.try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def vat_rate(code: Column) -> Column:
    """Rate of an integer VAT code: a null code means 0.0, an unknown one gives null."""
    pairs = []
    for known, rate in VAT_RATES.items():
        pairs += [F.lit(known), F.lit(rate)]
    return F.when(code.isNull(), F.lit(0.0)).otherwise(F.try_element_at(F.create_map(*pairs), code))


def local_date(ts: Column, tz: str = MARKET_TZ) -> Column:
    """Calendar date of instant `ts` in zone `tz`, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit(tz), ts))


def local_midnight(day: Column, tz: str = MARKET_TZ) -> Column:
    """The instant at which calendar day `day` starts in zone `tz`."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit(tz))


def selector_predicate(tenant: Column, selector) -> Column:
    """Predicate on the tenant column for a refresh selector.

    'all' matches every account (null tenants too); an int matches one tenant;
    a list matches its members (an empty list matches nothing); anything else
    matches nothing.
    """
    if isinstance(selector, str):
        return F.lit(selector == "all")
    if isinstance(selector, bool):
        selector = int(selector)
    if isinstance(selector, int):
        return F.coalesce(tenant == F.lit(selector), F.lit(False))
    if isinstance(selector, (list, tuple)):
        ids = [int(x) for x in selector]
        if not ids:
            return F.lit(False)
        return F.coalesce(tenant.isin(ids), F.lit(False))
    return F.lit(False)


def tenants_scope(ids: Column) -> Column:
    """Short name of a tenant list, given as its sorted distinct ids joined by commas."""
    return F.concat(F.lit("tenants-"), F.substring(F.sha2(ids, 256), 1, 16))


def selector_scope(selector) -> str:
    """Stable short text naming a selector, used to partition per-run outputs.

    Equal sets of tenants have one name, however they are written, and a list
    of any length fits a folder name.
    """
    if isinstance(selector, str):
        return selector
    ids = selector if isinstance(selector, (list, tuple)) else [selector]
    text = ",".join(map(str, sorted({int(x) for x in ids})))
    return "tenants-" + hashlib.sha256(text.encode()).hexdigest()[:16]
