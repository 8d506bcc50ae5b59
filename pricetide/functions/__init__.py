"""Column-level helpers shared by the operators; all are built-in Spark expressions."""

from pricetide.functions.columns import (
    item_order, last_set, local_date, local_midnight, selector_predicate, selector_scope, vat_code, vat_rate,
)

__all__ = ["item_order", "last_set", "local_date", "local_midnight", "selector_predicate",
           "selector_scope", "vat_code", "vat_rate"]
