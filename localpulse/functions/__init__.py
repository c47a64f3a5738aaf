"""Column expressions: date parsing, city cleaning, opening-day flags and the category classifier."""

from localpulse.functions.classify import CATEGORY_RULES, DEFAULT_LABEL, category_label, classify_category
from localpulse.functions.columns import (
    MISSING_LABEL,
    calendar_attributes,
    date_key,
    day_of_item,
    empty_to_null,
    explode_delimited,
    item_day_key,
    label_missing,
    normalize_city,
    open_day_flags,
)

__all__ = [
    "CATEGORY_RULES",
    "DEFAULT_LABEL",
    "MISSING_LABEL",
    "calendar_attributes",
    "category_label",
    "classify_category",
    "date_key",
    "day_of_item",
    "empty_to_null",
    "explode_delimited",
    "item_day_key",
    "label_missing",
    "normalize_city",
    "open_day_flags",
]
