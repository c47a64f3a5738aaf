"""Column expressions used by the warehouse build and the dashboards.

All are built-in Spark expressions, so they stay inside whole-stage code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localpulse.schemas import OPEN_DAY_COLUMNS, WEEKDAYS

# Label given to a missing main category in grouped dashboard output.
MISSING_LABEL = "non communiqué"

# Day key of a check-in item that is not a readable yyyy-MM-dd day.
MALFORMED_DAY_ID = -1

_TIME_OF_DAY = r"\d{2}:\d{2}:\d{2}"
_REGEX_META = set(".$|()[]{}^?*+\\")
# Digit-blind shapes of a well-formed item, with and without the space that follows a separating comma.
_STANDARD_ITEM_SHAPES = (" 0000-00-00 00:00:00", "0000-00-00 00:00:00")
_ISO_DAY = r"^\d{4}-\d{2}-\d{2}\z"


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def explode_delimited(df: DataFrame, column: str, sep: str = ",", alias: str = "item") -> DataFrame:
    """One row per item of a delimited string column; repeats are kept.

    A NULL string gives no row and an empty string one empty item. Other columns are carried along.
    """
    pattern = "".join("\\" + ch if ch in _REGEX_META else ch for ch in sep)
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.split(F.col(column), pattern)).alias(alias))


def day_of_item(column: str | Column) -> Column:
    """The day of one packed check-in item, or NULL when the item is not a readable day.

    Every ``HH:MM:SS`` time is deleted, then every space; what remains must be exactly ``yyyy-MM-dd`` and a real
    calendar day. Unpadded forms such as ``2016-7-4`` and impossible days such as ``2019-02-30`` are unreadable.
    """
    text = F.replace(F.regexp_replace(_col(column), _TIME_OF_DAY, ""), F.lit(" "), F.lit(""))
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def date_key(day: str | Column) -> Column:
    """The yyyymmdd key of a date as a long; NULL for a NULL date."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def item_day_key(column: str | Column) -> Column:
    """The yyyymmdd key of a packed check-in item; -1 when the item is malformed.

    Nearly every item has the standard shape ``[ ]yyyy-MM-dd HH:mm:ss``. Those are recognised by mapping every
    digit to ``0`` (a character translation, no regular expression) and read from a fixed substring; every other
    item goes through ``day_of_item``. Both paths give the same day for a standard item.
    """
    item = _col(column)
    shape = F.translate(item, "0123456789", "0000000000")
    standard = shape.isin(*_STANDARD_ITEM_SHAPES)
    day = F.when(standard, F.substring(item, -19, 10).try_cast("date")).otherwise(day_of_item(item))
    return F.coalesce(date_key(day), F.lit(MALFORMED_DAY_ID).cast("long"))


def year_of_key(date_id: str | Column) -> Column:
    """Calendar year of a yyyymmdd key; NULL for the malformed key."""
    k = _col(date_id)
    return F.when(k >= 0, (k / 10000).cast("int"))


def month_of_key(date_id: str | Column) -> Column:
    """Month of a yyyymmdd key; NULL for the malformed key."""
    k = _col(date_id)
    return F.when(k >= 0, ((k / 100).cast("long") % 100).cast("int"))


def date_of_key(date_id: str | Column) -> Column:
    """The date of a yyyymmdd key; NULL for the malformed key."""
    k = _col(date_id)
    return F.when(
        k >= 0,
        F.make_date((k / 10000).cast("int"), ((k / 100).cast("long") % 100).cast("int"), (k % 100).cast("int")),
    )


def calendar_attributes(df: DataFrame, column: str = "date") -> DataFrame:
    """Adds year, month, day, ISO week number and weekday (Sunday = 1) of a date column.

    The week is the ISO-8601 week while the year is the calendar year, so 2021-01-03 is year 2021, week 53.
    """
    d = F.col(column)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "week_number": F.weekofyear(d),
            "day_of_week": F.dayofweek(d),
        }
    )


def normalize_city(column: str | Column) -> Column:
    """Lower-cases a city and deletes every U+0020 space, so ``' Cleve Land '`` is ``cleveland``.

    Tabs, accents and punctuation stay. An empty result becomes NULL.
    """
    return F.nullif(F.replace(F.lower(_col(column)), F.lit(" "), F.lit("")), F.lit(""))


def empty_to_null(column: str | Column) -> Column:
    """NULL for the empty string, the value otherwise; nothing is trimmed."""
    return F.nullif(_col(column), F.lit(""))


def open_day_flags(hours: str = "hours") -> list[Column]:
    """Seven 0/1 columns, Monday to Sunday: 1 when that day's opening hours are listed (any text)."""
    h = F.col(hours)
    return [
        F.when(h.isNotNull() & h.getField(day).isNotNull(), 1).otherwise(0).alias(name)
        for day, name in zip(WEEKDAYS, OPEN_DAY_COLUMNS, strict=True)
    ]


def label_missing(column: str | Column, label: str = MISSING_LABEL) -> Column:
    """Replaces a NULL group key by a display label."""
    return F.coalesce(_col(column), F.lit(label))


def truncated_total(*columns: str | Column) -> Column:
    """Sum of each column truncated toward zero to a whole number, then added; NULL if any sum is NULL.

    Counts are already whole, so for them this is the plain sum; fractional inputs lose their fraction the way a
    numeric truncation does.
    """
    sums = [F.sum(_col(c)) for c in columns]
    truncated = [F.when(s >= 0, F.floor(s)).otherwise(F.ceil(s)).cast("long") for s in sums]
    total = truncated[0]
    for part in truncated[1:]:
        total = total + part
    return total


def visit_id(business_id: str | Column, date_id: str | Column) -> Column:
    """Key of a visit row: business id, a colon, then the day key in decimal."""
    return F.concat_ws(":", _col(business_id), _col(date_id).cast("string"))
