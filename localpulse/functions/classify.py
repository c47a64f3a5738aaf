"""Main-category classifier: ordered keyword rules applied as one native CASE expression.

A listing's raw categories are a comma-separated list such as ``Pizza, Restaurants``. The classifier lower-cases
the whole list and walks the rules in order; the first rule with a keyword occurring anywhere in the text (as a
plain substring, so ``carpeting`` contains ``pet``) gives the label. Rule order decides, not the order of items
in the list. The rules are data: callers may pass their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ordered keyword rules of the main category: (label, keywords). Keywords match as lower-case substrings.
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("service", ("service",)),
    ("animal", ("pet",)),
    ("automotive", ("automotive",)),
    ("restaurant", ("restau", "food", "drink", "cafe", "coffee", "tea", "breakfast", "brunch", "lunch", "dinner",
                    "bistro", "pub", "brewery", "beer", "wine", "bakery", "cuisine", "caterer")),
    ("medical", ("health", "medica", "sante", "clinic", "clinique", "hospital", "doctor", "dentist", "pharma",
                 "medicin")),
    ("education", ("school", "university", "college", "campus", "ecole", "academy", "educat", "stud")),
    ("shopping", ("shop", "store", "market", "boutique", "commerce", "commercial", "retail", "sale", "buy",
                  "purchase", "sell", "vendor", "dealer", "mall", "grocery", "pharmacy", "drugstore", "bookstore",
                  "library", "florist")),
    ("religion", ("church", "temple", "mosque", "synagogue", "religio", "spiritual", "faith", "worship")),
    ("entertainment", ("entertainment", "karaoke", "fun", "leisure", "recreation", "game", "hotel", "event",
                       "play", "sport", "fitness", "gym", "hobby", "activity", "party", "dance", "music",
                       "concert", "movie", "film", "theater", "cinema", "show", "amusement", "park", "zoo",
                       "museum", "art", "gallery", "exhibit", "exhibition", "tourism", "tourist", "travel",
                       "voyage", "vacation", "holiday", "trip", "visit", "sightseeing", "sightsee", "attraction",
                       "tour", "excursion", "cruise", "cruising", "carnival", "festival")),
    ("beauty", ("beauty", "spa", "hair", "barber", "nail", "tattoo", "piercing", "wax", "massage")),
    ("automotive", ("auto", "moto", "car", "garage", "mechanic", "tire", "wheel")),
    ("service", ("event", "planning", "photo", "repair", "mobile", "electronics", "computer", "clean", "wash",
                 "laundry", "dry", "cleaning", "delivery", "shipping", "transport", "moving", "storage",
                 "logistic")),
    ("animal", ("pet", "animal", "veterinar", "zoo", "dog", "cat")),
    ("entertainment", ("life",)),
)

# Label of a category list that no rule matches, the empty list included.
DEFAULT_LABEL = "other"

Rules = Sequence[tuple[str, Sequence[str]]]


_REGEX_SPECIALS = set("\\.[]{}()<>*+-=!?^$|&:,#")


def _literal(word: str) -> str:
    """A Java regex matching ``word`` literally: ASCII punctuation is escaped, letters and digits kept."""
    return "".join("\\" + ch if ch in _REGEX_SPECIALS else ch for ch in word)


def match_keywords(text: Column, words: Sequence[str]) -> Column:
    """True when any keyword occurs in ``text`` as a substring (exact, case-sensitive).

    One alternation per rule keeps the generated code small: the pattern is compiled once per task, where a
    chain of one test per keyword would make the whole-stage code for the classifier many times larger.
    """
    if not words:
        return F.lit(False)
    return text.rlike("|".join(_literal(w) for w in words))


def category_label(column: str | Column, rules: Rules = CATEGORY_RULES, default: str = DEFAULT_LABEL) -> Column:
    """The main-category label of a raw category list.

    NULL, and a list made only of commas (which splits to nothing), give NULL; otherwise the first matching
    rule's label, or ``default``.
    """
    raw = F.col(column) if isinstance(column, str) else column
    text = F.lower(raw)
    expr = F.when(text.isNull() | text.rlike(r"^,+\z"), F.lit(None).cast("string"))
    for label, words in rules:
        expr = expr.when(match_keywords(text, list(words)), F.lit(label))
    return expr.otherwise(F.lit(default))


def classify_category(
    df: DataFrame,
    column: str = "categories",
    rules: Rules = CATEGORY_RULES,
    default: str = DEFAULT_LABEL,
    output: str = "main_category",
) -> DataFrame:
    """Adds the ``output`` label column computed from ``column`` by the ordered rules."""
    return df.withColumn(output, category_label(column, rules, default))


def rules_from_records(records: Sequence[dict]) -> Rules:
    """Rules from records with ``label`` and ``keywords`` (a list), in rule order, e.g. loaded from JSON."""
    return tuple((r["label"], tuple(r["keywords"])) for r in records)
