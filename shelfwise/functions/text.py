"""Text renderings and code extraction for task and act fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seller stock codes: lower-case "wild" followed by its digits.
STOCK_CODE_PATTERN = r"wild\d+"


def local_vendor_code(article: Column, pattern: str = STOCK_CODE_PATTERN) -> Column:
    """First case-sensitive match of the stock-code pattern, else NULL."""
    return F.regexp_substr(article, F.lit(pattern))


#: Characters written as two inside quoted text.
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def quote_text(value: Column) -> Column:
    """Python-style quoting of one text element.

    Single quotes around the text, or double quotes when it holds a single quote
    and no double one; NULL becomes None.
    """
    escaped = value
    for char, written in ESCAPES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(written))
    in_single = F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    return (F.when(value.isNull(), F.lit("None"))
             .when(value.contains("'") & ~value.contains('"'), F.concat(F.lit('"'), escaped, F.lit('"')))
             .otherwise(in_single))


def list_to_text(values: Column) -> Column:
    """``['a', 'b']`` rendered as ``'a', 'b'``; empty gives ''; NULL stays NULL.

    Square brackets are removed everywhere, inside elements too.
    """
    return F.translate(F.array_join(F.transform(values, quote_text), ", "), "[]", "")


def options_to_text(options: Column) -> Column:
    """A map rendered as ``'key': 'value'`` entries in stored order, braces dropped."""
    entries = F.transform(
        F.map_entries(options),
        lambda e: F.concat(quote_text(e["key"]), F.lit(": "), quote_text(e["value"])))
    return F.array_join(entries, ", ")


def strip_space(value: Column) -> Column:
    """Remove leading and trailing white space of any kind (line breaks, tabs too)."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


# Number of an act inside its archive member name, per document category.
DOCUMENT_NUMBER_PATTERNS = {
    "act-income-mp": r"act-income-mp-(\d+)\.zip",
    "act-income": r"(\d+)\.zip",
}


def document_number(category: Column, document: Column) -> Column:
    """Digits of the act number taken from the member name; NULL without a match."""
    expr = F.lit(None).cast("string")
    for cat, pattern in reversed(list(DOCUMENT_NUMBER_PATTERNS.items())):
        expr = F.when(category == F.lit(cat),
                      F.nullif(F.regexp_extract(document, pattern, 1), F.lit(""))
                      ).otherwise(expr)
    return expr
