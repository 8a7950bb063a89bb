"""Cleaning rules for the accounting export, as Spark Column expressions.

Each function maps text columns to typed columns with built-in functions
only, so the whole cleaning step stays inside whole-stage code generation.
A value that cannot be read becomes NULL; nothing is trimmed or guessed
unless the rule says so.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Date styles of the export. A style is picked by a full match on its shape,
# then the text is parsed with that style's exact format.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
SLASH_SHAPE = r"^\d{2}/\d{2}/\d{4}\z"
DATE_FORMATS = {"iso": "yyyy-MM-dd", "slash": "dd/MM/yyyy", "long": "MMMM d, yyyy"}

# Characters kept from money text before it is read as a number.
MONEY_DROP = r"[^0-9.\-]"
# Separator of canonical-key tokens: any run outside lower-case ASCII letters and digits.
TOKEN_SPLIT = r"[^a-z0-9]+"

# Wide enough to read any export number before rounding or truncation.
READ_DECIMAL = "decimal(38,18)"


# A month name, a day of one or two digits and a four-digit year.
LONG_SHAPE = r"\A\p{Alpha}+ [0-9]{1,2}, [0-9]{4}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_style(col: Column | str) -> Column:
    """'iso', 'slash' or 'long' (everything else, NULL included)."""
    c = _c(col)
    return F.when(c.rlike(ISO_SHAPE), F.lit("iso")).when(c.rlike(SLASH_SHAPE), F.lit("slash")).otherwise(F.lit("long"))


def parse_date(col: Column | str, style: Column | None = None) -> Column:
    """Parse with the format of the text's style; impossible or unmatched dates give NULL."""
    c = _c(col)
    style = date_style(c) if style is None else style
    return (
        F.when(style == "iso", F.try_to_date(c, DATE_FORMATS["iso"]))
        .when(style == "slash", F.try_to_date(c, DATE_FORMATS["slash"]))
        .when(c.rlike(LONG_SHAPE), F.try_to_date(c, DATE_FORMATS["long"]))
    )


def canonical_key(col: Column | str) -> Column:
    """Match key ignoring case, punctuation and word order; repeated words are kept."""
    tokens = F.array_remove(F.split(F.lower(_c(col)), TOKEN_SPLIT), "")
    # sort_array orders strings by their UTF-8 bytes, without a lambda.
    return F.array_join(F.sort_array(tokens), " ")


def clean_money(col: Column | str) -> Column:
    """Keep digits, '.' and '-', read as a number and round half up to cents."""
    kept = F.regexp_replace(_c(col), MONEY_DROP, "")
    return F.round(kept.try_cast(READ_DECIMAL), 2).try_cast("decimal(12,2)")


def clean_quantity(col: Column | str) -> Column:
    """Read as a finite number (blanks and exponent allowed) and truncate toward zero."""
    return _c(col).try_cast(READ_DECIMAL).try_cast("int")


def reject_reason(qty: Column, product_id: Column, order_date: Column) -> Column:
    """Every quarantine rule a row fails, in a fixed order; '' for a clean row.

    The quantity rule has no leading separator, so a reason starts with '|'
    when the quantity is fine.
    """
    return F.concat(
        F.when(qty.isNull(), F.lit("null_qty")).otherwise(F.lit("")),
        F.when(product_id.isNull(), F.lit("|unmatched_product")).otherwise(F.lit("")),
        F.when(order_date.isNull(), F.lit("|bad_date")).otherwise(F.lit("")),
    )
