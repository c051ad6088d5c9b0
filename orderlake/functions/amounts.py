"""Money parsing: exact decimal(15,2) values from free-form amount text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import strip_unicode

# Plain or exponent-form decimal: sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

MONEY_TYPE = "decimal(15,2)"


def _is_negative(text: Column) -> Column:
    """Sign judged on the exact text: a minus sign and a non-zero mantissa digit."""
    mantissa = F.regexp_extract(text, r"\A-([0-9.]*)", 1)
    return text.startswith("-") & mantissa.rlike("[1-9]")


def money_value(text: Column) -> Column:
    """decimal(15,2) rounded half-up, or null when the text is not a number that fits.

    The text must already be stripped.  Negative values are returned as they
    are; callers decide what a negative amount means.
    """
    syntax_ok = text.rlike(NUMBER_PATTERN)
    wide = F.when(syntax_ok, text.try_cast("decimal(38,2)"))
    return wide.try_cast(MONEY_TYPE)


def parse_money(text: Column) -> Column:
    """struct<success, data, error> for one amount text.

    Every ',' and every upper-case 'VND' is removed and white space stripped.
    Errors are 'negative' for a negative number and 'unparseable' otherwise.
    """
    cleaned = strip_unicode(F.replace(F.replace(text, F.lit(","), F.lit("")),
                                      F.lit("VND"), F.lit("")))
    syntax_ok = cleaned.rlike(NUMBER_PATTERN)
    value = money_value(cleaned)
    negative = syntax_ok & _is_negative(cleaned)
    ok = value.isNotNull() & ~negative
    error = (F.when(ok, F.lit(None).cast("string"))
             .when(negative, F.lit("negative"))
             .otherwise(F.lit("unparseable")))
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("success"),
        F.when(ok, value).alias("data"),
        error.alias("error"),
    )


def valid_feed_amount(text: Column) -> Column:
    """Non-negative money value of an already standardised feed amount, else null."""
    value = money_value(text)
    return F.when(value.isNotNull() & ~_is_negative(text), value)
