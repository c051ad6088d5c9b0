"""Text column expressions: stripping, field splitting and literal matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: the characters for which
# str.isspace() is true (ASCII controls 9-13 and 28-31, space, NEL, NBSP, and
# the Unicode space separators).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``btrim`` with an explicit character set runs without a regular expression.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def quote_regex(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def contains_text(col: Column, pattern: str, regex: bool = False,
                  ignore_case: bool = False) -> Column:
    """True when ``pattern`` occurs in ``col`` (literal text, or a regex match)."""
    if not regex and not ignore_case:
        return col.contains(pattern)
    expr = pattern if regex else quote_regex(pattern)
    if ignore_case:
        expr = "(?iu)" + expr
    return col.rlike(expr)


def csv_field(line: Column, n: int) -> Column:
    """Field ``n`` (1-based) of a line split on every comma, quotes ignored.

    A missing field gives the empty string.
    """
    return F.split_part(line, F.lit(","), F.lit(n))


def leading_number(text: Column) -> Column:
    """The leading decimal number of a text as a double, 0 when it has none."""
    number = F.regexp_extract(text, r"^[ \t\n\r\f\x{0b}]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", 1)
    return F.coalesce(F.when(number != "", number.try_cast("double")), F.lit(0.0))


def is_decimal_text(text: Column) -> Column:
    """Whole value is a plain decimal number, surrounding spaces and tabs allowed."""
    return text.rlike(r"\A[ \t]*[+-]?[0-9]+(\.[0-9]+)?[ \t]*\z")


def host_of(url: Column) -> Column:
    """The part of a URL between '://' and the next '/', lower-cased."""
    return F.lower(F.regexp_extract(url, r"://([^/]*)", 1))


def _fold_table() -> tuple:
    """Letters with diacritics and the ASCII letters they are written on.

    Built by rule: every letter of the Latin-1 Supplement, Latin Extended-A
    and -B and Latin Extended Additional blocks (all Vietnamese letters among
    them) whose canonical decomposition starts with an ASCII letter maps to
    that letter.  đ and Đ do not decompose and map to d and D.
    """
    src, dst = [], []
    for cp in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src) + "đĐ", "".join(dst) + "dD"


FOLD_FROM, FOLD_TO = _fold_table()


def fold_diacritics(col: Column) -> Column:
    """Letters without their diacritics (``Hà Nội`` -> ``Ha Noi``); combining
    marks of decomposed text are dropped too."""
    return F.regexp_replace(F.translate(col, FOLD_FROM, FOLD_TO), r"\p{M}+", "")


# City spellings that stand for another city name, after folding (our own list).
CITY_ALIASES = {
    "hcm": "ho chi minh",
    "tphcm": "ho chi minh",
    "sai gon": "ho chi minh",
    "saigon": "ho chi minh",
    "sg": "ho chi minh",
    "hn": "ha noi",
}
# Leading words meaning "city" or "province" that a city key drops (our own list).
CITY_PREFIXES = ("thanh pho", "tp", "tinh")


def city_key(col: Column) -> Column:
    """A comparison key for city spellings: diacritics folded, lower case,
    punctuation and runs of white space turned into single spaces, a leading
    "city"/"province" word dropped and common abbreviations expanded.  Null
    when nothing is left."""
    s = F.lower(fold_diacritics(col))
    s = F.regexp_replace(s, r"[.,\-_/]", " ")
    s = F.trim(F.regexp_replace(s, r"[\s\p{Z}]+", " "))
    s = F.regexp_replace(s, "^(" + "|".join(CITY_PREFIXES) + ") ", "")
    out = F.when(s == "", F.lit(None).cast("string"))
    for alias, name in CITY_ALIASES.items():
        out = out.when(s == alias, F.lit(name))
    return out.otherwise(s)
