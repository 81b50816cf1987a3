"""Small typed conversions of the raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Language codes counted as English, compared exactly.
ENGLISH_CODES = ["eng", "en-US", "en-GB", "en-CA"]

# Model encoding of language codes; any other code is null.
LANGUAGE_ENCODING = {"eng": 0.0, "en-US": 1.0, "en-GB": 2.0}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_ascii_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    return _c(col).rlike(r"^[0-9]+\z")


def parse_long_id(col: Column | str) -> Column:
    """ASCII digits fitting a BIGINT, else null."""
    c = _c(col)
    return F.when(is_ascii_digits(c), c.try_cast("bigint"))


def repair_book_id(col: Column | str) -> Column:
    """Strip one trailing upper-case ``X`` and keep ids that are then digits."""
    return parse_long_id(F.regexp_replace(_c(col), r"X\z", ""))


# Digits with an optional fraction and exponent; casts also take suffixes such as ``320d`` and hexadecimal forms.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(col: Column | str) -> Column:
    """Text to a finite double (``320``, ``320.0``, `` 7``); else null.

    Thousands separators, words, empty text and non-finite values give null.
    """
    v = F.when(_c(col).rlike(DECIMAL_NUMBER), _c(col)).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)


def parse_page_count(col: Column | str) -> Column:
    """A page count of at least 1, truncated to INT; else null."""
    v = parse_number(col)
    return F.when(v >= 1, v.try_cast("int"))


def is_english(col: Column | str) -> Column:
    return _c(col).isin(ENGLISH_CODES)


def encode_language(col: Column | str) -> Column:
    """``eng`` 0, ``en-US`` 1, ``en-GB`` 2, anything else null (as DOUBLE)."""
    c = _c(col)
    out = None
    for code, value in LANGUAGE_ENCODING.items():
        out = (F.when(c == code, F.lit(value)) if out is None
               else out.when(c == code, F.lit(value)))
    return out.otherwise(F.lit(None).cast("double"))


def present(col: Column | str) -> Column:
    """Non-null and non-empty (a blank of spaces counts as present)."""
    c = _c(col)
    return c.isNotNull() & (c != "")
