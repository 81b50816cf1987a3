"""Regular expressions and array expressions for tokenising text.

Java's ``\\w`` and ``\\s`` are ASCII-only, so the classes are spelled out
with Unicode properties: letters, numbers and underscore are word
characters; ASCII white space, the information separators, NEL and every
Unicode space, line and paragraph separator (no-break space included) are
white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z} "

# A run of word characters, or a run of other characters that are not space.
WORD_OR_PUNCT = rf"[{WORD_CLASS}]+|[^{WORD_CLASS}{SPACE_CLASS}]+"
# A run of characters that are not white space.
NON_SPACE = rf"[^{SPACE_CLASS}]+"
# A TF-IDF term: two or more word characters.
TERM = rf"[{WORD_CLASS}]{{2,}}"
# A run of lower-case ASCII letters.
ASCII_WORD = r"[a-z]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def extract_all(col: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(_c(col), F.lit(pattern), 0)


def word_tokens(col: Column | str) -> Column:
    """Word and punctuation tokens, case kept; white space is never a token."""
    return extract_all(col, WORD_OR_PUNCT)


def whitespace_tokens(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters; never an empty token."""
    return extract_all(col, NON_SPACE)


def ascii_tokens(col: Column | str) -> Column:
    """Non-ASCII runs become a space, then lower-case ``a``-``z`` runs."""
    blanked = F.regexp_replace(_c(col), r"[^\x{00}-\x{7F}]+", " ")
    return extract_all(F.lower(blanked), ASCII_WORD)


def query_tokens(col: Column | str) -> Column:
    """Lower-case first, then every character outside ``a``-``z`` splits."""
    return extract_all(F.lower(_c(col)), ASCII_WORD)


def tfidf_terms(col: Column | str) -> Column:
    """Lower-cased runs of two or more word characters."""
    return extract_all(F.lower(_c(col)), TERM)


def join_tokens(col: Column | str) -> Column:
    """Tokens joined by single spaces; null when there are none."""
    c = _c(col)
    return F.when(F.size(c) > 0, F.array_join(c, " "))
