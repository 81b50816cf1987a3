"""ISBN check-digit validation as plain arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digit(c: Column, i: int) -> Column:
    return F.substring(c, i, 1).try_cast("int")


def isbn10_valid(col: Column | str, allow_x: bool = False) -> Column:
    """Ten digits whose sum under weights 10 down to 1 is divisible by 11.

    Nothing is stripped; null and empty are invalid.  A final ``X`` counts
    as 10 only with ``allow_x``.
    """
    c = F.col(col) if isinstance(col, str) else col
    shape = r"^[0-9]{9}[0-9X]\z" if allow_x else r"^[0-9]{10}\z"
    last = F.when(F.substring(c, 10, 1) == "X", F.lit(10)).otherwise(_digit(c, 10))
    total = sum((_digit(c, i) * (11 - i) for i in range(1, 10)), last)
    return F.coalesce(F.when(c.rlike(shape), (total % 11) == 0), F.lit(False))


def isbn13_valid(col: Column | str) -> Column:
    """After removing hyphens and spaces, 13 digits with weights 1, 3, 1, ...
    summing to a multiple of 10.  No prefix check."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.translate(c, "- ", "")
    total = sum(_digit(s, i) * (1 if i % 2 == 1 else 3) for i in range(1, 14))
    return F.coalesce(F.when(s.rlike(r"^[0-9]{13}\z"), (total % 10) == 0), F.lit(False))
