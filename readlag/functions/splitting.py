"""Reproducible assignment of users to train, validate and test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("train", "validate", "test")


def user_bucket(user_id: Column | str, seed: int = 42, buckets: int = 10) -> Column:
    """First 8 hex digits of md5("<seed>:<user_id>") as a number, modulo ``buckets``."""
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def split_of_user(user_id: Column | str, seed: int = 42) -> Column:
    """Buckets 0-7 train, 8 validate, 9 test: about 80/10/10, with no shuffle."""
    b = user_bucket(user_id, seed)
    return (F.when(b < 8, F.lit("train"))
            .when(b == 8, F.lit("validate"))
            .otherwise(F.lit("test")))
