"""Reproducible hash buckets for train and holdout splits.

A row's bucket depends only on its key, so a split never changes between runs
or cluster layouts, and every row of one key lands on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salt placed before the key text, so bucket = md5('42:' || key).
SPLIT_SALT = "42:"


def md5_bucket(key_text: Column, buckets: int = 100, salt: str = SPLIT_SALT) -> Column:
    """First 8 hex digits of md5(salt || key_text), as an unsigned number, mod ``buckets``."""
    digest = F.md5(F.concat(F.lit(salt), key_text))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def split_part(key: str, train_below: int) -> Column:
    """'train' when the bucket of column ``key`` is below ``train_below``, else 'holdout'."""
    return F.when(md5_bucket(F.col(key).cast("string")) < train_below, F.lit("train")).otherwise(
        F.lit("holdout"))
