"""Joins against word lists.

No join carries a broadcast hint: Spark knows how many bytes a stored lookup
table has, copies it to the executors if it is small, and otherwise shuffles,
with adaptive execution splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join_words(words: DataFrame, stop_list: DataFrame, word_col: str = "word",
                    list_col: str = "word") -> DataFrame:
    """Keep rows whose word is absent from ``stop_list``; exact, case-sensitive."""
    keys = stop_list.select(F.col(list_col).alias(word_col)).distinct()
    return words.join(keys, word_col, "left_anti")


def semi_join_words(words: DataFrame, stop_list: DataFrame, word_col: str = "word",
                    list_col: str = "word") -> DataFrame:
    """Keep rows whose word is present in ``stop_list``; a listed-twice word
    still keeps each row once."""
    keys = stop_list.select(F.col(list_col).alias(word_col)).distinct()
    return words.join(keys, word_col, "left_semi")
