"""Column statistics computed in a single aggregation pass.

``describe`` and the correlation screens build one ``agg`` with a few terms
per column (or per pair), so the data is scanned once and the partial
aggregates are combined map-side; results are then turned into rows with
``inline``.  Pearson correlation is written as
``sxy / sqrt(sxx * syy)`` over the regression moments, which returns NULL for
a constant column instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, n, mean, stddev, min, max) per column; NULLs ignored.

    stddev is the sample deviation (NULL below two values); all statistics
    are NULL for a column with no values.  One scan for all columns.
    """
    terms = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        terms += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                  F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                  F.max(x).alias(f"hi{i}")]
    wide = df.agg(*terms)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                              F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def _pearson(a: Column, b: Column) -> Column:
    sxy = F.regr_sxy(a, b)
    return F.try_divide(sxy, F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def _prepared(col: str, zero_fill: bool) -> Column:
    x = F.col(col).cast("double")
    return F.coalesce(x, F.lit(0.0)) if zero_fill else x


def corr_with_target(df: DataFrame, target: str, cols: Sequence[str],
                     zero_fill: bool = True) -> DataFrame:
    """(column_name, r): Pearson correlation of each column with ``target``.

    With ``zero_fill`` (the default) NULL counts as 0 in both columns; without
    it, pairs with a NULL are skipped.  r is NULL when a column is constant.
    """
    y = _prepared(target, zero_fill)
    wide = df.agg(*[_pearson(y, _prepared(c, zero_fill)).alias(f"r{i}")
                    for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("r"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def corr_matrix(df: DataFrame, cols: Sequence[str], zero_fill: bool = True) -> DataFrame:
    """(column_a, column_b, r) for every ordered pair, diagonal included.

    Each unordered pair is computed once, in one pass, and mirrored.
    """
    n = len(cols)
    terms = [_pearson(_prepared(cols[i], zero_fill), _prepared(cols[j], zero_fill))
             .alias(f"r{i}_{j}") for i in range(n) for j in range(i, n)]
    wide = df.agg(*terms)

    def cell(i: int, j: int) -> str:
        return f"r{min(i, j)}_{max(i, j)}"

    rows = F.array(*[F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"),
                              F.col(cell(i, j)).alias("r"))
                     for i in range(n) for j in range(n)])
    return wide.select(F.inline(rows))
