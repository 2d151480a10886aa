"""Business rules of the platform, as native column expressions.

Rules are plain expressions so they stay inside whole-stage code generation;
the exam pass rule is also registered as a SQL function so SQL text and
DataFrame code can call it by name.
"""

from __future__ import annotations

import typing
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Engagement points by completion ratio: (exclusive lower bound, points),
# highest bound first; a ratio at or below every bound scores 0.
SCORE_BANDS = ((0.9, 10), (0.5, 4), (0.25, 2))

# Countries kept as their own market group.
TOP_COUNTRIES = ["GB", "US", "IN", "UNKNOWN"]
# Country codes grouped as EUROPE: the EU members (Greece as EL) plus CH, IS,
# NO, LI and the code EU itself.
EUROPEAN_COUNTRIES = ["BE", "BG", "CZ", "DK", "DE", "EE", "IE", "EL", "ES", "FR", "HR", "IT",
                      "CY", "LV", "LT", "LU", "HU", "MT", "NL", "AT", "PL", "PT", "RO", "SI",
                      "SK", "FI", "SE", "CH", "IS", "NO", "LI", "EU"]

PASS_RULE_NAME = "has_passed"
PASS_RULE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(grade STRING, subject STRING)
RETURNS BOOLEAN
RETURN CASE
  WHEN grade IS NULL OR subject IS NULL THEN NULL
  WHEN subject = 'Biology' THEN startswith(grade, 'A')
  ELSE startswith(grade, 'A') OR startswith(grade, 'B') OR startswith(grade, 'C')
END
"""


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def score_band(ratio: str | Column, bands: Sequence[tuple[float, int]] = SCORE_BANDS) -> Column:
    """Points for a ratio: the first band whose bound it strictly exceeds, else 0."""
    r = _c(ratio)
    expr = None
    for bound, points in bands:
        expr = (F.when(r > bound, F.lit(points)) if expr is None
                else expr.when(r > bound, F.lit(points)))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def has_passed(grade: str | Column, subject: str | Column) -> Column:
    """Biology passes on a grade starting with A, other subjects on A, B or C.

    NULL when grade or subject is NULL.  Subjects match exactly.
    """
    g, s = _c(grade), _c(subject)
    general = F.startswith(g, F.lit("A")) | F.startswith(g, F.lit("B")) | F.startswith(g, F.lit("C"))
    return (F.when(g.isNull() | s.isNull(), F.lit(None).cast("boolean"))
            .when(s == "Biology", F.startswith(g, F.lit("A")))
            .otherwise(general))


def register_pass_rule(spark: SparkSession, name: str = PASS_RULE_NAME) -> str:
    """Register the pass rule as a SQL function ``name(grade, subject)``.

    The function body is SQL, so Catalyst inlines it into every plan that
    calls it; no Python runs per row.  Returns the name for ``call_function``.
    """
    spark.sql(PASS_RULE_SQL.format(name=name))
    return name


def country_group(country: str | Column, top: Sequence[str] = TOP_COUNTRIES,
                  europe: Sequence[str] = EUROPEAN_COUNTRIES, europe_name: str = "EUROPE",
                  other_name: str = "OTHER") -> Column:
    """Market group of a country code; exact matches only, NULL gives OTHER."""
    c = _c(country)
    return (F.when(c.isin(list(top)), c)
            .when(c.isin(list(europe)), F.lit(europe_name))
            .otherwise(F.lit(other_name)))


def register_vectorized(spark: SparkSession, name: str, fn, return_type: str) -> str:
    """Register a pandas function (Series in, Series out) under ``name``.

    The function runs on Arrow batches, never row by row, and is callable by
    name from SQL and from DataFrame code (``F.call_function(name, ...)``).
    Prefer a SQL function or built-in expression when the rule can be
    written as one; this is for logic that needs Python.
    """
    # resolve postponed (string) annotations so the Series types are visible
    fn.__annotations__ = typing.get_type_hints(fn)
    spark.udf.register(name, F.pandas_udf(fn, return_type))
    return name


def converted_label(payments_made: str | Column) -> Column:
    """1 when at least one payment was made, else 0 (NULL gives 0)."""
    return F.when(_c(payments_made) >= 1, F.lit(1)).otherwise(F.lit(0))


def inactive_label(next_month_views: str | Column) -> Column:
    """0 when next month's views are above 0, else 1 (NULL gives 1)."""
    return F.when(_c(next_month_views) > 0, F.lit(0)).otherwise(F.lit(1))
