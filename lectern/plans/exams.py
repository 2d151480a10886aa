"""Exam results: pass flags, typed scores and per-subject statistics.

Exam results arrive as CSV text, so every column is a string.  Numbers are
converted strictly (see :func:`lectern.functions.numbers.strict_int`): bad
values become NULL and are flagged, never failing the job and never comparing
as text (``'100'`` beats ``'9'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.numbers import failed_int, square_root, strict_int
from lectern.functions.rules import register_pass_rule
from lectern.operators.ordering import preview
from lectern.sources.files import write_table
from lectern.sources.tables import read_table

COLUMNS = ["student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade"]
NUMERIC = ["year", "quarter", "score"]
TYPED_VIEW = "exam_results_typed"
PREVIEW_ROWS = 100


# ---------------------------------------------------------------- DataFrame layer

def typed_results_of(results: DataFrame) -> DataFrame:
    """Results with year, quarter and score as integers and a bad_number flag."""
    bad = failed_int("year") | failed_int("quarter") | failed_int("score")
    return results.select(
        "student_id", "exam_center_id", "subject",
        strict_int("year").alias("year"), strict_int("quarter").alias("quarter"),
        strict_int("score").alias("score"), "grade", bad.alias("bad_number"))


def bad_number_rows_of(results: DataFrame) -> DataFrame:
    """The raw rows whose numeric text does not convert (the quarantine)."""
    bad = failed_int("year") | failed_int("quarter") | failed_int("score")
    return results.where(bad)


def write_bad_numbers(results: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write rows with unconvertible numbers apart, for inspection."""
    return write_table(bad_number_rows_of(results), path, mode)


def pass_flags_of(results: DataFrame) -> DataFrame:
    """Every result with ``pass`` from the named SQL pass rule."""
    name = register_pass_rule(results.sparkSession)
    return results.select(*COLUMNS, F.call_function(name, F.col("grade"), F.col("subject"))
                          .alias("pass"))


def top_grade_flags_of(results: DataFrame) -> DataFrame:
    """Every result with ``top_grade = (grade = 'A+')``."""
    return results.select(*COLUMNS, (F.col("grade") == F.lit("A+")).alias("top_grade"))


def center_pass_rates_of(results: DataFrame) -> DataFrame:
    """Per exam centre and subject: results, results with a pass verdict,
    passes and the pass rate among those with a verdict."""
    flagged = pass_flags_of(results)
    agg = flagged.groupBy("exam_center_id", "subject").agg(
        F.count(F.lit(1)).alias("results"), F.count("pass").alias("judged"),
        F.count(F.when(F.col("pass"), 1)).alias("passed"))
    return agg.select("exam_center_id", "subject", "results", "judged", "passed",
                      F.try_divide(F.col("passed").cast("double"), F.col("judged"))
                      .alias("pass_rate"))


def subject_stats_of(results: DataFrame) -> DataFrame:
    """Highest, lowest and mean numeric score per exact subject."""
    scored = results.select("subject", strict_int("score").alias("score"))
    return scored.groupBy("subject").agg(F.max("score").alias("max_score"),
                                         F.min("score").alias("min_score"),
                                         F.avg("score").alias("avg_score"))


def subject_year_pivot_of(results: DataFrame) -> DataFrame:
    """Subject by year: mean and sample deviation of scores to two places.

    Years come from the data (a bounded set); each year gives the columns
    ``<year>_avg_score`` and ``<year>_stddev_score``.
    """
    typed = results.select("subject", strict_int("year").alias("year"),
                           strict_int("score").alias("score")).where(F.col("year").isNotNull())
    years = [r.year for r in typed.select("year").distinct().orderBy("year").collect()]
    wide = (typed.groupBy("subject").pivot("year", years)
            .agg(F.round(F.avg("score"), 2).alias("avg_score"),
                 F.round(F.stddev_samp("score"), 2).alias("stddev_score")))
    return wide


def modern_art_recent_of(results: DataFrame, subject: str = "Modern Art",
                         from_year: int = 2007) -> DataFrame:
    """Results in one subject from ``from_year`` onwards, columns unchanged."""
    return results.where((F.col("subject") == F.lit(subject))
                         & (strict_int("year") >= F.lit(from_year))).select(*COLUMNS)


def distinct_years_of(results: DataFrame) -> DataFrame:
    """Distinct converted years in ascending order, answered in SQL over a view."""
    spark = results.sparkSession
    typed_results_of(results).createOrReplaceTempView(TYPED_VIEW)
    return spark.sql(f"""
        SELECT year, CAST(row_number() OVER (ORDER BY year) AS INT) AS position
        FROM (SELECT DISTINCT year FROM {TYPED_VIEW} WHERE year IS NOT NULL)
        ORDER BY position""")


def pass_preview_of(results: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n pass-flagged rows ordered by every column, numbered 1..n."""
    flagged = pass_flags_of(results)
    order = [F.col(c).asc_nulls_first() for c in COLUMNS + ["pass"]]
    head = preview(flagged, order, n)
    return head.select(F.col("position").cast("int"), *COLUMNS, "pass")


def score_roots_of(results: DataFrame) -> DataFrame:
    """Each distinct non-negative converted score with its square root."""
    scores = results.select(strict_int("score").alias("score")).where(F.col("score") >= 0)
    return scores.distinct().select("score", square_root("score").alias("score_root"))


def totals_of(results: DataFrame) -> DataFrame:
    """Row count, rows with a numeric score, and the sum of those scores."""
    score = strict_int("score")
    return results.agg(F.count(F.lit(1)).alias("result_rows"),
                       F.count(score).alias("scored_rows"),
                       F.sum(score).cast("bigint").alias("score_sum"))


# ---------------------------------------------------------------- table layer

def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_results")


def exam_pass_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam result flagged passed or failed by its subject's rule."""
    return pass_flags_of(_results(spark, data_dir))


def exam_top_grade_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam result flagged when the grade is A+."""
    return top_grade_flags_of(_results(spark, data_dir))


def exam_typed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam results with integer year, quarter and score and a bad_number flag."""
    return typed_results_of(_results(spark, data_dir))


def exam_center_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per exam centre and subject."""
    return center_pass_rates_of(_results(spark, data_dir))


def exam_subject_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min and mean score per subject."""
    return subject_stats_of(_results(spark, data_dir))


def exam_subject_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject by year table of mean and deviation of scores."""
    return subject_year_pivot_of(_results(spark, data_dir))


def exam_modern_art_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modern Art results from 2007 onwards."""
    return modern_art_recent_of(_results(spark, data_dir))


def exam_distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct exam years in ascending order."""
    return distinct_years_of(_results(spark, data_dir))


def exam_pass_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred pass-flagged rows under a total order."""
    return pass_preview_of(_results(spark, data_dir))


def exam_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exam rows whose year, quarter or score text does not convert."""
    return bad_number_rows_of(_results(spark, data_dir))


def exam_score_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct numeric score with its square root."""
    return score_roots_of(_results(spark, data_dir))


def exam_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and total of numeric scores."""
    return totals_of(_results(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

def _int_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({col}, ' ') AS INTEGER) END")


def _bad_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND ({_int_sql(col)}) IS NULL)"


_PASS_SQL = """CASE WHEN grade IS NULL OR subject IS NULL THEN NULL
     WHEN subject = 'Biology' THEN starts_with(grade, 'A')
     ELSE starts_with(grade, 'A') OR starts_with(grade, 'B') OR starts_with(grade, 'C') END"""

EXAM_PASS_FLAGS_SQL = f"SELECT *, {_PASS_SQL} AS pass FROM exam_results"

EXAM_TOP_GRADE_SQL = "SELECT *, grade = 'A+' AS top_grade FROM exam_results"

EXAM_TYPED_RESULTS_SQL = f"""
SELECT student_id, exam_center_id, subject, {_int_sql('year')} AS year,
       {_int_sql('quarter')} AS quarter, {_int_sql('score')} AS score, grade,
       ({_bad_sql('year')} OR {_bad_sql('quarter')} OR {_bad_sql('score')}) AS bad_number
FROM exam_results
"""

EXAM_SUBJECT_STATS_SQL = f"""
SELECT subject, max(s) AS max_score, min(s) AS min_score, avg(s) AS avg_score
FROM (SELECT subject, {_int_sql('score')} AS s FROM exam_results) GROUP BY subject
"""

EXAM_MODERN_ART_SQL = f"""
SELECT * FROM exam_results WHERE subject = 'Modern Art' AND {_int_sql('year')} >= 2007
"""

EXAM_DISTINCT_YEARS_SQL = f"""
SELECT y AS year, (row_number() OVER (ORDER BY y))::INTEGER AS position
FROM (SELECT DISTINCT {_int_sql('year')} AS y FROM exam_results) WHERE y IS NOT NULL
ORDER BY position
"""

EXAM_PASS_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY student_id NULLS FIRST, exam_center_id NULLS FIRST,
        subject NULLS FIRST, year NULLS FIRST, quarter NULLS FIRST, score NULLS FIRST,
        grade NULLS FIRST, pass NULLS FIRST))::INTEGER AS position, *
FROM (SELECT *, {_PASS_SQL} AS pass FROM exam_results)
ORDER BY position LIMIT 100
"""

EXAM_SCORE_ROOTS_SQL = f"""
SELECT DISTINCT s AS score, sqrt(s) AS score_root
FROM (SELECT {_int_sql('score')} AS s FROM exam_results) WHERE s >= 0
"""

EXAM_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS result_rows, count(s)::BIGINT AS scored_rows,
       sum(s)::BIGINT AS score_sum
FROM (SELECT {_int_sql('score')} AS s FROM exam_results)
"""

EXAM_BAD_NUMBERS_SQL = f"""
SELECT * FROM exam_results
WHERE {_bad_sql('year')} OR {_bad_sql('quarter')} OR {_bad_sql('score')}
"""

EXAM_CENTER_PASS_RATES_SQL = f"""
SELECT exam_center_id, subject, count(*)::BIGINT AS results, count(p)::BIGINT AS judged,
       count(*) FILTER (WHERE p)::BIGINT AS passed,
       CASE WHEN count(p) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE p))::DOUBLE / count(p) END AS pass_rate
FROM (SELECT exam_center_id, subject, {_PASS_SQL} AS p FROM exam_results)
GROUP BY exam_center_id, subject
"""
