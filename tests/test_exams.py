"""Exam-result jobs."""

from __future__ import annotations

import os

import pytest

from lectern.plans import exams
from tests.helpers import assert_matches_sql

EXAMS = ("student_id STRING, exam_center_id STRING, subject STRING, year STRING, "
         "quarter STRING, score STRING, grade STRING")


def _exams(spark, rows):
    return spark.createDataFrame(rows, EXAMS)


def test_pass_rule_literals(spark):
    df = _exams(spark, [("1", "c", "Biology", "2010", "1", "90", "A+"),
                        ("2", "c", "Biology", "2010", "1", "70", "B"),
                        ("3", "c", "Math", "2010", "1", "60", "C"),
                        ("4", "c", "Math", "2010", "1", "40", "D"),
                        ("5", "c", None, "2010", "1", "85", "A"),
                        ("6", "c", "biology", "2010", "1", "70", "B"),
                        ("7", "c", "Math", "2010", "1", "70", None)])
    got = {r.student_id: r["pass"] for r in exams.pass_flags_of(df).collect()}
    assert got == {"1": True, "2": False, "3": True, "4": False, "5": None, "6": True, "7": None}
    # the same rule is callable from SQL by name
    df.createOrReplaceTempView("exam_literals")
    sql = spark.sql("SELECT student_id, has_passed(grade, subject) AS p FROM exam_literals")
    assert {r.student_id: r.p for r in sql.collect()} == got


def test_strict_numbers(spark):
    df = _exams(spark, [("1", "c", "Math", "2010", "1", "9", "A"),
                        ("2", "c", "Math", "2010", "1", "100", "A"),
                        ("3", "c", "Math", " 2011", "2", "absent", "A"),
                        ("4", "c", "Math", "2012", "3", "73.5", "A"),
                        ("5", "c", "Math", "2012", "3", "", "A"),
                        ("6", "c", "Math", "2012", "3", None, "A"),
                        ("7", "c", "Math", "2012", "3", " 73", "A"),
                        ("8", "c", "Math", "2012", "3", "99999999999", "A")])
    typed = {r.student_id: (r.year, r.score, r.bad_number)
             for r in exams.typed_results_of(df).collect()}
    assert typed["3"] == (2011, None, True) and typed["6"] == (2012, None, False)
    assert typed["7"] == (2012, 73, False) and typed["8"] == (2012, None, True)
    stats = exams.subject_stats_of(df).first()
    assert (stats.max_score, stats.min_score) == (100, 9)
    assert exams.bad_number_rows_of(df).count() == 4


@pytest.mark.parametrize("job,sql,ordered", [
    (exams.exam_pass_flags, exams.EXAM_PASS_FLAGS_SQL, False),
    (exams.exam_top_grade_flags, exams.EXAM_TOP_GRADE_SQL, False),
    (exams.exam_typed_results, exams.EXAM_TYPED_RESULTS_SQL, False),
    (exams.exam_subject_stats, exams.EXAM_SUBJECT_STATS_SQL, False),
    (exams.exam_modern_art_recent, exams.EXAM_MODERN_ART_SQL, False),
    (exams.exam_distinct_years, exams.EXAM_DISTINCT_YEARS_SQL, True),
    (exams.exam_pass_preview, exams.EXAM_PASS_PREVIEW_SQL, True),
    (exams.exam_score_roots, exams.EXAM_SCORE_ROOTS_SQL, False),
    (exams.exam_totals, exams.EXAM_TOTALS_SQL, False),
    (exams.exam_bad_numbers, exams.EXAM_BAD_NUMBERS_SQL, False),
    (exams.exam_center_pass_rates, exams.EXAM_CENTER_PASS_RATES_SQL, False),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, ordered, scale):
    d = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, d), d, sql, ordered=ordered)


def test_year_pivot_columns(spark, small_dir):
    df = exams.exam_subject_year_pivot(spark, small_dir)
    assert df.columns[0] == "subject"
    assert "2005_avg_score" in df.columns and "2014_stddev_score" in df.columns


def test_year_pivot_matches_pandas(spark, small_dir):
    import math
    import re as _re

    import pandas as pd

    def strict(text):
        if text is None:
            return None
        body = text.strip(" ")
        return int(body) if _re.fullmatch(r"[+-]?[0-9]+", body) else None

    raw = pd.read_parquet(os.path.join(small_dir, "exam_results.parquet"))
    raw["y"] = raw.year.map(strict)
    raw["s"] = raw.score.map(strict)
    raw = raw[raw.y.notna()]
    got = {r.subject: r.asDict() for r in exams.exam_subject_year_pivot(spark, small_dir).collect()}
    for (subject, year), g in raw.groupby(["subject", "y"], dropna=False):
        row = got[None if pd.isna(subject) else subject]
        scores = g.s.dropna()
        mean = row[f"{int(year)}_avg_score"]
        if len(scores) == 0:
            assert mean is None
            continue
        assert math.isclose(mean, round(scores.mean(), 2), abs_tol=0.011)
        sd = row[f"{int(year)}_stddev_score"]
        if len(scores) > 1:
            assert math.isclose(sd, round(scores.std(ddof=1), 2), abs_tol=0.011)
