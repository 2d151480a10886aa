"""Subtitle keyword jobs."""

from __future__ import annotations

import pytest

from lectern.plans import keywords as kw
from tests.helpers import assert_matches_sql

SUBS = "line_id BIGINT, course_id INT, line_no INT, text STRING"


def _subs(spark, rows):
    return spark.createDataFrame(rows, SUBS)


def test_literal_tokens(spark):
    df = _subs(spark, [(1, 1, 1, "Don't  re-run 42 cafés")])
    assert [r.token for r in kw.tokens_of(df).collect()] == ["dont", "rerun", "cafs"]


def test_lines_tabs_and_blanks(spark):
    df = _subs(spark, [(1, 1, 1, "Hello\tWorld\r\n\n[MUSIC] 12\n   \nend"), (2, 1, 2, None),
                       (3, 1, 3, "")])
    lines = [(r.line_id, r.piece_no, r.clean) for r in kw.clean_lines_of(df).collect()]
    assert lines == [(1, 1, "hello\tworld"), (1, 3, "music "), (1, 5, "end")]
    toks = sorted(r.token for r in kw.tokens_of(df).collect())
    assert toks == ["end", "hello\tworld", "music"]


def test_stop_words_exact(spark):
    df = _subs(spark, [(1, 1, 1, "the The cat the dog"), (2, 2, 1, "a cat")])
    boring = spark.createDataFrame([("the",), ("the",), ("The",), ("",)], "word STRING")
    counts = {r.word: r.occurrences for r in kw.keyword_counts_of(df, boring).collect()}
    assert counts == {"cat": 2, "dog": 1, "a": 1}
    hits = {r.word: r.occurrences for r in kw.boring_word_hits_of(df, boring).collect()}
    assert hits == {"the": 3}
    top = [(r.word, r.occurrences, r.position) for r in kw.top_keywords_of(df, boring, 2).collect()]
    assert top == [("cat", 2, 1), ("a", 1, 2)]
    assert [r.word for r in kw.common_words_of(df).collect()] == ["cat"]


def test_raw_words(spark):
    df = _subs(spark, [(1, 1, 1, "Word word, é éé a\tb"), (2, 1, 2, None)])
    got = {r.word: r.occurrences for r in kw.raw_word_counts_of(df).collect()}
    assert got == {"Word": 1, "word,": 1, "éé": 1, "a\tb": 1}


@pytest.mark.parametrize("job,sql,ordered", [
    (kw.top_keywords, kw.TOP_KEYWORDS_SQL, True),
    (kw.keyword_counts, kw.KEYWORD_COUNTS_SQL, False),
    (kw.subtitle_tokens, kw.SUBTITLE_TOKENS_SQL, False),
    (kw.subtitle_clean_lines, kw.SUBTITLE_CLEAN_LINES_SQL, False),
    (kw.common_words, kw.COMMON_WORDS_SQL, False),
    (kw.boring_word_hits, kw.BORING_WORD_HITS_SQL, False),
    (kw.raw_word_counts, kw.RAW_WORD_COUNTS_SQL, False),
])
def test_matches_reference_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), small_dir, sql, ordered=ordered)


def test_top_ten_are_first_of_counts(spark, small_dir):
    from pyspark.sql import functions as F
    counts = kw.keyword_counts(spark, small_dir).orderBy(F.col("occurrences").desc(), "word")
    first = [(r.word, r.occurrences) for r in counts.limit(10).collect()]
    top = [(r.word, r.occurrences) for r in kw.top_keywords(spark, small_dir).collect()]
    assert top == first
    boring = {r.word for r in spark.read.parquet(f"{small_dir}/boring_words.parquet").collect()}
    assert not boring & {w for w, _ in top}
