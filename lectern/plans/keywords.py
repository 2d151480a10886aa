"""Subtitle keywords: which words courses actually use.

Subtitle texts are split into lines, reduced to lower-case ASCII letters and
whitespace, and split on single spaces.  Everything is a chain of built-in
string functions and ``explode``, so it runs code-generated in the scan stage;
word counts are combined map-side before the one shuffle on the word, which
keeps even the most frequent word (a third of all tokens) cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.text import clean_text, has_visible, split_lines, split_on_space
from lectern.operators.ordering import top_k, top_k_per_group
from lectern.operators.relational import anti_join_words, semi_join_words
from lectern.session import checkpoint_root
from lectern.sources.tables import read_table

TOP_WORDS = 10


# ---------------------------------------------------------------- DataFrame layer

def clean_lines_of(subtitles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(line_id, piece_no, clean, *keep): cleaned pieces that hold a letter.

    piece_no numbers the pieces of a text between line breaks from 1,
    counting blank pieces too.
    """
    pieces = (subtitles.where(F.col("text").isNotNull())
              .select("line_id", *keep, F.posexplode(split_lines("text")).alias("pos", "piece")))
    cleaned = pieces.select("line_id", *keep, (F.col("pos") + 1).cast("int").alias("piece_no"),
                            clean_text("piece").alias("clean"))
    return cleaned.where(has_visible("clean"))


def tokens_of(subtitles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(line_id, token, *keep): one row per word occurrence, no stop-word removal."""
    lines = clean_lines_of(subtitles, keep)
    tokens = lines.select("line_id", F.explode(split_on_space("clean")).alias("token"), *keep)
    return tokens.where(has_visible("token"))


def _occurrences(subtitles: DataFrame) -> DataFrame:
    """(word, occurrences), counted before any join so that it sees each word once."""
    return (tokens_of(subtitles).groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def keyword_counts_of(subtitles: DataFrame, boring: DataFrame) -> DataFrame:
    """(word, occurrences) of every token not on the stop list."""
    return anti_join_words(_occurrences(subtitles), boring)


def top_keywords_of(subtitles: DataFrame, boring: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent non-boring words, ties by word, numbered 1..k."""
    counts = keyword_counts_of(subtitles, boring)
    ranked = top_k(counts, [F.col("occurrences").desc(), F.col("word").asc()], k)
    return ranked.select("word", "occurrences", F.col("position").cast("int"))


def common_words_of(subtitles: DataFrame, group: str = "course_id") -> DataFrame:
    """Words found in at least one line of every group that has any word.

    Counting is by presence: distinct (word, group) pairs are formed map-side
    first, then each word's group count is compared with the number of groups.
    """
    checkpoint_root(subtitles.sparkSession)
    # The distinct pairs (vocabulary x groups, far smaller than the token
    # stream) are checkpointed so both the group count and the per-word
    # count read them instead of tokenising the subtitles twice.
    pairs = (tokens_of(subtitles, keep=(group,)).select(F.col("token").alias("word"), group)
             .distinct().checkpoint(eager=True))
    groups = pairs.select(group).distinct().agg(F.count(F.lit(1)).alias("n"))
    per_word = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("groups"))
    return per_word.where(F.col("groups") == groups.scalar()).select("word")


def course_keywords_of(subtitles: DataFrame, boring: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """(course_id, rank, word, occurrences, courses, score): words that tell courses apart.

    A word scores its occurrences in the course times the logarithm of all
    courses per course that uses it; words of every course score nothing and
    are left out.  Ties go to the word that sorts first.
    """
    checkpoint_root(subtitles.sparkSession)
    # word counts, far fewer than words, are read twice
    counts = anti_join_words(
        tokens_of(subtitles, keep=("course_id",)).groupBy("course_id", F.col("token").alias("word"))
        .agg(F.count("*").alias("occurrences")), boring).checkpoint(eager=True)
    total = counts.agg(F.count_distinct("course_id")).scalar()
    scored = (counts.withColumn("courses", F.count("*").over(Window.partitionBy("word")))
              .withColumn("total", total).where("courses < total")
              .withColumn("score", F.col("occurrences") * F.ln(F.col("total") / F.col("courses"))))
    ranked = top_k_per_group(scored, ["course_id"], [F.round("score", 9).desc(), F.col("word").asc()], k)
    return ranked.select("course_id", F.col("rank").cast("int"), "word", "occurrences", "courses", "score")


def boring_word_hits_of(subtitles: DataFrame, boring: DataFrame) -> DataFrame:
    """(word, occurrences) of stop-list words that occur in the subtitles."""
    return semi_join_words(_occurrences(subtitles), boring)


def raw_word_counts_of(subtitles: DataFrame, min_length: int = 2) -> DataFrame:
    """Counts of raw space-separated tokens of at least ``min_length`` characters."""
    words = (subtitles.where(F.col("text").isNotNull())
             .select(F.explode(split_on_space("text")).alias("word")))
    return (words.where(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


# ---------------------------------------------------------------- table layer

def _subtitles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subtitle_lines")


def _boring(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boring_words")


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent non-boring subtitle words."""
    return top_keywords_of(_subtitles(spark, data_dir), _boring(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every non-boring subtitle word."""
    return keyword_counts_of(_subtitles(spark, data_dir), _boring(spark, data_dir))


def subtitle_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence in the subtitles."""
    return tokens_of(_subtitles(spark, data_dir))


def subtitle_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtitle lines reduced to lower-case letters and whitespace."""
    return clean_lines_of(_subtitles(spark, data_dir))


def common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words used by every course: candidates for a stop list."""
    return common_words_of(_subtitles(spark, data_dir))


def course_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best tell each course's subtitles from the others'."""
    return course_keywords_of(_subtitles(spark, data_dir), _boring(spark, data_dir))


def boring_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stop-list word occurs in the subtitles."""
    return boring_word_hits_of(_subtitles(spark, data_dir), _boring(spark, data_dir))


def raw_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw, uncleaned words of two or more characters."""
    return raw_word_counts_of(_subtitles(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_PIECES_SQL = r"""
WITH pieces AS (
  SELECT line_id, course_id,
         unnest(string_split_regex(text, '\r?\n')) AS piece,
         unnest(generate_series(1, len(string_split_regex(text, '\r?\n')))) AS piece_no
  FROM subtitle_lines WHERE text IS NOT NULL),
clean AS (
  SELECT line_id, course_id, piece_no,
         lower(regexp_replace(piece, '[^a-zA-Z \t\n\v\f\r]', '', 'g')) AS clean
  FROM pieces),
lines AS (SELECT * FROM clean WHERE regexp_matches(clean, '[^ \t\n\v\f\r]')),
toks AS (SELECT line_id, course_id, unnest(string_split(clean, ' ')) AS token FROM lines),
tokens AS (SELECT * FROM toks WHERE regexp_matches(token, '[^ \t\n\v\f\r]'))
"""

SUBTITLE_CLEAN_LINES_SQL = _PIECES_SQL + """
SELECT line_id, piece_no::INTEGER AS piece_no, clean FROM lines
"""

SUBTITLE_TOKENS_SQL = _PIECES_SQL + "SELECT line_id, token FROM tokens"

KEYWORD_COUNTS_SQL = _PIECES_SQL + """
SELECT token AS word, count(*)::BIGINT AS occurrences FROM tokens
WHERE token NOT IN (SELECT word FROM boring_words)
GROUP BY token
"""

TOP_KEYWORDS_SQL = """
SELECT word, occurrences,
       (row_number() OVER (ORDER BY occurrences DESC, word))::INTEGER AS position
FROM (""" + KEYWORD_COUNTS_SQL + """)
ORDER BY position LIMIT 10
"""

COMMON_WORDS_SQL = _PIECES_SQL + """
SELECT token AS word FROM tokens GROUP BY token
HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM tokens)
"""

COURSE_KEYWORDS_SQL = _PIECES_SQL + """,
c AS (SELECT course_id, token AS word, count(*)::BIGINT AS occurrences FROM tokens
      WHERE token NOT IN (SELECT word FROM boring_words) GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS courses,
             (SELECT count(DISTINCT course_id) FROM c) AS total FROM c),
r AS (SELECT *, occurrences * ln(total / courses) AS score FROM s WHERE courses < total),
p AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY round(score, 9) DESC, word)::INTEGER AS rank
      FROM r)
SELECT course_id, rank, word, occurrences, courses, score FROM p WHERE rank <= 10
"""

BORING_WORD_HITS_SQL = _PIECES_SQL + """
SELECT token AS word, count(*)::BIGINT AS occurrences FROM tokens
WHERE token IN (SELECT word FROM boring_words)
GROUP BY token
"""

RAW_WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS occurrences
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM subtitle_lines
      WHERE text IS NOT NULL)
WHERE length(word) >= 2
GROUP BY word
"""
