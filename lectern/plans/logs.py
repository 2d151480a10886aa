"""Server-log reports: ingest raw collector lines, then count by level and month.

Raw lines look like ``LEVEL,yyyy-M-d H:mm:ss``.  Ingest strips one trailing
carriage return, drops every header copy (one per concatenated file), splits
at the first comma and parses the time strictly in UTC.  Lines that do not
parse are quarantined with a reason rather than guessed at.  All parsing is
built-in expressions evaluated once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.dates import MONTH_NAMES, month_name, parse_log_time, utc_month_number
from lectern.functions.text import drop_trailing_cr, strip_ascii_whitespace
from lectern.operators.ordering import with_position
from lectern.sources.files import write_table
from lectern.sources.tables import read_table

HEADER_PREFIX = "level,datetime"


# ---------------------------------------------------------------- DataFrame layer

def log_records_of(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                   separator: str = ",") -> DataFrame:
    """Header-free lines split at the first ``separator`` (``","`` or ``": "``).

    Columns: *keep, text (line without its trailing CR), has_separator,
    level (text before the first separator, or the whole
    text without one) and time_text (the rest, trimmed of ASCII whitespace).
    """
    text = drop_trailing_cr("line")
    staged = lines.select(*keep, text.alias("text"))
    staged = staged.where(~F.startswith(F.col("text"), F.lit(HEADER_PREFIX)))
    pos = F.instr(F.col("text"), separator)
    return staged.select(
        *keep, "text", (pos > 0).alias("has_separator"),
        F.when(pos > 0, F.substring_index(F.col("text"), separator, 1))
         .otherwise(F.col("text")).alias("level"),
        F.when(pos > 0, strip_ascii_whitespace(F.substr(F.col("text"), pos + len(separator))))
         .alias("time_text"))


def _with_log_time(rec: DataFrame, *cols: str) -> DataFrame:
    """Add logged_at, parsed exactly once per row.

    The parse is produced by a one-element generator: a filter on a
    generator's output cannot be copied below it, so the parse runs once
    instead of once in a pushed-down filter and again in the projection.
    """
    return rec.select(*cols, F.explode(F.array(parse_log_time("time_text"))).alias("logged_at"))


def parse_log_lines_of(lines: DataFrame) -> DataFrame:
    """Every non-header line with its parse outcome.

    Columns: line_id, line, level, logged_at (NULL unless parsed) and reason
    (NULL when parsed, else 'no_comma' or 'bad_time').
    """
    rec = _with_log_time(log_records_of(lines, keep=("line_id", "line")),
                         "line_id", "line", "level", "has_separator")
    return rec.select(
        "line_id", "line", "level", "logged_at",
        F.when(~F.col("has_separator"), F.lit("no_comma"))
         .when(F.col("logged_at").isNull(), F.lit("bad_time")).alias("reason"))


def parsed_logs_of(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """(*keep, level, logged_at) of every line that parses."""
    parsed = _with_log_time(log_records_of(lines, keep), *keep, "level")
    return parsed.where(F.col("logged_at").isNotNull())


def quarantined_logs_of(lines: DataFrame) -> DataFrame:
    """(line_id, line, reason) of every non-header line that does not parse."""
    return (parse_log_lines_of(lines).where(F.col("reason").isNotNull())
            .select("line_id", "line", "reason"))


def write_ingested_logs(lines: DataFrame, parsed_path: str, quarantine_path: str,
                        mode: str = "errorifexists") -> tuple[str, str]:
    """Write parsed rows and quarantined lines as two tables.

    One scan of the input feeds both outputs: the staged rows are cached
    for the two writes and released afterwards.
    """
    staged = parse_log_lines_of(lines).persist()
    try:
        write_table(staged.where(F.col("reason").isNull())
                    .select("line_id", "level", "logged_at"), parsed_path, mode)
        write_table(staged.where(F.col("reason").isNotNull())
                    .select("line_id", "line", "reason"), quarantine_path, mode)
    finally:
        staged.unpersist()
    return parsed_path, quarantine_path


def level_counts_of(lines: DataFrame) -> DataFrame:
    """(level, messages) over lines with a comma; the date is not checked."""
    rec = log_records_of(lines, keep=())
    return (rec.where(F.col("has_separator")).groupBy("level")
            .agg(F.count(F.lit(1)).alias("messages")))


def monthly_counts_of(parsed: DataFrame) -> DataFrame:
    """Messages per level and calendar month, years merged, in calendar order."""
    counts = (parsed.select("level", utc_month_number("logged_at").alias("month_num"))
              .groupBy("level", "month_num").agg(F.count(F.lit(1)).alias("total")))
    ranked = with_position(counts, [F.col("month_num").asc(), F.col("level").asc()])
    return ranked.select("level", month_name("month_num").alias("month"),
                         F.col("month_num").cast("int"), "total",
                         F.col("position").cast("int"))


def month_pivot_of(parsed: DataFrame) -> DataFrame:
    """Level by month table of counts, twelve named columns, empty cells 0."""
    months = parsed.select("level", utc_month_number("logged_at").alias("month_num"))
    wide = months.groupBy("level").pivot("month_num", list(range(1, 13))).count()
    wide = wide.na.fill(0, [str(m) for m in range(1, 13)])
    return wide.select("level", *[F.col(str(m)).cast("bigint").alias(name)
                                  for m, name in enumerate(MONTH_NAMES, start=1)])


# ---------------------------------------------------------------- table layer

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def log_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (line_id, level, logged_at) rows of every line that parses."""
    return parsed_logs_of(_lines(spark, data_dir))


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with their reason."""
    return quarantined_logs_of(_lines(spark, data_dir))


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per level."""
    return level_counts_of(_lines(spark, data_dir))


def log_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per level and month, years merged."""
    return monthly_counts_of(parsed_logs_of(_lines(spark, data_dir)))


def log_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level by month table of message counts."""
    return month_pivot_of(parsed_logs_of(_lines(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL

_LOG_CTES = r"""
WITH l AS (
  SELECT line_id, line, regexp_replace(line, '\r$', '') AS text FROM log_lines),
h AS (SELECT * FROM l WHERE NOT starts_with(text, 'level,datetime')),
s AS (
  SELECT line_id, line, text, strpos(text, ',') > 0 AS has_separator,
         CASE WHEN strpos(text, ',') > 0 THEN split_part(text, ',', 1) ELSE text END AS level,
         regexp_replace(substr(text, strpos(text, ',') + 1),
                        '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS time_text
  FROM h),
p AS (
  SELECT line_id, level, has_separator,
         CASE WHEN has_separator AND regexp_full_match(time_text,
              '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS logged_at
  FROM s),
ok AS (SELECT line_id, level, logged_at FROM p WHERE logged_at IS NOT NULL)
"""

LOG_FILE_INGEST_SQL = _LOG_CTES + "SELECT line_id, level, logged_at FROM ok"

LOG_LEVEL_COUNTS_SQL = _LOG_CTES + """
SELECT level, count(*)::BIGINT AS messages FROM s WHERE has_separator GROUP BY level
"""

LOG_MONTHLY_COUNTS_SQL = _LOG_CTES + """
SELECT level, monthname(logged_at) AS month, month(logged_at)::INTEGER AS month_num,
       count(*)::BIGINT AS total,
       (row_number() OVER (ORDER BY month(logged_at), level))::INTEGER AS position
FROM ok GROUP BY level, month(logged_at), monthname(logged_at)
ORDER BY position
"""

LOG_MONTH_PIVOT_SQL = _LOG_CTES + "SELECT level, " + ", ".join(
    f"count(*) FILTER (WHERE month(logged_at) = {m})::BIGINT AS {name}"
    for m, name in enumerate(MONTH_NAMES, start=1)) + " FROM ok GROUP BY level"

LOG_QUARANTINE_SQL = _LOG_CTES + """
SELECT s.line_id, s.line, CASE WHEN NOT s.has_separator THEN 'no_comma' ELSE 'bad_time' END AS reason
FROM s JOIN p ON s.line_id = p.line_id WHERE p.logged_at IS NULL
"""
