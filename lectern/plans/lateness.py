"""Chapter views on their way to the collector: how late they arrive, and which never do."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.operators.ordering import with_global_position
from lectern.sources.tables import read_table

SHARES = ("0.9", "0.95", "0.99", "0.999", "1")
BLOCK_ROWS = 100_000  # consecutive arrivals whose running maximum one task computes


def view_lags_of(arrivals: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(arrival_id, lag_us): how far each view lies behind the newest one before it.

    Arrivals are ordered by received_at, then arrival_id.  The newest view
    before a row is the newest of all earlier blocks or of the rows before it in
    its own block, so no task sees more than a block and one row per block.
    """
    views = arrivals.where(F.col("viewed_at").isNotNull()).select(
        "received_at", "arrival_id", F.unix_micros("viewed_at").alias("viewed"))
    placed = with_global_position(views, ["received_at", "arrival_id"]).withColumn(
        "block", F.floor((F.col("position") - 1) / block_rows))
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    newest = placed.groupBy("block").agg(F.max("viewed").alias("newest")).select(
        "block", F.max("newest").over(earlier_blocks).alias("newest_block"))
    earlier_rows = Window.partitionBy("block").orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.greatest("newest_block", F.max("viewed").over(earlier_rows))
    return placed.join(newest, "block").select(
        "arrival_id", F.greatest(F.lit(0), F.coalesce(before - F.col("viewed"), F.lit(0))).alias("lag_us"))


def delays_of(lags: DataFrame, shares: tuple[str, ...] = SHARES) -> DataFrame:
    """(share, delay_seconds, late_views): the delay that keeps each share of the views.

    Views are counted by the whole seconds they need first; the running count
    then covers one row for each such number, however many views there are.
    """
    needed = lags.groupBy(F.ceil(F.col("lag_us") / 1_000_000).alias("needed")).agg(
        F.count("*").alias("views"))
    up_to = Window.orderBy("needed")
    kept = needed.select("needed", F.sum("views").over(up_to).alias("kept"),
                         F.sum("views").over(Window.partitionBy()).alias("total"))

    def first_enough(share: str):
        part = Fraction(share)
        enough = F.col("kept") * part.denominator >= F.col("total") * part.numerator
        delay = F.struct(F.col("needed").alias("delay_seconds"),
                         (F.col("total") - F.col("kept")).alias("late_views"))
        return F.struct(F.lit(float(share)).alias("share"), F.min(F.when(enough, delay)).alias("delay"))

    found = kept.agg(F.array(*[first_enough(s) for s in shares]).alias("found"))
    return found.select(F.inline("found")).where(F.col("delay").isNotNull()).select(
        "share", "delay.delay_seconds", "delay.late_views")


def missing_views_of(views: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Rows of ``views`` that ``arrivals`` lacks; repeated rows are matched one by one.

    NULL equals NULL.  Both sides are counted before they are compared, so a view
    that is repeated very often costs one row.
    """
    return views.exceptAll(arrivals.select(views.columns))


def views_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported chapter views that the collector never received."""
    return missing_views_of(read_table(spark, data_dir, "chapter_views"),
                            read_table(spark, data_dir, "view_arrivals"))


def view_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark delay that keeps a given share of the chapter views."""
    return delays_of(view_lags_of(read_table(spark, data_dir, "view_arrivals")))


VIEW_LATENESS_SQL = """
WITH l AS (SELECT greatest(0, coalesce(max(epoch_us(viewed_at)) OVER (
                    ORDER BY received_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - epoch_us(viewed_at), 0)) AS lag
           FROM view_arrivals WHERE viewed_at IS NOT NULL),
n AS (SELECT (lag + 999999) // 1000000 AS needed, count(*) AS views FROM l GROUP BY ALL),
k AS (SELECT needed, sum(views) OVER (ORDER BY needed) AS kept, sum(views) OVER () AS total FROM n)
SELECT permille / 1000.0::DOUBLE AS share, min(needed)::BIGINT AS delay_seconds,
       (any_value(total) - min(kept))::BIGINT AS late_views
FROM k, (VALUES (900), (950), (990), (999), (1000)) s(permille)
WHERE kept * 1000 >= total * permille GROUP BY permille
"""

VIEWS_TO_BACKFILL_SQL = """
SELECT user_id, chapter_id, viewed_at FROM chapter_views
EXCEPT ALL SELECT user_id, chapter_id, viewed_at FROM view_arrivals
"""
