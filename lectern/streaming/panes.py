"""Sliding windows assembled from tumbling panes.

A sliding window of ``n`` slides is the union of ``n`` consecutive
slide-long panes.  Totalling records per pane first (one state row per pane
and key) and adding pane totals into the windows that contain them replaces
the expansion of every record into ``n`` windows by an expansion of pane
totals, which are far fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shift(ts: Column, micros: Column) -> Column:
    """``ts`` moved by ``micros`` microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def window_starts_of_pane(pane_start: Column, panes_per_window: int, pane_us: int) -> Column:
    """Array of the start times of every window that contains the pane."""
    offsets = F.sequence(F.lit(0), F.lit(panes_per_window - 1))
    return F.transform(offsets, lambda i: shift(pane_start, -i.cast("bigint") * F.lit(pane_us)))


def sliding_from_panes(panes: DataFrame, panes_per_window: int, pane_us: int, key: str,
                       value: str) -> DataFrame:
    """Sliding-window totals from pane totals.

    ``panes`` has (window_start = pane start, key, value).  A pane starting
    at p belongs to the windows starting at p - i * pane for
    i = 0 .. panes_per_window - 1.  Pane totals are partially aggregated
    before the shuffle on (window_start, key).
    """
    expanded = panes.select(key, value, F.col("window_start").alias("pane_start"),
                            F.explode(F.sequence(F.lit(0), F.lit(panes_per_window - 1)))
                            .alias("i"))
    starts = shift(F.col("pane_start"), -F.col("i").cast("bigint") * F.lit(pane_us))
    totals = expanded.groupBy(starts.alias("window_start"), key).agg(
        F.sum(value).cast("bigint").alias(value))
    return totals.select("window_start",
                         shift(F.col("window_start"), F.lit(panes_per_window * pane_us))
                         .alias("window_end"), key, value)
