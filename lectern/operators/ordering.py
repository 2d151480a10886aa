"""Ordering, ranking and limits.

Sorts always use a total order (a measure, then a key) so ties never make a
result depend on partitioning.  ``top_k`` and ``preview`` let Spark keep only
k rows per task (``TakeOrderedAndProject``) instead of sorting everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n by ``order`` and return them in that order.

    Meant for results whose size is bounded by a catalogue or a limit
    (courses, months, top-k lists): the numbering runs in one task, as a
    global order requires.  Use :func:`with_group_position` for per-group ranks.
    """
    w = Window.orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).orderBy(name)


def with_group_position(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                        name: str = "rank") -> DataFrame:
    """Rank rows 1..n inside each group by ``order``; groups rank in parallel."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, order: Sequence[str | Column], k: int = 10,
          name: str | None = "position") -> DataFrame:
    """The first ``k`` rows under ``order``, optionally numbered 1..k."""
    head = df.orderBy(*_cols(order)).limit(k)
    return with_position(head, order, name) if name else head


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                    k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, ranked 1..k."""
    return with_group_position(df, group, order, name).where(F.col(name) <= k)


def preview(df: DataFrame, order: Sequence[str | Column], n: int = 100,
            name: str = "position") -> DataFrame:
    """The printed-preview sink: the first ``n`` rows under a total order."""
    return top_k(df, order, n, name)


def with_global_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Number rows 1..n by ``order`` without gathering them in one task.

    Rows are range-partitioned on the order and sorted inside each
    partition, so partition i holds rows that all precede partition i+1's.
    Each row's place inside its partition is fixed by a checkpoint to the
    session's checkpoint folder; the per-partition row counts (one row per
    partition, bounded by ``partitions``) then give every partition its
    offset.  Use it when the result can be too large for one task.
    """
    from lectern.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _cols(order)
    staged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    staged = staged.withColumn(
        "_local", F.col("_row") - F.shiftleft(F.col("_pid").cast("bigint"), 33)) \
        .drop("_row").checkpoint(eager=True)
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
                            .alias("_offset"))
    # one offset row per partition: at most ``n`` rows, so the broadcast is bounded
    numbered = staged.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_local") + 1).alias(name))


def dense_index(values: DataFrame, col: str, name: str = "idx") -> DataFrame:
    """(col, name): each distinct value of ``col`` numbered 0..n-1 in ascending order."""
    distinct = values.select(col).distinct()
    numbered = with_global_position(distinct, [F.col(col).asc()], "_position")
    return numbered.select(col, (F.col("_position") - 1).alias(name))
