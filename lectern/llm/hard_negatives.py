"""Hard negatives: wrong answers that score nearly as high as the right ones.

Vectors become whole numbers, so that every score is exact.  A batch of anchors
is multiplied with all vectors, tile by tile, by Strassen's recursion: seven
products of half the size instead of eight.  Each task keeps a short list of
the best rows for every anchor; lists of different tasks merge into one.  The
first pass over the vectors finds each anchor's positives, the second the
negatives whose scores lie in a window below each positive's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.tables import stored

SCALE = 256  # a component x counts as floor(SCALE * x)
ANCHORS_PER_PASS = 16_384  # the anchors that every task holds at once
TILE_ROWS = 1_024  # vectors and anchors multiplied at a time
LEAF = 32  # sides up to this are multiplied directly
NO_SCORE, NO_ID = -(1 << 62), (1 << 63) - 1  # of a place in a list that no row has taken


def _padded(matrix: np.ndarray, rows: int, columns: int) -> np.ndarray:
    if matrix.shape == (rows, columns):
        return matrix
    full = np.zeros((rows, columns), np.int64)
    full[:matrix.shape[0], :matrix.shape[1]] = matrix
    return full


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices; odd sides are padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a, b = _padded(a, m + m % 2, k + k % 2), _padded(b, k + k % 2, n + n % 2)
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Vectors(NamedTuple):
    """Rows of whole-number vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray  # one row each

    def part(self, start: int) -> Vectors:
        return Vectors(*(field[start:start + TILE_ROWS] for field in self))


class BestRows:
    """For each list, the ``size`` best rows: higher scores first, then smaller ids."""

    def __init__(self, lists: int, size: int):
        self.size = size
        self.scores = np.full((lists, size), NO_SCORE)
        self.ids = np.full((lists, size), NO_ID)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge rows into the lists numbered ``lists``, keeping the best of old and new."""
        touched = np.unique(lists)
        where = np.concatenate([np.repeat(touched, self.size), lists])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, where))
        where, scores, ids = where[order], scores[order], ids[order]
        first = np.searchsorted(where, touched)
        kept = first[:, None] + np.arange(self.size)
        self.scores[touched], self.ids[touched] = scores[kept], ids[kept]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List number, score and id of every row that was kept."""
        filled = self.scores > NO_SCORE
        return np.nonzero(filled)[0], self.scores[filled], self.ids[filled]


class Passed(NamedTuple):
    """What a pass over all vectors needs to know of its anchors."""

    anchors: Vectors
    positives: np.ndarray  # ids by anchor and place
    scores: np.ndarray  # their scores, NO_SCORE where there is no positive


def _vectors(batch: pa.RecordBatch | pa.Table, width: int) -> Vectors:
    """The columns ``id, label, values``; short vectors are padded with zeros."""
    ids, labels, values = (column.combine_chunks() if isinstance(batch, pa.Table) else column
                           for column in batch.columns)
    lengths = np.diff(values.offsets.to_numpy())
    full = np.zeros((len(ids), width), np.int64)
    full[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy()
    return Vectors(ids.to_numpy(), labels.to_numpy(), full)


def _tiles(anchors: Vectors, rows: Vectors) -> Iterator[tuple[int, Vectors, Vectors, np.ndarray]]:
    """Every tile: the first anchor's number, both sides, and their scores."""
    for start in range(0, len(anchors.ids), TILE_ROWS):
        some = anchors.part(start)
        for at in range(0, len(rows.ids), TILE_ROWS):
            other = rows.part(at)
            yield start, some, other, strassen(some.values, other.values.T)


def _add_positives(best: BestRows, anchors: Vectors, rows: Vectors) -> None:
    """Offer ``rows`` to the anchors of their own label."""
    for label in np.intersect1d(rows.labels, anchors.labels):
        own = np.flatnonzero(anchors.labels == label)
        same = np.flatnonzero(rows.labels == label)
        for start, some, other, scores in _tiles(Vectors(*(f[own] for f in anchors)),
                                                 Vectors(*(f[same] for f in rows))):
            lists = own[start:start + TILE_ROWS]
            wanted = (scores >= best.scores[lists, -1:]) & (some.ids[:, None] != other.ids)
            row, column = np.nonzero(wanted)
            best.add(lists[row], scores[row, column], other.ids[column])


def _add_negatives(best: BestRows, passed: Passed, rows: Vectors, window: tuple[int, int]) -> None:
    """Offer ``rows`` to each anchor and positive whose window they score in."""
    places = passed.scores.shape[1]
    least, most = -(-window[0] * passed.scores // 100), window[1] * passed.scores // 100
    for start, some, other, scores in _tiles(passed.anchors, rows):
        numbers = np.arange(start, start + len(some.ids))
        differs = some.labels[:, None] != other.labels
        for place in np.flatnonzero((passed.scores[numbers] > NO_SCORE).any(axis=0)):
            lists = numbers * places + place
            floor = np.maximum(least[numbers, place], best.scores[lists, -1])
            row, column = np.nonzero(differs & (scores >= floor[:, None])
                                     & (scores <= most[numbers, place, None]))
            best.add(lists[row], scores[row, column], other.ids[column])


def _merged(found: DataFrame, size: int) -> DataFrame:
    """One list out of those that the tasks kept; ``rank`` counts from 1."""
    place = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= size)


def _best(rows: DataFrame, lists: int, size: int, width: int, shared, add) -> DataFrame:
    """``list, score, id, rank`` after a pass over all rows; ``add(best, shared, rows)`` offers some."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(lists, size)
        for batch in batches:
            add(best, shared.value, _vectors(batch, width))
        yield pa.RecordBatch.from_arrays([pa.array(f) for f in best.rows()], ["list", "score", "id"])

    return _merged(rows.mapInArrow(scan, "list bigint, score bigint, id bigint"), size)


def whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id, label, values`` of the rows that can be compared, one for each id."""
    usable = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = rows.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.struct(F.col(label_col).cast("bigint").alias("label"),
                 F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("values")).alias("row"))
    return found.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    A score is the inner product of two whole-number vectors; equal scores are
    ordered by id.  An anchor's positives are its best other rows of the same
    label.  Their negatives are the best rows of other labels that score within
    ``window``, in percent of the positive's score.  ``is_anchor`` is a
    condition on ``id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without a negative has no rows.  Rows with a
    NULL id, label or vector, or with a component that is NULL or not finite,
    take no part; of rows that share an id, the one with the least label and
    vector does.  Short vectors are padded with zeros.  Other columns are
    ignored; an empty table gives no rows.

    ``ANCHORS_PER_PASS`` anchors at a time are compared with all rows.  More
    anchors take more passes, but reading the rows again costs far less than
    comparing them.
    """
    spark = rows.sparkSession
    whole = stored(whole_vectors(rows, id_col, label_col, vector_col), "hard-negatives")
    width = whole.agg(F.max(F.size("values"))).first()[0] or 0
    asked = whole.where(is_anchor)
    passes = -(-asked.count() // ANCHORS_PER_PASS)
    results = [spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")]
    for number in range(passes):
        anchors = _vectors(asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow(), width)
        count = len(anchors.ids)
        near = BestRows(count, positives)
        best = _best(whole, count, positives, width, spark.sparkContext.broadcast(anchors), _add_positives)
        for row in best.toLocalIterator():
            near.scores[row["list"], row["rank"] - 1], near.ids[row["list"], row["rank"] - 1] = row["score"], row["id"]
        shared = spark.sparkContext.broadcast(Passed(anchors, near.ids, near.scores))
        lists = spark.createDataFrame(pa.table({
            "list": np.arange(count * positives), "anchor_id": np.repeat(anchors.ids, positives),
            "positive_id": near.ids.ravel(), "positive_score": near.scores.ravel()}))
        found = _best(whole, count * positives, negatives, width, shared,
                      lambda best, passed, part: _add_negatives(best, passed, part, window))
        results.append(stored(found.join(lists, "list").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    return reduce(DataFrame.unionAll, results)
