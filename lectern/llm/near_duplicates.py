"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint sums up a text's word shingles in 64 bits; texts that differ in
few shingles differ in few bits.  Fingerprints within ``max_distance`` bits are
linked, and linked documents form groups.

Candidates come from the pigeonring principle.  Cut the bits into a ring of
eight segments: if two fingerprints differ in at most ``d`` bits, some start on
the ring exists from which every run of ``l`` segments differs in at most
``l * d / 8`` bits.  Early runs must then be nearly free of differences, so the
segments that must be equal serve as join keys (32 equal bits for ``d = 3``),
and the whole chain is checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.components import connected_components
from lectern.llm.tables import corpus_table, stored

SEGMENTS = 8
SEGMENT_BITS = 8
CHAIN = 5  # segments from which join keys are taken
HASH_SEED = 42
_HASHES_AT_ONCE = 65_536
_COMPARED_AT_ONCE = 1_024
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased; words are separated by ASCII white space.  A text with
    fewer words than a shingle counts as one shingle; one without words, or
    None, gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for first in range(0, total, _HASHES_AT_ONCE):
        last = min(total, first + _HASHES_AT_ONCE)
        shingles = map(b" ".join, zip(*(words[first + k:last + k] for k in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` (signed 64-bit) of every row of ``docs``."""
    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fingerprint"))


def budgets(max_distance: int) -> list[int]:
    """Differences that runs of 1, 2, ... segments may hold on a valid chain."""
    return [length * max_distance // SEGMENTS for length in range(1, SEGMENTS + 1)]


def chain_masks(max_distance: int) -> list[int]:
    """Bit masks such that fingerprints within the distance agree under one of them."""
    limit = budgets(max_distance)[:CHAIN]
    unequal = [spots for spots in combinations(range(CHAIN), limit[-1])
               if all(sum(s < length for s in spots) <= most
                      for length, most in enumerate(limit, 1))]
    masks = set()
    for start in range(SEGMENTS):
        for spots in unequal:
            equal = [(start + s) % SEGMENTS for s in range(CHAIN) if s not in spots]
            masks.add(sum(0xFF << (SEGMENT_BITS * s) for s in equal))
    return sorted(masks)


def _near(differences: np.ndarray, max_distance: int) -> np.ndarray:
    """Which XORed fingerprints pass the chain filter and the full distance check."""
    each = np.bitwise_count(differences[:, None].view(np.uint8)).astype(np.int16)
    ring = np.concatenate([np.zeros((len(each), 1), np.int16), each, each], axis=1).cumsum(axis=1)
    valid = np.zeros(len(each), bool)
    for start in range(SEGMENTS):
        runs = ring[:, start + 1:start + 1 + SEGMENTS] - ring[:, start:start + 1]
        valid |= (runs <= budgets(max_distance)).all(axis=1)
    valid[valid] = np.bitwise_count(differences[valid]) <= max_distance
    return valid


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect distinct fingerprints as all links within the distance do.

    Compares a small set directly.  A larger one is cut along the bits in which
    its members differ: two values within ``d`` bits agree on one of ``d + 1``
    parts of these bits, so each part's groups of equals are searched in turn.
    No set is compared pair by pair beyond a fixed size.
    """
    if len(values) > _COMPARED_AT_ONCE:
        varying = np.bitwise_or.reduce(values ^ values[0])
        bits = [b for b in range(64) if int(varying) >> b & 1]
        links = []
        for part in range(max_distance + 1):
            mask = np.uint64(sum(1 << b for b in bits[part::max_distance + 1]))
            order = np.argsort(values & mask, kind="stable")
            keys = (values & mask)[order]
            for group in np.split(values[order], np.flatnonzero(keys[1:] != keys[:-1]) + 1):
                if len(group) > 1:
                    links += spanning_links(group, max_distance)
        return links
    links, left = [], np.ones(len(values), bool)
    for start in range(len(values)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            at = reached.pop()
            others = np.flatnonzero(left)
            new = others[_near(values[others] ^ values[at], max_distance)] if len(others) else others
            left[new] = False
            links += [(int(values[at]), int(values[k])) for k in new]
            reached += new.tolist()
    return links


def _links_in_buckets(batches: Iterable[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links within each run of rows that share a bucket; rows come sorted by bucket."""
    held_key, held = None, []

    def linked(parts: list[np.ndarray]) -> list[tuple[int, int]]:
        return spanning_links(np.unique(np.concatenate(parts)), max_distance)

    for batch in batches:
        if batch.empty:
            continue
        keys = batch["bucket"].to_numpy(np.int64)
        values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(keys))
        links = []
        if keys[0] == held_key:
            held.append(values[:ends[0]])
            starts, ends = starts[1:], ends[1:]
        if len(starts) and sum(map(len, held)) > 1:
            links += linked(held)
        if len(starts):
            held_key, held = keys[starts[-1]], [values[starts[-1]:]]
            for k in np.flatnonzero(ends[:-1] - starts[:-1] > 1):
                links += linked([values[starts[k]:ends[k]]])
        yield _link_rows(links)
    if sum(map(len, held)) > 1:
        yield _link_rows(linked(held))


def _link_rows(links: list[tuple[int, int]]) -> pd.DataFrame:
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"one": ends[:, 0], "other": ends[:, 1]})


def fingerprint_links(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``one, other`` that join near fingerprints into their groups.

    ``distinct`` holds each fingerprint once.  Every near pair meets in some
    bucket; a bucket returns enough links to keep its members connected, not
    every pair.  Its members are distinct fingerprints that agree on the
    bucket's bits, however many documents share them.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must lie in 0..{SEGMENTS - 1}")
    signed = [m - (1 << 64) if m >> 63 else m for m in chain_masks(max_distance)]
    value = F.col("fingerprint")
    buckets = distinct.select(value, F.explode(F.array(*[
        F.xxhash64(F.lit(k), value.bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)
    ])).alias("bucket"))
    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(lambda batches: _links_in_buckets(batches, max_distance),
                         "one bigint, other bigint").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` bits, the row's own included.  NULL, empty and blank texts
    share fingerprint zero and are linked like any other.  Repeated ids keep
    their rows; a NULL id never names a group unless the group has no other.
    An empty table gives no rows.  Columns besides the two named are ignored.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col)
                  .toDF("id", "fingerprint"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")),
                      "fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    member = (distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = (member.join(member.groupBy("root").agg(F.min("least").alias("component_id")), "root")
             .select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint",
                                                  "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each near-duplicate group, all columns kept.

    Rows are told apart by id and text together, so ids may be missing or
    repeated: a NULL id comes after all others, the text's checksum decides
    between equal ids, and rows equal in both are reduced to one.
    """
    key = "row key of near duplicates"
    keyed = docs.withColumn(key, F.struct(F.col(id_col).isNull(), id_col, F.md5(text_col)))
    groups = near_duplicate_groups(keyed, shingle_words, max_distance, key, text_col)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document, three-word shingles within three bits."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
