"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document can hold
a window only if it holds the window's rarest word, so that one word per window
is the prefix that gets joined; how rare a word is comes from counting the
benchmark's vocabulary over all documents.  A joined word fixes where the
window would start; starts that leave the document are discarded, and the words
at the start are compared with the whole window.

Words that no window needs are left out as soon as they are read, by a list of
the needed ones on every executor.  A benchmark with too many different words
for such a list takes longer, but documents are still read only twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.tables import corpus_table, stored
from lectern.llm.words import piece_count, pieces

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything that separates words: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Different words that may be sent to every executor; one takes about 100 bytes.
LISTED_WORDS = 1_000_000


def _folded(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else kept."""
    return F.translate(text, UPPER, LOWER)


def item_windows(items: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """``item_id, window`` for each distinct window of each item, words space-joined."""
    words = F.filter(pieces(_folded(F.col(text_col)), BETWEEN_WORDS), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1))
    return (items.select(F.col(id_col).alias("item_id"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.array_join(F.slice("words", F.col("start"), window_words), " ")
                    .alias("window")).distinct())


def _needed(seen: DataFrame, words: DataFrame, listed_words: int) -> DataFrame:
    """Rows of ``seen`` whose ``word`` is in ``words``; all rows if the list would be too long."""
    few = words.limit(listed_words + 1).count() <= listed_words
    return seen.join(F.broadcast(words), "word", "left_semi") if few else seen


def rarest_words(docs: DataFrame, windows: DataFrame, text_col: str,
                 listed_words: int = LISTED_WORDS) -> DataFrame:
    """``window, word, offset, length``: each window's rarest word over all documents.

    Words are compared in full lower case here, which merges no fewer texts
    than folding A-Z does; the final comparison is exact.
    """
    words = windows.select("window", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    words = words.withColumn("word", F.lower("word"))
    vocabulary = stored(words.select("word").distinct(), "vocabulary")
    seen = docs.select(F.explode(pieces(F.col(text_col), BETWEEN_WORDS)).alias("word")).select(
        F.lower("word").alias("word"))
    counts = _needed(seen, vocabulary, listed_words).groupBy("word").count()
    ranked = words.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("r"))
    return ranked.select("window", "r.word", "r.offset",
                         F.size(F.split("window", " ")).alias("length"))


def window_matches(docs: DataFrame, windows: DataFrame, window_words: int, id_col: str,
                   text_col: str, listed_words: int = LISTED_WORDS) -> DataFrame:
    """``id, start, end, window`` for every place where a document holds a window.

    A needed word takes along only the words that a window around it could hold,
    so that a join by shuffle moves no whole texts.
    """
    prefixes = stored(rarest_words(docs, windows, text_col, listed_words), "prefixes")
    seen = (docs.select(F.col(id_col).alias("id"),
                        pieces(F.col(text_col), BETWEEN_WORDS).alias("pieces"))
            .select("id", "pieces", F.posexplode("pieces").alias("at", "piece"))
            .withColumn("word", F.lower("piece")))
    first = F.greatest(F.lit(0), F.col("at") - (window_words - 1))
    near = _needed(seen, prefixes.select("word").distinct(), listed_words).select(
        "id", "word", "at", first.alias("first"),
        F.slice("pieces", first + 1, 2 * window_words - 1).alias("near"))
    start, length = F.col("at") - F.col("offset"), F.col("length")
    skipped = start - F.col("first")
    text = _folded(F.array_join(F.slice("near", skipped + 1, length), " "))
    return (near.join(prefixes, "word")
            .where((start >= 0) & (skipped + length <= F.size("near")))
            .where(text == F.col("window"))
            .select("id", start.alias("start"), (start + length).alias("end"), "window"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window_words: int = 10,
                      id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", listed_words: int = LISTED_WORDS) -> DataFrame:
    """How much of each document stands in a benchmark.

    Returns, for every row of ``docs``, ``id_col, n_words, n_hit`` (words inside
    any occurrence of a window) and ``item_ids`` (items with occurring windows,
    as sorted strings).  An item shorter than a window is one window; an item
    without words never occurs.  NULL and wordless texts have no words and no
    hits.  Rows that share an id pool their hits, so ids should be unique;
    repeated equal rows each get the right figures, and rows with a NULL id
    get none.  Empty tables on either side are fine.
    """
    of_item = stored(item_windows(items, window_words, item_id_col, item_text_col), "windows")
    matches = stored(window_matches(docs, of_item.select("window").distinct(), window_words,
                                    id_col, text_col, listed_words), "matches")
    earlier = Window.partitionBy("id").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.max("end").over(earlier)
    hit = (matches.select("id", "start", "end").distinct()
           .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest(
               F.col("start"), F.coalesce(before, F.lit(0)))))
           .groupBy("id").agg(F.sum("new").alias("n_hit")))
    held = (matches.select("id", "window").distinct().join(of_item, "window")
            .select("id", F.col("item_id").cast("string").alias("item")).distinct()
            .groupBy("id").agg(F.sort_array(F.collect_list("item")).alias("item_ids")))
    sizes = (docs.select(F.col(id_col).alias("id"),
                         pieces(F.col(text_col), BETWEEN_WORDS).alias("pieces"))
             .select("id", piece_count(F.col("pieces")).alias("n_words")))
    return (sizes.join(hit.join(held, "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def without_benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = 10,
                               text_col: str = "text", item_id_col: str = "item_id",
                               item_text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold no benchmark window, all columns kept.

    Rows are judged by their texts alone, so ids may be missing or repeated.
    NULL and wordless texts stay.
    """
    windows = stored(item_windows(items, window_words, item_id_col, item_text_col)
                     .select("window").distinct(), "windows")
    texts = docs.select(F.md5(text_col).alias("id"), F.col(text_col).alias("text"))
    found = stored(window_matches(texts, windows, window_words, "id", "text")
                   .select("id").distinct(), "leaks")
    return docs.join(found, F.md5(docs[text_col]) == found["id"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark, in windows of ten words."""
    found = benchmark_overlap(corpus_table(spark, data_dir, "documents"),
                              corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
