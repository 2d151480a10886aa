"""Token ids as compressed files, written and read in parallel.

Texts are encoded once, put in the order of their ids, and compressed close to
their entropy by a range asymmetric numeral system.  One table of frequencies,
counted over all texts, serves every block.  A block holds whole documents, is
decoded by itself, and spreads its ids over interleaved lanes, so that numpy
handles a lane each at once.  Checkpoints inside a block allow its sections to
be decoded side by side, or one without the others; each has a checksum.

A folder of token files holds two Parquet tables.  ``frequencies`` has one row
per id.  ``blocks`` has one row per block, in the documents' order:

* ``file, first``: the range of ids it belongs to, and the tokens before it there.
* ``ids, lengths``: the documents in it and the tokens of each.
* ``lanes, words``: the number of lanes and the 32-bit words they share.
* ``states, offsets, checksums``: for each checkpoint the state of every lane,
  the words read before it, and the CRC-32 of the ids up to the next one.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.llm.tables import corpus_table
from lectern.session import fresh_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0  # closes every document
BITS = 20  # frequencies add up to 2 ** BITS
LOW = 1 << 31  # a lane's state is at least this, and below LOW * 2 ** 32
BLOCK_TOKENS = 1 << 20  # a block takes documents until it has as many
LANES = 1024
LEAST_STEPS = 256  # a short block has fewer lanes instead of fewer steps
SECTION_STEPS = 256  # steps between checkpoints
FILE_BYTES = 32 << 20  # of ids, before compression: what one task writes, and holds when it reads
KNOWN_BYTES = 48 << 20  # of words and their ids that a Python process remembers
TEXT_CHARS = 8 << 20  # of texts encoded at once, or one text
SPACE_SIGN = "\u0120"  # stands for a space in byte-level vocabularies
WHITE, LETTERS, MARKS = (np.isin(np.arange(256), list(some)) for some in (
    b"\t\n\v\f\r\x1c\x1d\x1e\x1f ", string.ascii_letters.encode(), b".,"))
WIDE_BLOCKS = [0xE19A, 0xE280, 0xE281, 0xE380]  # first two of three bytes


class Table(NamedTuple):
    """How often each id occurs, in parts of ``2 ** BITS``."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray  # the id that each part belongs to


class Block(NamedTuple):
    """Compressed ids; the fields are those of the file format."""

    n_tokens: int
    lanes: int
    words: bytes
    states: bytes
    offsets: list[int]
    checksums: list[int]


def frequency_table(counts: np.ndarray) -> Table:
    """Scale counts so that they add up to ``2 ** BITS``; no id that occurs gets nothing."""
    counts = np.asarray(counts, np.float64)
    present = counts > 0
    spare = (1 << BITS) - int(present.sum())
    if spare < 0:
        raise ValueError(f"more than {1 << BITS} different ids")
    frequency = present + np.floor(counts / max(1.0, counts.sum()) * spare).astype(np.int64)
    frequency[counts.argmax()] += (1 << BITS) - frequency.sum()
    return table_of(frequency)


def table_of(frequency: np.ndarray) -> Table:
    """The table for frequencies that already add up."""
    frequency = np.asarray(frequency, np.uint64)
    return Table(frequency, frequency.cumsum() - frequency,
                 np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64)))


def compress(ids: np.ndarray, table: Table) -> Block:
    """One block of ids, encoded from the last step to the first as the decoder reads them."""
    lanes = min(LANES, max(1, len(ids) // LEAST_STEPS))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, LOW, np.uint64)
    words, states = [], []
    for step in reversed(range(steps)):
        symbols = ids[step * lanes:(step + 1) * lanes]
        frequency, now = table.frequency[symbols], state[:len(symbols)]
        full = now >= frequency << (63 - BITS)
        words.append(now[full].astype("<u4"))
        now[full] >>= 32
        whole, rest = np.divmod(now, frequency)
        now[:] = (whole << BITS) + rest + table.start[symbols]
        if step % SECTION_STEPS == 0:
            states.append(state.astype("<u8"))
    words.reverse()
    read = np.cumsum([0, *map(len, words)])
    plain, size = ids.astype("<u4"), lanes * SECTION_STEPS
    return Block(len(ids), lanes, b"".join(w.tobytes() for w in words),
                 b"".join(s.tobytes() for s in reversed(states)),
                 read[:-1:SECTION_STEPS].tolist(),
                 [zlib.crc32(plain[at:at + size]) for at in range(0, len(ids), size)])


def decompress(block: Block, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the sections from ``first`` up to ``last``, all decoded side by side.

    Section k holds the ids from ``k * lanes * SECTION_STEPS`` on.  Raises
    ValueError if an id differs from what was written.
    """
    lanes, size = block.lanes, block.lanes * SECTION_STEPS
    chosen = range(len(block.offsets))[first:last]
    if not chosen:
        return np.zeros(0, np.uint32)
    words = np.append(np.frombuffer(block.words, "<u4"), np.uint32(0))
    state = np.frombuffer(block.states, "<u8").reshape(-1, lanes)[chosen.start:chosen.stop].copy()
    at = np.array(block.offsets, np.int64)[chosen.start:chosen.stop, None]
    left = np.minimum(size, block.n_tokens - size * np.array(chosen)[:, None])
    ids = np.zeros((len(chosen), SECTION_STEPS, lanes), np.uint32)
    for step in range(-(-int(left.max()) // lanes)):
        slot = state & ((1 << BITS) - 1)
        found = table.symbol[slot]
        ids[:, step] = found
        after = table.frequency[found] * (state >> BITS) + slot - table.start[found]
        active = np.arange(step * lanes, (step + 1) * lanes) < left
        short = active & (after < LOW)
        taken = short.cumsum(axis=1)
        after[short] = after[short] << 32 | words[np.minimum(at + taken - 1, len(words) - 1)[short]]
        state = np.where(active, after, state)
        at = at + taken[:, -1:]
    ids = ids.reshape(-1)[:int(left.sum())]
    for k in chosen:
        part = ids[(k - chosen.start) * size:(k - chosen.start + 1) * size]
        if zlib.crc32(part.astype("<u4")) != block.checksums[k]:
            raise ValueError(f"section {k} of a token block is damaged")
    return ids


class WordEncoder:
    """Encodes texts with a byte-level vocabulary, each distinct word once.

    Such a vocabulary never joins a character with white space that follows it,
    nor a letter with a full stop or comma, so a text may be cut there.
    """

    SPACED = re.compile(r" \S+")

    def __init__(self, vocabulary: str, kind: str):
        self.tokenizer, self.kind = Tokenizer.from_str(vocabulary), kind
        self.words = self.ids = pa.array([], pa.large_binary())  # known words and the ids of each
        self.after_space = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.after_space[[number for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items()
                          if token.startswith(SPACE_SIGN)]] = True

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian integers of this encoder's kind."""
        words, ends = cut_words([text or "" for text in texts])
        distinct = words.dictionary_encode()
        places = self._places_of(distinct.dictionary)
        ids = self.ids.take(places.take(distinct.indices))
        return pc.binary_join(pa.ListArray.from_arrays(ends, ids), pa.scalar(b"", ids.type)).to_pylist()

    def _places_of(self, words: pa.Array) -> pa.Array:
        """Where distinct words are among the known ones, which those not yet there join."""
        if self.words.nbytes + self.ids.nbytes > KNOWN_BYTES:  # go on with those in use
            used = pc.is_in(self.words, value_set=words)
            self.words, self.ids = self.words.filter(used), self.ids.filter(used)
        places = pc.index_in(words, value_set=self.words)
        unknown = places.is_null()
        new = words.filter(unknown)
        texts = new.cast(pa.large_string()).to_pylist()
        encoded = self._encode_words(texts)
        added = pa.array(range(len(self.words), len(self.words) + len(new)), places.type)
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, pa.array([encoded[text] for text in texts], self.ids.type)])
        return pc.replace_with_mask(places, unknown, added)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Words that follow one space share a text, since a text for each costs far more."""
        spaced = [word for word in words if self.SPACED.fullmatch(word)]
        encoded = {}
        for part in (spaced[at:at + 500] for at in range(0, len(spaced), 500)):
            ids = self._encode_texts(["".join(part)])[0]
            starts = np.flatnonzero(self.after_space[ids])
            data, places = ids.tobytes(), [*(starts * ids.itemsize).tolist(), ids.nbytes]
            encoded.update(zip(part, (data[a:b] for a, b in zip(places, places[1:])), strict=True))
        others = [word for word in words if word not in encoded]
        encoded.update(zip(others, (ids.tobytes() for ids in self._encode_texts(others))))
        return encoded

    def _encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def cut_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in UTF-8, each with the white space before it, and where each text's words start.

    The last number is that of all words.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    ends = np.cumsum([0, *map(len, encoded)])
    white = WHITE[data]
    starts = np.append(white, True)
    starts[1:-1] &= ~white[:-1]
    starts[1:-1] |= MARKS[data[1:]] & LETTERS[data[:-1]]
    at = np.flatnonzero(starts[:-1])
    # Not after characters of the blocks that hold wider spaces: those may be white, too.
    before = data[np.maximum(at - 3, 0)].astype(np.uint16) << 8 | data[np.maximum(at - 2, 0)]
    starts[at[(before & 255 == 0xC2) | np.isin(before, WIDE_BLOCKS)]] = False
    starts[ends] = True
    at = np.flatnonzero(starts)
    words = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    return words, np.searchsorted(at, ends)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str, kind: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, so that they share the words they know."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    return WordEncoder(vocabulary, kind)


def _encoded(docs: DataFrame, vocabulary: str, kind: str, end_id: int) -> DataFrame:
    """``id, tokens`` for every row of ``id, text``, each closed by ``end_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], kind).tobytes()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(shared.value, kind)
        for texts in batches:
            # Some texts at a time bound what is held beside the batch.
            texts = texts.fillna("")
            parts = texts.groupby(texts.map(len).cumsum() // TEXT_CHARS)
            yield pd.Series([ids + end for _, part in parts for ids in encoder.encode(part)], dtype=object)

    return docs.select("id", encode("text").alias("tokens"))


def _id_counts(encoded: DataFrame, kind: str, size: int) -> np.ndarray:
    """How often each id occurs; the driver gets one row per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
            for at in range(0, len(tokens), BLOCK_TOKENS):  # far fewer sums than documents
                total += np.bincount(tokens[at:at + BLOCK_TOKENS], minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in encoded.select("tokens").mapInArrow(count, "id long, n long").groupBy("id").agg(
            F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the tokens of every row of ``docs`` to a new ``folder``, ordered by ``id_col``.

    ``vocabulary_path`` is a byte-level vocabulary of the tokenizers library,
    read once, by the driver.  NULL and empty texts have the end id only.  NULL
    ids come first; rows that share an id all stay, next to each other.  Other
    columns are ignored; an empty table gives files without documents.  One
    document has to fit into a task.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    size = max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    spark = docs.sparkSession
    encoded_folder = fresh_folder(spark, "token-ids")
    _encoded(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
             vocabulary, kind, end_id).write.option("compression", "zstd").parquet(encoded_folder)
    encoded = spark.read.parquet(encoded_folder)
    counts = _id_counts(encoded, kind, size)
    table = frequency_table(counts)
    spark.createDataFrame(pd.DataFrame({"id": np.arange(size), "frequency": table.frequency.astype("int64")})
                          ).coalesce(1).write.parquet(f"{folder}/frequencies")
    frequency = table.frequency
    id_type = encoded.schema["id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, file, first = table_of(frequency), TaskContext.get().partitionId(), 0
        ids, tokens, n_tokens = [], [], 0
        for batch, last in _with_last(batches):
            for row in range(batch.num_rows):
                ids.append(batch.column(0)[row])
                tokens.append(np.frombuffer(batch.column(1)[row].as_py(), kind))
                n_tokens += len(tokens[-1])
                if n_tokens >= BLOCK_TOKENS or last and row == batch.num_rows - 1:
                    packed = compress(np.concatenate(tokens), shared)
                    values = [file, first, [i.as_py() for i in ids], [len(t) for t in tokens], *packed]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in zip(values, _block_types(batch.column(0).type))],
                        BLOCK_COLUMNS)
                    ids, tokens, n_tokens, first = [], [], 0, first + n_tokens

    order = ["id", F.xxhash64("tokens")]  # rows that share an id are spread, too
    files = max(1, -(-int(counts.sum()) * np.dtype(kind).itemsize // FILE_BYTES))
    (encoded.repartitionByRange(files, *order).sortWithinPartitions(*order)
     .mapInArrow(blocks, BLOCK_SCHEMA.format(id_type))
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


BLOCK_SCHEMA = ("file int, first bigint, ids array<{}>, lengths array<bigint>, n_tokens bigint, lanes int, "
                "words binary, states binary, offsets array<bigint>, checksums array<bigint>")
BLOCK_COLUMNS = [part.split()[0] for part in BLOCK_SCHEMA.split(", ")]


def _block_types(id_type: pa.DataType) -> list[pa.DataType]:
    longs = pa.list_(pa.int64())
    return [pa.int32(), pa.int64(), pa.list_(id_type), longs, pa.int64(), pa.int32(),
            pa.binary(), pa.binary(), longs, longs]


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Every batch that has rows, and whether it is the last one."""
    held = None
    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield held, False
            held = batch
    if held is not None:
        yield held, True


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, tokens`` of every document in a folder of token files.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds its
    ids, the end id included, as little-endian unsigned 32-bit integers.  Raises
    an error if a checksum differs.
    """
    frequency = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toPandas()["frequency"].to_numpy()
    packed = spark.read.parquet(f"{folder}/blocks")
    # One row per file, however many documents there are.
    totals = packed.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()
    starts = dict(zip([r["file"] for r in totals], np.cumsum([0, *[r["n"] for r in totals]]).tolist()))
    id_type = packed.schema["ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = table_of(frequency)
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            file, first, ids, lengths, *packed_ids = (column[0] for column in row.columns)
            tokens = decompress(Block(*[value.as_py() for value in packed_ids]), shared)
            lengths = np.array(lengths.as_py(), np.int64)
            ends = lengths.cumsum()
            data, kept = tokens.astype("<u4").tobytes(), np.append(0, ends) * 4
            yield pa.RecordBatch.from_arrays(
                [ids.values, pa.array(starts[file.as_py()] + first.as_py() + ends - lengths), pa.array(lengths),
                 pa.array([data[a:b] for a, b in zip(kept, kept[1:])], pa.binary())],
                [id_col, "start", "n_tokens", "tokens"])

    return packed.mapInArrow(documents, f"`{id_col}` {id_type}, start bigint, n_tokens bigint, tokens binary")


def stored_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's tokens, as read back from token files.

    ``tokenizers`` is the folder of vocabularies, by default that of the
    environment variable TOKENIZER_DIR.
    """
    folder = fresh_folder(spark, "token-files")
    write_token_files(corpus_table(spark, data_dir, "documents"), folder,
                      os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
