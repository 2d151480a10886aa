"""Token counts of documents and their sections, each text encoded once.

A whole document is encoded as it would be in training.  The tokens' character
spans are then matched with the spans of its sections, which gives every
section its count without encoding it apart.  A token that crosses a boundary
goes to one section by an explicit rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.tables import corpus_table

#: How a byte-level BPE vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: A run of white space too long for the encoder's pattern search.
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
#: Who gets a token that crosses a boundary: the section it begins or ends in.
RULES = ("first", "last")
COUNTS = "struct<n_tokens:bigint,unassigned:bigint,section_tokens:array<bigint>>"


def load_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and each token's length in bytes."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                             special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text, however long its runs of white space are.

    The pattern makes one piece of such a run, but for a last character that a
    word follows; so the run can be encoded by itself.
    """
    tokens, done = [], 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[done:run.start()])
        tokens += encoding._encode_single_piece(text[run.start():end])
        done = end
    return tokens + encoding.encode_ordinary(text[done:])


def token_characters(text: str, tokens: Sequence[int], lengths: np.ndarray) -> np.ndarray:
    """First and last character (code point) of each token, as two rows."""
    ends = lengths[np.asarray(tokens, np.int64)].cumsum()
    starts = np.append(0, ends[:-1])
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    character = ((data & 0xC0) != 0x80).cumsum() - 1
    return np.stack([character[starts], character[ends - 1]])


def attribute(characters: np.ndarray, sections: Sequence[tuple[int, int]], rule: str) -> np.ndarray:
    """Tokens of each section, and last those that belong to none.

    ``sections`` are ``start, end`` pairs in code points, in order and apart
    from each other; gaps and empty sections are fine.
    """
    bounds = np.array(sections, np.int64).reshape(-1, 2)
    filled = np.flatnonzero(bounds[:, 1] > bounds[:, 0])
    counts = np.zeros(len(bounds) + 1, np.int64)
    if not len(filled):
        counts[-1] = characters.shape[1]
        return counts
    at = characters[RULES.index(rule)]
    slot = np.searchsorted(bounds[filled, 0], at, side="right") - 1
    inside = (slot >= 0) & (at < bounds[filled, 1][slot])
    owner = np.where(inside, filled[slot], len(bounds))
    return counts + np.bincount(owner, minlength=len(counts))


def line_sections(text: str) -> list[tuple[int, int]]:
    """One section a line, each with its line break."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return list(zip([0, *ends[:-1].tolist()], ends.tolist()))


def count_tokens(docs: DataFrame, ranks_path: str, rule: str = "first",
                 sections_col: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, unassigned, section_tokens`` for every row of ``docs``.

    ``sections_col`` names an array of ``start, end`` structs in code points, in
    order and not overlapping; without it each line is a section.  The counts of
    ``section_tokens`` follow the sections' order and, with ``unassigned``
    (tokens outside all of them), add up to ``n_tokens``.  NULL and empty texts
    have no tokens; a NULL array is an empty one.  Other columns are ignored;
    an empty table gives no rows.  ``ranks_path`` is read once, by the driver.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    by_line = sections_col is None

    @F.pandas_udf(COUNTS)
    def counted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding, lengths = load_encoding(ranks.value)
        for texts, given in batches:
            rows = []
            for text, listed in zip(texts, given):
                text = text or ""
                tokens = encode(encoding, text)
                sections = line_sections(text) if by_line else [
                    (s["start"], s["end"]) for s in (listed if listed is not None else ())]
                counts = attribute(token_characters(text, tokens, lengths), sections, rule) \
                    if tokens else np.zeros(len(sections) + 1, np.int64)
                rows.append((len(tokens), int(counts[-1]), counts[:-1]))
            yield pd.DataFrame(rows, columns=["n_tokens", "unassigned", "section_tokens"])

    given = F.lit(0) if by_line else F.col(sections_col)
    return docs.select(id_col, counted(F.col(text_col), given).alias("counts")).select(
        id_col, "counts.*")


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines.

    ``tokenizers`` is the folder of rank files, by default that of the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(corpus_table(spark, data_dir, "documents"),
                        os.path.join(folder, RANKS_FILE))
