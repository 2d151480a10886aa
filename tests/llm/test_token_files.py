"""Token files: exact round trips, damage, random access and the order of documents."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lectern.llm import token_files as tf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], tf.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize("length", [0, 1, 255, 256, 70_001, 1_300_000])
def test_blocks_round_trip(length):
    rng = np.random.default_rng(length)
    ids = np.minimum(rng.zipf(1.2, length), 60_000).astype("<u4")
    table = tf.frequency_table(np.bincount(ids, minlength=60_001))
    block = tf.compress(ids, table)
    assert (tf.decompress(block, table) == ids).all()
    size = block.lanes * tf.SECTION_STEPS
    for first in range(len(block.offsets)):
        assert (tf.decompress(block, table, first, first + 1) == ids[first * size:(first + 1) * size]).all()
    if length > 10_000:
        share = np.bincount(ids) / length
        entropy = -(share[share > 0] * np.log2(share[share > 0])).sum() * length / 8
        assert len(block.words) + len(block.states) < 1.05 * entropy + 8 * tf.LANES


def test_one_frequent_id_and_damage():
    ids = np.zeros(5_000, "<u4")
    table = tf.frequency_table(np.bincount(ids, minlength=3))
    assert (tf.decompress(tf.compress(ids, table), table) == 0).all()
    ids[::7] = 2
    table = tf.frequency_table(np.bincount(ids))
    block = tf.compress(ids, table)
    assert (tf.decompress(block, table) == ids).all()
    damaged = block._replace(words=block.words[:40] + bytes([block.words[40] ^ 1]) + block.words[41:])
    with pytest.raises(ValueError):
        tf.decompress(damaged, table)


def test_words_encode_like_whole_texts(tokenizer):
    rng = random.Random(5)
    parts = ["word", "It's", " ", " ", "\n", "\t", " ", "\x1c", "é日本", "🙂", "12", "...", "<|endoftext|>", "  "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3_000)]
    found = tf.WordEncoder(tokenizer.to_str(), "<u4").encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_are_cut_beside_any_white_space_and_forgotten(tokenizer, monkeypatch):
    monkeypatch.setattr(tf, "KNOWN_BYTES", 2_000)
    rng = random.Random(6)
    parts = ["word", "It's", "à", "日本", "”", "»", "7", ".", ",", "...", "<|endoftext|>", " ", " ", " ", "  ", "\n", "\r\n",
             "\v", "\x00", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u205f", "\u3000"]
    encoder = tf.WordEncoder(tokenizer.to_str(), "<u2")
    for _ in range(10):
        texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_000)), ""]
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            whole = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u2").tolist() == whole, repr(text)
    assert encoder.encode([]) == []


def test_each_word_is_encoded_once(tokenizer):
    class Recorder:
        def __getattr__(self, name):
            def call(texts, **options):
                sent.extend(texts)
                return getattr(tokenizer, name)(texts, **options)
            return call

    sent: list[str] = []
    encoder = tf.WordEncoder(tokenizer.to_str(), "<u2")
    encoder.tokenizer = Recorder()
    for end in ["", ".", ",\n\n", "  "]:
        encoder.encode(["so many words" + " so many words" * 100 + end] * 5)
    assert sum(map(len, sent)) < 50


def expected(tokenizer, rows):
    at, found = 0, []
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        found.append((doc_id, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    return found


def test_documents_match_plain_encoding(spark, small_dir, tokenizer):
    rows = sorted(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    assert sorted(map(tuple, tf.stored_tokens(spark, small_dir).collect())) == expected(tokenizer, rows)


def test_odd_rows(spark, scratch, tokenizer, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_TOKENS", 50)
    long = "many words here\n" * 20_000 + " " * 50_000
    rows = [(None, "one two", "n"), (1, None, "n"), (2, "", None), (3, long, "n"), (4, "same", "n"), (4, "same", "n")]
    docs = spark.createDataFrame(rows[::-1], "doc_id bigint, text string, tokens string")
    tf.write_token_files(docs, f"{scratch}/rows", PATH)
    found = tf.read_token_files(spark, f"{scratch}/rows").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.tokens)) for r in found] == expected(
        tokenizer, [r[:2] for r in rows])
    tf.write_token_files(docs.limit(0), f"{scratch}/none", PATH)
    assert tf.read_token_files(spark, f"{scratch}/none").count() == 0
