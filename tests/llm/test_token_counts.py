"""Attributed tokens against decoding each token by itself."""

import os
import random

import pytest

from lectern.llm import token_counts as tc

PATH = os.path.join(os.environ["TOKENIZER_DIR"], tc.RANKS_FILE)


@pytest.fixture(scope="module")
def encoding():
    with open(PATH, "rb") as file:
        return tc.load_encoding(file.read())


def plain_counts(encoding, text, sections, rule):
    counts, at, data = [0] * (len(sections) + 1), 0, text.encode()
    for token in encoding.encode_ordinary(text):
        size = len(encoding.decode_single_token_bytes(token))
        byte = at if rule == "first" else at + size - 1
        character = len(data[:byte + 1].decode(errors="ignore"))
        character -= data[:byte + 1].decode(errors="ignore").encode() == data[:byte + 1]
        owner = [k for k, (a, b) in enumerate(sections) if a <= character < b]
        counts[owner[0] if owner else -1] += 1
        at += size
    assert at == len(data)
    return counts


@pytest.mark.parametrize("rule", tc.RULES)
def test_matches_plain_attribution(encoding, rule):
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choices(["word", " ", "é", "日本", "🙂", "\n", "ing", "123", "  "], k=20))
        cuts = sorted(rng.choices(range(len(text) + 1), k=6))
        sections = [tuple(cuts[:2]), tuple(cuts[2:4]), tuple(cuts[4:])]
        tokens = encoding[0].encode_ordinary(text)
        characters = tc.token_characters(text, tokens, encoding[1])
        assert tc.attribute(characters, sections, rule).tolist() == plain_counts(
            encoding[0], text, sections, rule)


@pytest.mark.parametrize("space", [" ", "\n", "\u3000 "])
def test_long_white_space(encoding, space):
    for text in (f"a{space * 60_000}", f"{space * 60_000}word one", f"one{space * 60_000}é.{space * 3}b{space * 70_000}\nc"):
        assert tc.encode(encoding[0], text) == encoding[0].encode_ordinary(text)
    tokens = tc.encode(encoding[0], f"one{space * 5_000_000}two")
    assert encoding[0].decode(tokens) == f"one{space * 5_000_000}two"


def test_odd_rows_and_given_sections(spark):
    long = "many words here\n" * 20_000
    rows = [(1, None, None, "n"), (2, "", [(0, 0)], "n"), (None, "one two", [(0, 3), (3, 7)], None),
            (3, "one two", [(4, 7)], "n"), (3, "one two", None, "n"), (4, long, [(0, 15)], "n")]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, parts array<struct<start:int,end:int>>, n_tokens string")
    found = [tuple(r)[1:] for r in tc.count_tokens(docs, PATH, sections_col="parts").collect()]
    assert found[:5] == [(0, 0, []), (0, 0, [0]), (2, 0, [1, 1]), (2, 2, [0]), (2, 2, [])]
    assert found[5] == (80_000, 79_997, [3])
    last = tc.count_tokens(docs, PATH, "last", "parts").collect()
    assert last[3].section_tokens == [1]
    assert tc.count_tokens(docs.limit(0), PATH).count() == 0
    with pytest.raises(ValueError):
        tc.count_tokens(docs, PATH, "middle")


def test_lines_add_up_to_the_whole(spark, small_dir, encoding):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    for r in tc.document_tokens(spark, small_dir).collect():
        text = texts[r.doc_id]
        assert r.n_tokens == len(encoding[0].encode_ordinary(text)) == sum(r.section_tokens)
        assert len(r.section_tokens) == text.count("\n") + 1 and r.unassigned == 0
