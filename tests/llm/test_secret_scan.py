"""Secret spans against plain patterns, and keys that must parse.

All keys and tokens here are made up: random or counting bytes in valid structures.
"""

import base64
import json
import random
import re

import pytest

from lectern.llm import secret_scan as sc


def der(tag, *parts):
    body = b"".join(parts)
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + body


def number(size, seed=1):
    return der(2, bytes((seed + i) % 120 + 1 for i in range(size)))


RSA = der(0x30, der(2, b"\0"), *[number(n, n) for n in (128, 3, 128, 64, 64, 64, 64, 64)])
PKCS8 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, bytes(range(32)))))
CURVE = der(0x30, der(2, b"\1"), der(4, bytes(range(32))))
block = lambda data: len(data).to_bytes(4, "big") + data
OPENSSH = (b"openssh-key-v1\0" + block(b"none") + block(b"none") + block(b"") + b"\0\0\0\1"
           + block(bytes(51)) + block(bytes(range(136))))
DSA = der(0x30, der(2, b"\0"), *[number(n, n) for n in (128, 20, 128, 128, 20)])
PBES2 = der(6, b"\x2a\x86\x48\x86\xf7\x0d\x01\x05\x0d")
ENCRYPTED = der(0x30, der(0x30, PBES2, der(0x30, number(40))), der(4, bytes(range(128))))
KEYS = [RSA, PKCS8, CURVE, OPENSSH, DSA, ENCRYPTED]
b64 = lambda data: base64.b64encode(data).decode()
url = lambda data: base64.urlsafe_b64encode(json.dumps(data).encode()).decode().rstrip("=")


@pytest.mark.parametrize("key", KEYS)
def test_encoded_keys_are_found_to_the_byte(key):
    wrapped = "\n".join(re.findall(".{1,64}", b64(key)))
    for encoded in (b64(key), wrapped):
        text = f"é {encoded}\nAnd more words follow"
        assert ("key", 2, 2 + len(encoded)) in sc.find_secrets(text)
    broken = key[:-1]
    assert not [s for s in sc.find_secrets(b64(broken) + " .") if s.kind == "key"]


@pytest.mark.parametrize("key", KEYS)
@pytest.mark.parametrize("line_break", ["\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t"])
def test_keys_with_escaped_or_indented_lines_are_found_to_the_byte(key, line_break):
    encoded = line_break.join(re.findall(".{1,32}", b64(key)))
    text = f"é -----BEGIN-----{line_break}{encoded}{line_break}-----END-----"
    start = text.index(encoded)
    assert ("key", start, start + len(encoded)) in sc.find_secrets(text)
    assert sc.redacted(text) == text.replace(encoded, "[SECRET]")
    assert ("key", start, start + len(encoded)) in sc.find_secrets(text.replace("-----END", "More"))


@pytest.mark.parametrize("key", KEYS)
def test_key_files_encoded_once_more(key):
    lines = "\n".join(re.findall(".{1,64}", b64(key)))
    whole = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
    encoded = b64(whole.encode())
    text = f"é tls.key: {encoded}\nmore: words"
    start = text.index(encoded)
    assert [s for s in sc.find_secrets(text) if s.kind == "key"] == [("key", start, start + len(encoded))]
    for damaged in (whole[:-30], whole.replace(lines, lines[:-8]), whole.replace(lines, b64(bytes(200)))):
        assert not [s for s in sc.find_secrets(f"x: {b64(damaged.encode())} .") if s.kind == "key"]


def test_other_structures_are_not_keys():
    # A digest with its algorithm has the shape of an encrypted key, but names no encryption.
    digest = der(0x30, der(0x30, der(6, b"\x60\x86\x48\x01\x65\x03\x04\x02\x01"), der(5)), der(4, bytes(range(32))))
    numbers = der(0x30, *[number(30, n) for n in range(5)])
    assert not [s for data in (digest, numbers) for s in sc.find_secrets(b64(data) + " .") if s.kind == "key"]


def test_hex_keys_and_signed_tokens():
    assert ("key", 0, 2 * len(CURVE)) in sc.find_secrets(CURVE.hex())
    token = f"{url({'alg': 'HS256'})}.{url({'sub': 'x'})}.c2ln"
    assert sc.find_secrets("a " + token) == [("signed", 2, 2 + len(token))]
    assert not sc.find_secrets(f"{url({'typ': 'x'})}.{url({})}.c2ln eyJhbGciOi.eyJ.x")


def plain_spans(text):
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    found = [(m.start(), k, kind, m.end()) for k, (kind, (p, group, least)) in
             enumerate(patterns.items()) for m in re.finditer(p, text, re.ASCII)
             if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_patterns_match_plain_search():
    rng = random.Random(4)
    parts = ["PassWord", "passwd", "secret", "ToKen", "api_key", "apikey", '"', "'", " ", ":", "=",
             "abc", "abcdef123", "AKIA", "Z9" * 8, "0a1b" * 5, "0a1b", "é", "ſecret", "\n", "=="]
    for _ in range(4_000):
        text = "".join(rng.choices(parts, k=14))
        assert [s for s in sc.find_secrets(text) if s.kind in sc.PATTERN_KINDS] == plain_spans(text)


def test_odd_rows_and_redaction(spark):
    rows = [(1, None, "s"), (2, "", "s"), (None, "token=abcdef1, fine", None), (3, "plain", "s"),
            (3, "plain", "s"), (4, "x " * 60_000 + "AKIA" + "A" * 16, "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    assert [len(r.spans) for r in sc.scan_secrets(docs).collect()] == [0, 0, 1, 0, 0, 1]
    clean = sc.redact_secrets(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.collect()][:5] == [None, "", "[SECRET], fine", "plain", "plain"]
    assert sc.scan_secrets(docs.limit(0)).count() == 0
    assert sc.redacted('token = "' + "0f" * 20 + '" x') == '[SECRET]" x'


def test_query_matches_plain_search(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    found = sc.documents_with_secrets(spark, small_dir).collect()
    assert len(found) == len(texts) and any(r.n_hex for r in found)
    for r in found:
        expected = plain_spans(texts[r.doc_id])
        assert r.n_assign == sum(s[0] == "assign" for s in expected)
        assert r.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in expected)
