"""Finding secrets in texts, with structural confirmation of encoded keys.

Patterns find assigned passwords, cloud access ids and long hexadecimal runs.
Text that may be an encoded key is decoded and reported only if it parses: a
private key's nested lengths must add up, and a signed token's header must be
JSON that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.tables import corpus_table

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_HINTS = ("passw", "secret", "token", "api")
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
#: Base64 of a DER sequence, of an OpenSSH key's first bytes or of "-----BEGIN ", perhaps over several lines.
KEY_START = re.compile(r"M[C-I][A-Za-z0-9+/]{22}|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi")
KEY_END = re.compile(r"-----END [A-Z0-9 ]+-----\r?\n?")
#: Between two lines of an encoded key: a line break, maybe escaped as in JSON, and an indent.
LINE_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
BASE64_LINES = re.compile(rf"[A-Za-z0-9+/]+(?:{LINE_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "signed")
SPANS = "array<struct<kind:string,start:int,end:int>>"
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
#: The first bytes of the identifiers of password-based encryption, PKCS#5 and PKCS#12.
ENCRYPTIONS = tuple(b"\x2a\x86\x48\x86\xf7\x0d\x01" + last for last in (b"\x05", b"\x0c"))


class Span(NamedTuple):
    """A secret's place in code points, ``end`` exclusive."""

    kind: str
    start: int
    end: int


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, content start and end of the DER element at ``at``, if it fits into ``data``."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        count = size & 0x7F
        size, start = int.from_bytes(data[start:start + count], "big"), start + count
        if not 1 <= count <= 4:
            return None
    return (data[at], start, start + size) if start + size <= len(data) else None


def private_key_length(data: bytes) -> int | None:
    """Bytes that a private key at the start of ``data`` takes; None if there is none."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for part in range(5):  # cipher, key derivation, its options, then a count and two blocks
            if part == 3:
                at += 4
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            if at > len(data):
                return None
        return at
    outer = _element(data, 0)
    if not outer or outer[0] != SEQUENCE:
        return None
    at, tags, first = outer[1], [], None
    while at < outer[2]:
        inner = _element(data[:outer[2]], at)
        if not inner:
            return None
        tags.append(inner[0])
        first, at = first or inner, inner[2]
    # PKCS#8, elliptic curve, RSA and DSA private keys, all of which begin with a version
    known = tags[:3] == [INTEGER, SEQUENCE, OCTETS] or tags[:2] == [INTEGER, OCTETS] \
        or tags[:9] == [INTEGER] * 9 or tags == [INTEGER] * 6
    if tags == [SEQUENCE, OCTETS]:  # encrypted PKCS#8 begins with the way it is encrypted
        method = _element(data[:first[2]], first[1])
        known = method is not None and data[method[1]:method[2]].startswith(ENCRYPTIONS)
    return outer[2] if known else None


def armoured_key_length(data: bytes) -> int | None:
    """Bytes of a key file, with its BEGIN and END lines, at the start of ``data``; None if there is none."""
    text = data.decode("latin-1")
    end = KEY_END.search(text)
    return end.end() if end and _encoded_keys(text[:end.start()]) else None


def _encoded_keys(text: str) -> list[Span]:
    found, past = [], 0
    for start in KEY_START.finditer(text):
        if start.start() < past:
            continue
        run = BASE64_LINES.match(text, start.start())[0]
        letters = LINE_BREAK.sub("", run).rstrip("=")
        if len(letters) % 4 == 1:
            letters = letters[:-1]
        data = base64.b64decode(letters + "=" * (-len(letters) % 4))
        length = armoured_key_length(data) if data.startswith(b"-----BEGIN ") else private_key_length(data)
        if length:
            need = -(-length * 4 // 3)
            past = start.start() + need
            for gap in LINE_BREAK.finditer(run):
                if start.start() + gap.start() < past:
                    past += len(gap[0])
            while text[past:past + 1] == "=":
                past += 1
            found.append(Span("key", start.start(), past))
    return found


def _is_signed_token(token: str) -> bool:
    try:
        header, body = (json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
                        for part in token.split(".")[:2])
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header and isinstance(body, dict)


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of a text by start, then kind; None and empty texts have none.

    Spans of one kind do not overlap; those of different kinds may.
    """
    if not text:
        return []
    lowered = text.lower()
    spans = []
    if any(hint in lowered for hint in ASSIGNED_HINTS):
        spans += [Span("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in ACCESS_ID.finditer(text)]
    for run in HEX_RUN.finditer(text):
        spans.append(Span("hex", *run.span()))
        if private_key_length(bytes.fromhex(run[0][:len(run[0]) // 2 * 2])):
            spans.append(Span("key", *run.span()))
    spans += _encoded_keys(text)
    if "eyJ" in text:
        spans += [Span("signed", *m.span()) for m in SIGNED_TOKEN.finditer(text)
                  if _is_signed_token(m[0])]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` (``kind, start, end``) for every row of ``docs``.

    Texts without secrets have an empty array; other columns are ignored.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find_secrets(t)] for t in texts], dtype="object")

    return docs.select(id_col, spans(F.col(text_col)).alias("spans"))


def redacted(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every secret replaced by ``mark``, overlapping ones by one."""
    parts, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            parts += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join(parts) + text[at:] if parts else text


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with secrets taken out of the text."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t) for t in texts], dtype="object")

    return docs.withColumn(text_col, clean(F.col(text_col)))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = scan_secrets(corpus_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
