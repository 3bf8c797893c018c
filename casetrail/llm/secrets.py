"""Finding and removing secrets in documents.

One Aho-Corasick pass over a text finds the keywords that secrets start with; regular
expressions then run anchored at those hits only.  Tokens that carry a checksum of
their own count only if it is right, which tells them from look-alikes.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table

# Kinds of secrets, in the order in which equal starts are listed.
KINDS = ["assign", "access", "hex", "github", "npm"]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A prefix, 30 characters and their CRC-32 in six base-62 digits.
_GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Keyword (in lower case) to the kind of secret that can start there.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github",
    "ghs_": "github", "ghr_": "github", "npm_": "npm",
}


def checksum62(payload: str) -> str:
    """CRC-32 of ``payload`` in six base-62 digits."""
    value, out = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


def _checked(m: re.Match) -> bool:
    return checksum62(m[1]) == m[2]


# Kind to its expression and to the test that a match must pass.
_RULES = {
    "assign": (_ASSIGN, lambda m: len(m[2]) >= 6),
    "access": (_ACCESS, lambda m: len(m[0]) >= 20),
    "github": (_GITHUB, _checked),
    "npm": (_NPM, _checked),
}


@cache
def _automaton() -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        a.add_word(word, (len(word), kind))
    a.make_automaton()
    return a


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind; positions count
    code points and the end is exclusive.  Matches of one kind do not overlap."""
    if not text:
        return []
    low = text.lower()
    if len(low) != len(text):  # a few letters get longer in lower case
        low = "".join(c.lower() if c.isascii() else c for c in text)
    found, free = [], dict.fromkeys(_RULES, 0)
    hits = sorted((end + 1 - n, kind) for end, (n, kind) in _automaton().iter(low))
    for start, kind in hits:
        rule, passes = _RULES[kind]
        if start >= free[kind] and (m := rule.match(text, start)):
            free[kind] = m.end()
            if passes(m):
                found.append((kind, start, m.end()))
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """``text`` with every secret replaced by ``mark``; overlapping ones share one."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], mark]
        at = end
    return "".join([*out, text[at:]]) if out else text


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Every document's secrets: doc_id and ``secrets``, an array of (kind, start, end)
    that is empty for a clean, empty or NULL text.  One row per row of ``documents``."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t.as_py())] for t in b.column(1)]
            yield pa.record_batch([b.column(0), pa.array(rows, spans)], ["doc_id", "secrets"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, secrets array<struct<kind:string,start:long,end:long>>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets replaced in ``text``, and ``n_chars`` (if there is such
    a column) following it.  All rows stay, clean ones unchanged."""

    @F.arrow_udf("string")
    def clean(text: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in text], pa.string())

    out = documents.withColumn("_clean", clean("text"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        same = F.col("_clean").eqNullSafe(F.col("text"))
        out = out.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(F.length("_clean").cast(kind)))
    return out.withColumn("text", F.col("_clean")).select(*documents.columns)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a digest of their
    places, and all places as ``kind:start:end``."""
    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(kinds))

    def places(spans: Column) -> Column:
        each = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
        return F.array_join(each, ",")

    base = KINDS[:3]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(places(of(base)), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
    )
