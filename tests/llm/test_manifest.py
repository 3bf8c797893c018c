"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from casetrail.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string"


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The last node over ``nodes``, and the siblings of each on the way to it."""
    paths, level, at = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(level) > 1:
        for i, a in enumerate(at):
            run = level[a - a % 8:a - a % 8 + 8]
            paths[i].append((run[:a % 8], run[a % 8 + 1:]))
        level = [h(level[i:i + 8]) for i in range(0, len(level), 8)]
        at = [a // 8 for a in at]
    return level[0], paths


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)


def expected(rows):
    by_lang = {}
    for r in sorted(rows, key=lambda r: r[0]):
        by_lang.setdefault(r[2], []).append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    own = {x: climb([leaf(r, r[4]) for r in by_lang[x]]) for x in langs}
    root, upper = climb([own[x][0] for x in langs])
    out = {}
    for x, over in zip(langs, upper):
        for r, path in zip(by_lang[x], own[x][1]):
            altered = r[4]
            if altered is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0:
                altered = "".join(c.lower() if "A" <= c <= "Z" else c for c in altered)
            node = leaf(r, altered)
            for left, right in path + over:
                node = h(left + [node] + right)
            siblings = [s for left, right in path + over for s in left + right]
            out[r[0]] = (leaf(r, r[4]), own[x][0], root, h(siblings), node, node == root)
    return out


def rows_of(sizes):
    ids = iter(range(7, 10**6, 3))
    texts = [None, "", "Ünï Çode", "plain", "A Capital", "x" * 100_000, "line\nTwo"]
    return [(i, None if i % 5 == 0 else "web", lang, i % 1000 or None, texts[i % 7], "clash")
            for lang, n in sizes.items() for i in (next(ids) for _ in range(n))]


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 1, None: 1}, {"en": 8, "de": 9, "": 1}, {"en": 4700, "fr": 513, None: 512, "de": 64, "ß": 1},
    {f"l{i}": 1 + i % 3 for i in range(70)},
])
def test_audit_equals_plain_tree(spark, tmp_path, sizes):
    rows = rows_of(sizes)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.tamper_audit(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    leaves = spark.createDataFrame([(None, None, "a", None), (None, None, "b", None), (1, None, "c", None)] * 3,
                                   "doc_id long, partition string, leaf string, found string")
    built = manifest.build_manifest(leaves)
    proofs = manifest.extract_proofs(built)
    folded = proofs.select(manifest.fold(proofs.found, proofs.before, proofs.after).alias("root")).collect()
    assert {r.root for r in folded} == {built.root()} == {climb(["a"] * 3 + ["b"] * 3 + ["c"] * 3)[0]} and len(folded) == 9
    nothing = manifest.build_manifest(leaves.limit(0))
    assert nothing.root() is None and manifest.extract_proofs(nothing).count() == 0
