"""Licence notices in documents, found by their rarest words.

Templates are short licence phrases and longer notices.  Of each template's words, those
that occur in the fewest documents are indexed with their positions.  Every one of them that
stands in a document tells where the template would have to begin.  Where at least half of a
notice's indexed words name the same beginning, the notice is compared: most of its words must
agree, and its key phrase must stand there word for word.  So a changed word or two do no harm,
and common words such as "license" in a licence-heavy corpus, or "mit" in German, never start a
comparison where rarer ones can.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table
from .text_stats import given

INDEXED_WORDS = 6
MIN_SHARE = 0.8


class Template(NamedTuple):
    """A notice and the phrase in it that must not be altered; ``phrase`` alone if the
    notice is the phrase itself."""

    label: str
    phrase: str
    notice: str = ""


# Licence names as they are cited.
PHRASES = [
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
]
# Opening words of the standard notices.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl", "terms of the gnu general public license",
             "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("isc", "for any purpose with or without fee",
             "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Template("apache", "licensed under the apache license",
             "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Template("agpl", "gnu affero general public license"),
    Template("epl", "eclipse public license"),
    Template("zlib", "this software is provided as is without any express or implied warranty",
             "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    Template("unlicense", "released into the public domain",
             "this is free and unencumbered software released into the public domain"),
]


def _words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_rarity(documents: DataFrame, words: set[str]) -> dict[str, float]:
    """Inverse document frequency of ``words`` over all documents."""
    there = F.array_intersect(_words(F.lower("text")), F.lit(sorted(words)))
    counts = documents.select(F.explode(there).alias("word")).groupBy("word").count()
    seen = {r["word"]: r["count"] for r in counts.collect()}  # at most as many rows as words
    n = documents.count()
    return {w: math.log((n + 1) / (seen.get(w, 0) + 1)) for w in words}


def read_templates(table: DataFrame) -> list[Template]:
    """Templates from a reference table with the text columns label, phrase and notice, in lower
    case; a NULL notice is none.  They become part of the query, so the table must be small."""
    return [Template(r.label, r.phrase, r.notice or "") for r in table.select("label", "phrase", "notice").collect()]


def scan_licenses(documents: DataFrame, templates: list[Template]) -> DataFrame:
    """Add ``n_words`` and ``notices`` to every row of ``documents``: an array of (template,
    label, start, share), by start, with the number of the template, the word at which it
    begins (from 0) and the share of its words that agree.

    Letters A-Z count as lower case.  An empty or NULL text has no words and no notices.
    Columns of ``documents`` with these two names are replaced.
    """
    texts = [re.findall(r"[0-9a-z]+", (t.notice or t.phrase)) for t in templates]
    keys = [re.findall(r"[0-9a-z]+", t.phrase) for t in templates]
    rarity = word_rarity(documents, {w for text in texts for w in text})
    postings: dict[str, list[tuple[int, int]]] = {}
    rows = []
    for i, (t, text, key) in enumerate(zip(templates, texts, keys)):
        rare = sorted(range(len(text)), key=lambda k: (-rarity[text[k]], k))[:INDEXED_WORDS if t.notice else 1]
        for k in rare:
            postings.setdefault(text[k], []).append((i, k))
        at = next(k for k in range(len(text)) if text[k:k + len(key)] == key)
        rows.append(F.struct(
            F.lit(t.label).alias("label"), F.lit(text).alias("words"), F.lit((len(rare) + 1) // 2).alias("need"),
            F.lit(at).alias("at"), F.lit(key).alias("key")))
    index = F.create_map(*[x for w, own in postings.items() for x in (
        F.lit(w), F.array(*[F.struct(F.lit(i).alias("t"), F.lit(k).alias("k")) for i, k in own]))])
    known = F.array(*rows)

    def found(words: Column) -> Column:
        def starts(word: Column, i: Column) -> Column:
            return F.transform(F.try_element_at(index, word), lambda p: F.struct(p.t.alias("t"), (i - p.k).alias("start")))

        def checked(p: Column) -> Column:
            t = F.get(known, p.t)
            agree = F.filter(t.words, lambda w, k: w == F.get(words, p.start + k))
            return F.struct(p.t.alias("template"), t.label.alias("label"), p.start.cast("long").alias("start"),
                            (F.size(agree) / F.size(t.words)).alias("share"))

        def agreed(named: Column) -> Column:  # beginnings in order, each as often as a word names it
            def enough(p: Column, i: Column) -> Column:
                return ~p.eqNullSafe(F.get(named, i - 1)) & p.eqNullSafe(F.get(named, i + F.get(known, p.t).need - 1))

            return F.filter(named, enough)

        def keyed(p: Column) -> Column:
            t = F.get(known, p.t)
            return (p.start >= 0) & (F.slice(words, F.greatest(p.start, F.lit(0)) + t.at + 1, F.size(t.key)) == t.key)

        named = F.sort_array(F.flatten(F.filter(F.transform(words, starts), lambda x: x.isNotNull())))
        hits = F.filter(given(named, agreed), keyed)
        alike = F.filter(F.transform(hits, checked), lambda h: h.share >= MIN_SHARE)
        return F.array_sort(alike, lambda a, b: F.when(a.start == b.start, a.template - b.template).otherwise((a.start - b.start).cast("int")))

    def result(words: Column) -> Column:
        # Only texts that have an indexed word at all are looked at word by word.
        exact = F.get(F.transform(F.array(_words(_lower(F.col("text")))), found), F.lit(0))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.when(F.arrays_overlap(words, F.lit(sorted(postings))), exact).alias("notices"))

    kind = "array<struct<template:int,label:string,start:bigint,share:double>>"
    scanned = documents.select("*", F.explode(F.transform(F.array(_words(F.lower("text"))), result)).alias("_scan"))
    return scanned.select(
        *[c for c in documents.columns if c not in ("n_words", "notices")], F.col("_scan.n_words").alias("n_words"),
        F.coalesce(F.col("_scan.notices").cast(kind), F.array().cast(kind)).alias("notices"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document of the corpus: places of the cited names,
    their labels, and the labels that notices add."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"), PHRASES + NOTICES)
    cited = F.filter("notices", lambda h: h.template < len(PHRASES))

    def labels(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h.label))), ",")

    return scanned.select(
        "doc_id", "n_words", F.size(cited).cast("long").alias("n_base"),
        F.array_min(F.transform(cited, lambda h: h.start)).alias("first_word"),
        F.array_max(F.transform(cited, lambda h: h.start)).alias("last_word"),
        labels(cited).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda h: h.share)), F.lit(0.0)).alias("score"))
