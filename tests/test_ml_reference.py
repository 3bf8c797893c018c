"""Model inputs and stand-in evaluations against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from casetrail.ml import jobs as MJ


def test_stop_words_removed(spark, sf01):
    tokens = MJ.narrative_tokens(spark, sf01)
    assert tokens.filter(F.array_contains("tokens", "the") | F.array_contains("tokens", "and")).count() == 0
    assert tokens.filter(F.size("tokens") > F.size("raw_tokens")).count() == 0


def test_vocabulary_laws(spark, sf01):
    vocab = MJ.narrative_vocabulary(spark, sf01)
    assert vocab.count() <= 3000
    assert vocab.filter(F.col("doc_freq") < 2).count() == 0
    assert vocab.filter(F.col("term_count") < F.col("doc_freq")).count() == 0
