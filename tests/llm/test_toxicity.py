"""Restoring disguised words.  The texts are made up for the tests."""

from __future__ import annotations

import pytest

from casetrail.llm import toxicity


@pytest.fixture(scope="module")
def decoder(spark):
    text = "you are a silly head and the old man said that you had an idea but the silly people of this town are not as mad as you are " * 40
    return toxicity.Decoder(toxicity.letter_model(toxicity.count_trigrams(spark.createDataFrame([(text,), (None,), ("",)], "text string"))))


@pytest.mark.parametrize("spelling,words", [
    ("y o u s i l l y h e a d", {"you", "silly", "head"}),
    ("y-o-u-5-i-l-l-y", {"you", "silly"}),
    ("s i l l y", {"silly"}),
    ("5illy", {"silly"}),
])
def test_disguised_words_are_restored(decoder, spelling, words):
    assert words <= {w.decode() for w in decoder.restore(spelling.encode()).split()}


def test_plain_text_stays(decoder):
    for text in ("", "you are a silly head", "I am 42 and you are 7"):
        assert decoder.text(text.encode()).decode() == text.lower()
