"""Toxicity of documents whose words may be disguised.

Insults are often written so that word lists miss them: with digits and signs for
letters, with gaps between letters, or with letters drawn out.  Such spellings are
treated as a noisy channel.  Each one is a lattice of the letters that it may stand for,
and the Viterbi path through it under a character language model of the corpus is the
word that was meant.  Where a word ends can be in doubt: a letter beside a spaced-out word
may be a word of its own, a whole phrase may be spaced out, and a sign may be just a sign.
Then every reading counts.  A
logistic model over words and word beginnings scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .quality_discriminant import fold
from .storage import read_table, stored
from .text_stats import labelled_sample

# Labelled documents that the model is fitted on, at most.
LABELLED_ROWS = 20_000
# A feature must occur in this share of the toxic documents, and in this many.  The share bounds their
# number: there are at most 200 times as many as an average toxic document has.
MIN_SHARE, MIN_DOCUMENTS = 0.005, 4
STEMS = (4, 5, 6, 7, 8)  # bytes
PENALTY = 0.1

# What signs may stand for, besides themselves.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "+": "t", "|": "il", "(": "c",
}
REPLACED, SHORTENED = -1.0, -4.0  # log-probabilities of a sign, and of a doubled letter
# Words of one letter, which may stand beside a spaced-out word, and how many in a row.
ALONE, MOST_ALONE = "aioru", 3
# More signs than these after the last letter are a number or a line, not letters.
TAIL_SIGNS = 12
_SIGNS = rb"0-9@$!+|("
_DISGUISED = re.compile(
    rb"(?<![a-z" + _SIGNS + rb"])(?:"
    rb"[a-z]([ ._*\-])[a-z0-9@$!+](?:\1[a-z0-9@$!+])+(?![a-z0-9])"  # gaps between single letters
    rb"(?:(?<! .)|(?![._*\-][a-z0-9](?![a-z0-9])))"  # without the first letter of a word with other gaps
    rb"|(?=[" + _SIGNS + rb"]*[a-z])(?=[a-z]*[" + _SIGNS + rb"])[a-z" + _SIGNS + rb"]+"  # signs among or after letters
    rb"|[a-z]*?([a-z])\2\2[a-z]*)"  # drawn-out letters
)
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Classes of the character model: 0 for what is no letter, 1-26 for a-z, 27 for the rest.
_CLASS = np.array([c - 96 if 97 <= c <= 122 else 27 if c >= 128 else c - 64 if 65 <= c <= 90 else 0 for c in range(256)], np.int64)
_CLASSES = 28


def count_trigrams(texts: DataFrame) -> np.ndarray:
    """Counts of all letter trigrams in the column ``text``: one small table, summed over
    every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CLASSES**3, np.int64)
        for b in batches:
            for text in b.column(0):
                if (raw := text.as_py()):
                    c = _CLASS[np.frombuffer(b"  " + raw + b" ", np.uint8)]
                    total += np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["trigram", "n"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(run, "trigram long, n long").groupBy("trigram").agg(F.sum("n")).collect()
    counts = np.zeros(_CLASSES**3)
    for trigram, n in rows:
        counts[trigram] = n
    return counts.reshape(_CLASSES, _CLASSES, _CLASSES)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a letter after two others; rare contexts lean on shorter ones."""
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + _CLASSES)
    pairs = counts.sum(0)
    double = (pairs + 20 * single) / (pairs.sum(1, keepdims=True) + 20)
    return np.log((counts + 20 * double) / (counts.sum(2, keepdims=True) + 20))


@dataclass
class Decoder:
    """Restores disguised words by the most probable path of letters."""

    model: np.ndarray
    known: dict[bytes, bytes] = field(default_factory=dict)

    def restore(self, spelling: bytes) -> bytes:
        """The words that a disguised spelling (in lower case) may stand for, with spaces
        between them."""
        if (words := self.known.get(spelling)) is None:
            words = b" ".join(self._readings(spelling.decode()))
            if len(spelling) < 40 and len(self.known) < 100_000:
                self.known[spelling] = words
        return words

    def _readings(self, spelling: str) -> list[bytes]:
        if spelling[1] in " ._*-":
            letters = spelling[::2]
            before, after = (min(MOST_ALONE, len(letters) - len(rest)) for rest in (letters.lstrip(ALONE), letters.rstrip(ALONE)))
            parts = {letters[i:len(letters) - j] for i in range(before + 1) for j in range(after + 1)}
            whole = [w for part in sorted(parts) if len(part) > 2 for w in self._decode(part, len(part))]
            return whole + [w for w in self._split(letters) if len(w) > 2 and w not in whole]
        if spelling.isalpha():
            return self._decode(spelling, len(spelling))
        word = spelling.rstrip("".join(LEET))
        plain = word.isalpha() and not re.search(r"(.)\1\1", word)
        return [spelling.encode(), *self._decode(spelling[:len(word) + TAIL_SIGNS], len(word) + plain)]

    def _decode(self, signs: str, least: int) -> list[bytes]:
        """The most probable word for all ``signs``, and for each beginning of ``least`` or
        more that does not end among equal signs."""
        found, at = [], 0
        # State: the last two letters; value: log-probability and the path to it.
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for sign, run in groupby(signs):
            n = sum(1 for _ in run)
            letters = LEET.get(sign, sign)
            cost = REPLACED if sign in LEET else 0.0
            step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (value, path) in best.items():
                for letter in letters:
                    c = ord(letter) - 96
                    once = value + cost + self.model[a, b, c]
                    ways = [((b, c), once + (SHORTENED if n == 2 else 0.0), (path, letter))]
                    if n > 1:
                        ways.append(((c, c), once + cost + self.model[b, c, c], ((path, letter), letter)))
                    for state, p, way in ways:
                        if state not in step or p > step[state][0]:
                            step[state] = (p, way)
            best = step
            at += n
            if at >= least:
                path = max(best.items(), key=lambda s: s[1][0] + self.model[s[0][0], s[0][1], 0])[1][1]
                out = []
                while path:
                    path, letter = path
                    out.append(letter)
                found.append("".join(reversed(out)).encode())
        return found

    def _split(self, signs: str) -> list[bytes]:
        """The most probable words for a phrase written without any word ends."""
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for sign in signs:
            cost = REPLACED if sign in LEET else 0.0
            step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (value, path) in best.items():
                for letter in LEET.get(sign, sign):
                    c = ord(letter) - 96
                    ways = [((b, c), value + cost + self.model[a, b, c], letter)]
                    if path:
                        ways.append(((0, c), value + cost + self.model[a, b, 0] + self.model[b, 0, c], " " + letter))
                    for state, p, new in ways:
                        if state not in step or p > step[state][0]:
                            step[state] = (p, (path, new))
            best = step
        path = max(best.items(), key=lambda s: s[1][0] + self.model[s[0][0], s[0][1], 0])[1][1]
        out = []
        while path:
            path, new = path
            out.append(new)
        return "".join(reversed(out)).encode().split()

    def text(self, raw: bytes) -> bytes:
        """A whole UTF-8 text in lower case with its disguised words restored."""
        return _DISGUISED.sub(lambda m: self.restore(m[0]), raw.lower())


def text_features(raw: bytes | None, decoder: Decoder) -> set[bytes]:
    """Different words of the restored text (``=word``) and their beginnings."""
    words = set(decoder.text(raw or b"").translate(_LETTERS).split())
    return {b"=" + w for w in words}.union(*({w[:k] for w in words if len(w) > k} for k in STEMS))


@dataclass
class ToxicityModel:
    decoder: Decoder
    weights: dict[bytes, float]
    bias: float

    def __post_init__(self) -> None:
        self.words = {f[1:]: w for f, w in self.weights.items() if f[:1] == b"="}
        self.stems = {k: {f: w for f, w in self.weights.items() if f[:1] != b"=" and len(f) == k} for k in STEMS}

    def score(self, raw: bytes | None) -> float:
        """Probability, from 0 to 1, that a UTF-8 text is toxic."""
        words = set(self.decoder.text(raw or b"").translate(_LETTERS).split())
        total = self.bias + sum(map(self.words.__getitem__, words & self.words.keys()))
        for k, own in self.stems.items():
            if own:
                total += sum(map(own.__getitem__, {w[:k] for w in words if len(w) > k} & own.keys()))
        return 1 / (1 + math.exp(min(700.0, -total)))


def _logistic(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, features: int, penalty: float = PENALTY, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights (none below 0) and bias of a logistic model with a quadratic penalty."""
    w, bias = np.zeros(features), math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    first, second = np.zeros(features + 1), np.zeros(features + 1)
    for t in range(1, steps + 1):
        z = bias + np.bincount(rows, w[columns], len(labels))
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        slope = np.append(np.bincount(columns, error[rows], features) + penalty * w, error.sum()) / len(labels)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        w, bias = np.maximum(0, w - move[:-1]), bias - move[-1]
    return w, float(bias)


def fit_toxicity(sample: DataFrame, decoder: Decoder) -> ToxicityModel:
    """Fit the model on rows with text and ``_label`` (1: toxic).

    Only features that occur in enough toxic documents are looked at, so what reaches the
    driver is bounded by the sample.  Without toxic rows every score is near 0.
    """
    sample = sample.select(F.col("text").cast("binary").alias("text"), F.col("_label").cast("int").alias("label"))
    toxic = sample.where("label = 1")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for b in batches:
            for text in b.column(0):
                seen.update(text_features(text.as_py(), decoder))
        yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["feature", "n"])

    least = max(MIN_DOCUMENTS, int(MIN_SHARE * toxic.count()))
    common = toxic.mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    features = [bytes(r[0]) for r in common.where(F.col("n") >= least).orderBy(F.desc("n"), "feature").collect()]
    number = {f: i for i, f in enumerate(features)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # As bytes, which take the driver far less memory than lists of numbers.
            own = [np.array(sorted(number[f] for f in text_features(t.as_py(), decoder) & number.keys()), "<i4").tobytes() for t in b.column(0)]
            yield pa.record_batch([b.column(1), pa.array(own, pa.binary())], ["label", "features"])

    docs = sample.mapInArrow(present, "label int, features binary").collect()
    labels = np.array([r[0] for r in docs], float)
    rows = np.repeat(np.arange(len(docs)), [len(r[1]) // 4 for r in docs])
    columns = np.frombuffer(b"".join(r[1] for r in docs), "<i4")
    # Words that clean documents use as often say nothing.
    there, bad = np.bincount(columns, minlength=len(features)), np.bincount(columns, labels[rows], len(features))
    telling = bad * len(labels) > 3 * there * max(1.0, labels.sum())
    use = telling[columns]
    weights, bias = _logistic(rows[use], columns[use], labels, len(features)) if len(labels) else (np.zeros(0), -10.0)
    return ToxicityModel(decoder, {f: float(w) for f, w in zip(features, weights) if w > 1e-3}, bias)


def score_toxicity(documents: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """(doc_id, score) for every row of ``documents``: the probability that it is toxic.

    The character model is counted over all documents.  ``labels`` has doc_id and toxic (0 or
    1); only its folds 1 to 4 are learned from, about ``most`` rows of them.  An empty or
    NULL text gets the score that the model gives to no words.
    """
    decoder = Decoder(letter_model(count_trigrams(documents)))
    sample = stored(labelled_sample(documents, labels, "toxic", most, fold() != 0), "labelled-texts")
    model = fit_toxicity(sample, decoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b.column(0), pa.array([model.score(t.as_py()) for t in b.column(1)], pa.float64())], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score and predicted label of every document of the corpus."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
