"""Toxicity scores from an online logistic regression over hashed word n-grams.

The model is trained by FTRL-proximal: each coordinate has its own learning rate, and an
L1 penalty keeps all but the telling features at zero. So a long text is not judged by
its length, and the weights that travel to the tasks are few. Features are the distinct
words, their first letters (which catch inflected forms), word pairs and pairs with one
word between.

Defined cases: null and empty texts get the score of the bias alone. Without labelled rows
every score is 0.5. Repeated rows get equal scores. Only ``text`` is read.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.labelled import fit_in_one_task, score_column

BITS = 20
MASK = (1 << BITS) - 1
STEMS = (4, 5)
WORDS = re.compile(r"\w+").findall
REMEMBERED_WORDS = 600_000

# A high rate and a high penalty: few features matter, and those matter much. Of 27 settings
# these had the least log loss in threefold cross-validation inside the learning rows.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 6.0, 0.0
EPOCHS = 3


class WordFeatures(dict):
    """Three 20-bit features of a word in one integer: itself and its two stems."""

    def __missing__(self, word: str) -> int:
        value = crc32(word.encode()) & MASK
        for k in STEMS:
            value = value << BITS | crc32(f"{k}:{word[:k]}".encode()) & MASK
        self[word] = value
        return value


@lru_cache(maxsize=1)
def _word_features() -> WordFeatures:
    return WordFeatures()


def text_features(text: str) -> np.ndarray:
    """Distinct hashed features of a whole text."""
    known = _word_features()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    words = WORDS(text.lower())
    packed = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    word = packed >> 2 * BITS
    pairs = (word[:-1] * 0x9E3779B1 + word[1:] * 0x85EBCA6B) >> 9 & MASK
    skips = (word[:-2] * 0xC2B2AE35 + word[2:] * 0x27D4EB2F + 1) >> 9 & MASK
    return np.concatenate([word, packed >> BITS & MASK, packed & MASK, pairs, skips])


def fit(texts: list[str], labels: list[int]) -> tuple[np.ndarray, np.ndarray, float]:
    """Indices and values of the non-zero weights, and the bias."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 0.0
    rows = [(np.unique(text_features(text)).astype(np.int32), label) for text, label in zip(texts, labels, strict=True)]

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(EPOCHS):
        for features, label in rows:
            own_z, own_n = z[features], n[features]
            own = weights(own_z, own_n)
            margin = min(max(own.sum() + bias, -30.0), 30.0)
            slope = 1 / (1 + np.exp(-margin)) - label
            new_n = own_n + slope * slope
            z[features] = own_z + slope - (np.sqrt(new_n) - np.sqrt(own_n)) / ALPHA * own
            n[features] = new_n
            bias_n += slope * slope
            bias -= ALPHA * slope / (BETA + np.sqrt(bias_n))
    final = weights(z, n)
    kept = np.flatnonzero(final)
    return kept, final[kept], float(bias)


def train_toxicity(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """A model from ``labelled_sample`` rows."""
    return fit_in_one_task(sample, fit)


def score_toxicity(docs: DataFrame, model: tuple, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for likelier toxic texts."""
    kept, values, bias = model

    def scorer():
        dense = np.zeros(1 << BITS)
        dense[kept] = values

        def margin(text: str) -> float:
            features = text_features(text)
            return dense[np.unique(features[dense[features] != 0])].sum() + bias

        return lambda texts: 1 / (1 + np.exp(-np.clip([margin(text) for text in texts], -30, 30)))

    return docs.withColumn(out_col, score_column(F.col(text_col), scorer))
