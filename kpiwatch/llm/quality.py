"""Quality scores by a vote of the nearest labelled documents.

Texts become weighted counts of hashed terms: words, the shapes of words (case, digits and
marks, so "Word," is "Aa,"), shape pairs, and words that repeat the one before. A truncated
singular value decomposition of a labelled sample turns counts into short latent vectors.
The labelled vectors travel to every task, which multiplies blocks of documents with all of
them and lets the nearest vote, each with its cosine similarity as weight. The search is
exact.

Defined cases: null and empty texts have no terms; they get the share of good labels among
the labelled rows, as does everything when no neighbour is similar. Without labelled rows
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

# Labelled vectors in the vote: with 64 numbers each, 2 MB to broadcast.
VOTERS = 8_192
DIMENSIONS = 64
NEIGHBOURS = 15
BITS = 12
MASK = (1 << BITS) - 1
REMEMBERED_WORDS = 600_000

LONG_RUN = re.compile(r"(.)\1{2,}")


def word_shape(word: str) -> str:
    """Letters as a or A, digits as 9, each run of them once; marks stay, at most three alike."""
    kinds = "".join("A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else c for c in word)
    kinds = re.sub(r"([aA9])\1+", r"\1", kinds)
    return LONG_RUN.sub(r"\1\1\1", kinds)


class WordTerms(dict):
    """The hashed word and its hashed shape in one integer."""

    def __missing__(self, word: str) -> int:
        value = (crc32(word.lower().encode()) & MASK) << BITS | crc32(b"shape" + word_shape(word).encode()) & MASK
        self[word] = value
        return value


@lru_cache(maxsize=1)
def _word_terms() -> WordTerms:
    return WordTerms()


def term_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of a whole text and how often each occurs."""
    known = _word_terms()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    words = text.split()
    packed = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    word, shape = packed >> BITS, packed & MASK
    pairs = (shape[:-1] * 31 + shape[1:] * 17 + 7) & MASK
    repeats = np.full(np.count_nonzero(packed[1:] == packed[:-1]), 1, np.int64)
    counts = np.bincount(np.concatenate([word, shape, pairs, repeats]), minlength=MASK + 1)
    terms = np.flatnonzero(counts)
    return terms, counts[terms]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _project(text: str, projection: np.ndarray) -> np.ndarray:
    terms, counts = term_counts(text)
    weights = np.sqrt(counts, dtype=np.float32)
    return weights @ projection[terms] / max(float(np.linalg.norm(weights)), 1e-12)


def fit(texts: list[str], labels: list[int]) -> dict | None:
    """The projection, the labelled vectors and their labels."""
    if not texts:
        return None
    counts = np.zeros((len(texts), MASK + 1), np.float32)
    for row, text in zip(counts, texts, strict=True):
        terms, found = term_counts(text)
        row[terms] = np.sqrt(found)
    rarity = np.log((1 + len(texts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)
    counts *= rarity
    # Subspace iteration finds the leading right singular vectors.
    basis = np.random.default_rng(0).standard_normal((MASK + 1, DIMENSIONS)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(counts.T @ (counts @ basis))[0]
    return {
        "projection": rarity[:, None] * basis,
        "vectors": _unit(counts @ basis),
        "labels": np.array(labels, np.float32),
    }


def train_quality(sample: DataFrame) -> dict | None:
    """A model from ``labelled_sample`` rows, at most VOTERS of them."""
    return fit_in_one_task(sample, fit)


def score_quality(docs: DataFrame, model: dict | None, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for likelier good texts."""
    if model is None:
        return docs.withColumn(out_col, F.lit(0.5))
    projection, voters, labels = model["projection"], model["vectors"], model["labels"]
    prior, nearest = float(labels.mean()), min(NEIGHBOURS, len(labels))

    def vote(vectors: np.ndarray) -> np.ndarray:
        similar = vectors @ voters.T
        top = np.argpartition(-similar, nearest - 1, axis=1)[:, :nearest]
        weight = np.maximum(np.take_along_axis(similar, top, axis=1), 0) ** 8
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * labels[top]).sum(axis=1) / np.maximum(total, 1e-30), prior)

    def scorer():
        def score(texts: list[str]) -> np.ndarray:
            blocks = []
            for start in range(0, len(texts), 256):
                rows = np.stack([_project(text, projection) for text in texts[start : start + 256]])
                blocks.append(np.clip(vote(_unit(rows)), 0, 1))
            return np.concatenate(blocks) if blocks else np.zeros(0)

        return score

    return docs.withColumn(out_col, score_column(F.col(text_col), scorer))
