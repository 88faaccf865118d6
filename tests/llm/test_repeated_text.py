"""Passages removed to the byte, against a search of every string of 50 bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kpiwatch.llm.repeated_text import remove_repeats
from kpiwatch.llm.suffix_order import suffix_order

SCHEMA = "doc_id long, text string, kept string, blob binary, `a.b` int"


def _expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    texts = [(1 << 62 if i is None else i, (text or "").encode()) for i, text in rows]
    first: dict[bytes, int] = {}
    for doc_id, data in texts:
        for at in range(len(data) - 49):
            first[data[at : at + 50]] = min(doc_id, first.get(data[at : at + 50], doc_id))
    found = []
    for (doc_id, data), (shown, _) in zip(texts, rows, strict=True):
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < doc_id:
                gone[at : at + 50] = b"\1" * 50
        found.append((shown, bytes(x for x, out in zip(data, gone, strict=True) if not out), len([x for x in bytes(gone).split(b"\0") if x])))
    return sorted(found, key=str)


def _texts() -> list[tuple[int | None, str | None]]:
    """Invented texts that share passages of 49, 50 and more bytes, runs of one letter and copies."""
    rng = random.Random(7)

    def words(n: int) -> str:
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(n))

    passage, line = words(60), "all rights reserved by the makers of this small test"
    texts = [words(30) + passage[:k] + words(20) for k in (49, 50, 51, 200)] + [passage, passage, None, "", "short", "x" * 400, "y" + "x" * 90, "ab" * 100]
    texts += [words(5) + line + words(5) for _ in range(40)] + [words(5_000) + passage]
    ids: list[int | None] = list(range(len(texts)))
    rng.shuffle(ids)
    return [*zip(ids, texts, strict=True), (3, passage + words(9)), (3, words(9) + passage), (None, passage)]


def test_removed_passages_match_a_search_of_every_string(spark):
    rows = _texts()
    docs = spark.createDataFrame([(*row, "k", b"b", 1) for row in rows], SCHEMA).repartition(5)
    cut = remove_repeats(docs).collect()
    assert sorted([(r.doc_id, bytes(r.kept), len(r.removed)) for r in cut], key=str) == _expected(rows)
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffixes_are_in_order(letters):
    rng = np.random.default_rng(letters)
    text = rng.integers(1, letters + 1, 700).astype(np.uint8)
    text = np.concatenate([text, text[:300], text[100:200]])
    data, order = text.tobytes(), suffix_order(text, 50)
    suffixes = [data[at : at + 50] for at in order]
    assert suffixes == sorted(suffixes)
    assert sorted(order) == list(range(len(text)))
