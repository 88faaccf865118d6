"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from kpiwatch.llm.spelling import GramIndex, spelling_forms, words_of

ALPHABET = "abcdé"


def _near(one: str, other: str) -> bool:
    if abs(len(one) - len(other)) > 1 or one == other:
        return False
    short, long = sorted((one, other), key=len)
    same = next((i for i, (a, b) in enumerate(zip(short, long, strict=False)) if a != b), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def _words() -> Counter:
    """Invented words of a few letters, many one edit apart."""
    rng = random.Random(5)
    words: Counter = Counter()
    for _ in range(60):
        word = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(6, 9)))
        words[word] = rng.choice([5, 6, 30, 160])
        for _ in range(4):
            at = rng.randrange(len(word))
            words[word[:at] + rng.choice(["", *ALPHABET]) + word[at + rng.randint(0, 1) :]] = rng.choice([4, 5, 25, 31])
    return words


def test_forms_match_all_pairs(spark):
    counts = _words()
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    kept = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [x for x in kept if _near(word, x)] for word in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-kept[x], x), default=None)
        if best and kept[best] >= 5 * kept[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    words = spark.createDataFrame(rows, "word string").repartition(3)
    assert {tuple(r) for r in spelling_forms(words).collect()} == expected
    assert len(expected) > 100 and len(form) > 20
    assert spelling_forms(words.limit(0)).count() == 0


def test_no_edit_affects_more_grams_than_stated():
    rng = random.Random(2)
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(6, 10))) for _ in range(300)]
    grams = {word[i : i + n] for word in words for n in (2, 3, 4) for i in range(len(word) - n + 1) if n == 2 or rng.random() < 0.3}
    index = GramIndex(dict.fromkeys(grams, 1))
    for word in words:
        own = index.grams(word)
        for at in range(len(word)):
            for other in (word[:at] + word[at + 1 :], *(word[:at] + x + word[at + skip :] for x in "abc" for skip in (0, 1))):
                theirs = Counter(other[a:b] for a, b in index.grams(other))
                shared = sum((Counter(word[a:b] for a, b in own) & theirs).values())
                assert shared >= len(own) - index.affected(word, own)


def test_words_are_runs_of_letters_in_lower_case(spark):
    texts = ["Don't PANIC, Élan vital: naïve x2y", None, "", "123", "W" * 5000]
    docs = spark.createDataFrame([(i, text, "w") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    found = [(r.doc_id, r.word) for r in words_of(docs.select("doc_id", "text"), "text", "doc_id").collect()]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert sorted(found) == sorted((i, x.translate(lower)) for i, text in enumerate(texts) for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
