"""Plain Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def luhn(digits: str) -> bool:
    total = 0
    for i, char in enumerate(reversed(digits)):
        d = int(char) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_spans(text: str | None) -> list[str]:
    """The four base kinds as kind:start:end."""

    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = [
        ("email", EMAIL, lambda m: True),
        ("ip", IP, lambda m: all(int(part) <= 255 for part in m.split("."))),
        ("card", CARD, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern, passes in rules
        for m in pattern.finditer(text or "")
        if passes(m.group())
    ]


def exact_duplicates(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids), sha256(text.encode()))
        for text, ids in groups.items()
        for doc_id in ids
    }


def shingles(text: str | None, size: int = 2) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[i:] for i in range(size)), strict=False))


def near_components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    """Smallest doc_id reachable over links of similarity 0.8 or more."""
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    label = {doc_id: doc_id for doc_id, _ in rows}

    def root(x: int) -> int:
        while label[x] != x:
            x = label[x]
        return x

    where = defaultdict(list)
    for i, (_, own) in enumerate(sets):
        shared: dict[int, int] = defaultdict(int)
        for shingle in own:
            for j in where[shingle]:
                shared[j] += 1
            where[shingle].append(i)
        for j, both in shared.items():
            if 100 * both >= 80 * (len(own) + len(sets[j][1]) - both):
                a, b = sorted((root(sets[i][0]), root(sets[j][0])))
                label[b] = a
    return {doc_id: root(doc_id) for doc_id, _ in rows}
