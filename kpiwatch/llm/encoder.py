"""Whole-text token ids for use inside Spark tasks.

A byte-level BPE never merges across the pieces of its split pattern. So a worker cuts
texts into pieces, has the tokenizers library encode each distinct piece once, and joins
the ids. Pieces repeat, so most come from the worker's memory.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import regex

# Distinct pieces that a worker remembers before it starts afresh: about 120 MB.
REMEMBERED_PIECES = 600_000

WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# The vocabulary's split pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same in the classes of Python's re, which run twice as fast. In Latin-1 texts they
# differ from it only on DIFFERENT: control characters that Python takes for white space, and
# numbers that are no decimal digits.
DIFFERENT = "\x1c\x1d\x1e\x1f²³¹¼½¾"
FAST_PATTERN = re.compile(
    r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
EXACT_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)


def split_pieces(text: str) -> list[str]:
    """``text`` cut by the vocabulary's split pattern."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return EXACT_PATTERN.findall(text)
    return (EXACT_PATTERN if any(char in text for char in DIFFERENT) else FAST_PATTERN).findall(text)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: its Latin-1 character if
    that can be seen, else the next one from U+0100 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in seen]
    return {byte: chr(byte) for byte in seen} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class PieceIds(dict):
    """Ids of pieces as little-endian unsigned 32-bit integers, encoded when first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # A piece needs no further splitting, so the library's BPE model takes it as it is.
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            spelled = piece.replace(" ", BYTE_LETTERS[32])
        else:
            spelled = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = array("I", [token.id for token in self.tokenize(spelled)]).tobytes()
        self[piece] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, split_pieces(text)))


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    """The worker's memory for a tokenizer file; it lives as long as the worker."""
    return PieceIds(path)
