"""Tokens of single pieces, without a Spark session. All texts are made up for these tests."""

from __future__ import annotations

from array import array

from tokenizers import Tokenizer

from kpiwatch.llm import byte_pairs
from kpiwatch.llm.encoder import PieceIds, split_pieces, tokenizer_file

TEXT = "Łódź's 12 naïve cafés\t\x00\x7f\xad \x1c½ 日本語 — <|endoftext|>  zxqvkortelp\n\n" + "".join(map(chr, range(1, 400))) + "ab" * 300


def test_pieces_have_the_ids_of_the_tokenizers_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library, ids = Tokenizer.from_file(path), PieceIds(path)
    library.encode_special_tokens = True
    assert ids.of_text(TEXT) == array("I", library.encode(TEXT, add_special_tokens=False).ids).tobytes()


def test_short_and_long_pieces_are_merged_alike():
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    for piece in split_pieces(TEXT):
        tokens = byte_pairs._tokens(piece, ranks)
        assert tokens == byte_pairs._tokens_by_heap(piece.encode(), ranks)
