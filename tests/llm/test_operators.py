"""Corpus operators on small tables made up here, compared with plain Python versions."""

from __future__ import annotations

import json
import random
import zlib

import numpy as np
import pytest

from kpiwatch.llm import byte_pairs, exact_dedup, near_dedup, packing, pii, quality, token_files, toxicity, vector_search
from kpiwatch.llm.encoder import piece_ids, tokenizer_file
from kpiwatch.llm.labelled import labelled_sample
from kpiwatch.llm.tool_calls import link_tool_calls
from tests.llm import brute

# Columns whose names an operator might use itself.
SCHEMA = "doc_id long, text string, score double, kept string, hash string, component_id string, spans string"


def _words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("abcdefghij") + rng.choice("klmnop") * rng.randint(1, 3) for _ in range(n)]


def _texts() -> list[str | None]:
    """Invented texts: copies, near copies, odd blanks, personal data, and very long ones."""
    base = _words(120, 1)
    near = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in (5, 50, 90)]
    long = " ".join(_words(30_000, 2))
    return [
        " ".join(base), *near, "\t".join(base), None, "", " \n ", "one", "One", "two words", "two  words",
        "write to a.b@c.de_x@y.org or +49 (30) 1234-5678, host 10.0.0.255 or 256.1.1.1",
        "card 4111 1111 1111 1111 and 4111 1111 1111 1112, konto DE89 3704 0044 0532 0130 00",
        "é😀 a@b.co 1.2.3.4.5.6.7.8", "9" * 50_000, "x" * 3_000, "<|endoftext|> it's ² ½", long, long + " end",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 0.5, "k", "h", "c", "s") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _pairs(df) -> list[tuple]:
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_exact_duplicates_match_a_plain_grouping(docs, empty):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert found == brute.exact_duplicates(_pairs(docs))
    kept = exact_dedup.drop_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in found.items() if r[2])
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    found = near_dedup.near_duplicate_groups(docs, shingle_words=2).collect()
    expected = brute.near_components(_pairs(docs))
    assert {r.doc_id: r.component_id for r in found} == expected
    sizes = {i: len(brute.shingles(text)) for i, text in _pairs(docs)}
    assert {r.doc_id: r.n_shingles for r in found} == sizes
    kept = near_dedup.drop_near_duplicates(docs, shingle_words=2)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in expected.items() if i == c}
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_in_a_large_group(spark):
    """Copies that differ from each other in many places connect only through others."""
    base, rng, rows = _words(60, 3), random.Random(4), []
    for i in range(250):
        words = list(base)
        for k in rng.sample(range(60), rng.randint(0, 5)):
            words[k] = f"w{rng.randint(0, 9999)}"
        rows.append((i, " ".join(words)))
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == brute.near_components(rows)


def test_personal_data_positions_and_masking(docs, empty):
    found = pii.find_personal_data(docs).collect()
    texts = dict(_pairs(docs))
    for row in found:
        base = [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind in pii.BASE_KINDS]
        assert base == brute.personal_spans(texts[row.doc_id])
        assert all(texts[row.doc_id][s.start : s.end] == s.value and 0 < s.score <= 1.05 for s in row.spans)
    assert any(s.kind == "iban" for row in found for s in row.spans)
    masked = dict(_pairs(pii.mask_personal_data(docs)))
    assert masked[14] == "é😀 [EMAIL] [IP].[IP]"
    assert masked[5] is None and masked[0] == texts[0]
    assert pii.mask_personal_data(empty).count() == 0


@pytest.fixture(scope="module")
def whole_ids(docs):
    tokenizer = piece_ids(tokenizer_file("byte_bpe_50k.json")).tokenizer
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in _pairs(docs)}


def test_token_files_hold_all_ids_in_order(spark, docs, whole_ids, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row in rows:
        assert (row.start, row.ids) == (start, [*whole_ids[row.doc_id], 0])
        start += row.n_tokens
    assert len(rows) == len(whole_ids)
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(token_files.read_token_files(spark, path)).collect()}
    assert sums == {i: zlib.crc32(np.array([*ids, 0], "<u4").tobytes()) for i, ids in whole_ids.items()}


def test_packing_places_every_id_once(docs, empty, whole_ids):
    pieces = packing.document_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=512)
    rows = packing.pack_sequences(pieces, capacity=512, partition_pieces=100).collect()
    taken = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (one, at, length), (two, after, _) in zip(taken, taken[1:], strict=False):
        assert after == (at + length if one == two else 0)
    assert max(at + length for _, at, length in taken) <= 512
    for doc_id, ids in whole_ids.items():
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == doc_id)
        assert sum(length for *_, length in own) == len(ids) + 1
        assert all(length == 512 for *_, length in own[1:])
    assert packing.pack_sequences(packing.document_pieces(empty, tokenizer_file("byte_bpe_50k.json"))).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(5)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        bins, offsets, filled = packing.best_fit_decreasing(lengths, 100)
        assert packing.lower_bound(lengths, 100) <= len(filled)
        assert (np.bincount(bins, lengths) == filled).all() and (offsets + lengths <= 100).all()
    assert packing.lower_bound(np.array([51] * 7), 100) == 7


def test_byte_pairs_equal_the_library_and_decode(docs, empty, whole_ids):
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    rows = {r.doc_id: r for r in byte_pairs.encode_and_decode(docs, ranks).collect()}
    for doc_id, text in _pairs(docs):
        assert rows[doc_id].ids == whole_ids[doc_id]
        assert bytes(rows[doc_id].decoded) == (text or "").encode()
    assert byte_pairs.encode_and_decode(empty, ranks).count() == 0


@pytest.mark.parametrize(
    ("train", "score", "mark"),
    [(toxicity.train_toxicity, toxicity.score_toxicity, "badword"), (quality.train_quality, quality.score_quality, "!!")],
)
def test_classifiers_find_the_marked_texts(spark, docs, empty, train, score, mark):
    def text(i: int) -> str:
        words = _words(40, i)
        return " ".join(w.upper() + mark for w in words) if mark == "!!" and i % 3 == 0 else " ".join(words + [mark] * (i % 3 == 0))

    rows = [(i, text(i), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train(labelled_sample(table, table.where("doc_id < 400"), "label"))
    scored = score(table.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.label) for r in scored]) > 0.95
    odd = score(docs, model)
    assert odd.columns == docs.columns
    assert all(0 <= r.score <= 1 for r in odd.collect())
    untrained = train(labelled_sample(empty, table.where("false"), "label"))
    assert {r.score for r in score(docs, untrained).collect()} == {0.5}


def test_vector_search_finds_the_nearest(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.standard_normal(8) * (1 + i % 3)).tolist()) for i in range(1500)]
    same = [(i, rows[7][1]) for i in range(1500, 1540)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0]), (2004, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + same + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10).collect()
    ids, data = np.arange(1540), np.array([v for _, v in rows + same])
    hits = []
    for query in range(0, 1540, 50):
        scores = data @ data[query]
        scores[query] = -np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, *_ in own] == list(range(1, 11))
        assert np.allclose([s for *_, s in own], scores[[v for _, v, _ in own]])
        hits.append(len({v for _, v, _ in own} & set(ids[np.lexsort((ids, -scores))[:10]])) / 10)
    assert np.mean(hits) >= 0.9
    assert vector_search.nearest_neighbours(table.where("false"), table).count() == 0


def test_repeated_vector_ids_leave_room_for_other_neighbours(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    once = vector_search.nearest_neighbours(table, table).collect()
    assert len(once) == 50 * 20
    assert sorted(vector_search.nearest_neighbours(table.union(table), table).collect()) == sorted(once)
    # One id holds a third of the rows, all longer than the others.
    many = spark.createDataFrame([(99, (5 * rng.standard_normal(8)).tolist()) for _ in range(25)], table.schema)
    found = vector_search.nearest_neighbours(table.union(many), table).collect()
    assert len({(r.query_id, r.vec_id) for r in found}) == len(found) == 50 * 20


def test_tool_calls_are_linked_and_ordered(spark):
    """The calls and results are invented."""
    calls = [
        (1, 1, "a", "add", '{"y": 2, "x": 1}'), (1, 3, "b", "add", '{"x": {"$result": "a"}, "y": 1}'),
        (1, 4, "a", "add", '{"x": 9, "y": 9}'), (1, 5, "c", "add", '{"x": "one"}'), (1, 6, "d", "add", "{"),
        (2, 1, "a", "other", "{}"), (2, 2, "p", "add", '{"x": {"$result": "q"}, "y": 1}'),
        (2, 2, "q", "add", '{"x": {"$result": "p"}, "y": 1}'), (None, 1, "a", "add", None),
    ]
    results = [(1, 2, "a", "3"), (1, 9, "a", "late"), (1, 4, "b", "é"), (3, 1, "z", "lost")]
    number = {"type": "number"}
    schemas = {"add": {"required": ["x", "y"], "properties": {"x": number, "y": number}}}
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        schemas,
    ).collect()
    rows = {(r.conv_id, r.call_id): r for r in linked}
    assert len(linked) == 9
    assert rows[1, "a"].json == '{"call":{"arguments":{"x":1,"y":2},"id":"a","name":"add"},"result":{"content":"3","id":"a"}}'
    assert {k: (r.level, r.status) for k, r in rows.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "ok"), (1, "c"): (0, "invalid"), (1, "d"): (0, "invalid"),
        (2, "a"): (0, "unknown tool"), (2, "p"): (None, "no result"), (2, "q"): (None, "no result"),
        (None, "a"): (None, "invalid"), (3, "z"): (None, "no call"),
    }


def test_plain_messages_are_passed_on_beside_tool_calls(spark):
    """The chat is invented."""
    chat = [
        (1, 0, "system", "Be brief."), (1, 1, "user", 'say "é"\n'), (1, 2, "assistant", "é"), (1, 2, "assistant", "é"),
        (2, 0, "user", None), (None, 0, None, "x"),
    ]
    messages = spark.createDataFrame(chat, "conv_id long, turn long, role string, content string")
    calls = spark.createDataFrame([(1, 2, "a", "add", "{}")], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    linked = link_tool_calls(calls, results, {"add": {}}, messages).orderBy("conv_id", "level", "turn", "call_id").collect()
    assert [r.status for r in linked if r.call_id] == ["no result"]
    found = [(r.conv_id, r.turn, *map(json.loads(r.json)["message"].get, ("role", "content"))) for r in linked if not r.call_id]
    assert found == [chat[-1], *chat[:-1]]
    assert linked[2].json == '{"message":{"content":"say \\"é\\"\\n","role":"user"}}'


def test_every_character_of_a_long_word_shapes_it():
    start = "ab" * 500
    shapes = {quality.word_shape(start + end) for end in ("", "7", "!", "X", "!7")}
    assert shapes == {"a", "a9", "a!", "aA", "a!9"}
