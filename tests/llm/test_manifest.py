"""Merkle manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from kpiwatch.llm.manifest import fold_proof, merkle_manifest, row_digest

SCHEMA = "doc_id long, source string, text string, root string, size int, `a.b` map<string,int>"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs: list[list[tuple[str, str]]] = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            first = at // 3 * 3
            proofs[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
            places[leaf] = at // 3
        nodes = [_digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def _rows() -> list[tuple]:
    """Invented rows: a large group, small ones, one without a name, and repeated and missing keys."""
    sizes = {"big": 300, "nine": 9, "four": 4, "Ä": 2, "one": 1, None: 5}
    rows = [(i * 7 % 1000, source, f"text {i}" if i % 5 else None) for source, n in sizes.items() for i in range(n)]
    return [*rows, (7, "nine", "again"), (7, "nine", ""), (None, "four", "no key")]


def _leaf(row: tuple) -> str:
    return _digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def test_manifest_matches_plain_trees(spark):
    groups: dict = {}
    for row in _rows():
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    for rows in groups.values():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, _leaf(row)))
    trees = [_tree([_leaf(row) for row in groups[name]]) for name in names]
    root, above = _tree([tree[0] for tree in trees])
    expected = [
        (row[0], row[1], _leaf(row), subroot, root, proof + up)
        for name, (subroot, proofs), up in zip(names, trees, above, strict=True)
        for row, proof in zip(groups[name], proofs, strict=True)
    ]

    docs = spark.createDataFrame([(*row, "r", 1, {"x": 1}) for row in _rows()], SCHEMA).repartition(4)
    kept = docs.select("doc_id", "source", "text", "size", "`a.b`")
    found = merkle_manifest(kept, row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    assert found.columns == [*kept.columns, "leaf", "subroot", "root", "proof"]
    rows = found.withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert {r.folded for r in rows} == {root}
    assert sorted([(r.doc_id, r.source, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in rows], key=str) == sorted(expected, key=str)


def test_a_lone_row_is_its_own_root_and_no_rows_have_none(spark):
    docs = spark.createDataFrame([(1, "s", "t")], "doc_id long, source string, text string")
    (row,) = merkle_manifest(docs, row_digest(F.col("text"))).collect()
    assert row.leaf == row.subroot == row.root == _digest("1:t") and row.proof == []
    assert merkle_manifest(docs.limit(0), row_digest(F.col("text"))).count() == 0
