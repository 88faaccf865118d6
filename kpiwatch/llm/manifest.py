"""Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs.

Rows are the leaves of one tree per group, in key order; three neighbours at a time become
their parent. The groups' roots, in group order, are the leaves of the top tree. A node is
labelled with the interval of leaf ranks that it covers, so its ancestors are the nodes whose
interval contains its own, and a parent's interval less a node's own names its siblings.

Four levels form a band: the nodes below one ancestor lie in one row, at most 81 of them in
the lowest level, however large a group is. Bands are built upwards, one grouping each. On
the way down, each row gets the proof of its topmost node by a join on the interval.

Defined cases: null fields count as missing, unlike empty ones. A null group or key sorts
first. Rows that repeat a key follow each other in the order of their digests. A lone leaf is
its group's root, and an empty table gives an empty manifest. Other columns stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.tables import save
from kpiwatch.operators.scan import dense_index

CHILDREN = 3
BAND = 4
STEP = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; null as '-'."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _parents(nodes: Column, width: int) -> Column:
    """The nodes above ``nodes``; each covers ``width`` leaves, the last one maybe fewer."""

    def parent(first: Column) -> Column:
        own = F.filter(nodes, lambda node: (node["lo"] >= first["lo"]) & (node["lo"] < first["lo"] + width))
        digest = F.sha2(F.array_join(F.transform(own, lambda node: node["digest"]), ""), 256)
        return F.struct(first["lo"].alias("lo"), F.least(first["lo"] + width, "size").alias("hi"), digest.alias("digest"))

    return F.transform(F.filter(nodes, lambda node: node["lo"] % width == 0), parent)


def _by_rank(one: Column, other: Column) -> Column:
    return F.signum(one["lo"] - other["lo"]).cast("int")


def _bands(leaves: DataFrame) -> list[DataFrame]:
    """The trees over ``leaves`` (tree, size, lo, hi, digest, row), from the lowest band up.

    A row holds the nodes below one ancestor: ``level0`` to ``level4``, and their top."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    bands, nodes, width = [], leaves, 1
    while not bands or width < most:
        first = F.col("lo") - F.col("lo") % (width * CHILDREN**BAND)
        member = F.struct("lo", "hi", "digest", *(["row"] if not bands else []))
        band = nodes.groupBy("tree", "size", first.alias("first")).agg(F.array_sort(F.collect_list(member), _by_rank).alias("level0"))
        for level in range(1, BAND + 1):
            above = _parents(F.col(f"level{level - 1}"), width * CHILDREN)
            # A tree ends where one node is left.
            band = band.withColumn(f"level{level}", F.when(F.col("size") > width, above))
            width *= CHILDREN
        firsts = [F.get(F.col(f"level{level}"), F.lit(0)) for level in reversed(range(BAND + 1))]
        top = F.struct(*[F.coalesce(*[x[part] for x in firsts]).alias(part) for part in ("lo", "hi", "digest")])
        bands.append(save(band.withColumn("top", top), "manifest-band"))
        nodes = bands[-1].where(F.col("size") > width).select("tree", "size", "top.*")
    return bands


def _roots(bands: list[DataFrame]) -> DataFrame:
    """tree and digest of each tree's root."""
    return reduce(DataFrame.union, [x.where("top.hi - top.lo = size").select("tree", "top.digest") for x in bands])


def _proofs(bands: list[DataFrame]) -> DataFrame:
    """The leaves with ``root``, the root of their tree, and ``proof``, the way there."""

    def step(level: int, width: int) -> Column:
        def side(beside) -> Column:
            parent = F.col("node.lo") - F.col("node.lo") % (width * CHILDREN)
            inside = F.filter(f"level{level}", lambda x: (x["lo"] >= parent) & (x["lo"] < parent + width * CHILDREN) & beside(x))
            return F.array_join(F.transform(inside, lambda x: x["digest"]), "")

        left, right = side(lambda x: x["hi"] <= F.col("node.lo")), side(lambda x: x["lo"] >= F.col("node.hi"))
        return F.when(F.col("size") > width, F.struct(left.alias("left"), right.alias("right")))

    above = None
    for place, band in reversed(list(enumerate(bands))):
        if above is None:
            band = band.withColumns({"root": F.col("top.digest"), "rest": F.array().cast(STEP)})
        else:
            up = above.select(F.col("tree").alias("up_tree"), F.col("node.lo").alias("up_lo"), F.col("root"), F.col("proof").alias("rest"))
            band = band.join(up, (F.col("tree") == F.col("up_tree")) & (F.col("first") == F.col("up_lo")), "left")
            band = band.withColumn("root", F.coalesce("root", "top.digest"))
        steps = F.array_compact(F.array(*[step(level, CHILDREN ** (place * BAND + level)) for level in range(BAND)]))
        proof = F.concat(steps, F.coalesce("rest", F.array().cast(STEP)))
        above = band.withColumn("node", F.explode("level0")).select("tree", "node", "root", proof.alias("proof"))
    return above


def _leaves(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` (group, digest, row) as leaves, each with its place in its group's tree."""
    ranked = dense_index(rows, order, "place")
    trees = ranked.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    lo = F.col("place") - F.col("tree")
    return ranked.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "size", lo.alias("lo"), (lo + 1).alias("hi"), "digest", "row"
    )


def merkle_manifest(rows: DataFrame, digest: Column, group_col: str = "source", key_col: str = "doc_id") -> DataFrame:
    """``rows`` with leaf (their ``digest``), subroot (the root of their group), root and proof.

    The proof lists, from the leaf up, the siblings' digests on either side. ``fold_proof``
    leads from a right leaf to the root."""
    kept = F.struct(*[F.col(f"`{name}`") for name in rows.columns])
    leaves = rows.select(
        F.col(f"`{group_col}`").alias("group"), F.col(f"`{key_col}`").alias("key"), digest.alias("digest"), kept.alias("row")
    )
    bands = _bands(_leaves(leaves, [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]))
    tops = _roots(bands).select(F.lit(0).alias("group"), "digest", F.col("tree").alias("row"))
    above = _proofs(_bands(_leaves(tops, [F.col("row")]))).select(
        F.col("node.row").alias("of_tree"), F.col("root").alias("whole"), F.col("proof").alias("to_whole")
    )
    return _proofs(bands).join(above, F.col("tree") == F.col("of_tree")).select(
        *[F.col("node.row").getField(name).alias(name) for name in rows.columns],
        F.col("node.digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("whole").alias("root"),
        F.concat("proof", "to_whole").alias("proof"),
    )
