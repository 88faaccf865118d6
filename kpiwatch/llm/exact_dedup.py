"""Exact duplicate removal by content hash, checked byte for byte.

Two texts are equal when they are identical after each run of blanks, tabs and line
breaks becomes one space. Rows are grouped by the 128-bit MD5 of that normalised text
and, inside a hash, by its bytes, so a hash collision never merges different texts.
Both happen in one aggregation whose partial step runs before the shuffle: a text with
millions of copies sends one row per task.

Defined cases: a null text counts as empty, and all empty texts are equal. Ties go to the
smallest doc_id; a null doc_id ranks last. Rows that repeat a doc_id are separate members
of their group. An empty table gives an empty result. Other columns are never read by the
report and pass through the filter unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_text(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null as empty."""
    # A single blank is already right, which spares most of the replacements.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (smallest doc_id with an equal text),
    group_size, kept, and the SHA-256 of the normalised text."""
    texts = docs.select(F.col(id_col).alias("doc_id"), normalized_text(F.col(text_col)).alias("body"))
    hashed = texts.withColumn("hash", F.unhex(F.md5("body")))
    groups = (
        hashed.groupBy("hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        # The second digest tells apart the texts of a collided hash in the join below.
        .select("hash", F.unhex(F.sha2("body", 256)).alias("sha"), "keep_id", "group_size")
    )
    members = hashed.select("doc_id", "hash", F.unhex(F.sha2("body", 256)).alias("sha"))
    return members.join(groups, ["hash", "sha"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the smallest doc_id."""
    body = normalized_text(F.col(text_col))
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    rank = F.struct(F.col(id_col).isNull(), F.col(id_col))
    kept = (
        docs.select(F.unhex(F.md5(body)).alias("hash"), body.alias("body"), row.alias("row"), rank.alias("rank"))
        .groupBy("hash", "body")
        .agg(F.min_by("row", "rank").alias("row"))
    )
    return kept.select([F.col("row").getField(name).alias(name) for name in docs.columns])
