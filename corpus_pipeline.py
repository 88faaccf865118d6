"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes it as
Parquet and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm import exact_dedup, near_dedup, packing, pii, toxicity
from kpiwatch.llm.encoder import tokenizer_file
from kpiwatch.llm.labelled import labelled_sample
from kpiwatch.llm.tables import save
from kpiwatch.session import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = toxicity.train_toxicity(labelled_sample(docs, read_table(spark, tables_dir, "labels"), "toxic"))
    score = "toxicity of the text"
    return toxicity.score_toxicity(docs, model, out_col=score).where(F.col(f"`{score}`") < TOXIC_FROM).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_sequences(packing.document_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
