"""Each corpus operator over its whole table, with production parameters.

Every function takes (spark, tables_dir) and returns a summary with one row per document,
vector query or piece; the operators themselves return texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm import byte_pairs, exact_dedup, near_dedup, packing, pii, quality, repeated_text, token_files, toxicity, vector_search
from kpiwatch.llm.encoder import tokenizer_file
from kpiwatch.llm.labelled import labelled_sample
from kpiwatch.session import new_run_dir, read_table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat an earlier text, and which copy stays."""
    return exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["kind"].isin(pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *[
            (F.size("spans") - F.size(F.array_remove("spans.kind", kind))).cast("long").alias(f"n_{kind}")
            for kind in [*pii.BASE_KINDS, "iban"]
        ],
        F.sha2(pii.span_list(base), 256).alias("base_sha256"),
        pii.span_list(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the written token files, with their checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json")
    )
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    pieces = packing.document_pieces(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    )
    return packing.pack_sequences(pieces).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        "sequence_id", F.col("offset").cast("long").alias("offset"), "certified",
    )


def _in_fold(parts: int, fold: int) -> Column:
    """Whether a document's id falls into one of ``parts`` folds."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == fold


def _scores(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = F.when(F.col("score") >= 0.7, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(4, 2)
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = quality.train_quality(labelled_sample(docs, labels, "quality", quality.VOTERS))
    return _scores(quality.score_quality(docs, model), held_out)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(3, 1)
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.train_toxicity(labelled_sample(docs, labels, "toxic"))
    return _scores(toxicity.score_toxicity(docs, model), held_out)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded again."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = byte_pairs.encode_and_decode(read_table(spark, tables_dir, "documents"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to earlier ones that hold the same 50 bytes."""
    cut = repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda sum_, run: sum_ + run["end"] - run["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
