"""Corpus jobs of ``(spark, folder)``: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.bpe import encode_texts, read_spec
from tickframe.llm.fill_middle import fill_in_middle, restored
from tickframe.llm.hard_negatives import hard_negatives
from tickframe.llm.jaccard_join import jaccard_groups
from tickframe.llm.near_vectors import near_vectors
from tickframe.llm.page_text import extract_page_text, learn_page_text
from tickframe.llm.packing import cut_pieces, pack_pieces
from tickframe.llm.personal_data import KINDS, find_personal_data, learn_personal_data
from tickframe.llm.quality import QualityModel, learn_quality, score_quality
from tickframe.llm.sharding import kd_shards
from tickframe.llm.token_counts import count_tokens
from tickframe.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tickframe.llm.training import labelled_sample
from tickframe.llm.vector_search import nearest_vectors
from tickframe.sources.tables import read_table


# Most labelled documents that a classifier is fitted on.
TRAINING_ROWS = 20_000


def fold_of(folds: int) -> Column:
    """Fold of a document by its id's checksum."""
    return F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(folds))


def toxicity_lexicon(spark: SparkSession, base: str, rows: int = TRAINING_ROWS) -> Lexicon:
    """Lexicon of the folder's labelled documents outside the held-out fold."""
    labels = read_table(spark, base, "labels").where(fold_of(3) != 1)
    return learn_lexicon(labelled_sample(read_table(spark, base, "documents"), labels, "toxic", rows))


def quality_model(spark: SparkSession, base: str, rows: int = TRAINING_ROWS) -> QualityModel:
    """Quality model of the folder's labelled documents outside the held-out fold."""
    labels = read_table(spark, base, "labels").where(fold_of(5) != 0)
    return learn_quality(labelled_sample(read_table(spark, base, "documents"), labels, "quality", rows))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return read_spec(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def link_near_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return jaccard_groups(read_table(spark, base, "documents"))


def link_near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Component and number of near copies of every vector."""
    return near_vectors(read_table(spark, base, "embeddings"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1,024 tokens."""
    pieces = cut_pieces(read_table(spark, base, "documents"), vocabulary("byte_bpe_50k.json"), end_id=2)
    return pack_pieces(pieces)


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    coded = encode_texts(docs, vocabulary("byte_bpe_50k.json"), decoded=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"))


def find_document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the exact patterns' spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_personal_data(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def shard_documents(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with nearly equal bytes per shard."""
    docs = read_table(spark, base, "documents")
    language = F.pmod(F.crc32(F.encode(F.coalesce("lang", F.lit("")), "UTF-8")), F.lit(64))
    placed = kd_shards(docs, shards, [F.log1p(F.length("text")), language])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def count_document_tokens(spark: SparkSession, base: str, limit: int = 2048) -> DataFrame:
    """Token count of every document, and whether it exceeds the limit."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary("word_bpe_49k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def score_document_toxicity(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, and whether it belongs to the held-out fold."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_lexicon(spark, base))
    return scored.select("doc_id", (fold_of(3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, and whether it belongs to the held-out fold."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, base))
    return scored.select("doc_id", (fold_of(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def search_vectors(spark: SparkSession, base: str, every: int = 100) -> DataFrame:
    """Ten nearest neighbours of each vector whose id is divisible by ``every``, among all vectors."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))


def rearrange_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fill-in-the-middle form of every document, cut at line ends, with digests of it and of the text rebuilt from it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    digest = lambda column: F.sha2(column.cast("binary"), 256)
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("infilled")).alias("output_sha256"), digest(restored("infilled", "form")).alias("restored_sha256"))


def mine_hard_negatives(spark: SparkSession, base: str, every: int = 100) -> DataFrame:
    """Ten hard negatives for each of five positives of every anchor, a vector whose id is divisible by ``every``.

    Vectors whose id is divisible by seven move on to the next of ten labels, so that
    some close vectors differ in label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, F.col("vec_id") % every == 0)


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page, and its length."""
    found = extract_page_text(read_table(spark, base, "pages"), learn_page_text())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
