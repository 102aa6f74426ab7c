"""Turns raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns documents with the same columns; the last one returns
the token ids of every piece and its place in the sequences, which
``packing.sequences`` puts together. ``run`` applies the steps to a folder's
``documents`` table and stores each result for the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import jobs
from tickframe.llm.common import settle, unused_name
from tickframe.llm.jaccard_join import jaccard_groups
from tickframe.llm.packing import cut_pieces, pack_pieces
from tickframe.llm.personal_data import learn_personal_data, mask_personal_data
from tickframe.llm.quality import score_quality
from tickframe.llm.toxicity import score_toxicity
from tickframe.session import work_folder
from tickframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below 0.7."""
    score = unused_name(docs, "score")
    scored = score_toxicity(docs, jobs.toxicity_lexicon(spark, sf_dir), score=score)
    return scored.where(F.col(score) < 0.7).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality reaches 0.3."""
    score = unused_name(docs, "score")
    scored = score_quality(docs, jobs.quality_model(spark, sf_dir), score=score)
    return scored.where(F.col(score) >= 0.3).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, or one without an id if none has any."""
    if docs.where("doc_id IS NULL").isEmpty():
        first = jaccard_groups(docs).where("doc_id = class_id").select("doc_id")
        return docs.join(first, "doc_id", "left_semi").select(*docs.columns)
    rows = settle(docs.withColumn("_row", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (rows.select("doc_id", "_row").join(jaccard_groups(rows, "_row"), "_row")
             .groupBy("class_id").agg(F.min_by("_row", order).alias("_row")))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their personal data replaced by its kind."""
    masked = mask_personal_data(docs, learn_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces, and their place in sequences of 1,024 tokens."""
    return pack_pieces(cut_pieces(docs, jobs.vocabulary("byte_bpe_50k.json"), end_id=2, keep_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; results are stored in the shared checkpoint folder."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
