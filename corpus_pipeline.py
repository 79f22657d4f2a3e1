"""From raw documents to training batches: quality, near-duplicates, benchmark passages, personal data, packing.

Each stage takes what the one before it kept, and stores its result before the next one starts.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.decontamination import find_benchmark_passages
from marketmart.llm.jaccard_join import near_duplicates
from marketmart.llm.packing import pack_documents
from marketmart.llm.private_data import mask_private_data
from marketmart.llm.quality import fit_quality, score_quality
from marketmart.llm.tables import free_name, read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, scores at 0.5 or more."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "score")
    return score_quality(docs, model, score).where(F.col(score) >= 0.5).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates (five-word shingles, 80 percent).

    Rows are told apart by numbers of their own, because ids may be null or occur twice.  Null ids come last.
    """
    number = free_name(docs, "row_number")
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(number).alias("row_number"))
    others = (near_duplicates(rows.select(place.alias("place"), "text"), "place")
              .where("place.row_number <> component_id.row_number").select(F.col("place.row_number").alias(number)))
    return rows.join(others, number, "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item; their texts decide, because ids may be null or occur twice."""
    content = F.xxhash64("text")
    found = find_benchmark_passages(docs.select(content.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    name = free_name(docs, "content")
    return docs.join(found.select(F.col("doc_id").alias(name)), content == F.col(name), "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_private_data(docs)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Length bucket, batch and place of every document."""
    return pack_documents(docs, sf_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training batches made from all documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
