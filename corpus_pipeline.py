"""Prepare a document corpus for training: filter by rules and quality, drop near duplicates, pack.

Each stage takes the documents its predecessor kept.  All but the last return documents with every
column they came with; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.io import read_table
from tideload.llm import near_dedup, packing, quality_classifier, quality_rules
from tideload.llm.jobs import tokenizer_file
from tideload.llm.staging import staged


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """``document, row_id``: a number of its own for every row, as doc_ids may be null or repeated."""
    # Written, as the numbers would change if the rows were dealt out differently when computed again.
    return staged(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_id")), "numbered-rows")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the standard policy; an empty or null text fails it."""
    # Asking for the row's number keeps the filter above the measurements, which it would repeat for every rule.
    rows = quality_rules.ledger(docs, keep="document").select(
        "document", "failures", F.monotonically_increasing_id().alias("number"))
    return rows.where(~quality_rules.rejected(quality_rules.STANDARD) & (F.col("number") >= 0)).select("document.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the kept ones with labels, predicts to be good."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    scored = quality_classifier.score_quality(rows, read_table(spark, sf_dir, "labels"), keep=["document"])
    return scored.where("predicted = 1").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: that with the least doc_id, or any if none has one."""
    rows = _with_row_ids(docs)
    groups = staged(near_dedup.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "document.text")).select(
        F.col("doc_id").alias("row_id"), "component_id"), "near-duplicates")
    doc_id = F.col("document.doc_id").cast("long")
    first = groups.join(rows.select("row_id", doc_id.alias("doc_id")), "row_id").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("least")).select("least.row_id")
    # Written, so that Spark knows how few they are before it decides whether to move the texts.
    copies = staged(groups.join(first, "row_id", "left_anti").select("row_id"), "copies")
    return rows.join(copies, "row_id", "left_anti").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 ids: one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
