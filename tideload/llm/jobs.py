"""The corpus operators over the tables of a folder, each over its whole table and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.io import read_table
from tideload.llm import (align, chat_format, collocations, embedding_dedup, exact_dedup, id_store, license_scan,
                          near_dedup, packing, piece_encoding, quality_classifier, quality_rules, sharding)
from tideload.settings import new_work_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids: one row per piece of a document."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document and the verdicts of the base and the standard policy."""
    rows = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejected(quality_rules.BASE).alias("base_failed"),
        (~quality_rules.rejected(quality_rules.STANDARD)).alias("kept"), "failures")


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.license_labels(license_scan.scan_licenses(read_table(spark, tables_dir, "documents")))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to a store in the shared folder and describe what it gives back."""
    folder = new_work_dir(spark, "token-ids")
    id_store.write_ids(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return id_store.read_ids(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_and_decode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_encoding.encode_pieces(read_table(spark, tables_dir, "documents"), model)
    return piece_encoding.decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over eight shards of near-equal bytes by a stored slot map."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    slotted = sharding.with_slots(docs, ["doc_id"])
    folder = new_work_dir(spark, "slot-map")
    slot_bytes = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    sharding.save_map(sharding.balanced_map(slot_bytes, shards=8), folder, version=1)
    placed = sharding.place(slotted, sharding.load_map(spark, folder, version=1), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def rotate_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training text from each speaker's perspective."""
    return chat_format.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_classifier.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common each meeting is in the corpus."""
    return align.link_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                             tokenizer_file("piece_bpe_32k.model"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each text, white space aside, and how many share it."""
    return exact_dedup.equal_texts(read_table(spark, tables_dir, "documents"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
