"""Find documents with equal texts: group by a 128-bit content hash and compare bytes inside the groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.llm.lookup import join_counted
from tideload.llm.staging import staged

#: What equal_texts returns, as plain SQL over a table with unique doc_ids.
EQUAL_TEXTS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(t) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
WINDOW same AS (PARTITION BY t)
"""


def squeezed(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> Column:
    """128 bits of the text's bytes."""
    return F.unhex(F.md5(text))


def equal_texts(docs: DataFrame, normalised: Callable[[Column], Column] = squeezed,
                hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal normalised texts, the one with the least doc_id is kept; a null doc_id comes
    last, and of rows that share the least doc_id one is kept.  An empty table gives no rows.

    Rows are grouped by their text's hash.  Bytes are compared by grouping on hash and text at once:
    equal texts of a task are combined before the shuffle, so a text that fills a third of the table
    costs one row per task.  A hash that different texts share gives way to their SHA-256.
    """
    texts = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    texts = texts.withColumn("hash", hashed(F.col("text")))
    rows = staged(texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"),
                               F.monotonically_increasing_id().alias("row_id")), "text-hashes")
    different = texts.select("hash", "text").distinct()
    collided = staged(different.groupBy("hash").count().where("count > 1").select("hash"), "collided-hashes")
    if not collided.isEmpty():
        rows = _told_apart(rows, different, collided)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first")
    groups = rows.groupBy("hash").agg(first, F.count("*").alias("group_size")).where("group_size > 1")
    groups = staged(groups.select("hash", "group_size", F.col("first.doc_id").alias("keep_id"),
                                  F.col("first.row_id").alias("keep_row")), "text-groups")
    # At most a thousand groups hold a thousandth of the rows each.
    hot = F.col("group_size") * 1000 > F.lit(rows.count())
    alone = F.col("group_size").isNull()
    return join_counted(rows, groups, "hash", hot, "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        (alone | (F.col("keep_row") == F.col("row_id"))).alias("kept"), "text_sha256")


def _told_apart(rows: DataFrame, different: DataFrame, collided: DataFrame) -> DataFrame:
    """Rows with the SHA-256 in place of each hash that several texts share, once it is known to differ between them."""
    digests = different.join(collided, "hash").groupBy("hash", F.sha2("text", 256)).count()
    if not digests.where("count > 1").isEmpty():
        raise ValueError("different texts agree in both digests")
    marked = rows.join(collided.withColumn("shared", F.lit(True)), "hash", "left")
    return marked.withColumn("hash", F.when(F.col("shared"), F.unhex("text_sha256")).otherwise(F.col("hash"))).drop("shared")
