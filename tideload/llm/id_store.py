"""Token ids of documents in blocks of separately compressed frames that share a trained dictionary.

A store is a folder with two Parquet tables.  ``dictionary`` holds the zstandard dictionary and its
hash.  ``blocks`` holds, in ascending doc_id order, rows of concatenated frames with an index of
doc_ids, offsets and counts: one document is read by decompressing its own frame only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideload.llm.tokens import shared_encoder

_BLOCKS = ("part int, block int, doc_ids array<long>, before array<long>, offsets array<long>, "
           "frames binary, n_ids long, id_bytes int, dictionary_hash string")
_BLOCK_TYPES = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()),
                pa.binary(), pa.int64(), pa.int32(), pa.string()]
_BLOCK_NAMES = [c.split()[0] for c in _BLOCKS.split(", ")]
_ENTRIES = "part int, before long, doc_id long, ids binary"


def train_dictionary(samples: list[bytes], size: int = 64 * 1024) -> bytes:
    """A zstandard dictionary for id arrays; too few samples to train on serve as raw content."""
    try:
        return zstandard.train_dictionary(size, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _sample_ids(docs: DataFrame, tokenizer_file: str, id_type: str, sample_docs: int) -> list[bytes]:
    """Id arrays of about ``sample_docs`` documents, picked by hash; at most twice as many."""
    share = max(1, docs.count() // sample_docs)
    picked = docs.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(share)) == 0).limit(2 * sample_docs)
    encoder = shared_encoder(tokenizer_file)
    return [np.frombuffer(encoder.encode([r.text])[0][:1 << 16], "<u4").astype(id_type).tobytes()
            for r in picked.toLocalIterator()]


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, sample_docs: int = 1000,
              block_bytes: int = 1 << 20, id_type: str = "<u2") -> None:
    """Encode every whole text, append ``end_id`` and write the store to ``folder``.

    The dictionary is trained on ids of about ``sample_docs`` documents.  ``id_type`` must hold every
    id: ``<u2`` for vocabularies under 65,536 entries, else ``<u4``.  A null text counts as empty,
    null doc_ids come first, and repeated rows are kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(_sample_ids(docs, tokenizer_file, id_type, sample_docs))
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, content binary").write.parquet(
        f"{folder}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        frame = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        end = np.array([end_id], dtype="<u4").tobytes()
        part, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, starts, offsets, frames = [], [], [0], []

        def full() -> pa.RecordBatch:
            row = (part, block, doc_ids, starts, offsets, b"".join(frames), before - starts[0],
                   np.dtype(id_type).itemsize, digest)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _BLOCK_TYPES)], names=_BLOCK_NAMES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode([text.as_py()])[0] + end, "<u4")
                frames.append(frame(ids.astype(id_type).tobytes()))
                doc_ids.append(doc_id)
                starts.append(before)
                offsets.append(offsets[-1] + len(frames[-1]))
                before += len(ids)
                if offsets[-1] >= block_bytes:
                    yield full()
                    block, doc_ids, starts, offsets, frames = block + 1, [], [], [0], []
        if doc_ids:
            yield full()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(compress, _BLOCKS)
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))


def read_ids(spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    With ``doc_ids``, only those documents: blocks without them are skipped, and no other frame is decompressed.
    """
    wanted = None if doc_ids is None else frozenset(doc_ids)
    digest, dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary = bytes(dictionary)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thaw = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError(f"block {row['part']}/{row['block']} was written with another dictionary")
                frames, cuts = row["frames"], row["offsets"]
                places = [i for i, doc_id in enumerate(row["doc_ids"]) if wanted is None or doc_id in wanted]
                ids = [np.frombuffer(thaw(frames[cuts[i]:cuts[i + 1]]), f"<u{row['id_bytes']}").astype("<u4").tobytes()
                       for i in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ids), pa.int32()), pa.array([row["before"][i] for i in places], pa.int64()),
                     pa.array([row["doc_ids"][i] for i in places], pa.int64()), pa.array(ids, pa.binary())],
                    names=["part", "before", "doc_id", "ids"])

    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    held = blocks if wanted is None else blocks.where(F.exists("doc_ids", lambda doc_id: doc_id.isin(list(wanted))))
    entries = held.mapInArrow(decompress, _ENTRIES)
    # One row per written file: the running total is short however many documents there are.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return entries.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "ids")
