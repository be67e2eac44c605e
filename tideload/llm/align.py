"""Align the tokens two tokenizers make of the same text, and count which tokens meet across a corpus.

Tokens are byte ranges.  A batch of documents is merged in lockstep: one state vector holds each
lane's place in both token rows, every step links the two tokens under all places at once, moves past
the token that ends first, and drops lanes that are done.  Long documents take several lanes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.lookup import join_counted
from tideload.llm.staging import staged
from tideload.llm.tokens import shared_encoder, token_bytes

_BLANK = "▁"


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray,
                      lane: int = 128) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that overlap, as indices into both rows, and for each pair whether both end there.

    The rows tile the same bytes: ``a_ends`` and ``b_ends`` are their ends, rising, and ``a_starts``
    the first tokens of documents in the first row.  Each lane takes at most ``lane`` tokens of it.
    """
    spans = np.diff(np.append(a_starts, len(a_ends)))
    parts = -(-spans // lane)
    first = np.repeat(a_starts, parts) + lane * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    last = np.append(first[1:], len(a_ends))
    a = first
    # The second row's token that holds the byte at which the lane begins.
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), side="right")
    links_a, links_b, cuts = [], [], []
    while len(a):
        end_a, end_b = a_ends[a], b_ends[b]
        links_a.append(a)
        links_b.append(b)
        cuts.append(end_a == end_b)
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        open_lanes = a < last
        if not open_lanes.all():
            a, b, last = a[open_lanes], b[open_lanes], last[open_lanes]
    if not links_a:
        return (np.zeros(0, int),) * 2 + (np.zeros(0, bool),)
    return np.concatenate(links_a), np.concatenate(links_b), np.concatenate(cuts)


class Aligner:
    """Encodes texts by a byte-level vocabulary (A) and a SentencePiece model (B) and links their tokens."""

    def __init__(self, a_file: str, b_file: str):
        import sentencepiece

        self.encoder = shared_encoder(a_file, special_as_text=True)
        self.model = sentencepiece.SentencePieceProcessor(model_file=b_file)
        spelled = token_bytes(a_file)
        self.a_bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(_BLANK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in v]) for v in (self.a_bytes, self.b_bytes))
        # An id's text with what follows it in the list of groups: another id, the other side or the next group.
        self.a_text = [f"{i}{mark}" for i in range(len(self.a_bytes)) for mark in ",|"]
        self.b_text = [f"{i}{mark}" for i in range(len(self.b_bytes)) for mark in ",;"]
        self.written = self.a_text + self.b_text

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides, or none if either side's bytes differ from a space and the text."""
        if not text:
            return [], []
        whole = (" " + text).encode()
        a, b = self.encoder.encode_one(" " + text), self.model.encode(text)
        if b"".join([self.a_bytes[i] for i in a]) != whole or b"".join([self.b_bytes[i] for i in b]) != whole:
            return [], []
        return a, b

    def align(self, texts: list[str | None]) -> list:
        """Columns of one value for each text: its tokens of A and B, groups, links and the groups' digest; then
        where each text's distinct linked pairs start, the pairs, and how often each occurs."""
        encoded = [self.encode(t) for t in texts]
        a_starts, b_starts = (np.cumsum([0, *(len(e[side]) for e in encoded)]) for side in (0, 1))
        a_ids, b_ids = (np.concatenate([np.array(e[side], int) for e in encoded]) for side in (0, 1))
        a, b, cut = merge_in_lockstep(np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]),
                                      np.unique(a_starts[:-1][np.diff(a_starts) > 0]))
        a_cut, b_cut = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
        a_cut[a[cut]] = b_cut[b[cut]] = True
        groups = self._digests(a_ids, b_ids, a_cut, b_cut, a_starts + b_starts)
        n_groups = np.diff(np.append(0, np.cumsum(a_cut))[a_starts])

        doc = np.searchsorted(a_starts, a, side="right") - 1
        cells = len(self.a_bytes) * len(self.b_bytes)
        found, times = np.unique(doc * cells + a_ids[a] * len(self.b_bytes) + b_ids[b], return_counts=True)
        pair_starts = np.searchsorted(found, np.arange(len(texts) + 1) * cells)
        n_links = np.diff(np.append(0, np.cumsum(times))[pair_starts])
        return [np.diff(a_starts), np.diff(b_starts), n_groups, n_links, groups, pair_starts, found % cells, times]

    def _digests(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray,
                 starts: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = (np.cumsum(c) - c for c in (a_cut, b_cut))
        a_before = np.append(0, np.cumsum(np.bincount(a_group, minlength=1)))
        b_before = np.append(0, np.cumsum(np.bincount(b_group, minlength=1)))
        row = np.empty(len(a_ids) + len(b_ids), int)
        row[np.arange(len(a_ids)) + b_before[a_group]] = 2 * a_ids + a_cut
        row[np.arange(len(b_ids)) + a_before[b_group + 1]] = 2 * b_ids + b_cut + len(self.a_text)
        written = self.written
        return [sha256("".join([written[i] for i in row[s:e].tolist()])[:-1].encode()).hexdigest() if e > s else ""
                for s, e in zip(starts, starts[1:])]


@lru_cache(maxsize=1)
def _shared_aligner(a_file: str, b_file: str) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(a_file, b_file)


_ALIGNED = ("doc_id long, row_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "links array<struct<pair: long, times: long>>")
_NAMES = [c.split()[0] for c in _ALIGNED.split(", ")[:7]] + ["links"]


def _few_at_a_time(batch: pa.RecordBatch, rows: int = 256, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows whose texts, in the last column, take about ``size`` bytes; one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy(), dtype=int)
    at = 0
    while at < batch.num_rows:
        upto = np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")
        n = int(min(max(upto - at, 1), rows))
        yield batch.slice(at, n)
        at += n


def align_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per document: its tokens, groups and links, with ``links``: distinct pairs and how often each occurs.

    ``pair`` is A's id times B's vocabulary size plus B's id.  Null and empty texts, and texts that
    either tokenizer changes, have no tokens.  ``row_id`` tells repeated rows and null doc_ids apart.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _shared_aligner(a_file, b_file)
        for batch in batches:
            for few in _few_at_a_time(batch):
                *counts, groups, starts, pairs, times = aligner.align(few.column(2).to_pylist())
                links = pa.ListArray.from_arrays(
                    pa.array(starts, pa.int32()), pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"]))
                yield pa.RecordBatch.from_arrays(
                    [few.column(0), few.column(1), *map(pa.array, counts), pa.array(groups, pa.string()), links], names=_NAMES)

    numbered = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row_id"), "text")
    return numbered.mapInArrow(align, _ALIGNED)


def count_pairs(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair``, ``n_docs``: in how many documents it is linked, and ``best``: whether no pair of its A id has more."""
    counts = staged(aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("n_docs")), "pair-counts")
    a_id = F.expr(f"pair div {b_size}").alias("a_id")
    most = counts.groupBy(a_id).agg(F.max("n_docs").alias("most"))
    # One row for each id of a vocabulary.
    return counts.withColumn("a_id", a_id).join(F.broadcast(most), "a_id").select(
        "pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def link_counts(docs: DataFrame, a_file: str, b_file: str, common: int = 1 << 18) -> DataFrame:
    """Alignment of every document, with ``n_best`` and ``count_sum`` from the counts of its linked pairs.

    Pairs found in many documents, at most ``common`` of them, are looked up in every task; the rest,
    each in few documents, by a shuffle.  An empty table gives no rows.
    """
    b_size = len(_shared_aligner(a_file, b_file).b_bytes)
    aligned = staged(align_documents(docs, a_file, b_file), "aligned-documents")
    pairs = staged(count_pairs(aligned, b_size), "linked-pairs")
    # How many pairs lie between two powers of two: at most 64 rows.
    by_power = dict(pairs.groupBy(F.floor(F.log2("n_docs")).cast("int")).count().collect())
    power, held = max(by_power, default=0) + 1, 0
    while power and held + by_power.get(power - 1, 0) <= common:
        power -= 1
        held += by_power.get(power, 0)
    links = aligned.select("row_id", F.inline("links"))
    sums = join_counted(links, pairs, "pair", F.col("n_docs") >= F.lit(1 << power)).groupBy("row_id").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return aligned.drop("links").join(sums, "row_id", "left").na.fill(0, ["n_best", "count_sum"]).drop("row_id")
