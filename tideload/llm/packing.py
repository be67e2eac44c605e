"""Pack documents into training sequences of a fixed length by cutting-stock column generation.

A document's ids are cut at every multiple of the sequence length; what remains is a piece of some
length.  Lengths are rounded up to a few hundred classes, and only the histogram of classes leaves
the cluster.  A linear program over packing patterns, priced by a knapsack dynamic program, says how
many sequences to fill by which pattern.  Each piece then finds its sequence from its rank within
its class, without a shuffle of texts or ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideload.llm.staging import staged
from tideload.llm.tokens import shared_encoder

_PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary, "
           "part int, size_class int, part_rank long")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                 classes: int = 256) -> DataFrame:
    """Encode each document, append ``end_id`` and cut its ids into pieces of at most ``capacity``.

    ``part_rank`` counts a piece's predecessors of its size class in the same task.  A null text
    counts as empty; repeated rows and null doc_ids are documents of their own.
    """
    unit = -(-capacity // classes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        seen = [0] * (classes + 1)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                few = batch.slice(at, 256)
                rows = []
                for doc_id, ids in zip(few.column(0).to_pylist(), encoder.encode(few.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        length = min(capacity, total - start)
                        size = -(-length // unit)
                        rows.append((doc_id, start, length, total, ids[4 * start:4 * (start + length)],
                                     part, size, seen[size]))
                        seen[size] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)], names=_PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


_PIECE_NAMES = [c.split()[0] for c in _PIECES.split(", ")]
_PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64()]


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits ``room``: an unbounded knapsack."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.searchsorted(sizes, r, side="right")
        best[r] = best[r - 1]
        if fits:
            with_item = best[r - sizes[:fits]] + values[:fits]
            k = int(with_item.argmax())
            if with_item[k] > best[r] + 1e-12:
                best[r], taken[r] = with_item[k], k
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            pattern[taken[r]] += 1
            r -= sizes[taken[r]]
    return best[room], pattern


def _first_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """One pattern for each size, with its place: first fit, largest first; each is used until a size runs out."""
    left, patterns = demand.copy(), []
    waiting = list(range(len(sizes)))
    while waiting:
        free, pattern = room, np.zeros(len(sizes))
        for i in reversed(waiting):
            pattern[i] = free // sizes[i]
            free -= pattern[i] * sizes[i]
        out = min((i for i in waiting if pattern[i]), key=lambda i: left[i] / pattern[i])
        left = np.maximum(left - pattern * (left[out] / pattern[out]), 0)
        patterns.append((out, pattern))
        waiting.remove(out)
    return patterns


class _Basis:
    """The linear program's patterns, one column for each size, and the inverse of their matrix.

    A new column updates the inverse in place.  That takes fewer steps than inverting anew, and no linear
    algebra library, whose threads can stall in a process that also holds a Spark session.
    """

    def __init__(self, patterns: list[tuple[int, np.ndarray]]):
        self.columns, self.inverse = np.eye(len(patterns)), np.eye(len(patterns))
        for place, pattern in reversed(patterns):  # the last ones hold the fewest sizes
            self.replace(place, pattern, self.solve(pattern))

    def solve(self, vector: np.ndarray) -> np.ndarray:
        return (self.inverse * vector).sum(axis=1)

    def replace(self, place: int, pattern: np.ndarray, change: np.ndarray) -> None:
        """Put ``pattern`` in a column; ``change`` is its solution by the present columns."""
        row = self.inverse[place] / change[place]
        self.inverse -= np.multiply.outer(change, row)
        self.inverse[place] = row
        self.columns[:, place] = pattern


def plan_patterns(histogram: dict[int, int], room: int, gap: float = 2e-4) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill by which pattern of size classes, as ``(count, {class: pieces})``.

    Columns enter the linear program until its value is within ``gap`` of a lower bound.  Counts are
    rounded down, and the few pieces left over are packed first fit, largest first; so every piece of
    the histogram has a place whenever the search stops.
    """
    sizes = np.array(sorted(c for c, n in histogram.items() if n), dtype=int)
    if not len(sizes):
        return []
    demand = np.array([histogram[c] for c in sizes], dtype=float)
    basis = _Basis(_first_patterns(sizes, demand, room))
    full = sizes / room  # prices at which only a pattern without padding pays
    bound = demand @ full
    for _ in range(4 * len(sizes)):
        counts, prices = np.maximum(basis.solve(demand), 0), basis.inverse.sum(axis=0)
        if counts.sum() <= bound * (1 + gap):
            break
        # Prices of a far from optimal plan swing widely; near the ideal ones, patterns are better.
        for weight in (0.2, 1):
            asked = weight * prices + (1 - weight) * full
            value, column = best_pattern(asked, sizes, room)
            bound = max(bound, demand @ asked / value)
            if column @ prices > 1 + 1e-9:
                break
        else:
            break
        change = basis.solve(column)
        grows = change > 1e-9
        ratio = np.where(grows, counts / np.where(grows, change, 1), np.inf)
        basis.replace(int(ratio.argmin()), column, change)
    used = basis.columns.astype(int)
    whole = np.floor(np.maximum(basis.solve(demand), 0) + 1e-7).astype(int)
    left = demand.astype(int)
    for j, n in enumerate(whole):  # rounding noise must not fill a class twice
        held = used[:, j] > 0
        whole[j] = min(n, (left[held] // used[held, j]).min())
        left -= whole[j] * used[:, j]
    plan = [(int(n), {int(s): int(k) for s, k in zip(sizes, used[:, j]) if k})
            for j, n in enumerate(whole) if n]
    while left.any():
        free, pattern = room, {}
        for i in range(len(sizes) - 1, -1, -1):
            if k := min(int(left[i]), free // int(sizes[i])):
                pattern[int(sizes[i])] = k
                free -= k * int(sizes[i])
        n = min(int(left[i]) // pattern[int(sizes[i])] for i in range(len(sizes)) if int(sizes[i]) in pattern)
        left -= n * np.array([pattern.get(int(s), 0) for s in sizes])
        plan.append((n, pattern))
    return plan


def pack(pieces: DataFrame, classes: int = 256) -> DataFrame:
    """Give every piece of ``token_pieces`` (written to a table first) its sequence and its offset there.

    Pieces of one class are ranked across tasks by counts per task and class.  The plan's table has
    a few rows per class whatever the corpus, so it is sent to every task.
    """
    spark = pieces.sparkSession
    held = pieces.groupBy("part", "size_class").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = held.select("part", "size_class", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_base"))
    histogram = {r[0]: r[1] for r in held.groupBy("size_class").agg(F.sum("n")).collect()}

    spans, sequence, given = [], 0, dict.fromkeys(histogram, 0)
    for n, pattern in plan_patterns(histogram, classes):
        for c, per in pattern.items():
            spans.append((c, given[c], given[c] + n * per, per, sequence))
            given[c] += n * per
        sequence += n
    plan = spark.createDataFrame(spans, "size_class int, low long, high long, per long, first long")

    rank = F.col("rank_base") + F.col("part_rank")
    placed = (
        pieces.join(firsts, ["part", "size_class"])
        .withColumn("class_rank", rank)
        .join(F.broadcast(plan), "size_class")
        .where("class_rank >= low and class_rank < high")
        .withColumn("sequence_id", F.expr("first + (class_rank - low) div per"))
    )
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "class_rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop(
        "part", "size_class", "part_rank", "rank_base", "class_rank", "low", "high", "per", "first")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents with their crc32, sequence and offset; an empty table gives no rows."""
    pieces = staged(token_pieces(docs, tokenizer_file, capacity), "token-pieces")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
