"""Near-duplicate documents: MinHash signatures joined by Hamming distance, links confirmed on full sets.

A document is the set of its five-word shingles.  Its signature keeps 16 bits of each of 64 minima.
Two signatures that differ in at most ``distance`` places must agree in nearly all places of one of
16 chunks, so an index over chunks with one place left out finds every such pair.  Pairs found this
way only bring documents together into clusters; in a cluster, sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.components import connected_components
from tideload.llm.groups import Labels, binary_matrix, map_groups
from tideload.llm.staging import staged

PLACES, CHUNK = 64, 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle, none has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    rolled = hashes[:len(words) - width + 1].copy()
    for k in range(1, width):
        rolled = rolled * _FACTOR + hashes[k:len(words) - width + 1 + k]
    rolled ^= rolled >> np.uint64(32)
    return np.unique(rolled * _FACTOR)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the least hash under each of 64 multipliers."""
    least = np.full(PLACES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096] * _MULTIPLIERS[:, None]).min(axis=1), out=least)
    return ((least * _FACTOR) >> np.uint64(48)).astype(np.uint16)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([signature(s).tobytes() for s in sets], pa.binary()),
        ], names=["doc_id", "n_shingles", "set_key", "signature"])


def chunk_keys(signatures: DataFrame, distance: int) -> DataFrame:
    """``key, doc_id`` of every chunk with its allowed errors left out, each way there is."""
    errors = distance // (PLACES // CHUNK)
    kept = [[c + i for i in places] for c in range(0, PLACES, CHUNK)
            for places in combinations(range(CHUNK), CHUNK - errors)]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = binary_matrix(batch.column("signature"), np.uint16).astype(np.uint64)
            parts = np.full((len(marks), len(kept)), 0, np.uint64) + np.arange(len(kept), dtype=np.uint64)
            for k in range(len(kept[0])):
                parts = parts * np.uint64(1 << 16) + marks[:, [places[k] for places in kept]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.view(np.int64).ravel()), batch.column("doc_id").take(
                    pa.array(np.repeat(np.arange(len(marks)), len(kept))))], names=["key", "doc_id"])

    return signatures.select("doc_id", "signature").mapInArrow(keys, "key long, doc_id long")


def block_pairs(rows: DataFrame, size: str, most: int) -> DataFrame:
    """Split groups of ``key`` larger than ``most`` into blocks, and regroup the rows so that any two blocks meet."""
    blocks = f"ceil({size} / {most})"
    return rows.withColumn("block", F.expr(f"pmod(xxhash64(doc_id), {blocks})")).withColumn(
        "other", F.explode(F.expr(f"sequence(0L, cast({blocks} - 1 as long))"))).withColumn(
        "key", F.expr(f"if({size} <= {most}, key, xxhash64(key, least(block, other), greatest(block, other)))")
    ).drop("block", "other")


def _close_signatures(distance: int):
    def link(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = table.column("doc_id").to_numpy()
        marks = binary_matrix(table.column("signature"), np.uint16)
        sizes, pairs = np.diff(starts), []
        twos = starts[:-1][sizes == 2]
        near = (marks[twos] != marks[twos + 1]).sum(axis=1) <= distance
        pairs.append(np.stack([ids[twos[near]], ids[twos[near] + 1]], axis=1))
        for at, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            left = np.arange(at, at + n)
            todo: list[int] = []
            while len(left):
                if not todo:
                    todo, left = [left[0]], left[1:]
                one = todo.pop()
                near = (marks[left] != marks[one]).sum(axis=1) <= distance
                if near.any():
                    pairs.append(np.stack([ids[left[near]], np.full(near.sum(), ids[one])], axis=1))
                    todo += left[near].tolist()
                    left = left[~near]
        found = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return link


def candidate_clusters(signatures: DataFrame, distance: int = 31, most: int = 2048) -> DataFrame:
    """``node, component``: documents connected by signatures within ``distance`` (under 2 errors a chunk)."""
    keys = chunk_keys(signatures, distance)
    shared = staged(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    members = block_pairs(keys.join(shared, "key"), "n", most)
    marked = members.drop("n").join(signatures.select("doc_id", "signature"), "doc_id")
    return connected_components(map_groups(marked, "key", _close_signatures(distance), "a long, b long"))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingle_set(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("cluster"), sets],
                                         names=["doc_id", "cluster", "shingles"])


def _similar_sets(percent: int):
    """Compare a group's pivots with all its members; each member found is linked to the least of its component."""

    def link(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, pivots = table.column("doc_id").to_numpy(), table.column("pivot").to_numpy()
        binaries = table.column("shingles").to_pylist()
        a, b = [], []
        for start, end in zip(starts, starts[1:]):
            order = start + np.argsort(ids[start:end], kind="stable")
            sets = [np.frombuffer(binaries[i], np.uint64) for i in order]
            sizes, labels, postings = np.array([len(s) for s in sets]), Labels(len(sets)), None
            for one in np.flatnonzero(pivots[order]):
                larger, smaller = np.maximum(sizes, sizes[one]), np.minimum(sizes, sizes[one])
                others = np.flatnonzero((labels.of != labels.of[one]) & (100 * smaller >= percent * larger))
                if not len(others):
                    continue
                if len(others) < 16:
                    common = np.array([len(np.intersect1d(sets[one], sets[o], assume_unique=True)) for o in others])
                else:
                    if postings is None:
                        values = np.concatenate(sets)
                        by_value = np.argsort(values, kind="stable")
                        postings = values[by_value], np.repeat(np.arange(len(sets)), sizes)[by_value]
                    low, high = (np.searchsorted(postings[0], sets[one], side=s) for s in ("left", "right"))
                    held = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)
                    common = np.bincount(postings[1][held + np.arange(len(held))], minlength=len(sets))[others]
                labels.link(one, others[100 * common >= percent * (sizes[one] + sizes[others] - common)])
            linked = np.flatnonzero(labels.of != np.arange(len(sets)))
            a.append(ids[order[linked]])
            b.append(ids[order[labels.of[linked]]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return link


def confirmed_components(members: DataFrame, percent: int, pivots: int = 1024, block: int = 2048) -> DataFrame:
    """Exact components within clusters: ``members`` has ``doc_id, cluster, shingles``.

    In each round, up to about ``pivots`` documents of a cluster are compared with all its members,
    which lie in blocks of bounded size.  A cluster of that size or less is done in one round.  In a
    larger one, documents of the component around its first pivots need no comparison with each
    other; only those outside it become pivots in further rounds, until none is left.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"))
    members = staged(members.join(sizes, "cluster"), "cluster-members")
    pending = members.select("doc_id", "cluster", "n", F.col("n").alias("waiting"))
    links, anchors = None, None
    while True:
        chosen = staged(pending.where(
            f"pmod(xxhash64(doc_id, waiting), 1000000) < ceil(1000000 * {pivots} / waiting)").select("doc_id"), "pivots")
        blocks = f"cast(ceil(n / {block}) as long)"
        active = members if links is None else members.join(pending.select("cluster").distinct(), "cluster", "left_semi")
        flagged = active.join(chosen.withColumn("pivot", F.lit(True)), "doc_id", "left").withColumn(
            "pivot", F.coalesce("pivot", F.lit(False)))
        placed = flagged.withColumn("home", F.expr(f"pmod(xxhash64(doc_id), {blocks})")).withColumn(
            "at", F.explode(F.expr(f"if(pivot, sequence(0L, {blocks} - 1), array(home))")))
        grouped = placed.select(F.xxhash64("cluster", "at").alias("key"), "doc_id", "pivot", "shingles")
        found = staged(map_groups(grouped, "key", _similar_sets(percent), "a long, b long"), "confirmed-links")
        links = found if links is None else links.unionByName(found)
        components = staged(connected_components(links), "components")
        large = pending.where(f"waiting > {pivots}").join(chosen, "doc_id", "left_anti")
        labelled = large.join(components, large.doc_id == components.node, "left").drop("node")
        if anchors is None:
            counts = labelled.groupBy("cluster", "component").agg(F.count("*").alias("held"))
            anchors = staged(counts.where("component is not null").groupBy("cluster").agg(
                F.max_by("component", F.struct("held", "component")).alias("anchor")), "anchors")
        centre = anchors.join(components, anchors.anchor == components.node).select(
            F.col("cluster").alias("of"), F.col("component").alias("centre"))
        outside = labelled.join(centre, F.col("cluster") == F.col("of"), "left").where(
            "component is null or centre is null or component <> centre").select("doc_id", "cluster", "n")
        outside = staged(outside, "outside")
        waiting = outside.groupBy("cluster").agg(F.count("*").alias("waiting"))
        pending = outside.join(waiting, "cluster")
        if outside.isEmpty():
            return components


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked when their sets share at least ``percent`` of their union; a component's
    least doc_id is kept.  Texts without words link with nothing, and neither do rows without a
    doc_id, which are kept.  Rows that repeat a doc_id share its fate.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = staged(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, set_key binary, signature binary"), "signatures")
    linkable = described.where("doc_id is not null and n_shingles > 0")
    classes = staged(linkable.groupBy("set_key").agg(F.min(F.struct("doc_id", "signature")).alias("least"))
                     .select("set_key", "least.*"), "distinct-sets")
    clusters = staged(candidate_clusters(classes), "clusters")
    members = docs.join(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    sets = members.mapInArrow(_sets, "doc_id long, cluster long, shingles binary")
    components = confirmed_components(sets, percent)
    least = classes.join(components, classes.doc_id == components.node, "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return (
        described.drop("signature").join(least, "set_key", "left")
        .withColumn("component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
