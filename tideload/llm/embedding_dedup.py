"""Near-duplicate vectors by range search on a robust-pruned flat graph.

Vectors are placed in the shards of their nearest centroids, with overlap.  In each shard every
vector gets a few pruned neighbours; the lists of all its shards are united.  Each vector then
searches the shard of its nearest centroid: greedily from the medoid, then outwards through all
vectors in range.  Every link found is verified in double precision.  A sample of vectors is compared
with the whole table; while too many of their links are missing, overlap and search are widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.components import connected_components
from tideload.llm.groups import Labels, binary_matrix, map_groups
from tideload.llm.staging import staged

DEGREE, CANDIDATES = 24, 64


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, dim, unit``: vectors scaled to length one, as doubles.

    ``unit`` is null for vectors that are null, empty or zero, or hold null or non-finite components.
    """

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for v in batch.column(1).to_pylist():
                v = np.array([np.nan] if v is None else v, dtype=float)
                largest = np.abs(v).max(initial=0)
                scaled = v / largest if 0 < largest < np.inf else v * np.nan
                units.append((scaled / np.linalg.norm(scaled)).tobytes() if len(v) and np.isfinite(scaled).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], names=["vec_id", "unit"])

    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        scale, "vec_id long, unit binary").withColumn("dim", (F.octet_length("unit") / 8).cast("int"))


def fit_centroids(units: DataFrame, per_shard: int, sample: int = 20_000, most: int = 1024) -> dict[int, np.ndarray]:
    """Centroids for each vector length, fitted on about ``sample`` vectors: one per ``per_shard`` vectors, at most ``most``."""
    total = units.count()
    share = max(1, total // sample)
    drawn = units.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).limit(2 * sample).select("unit").toPandas()["unit"]
    centroids = {}
    for dim in {len(u) for u in drawn}:
        points = np.frombuffer(b"".join(u for u in drawn if len(u) == dim), float).reshape(-1, dim // 8)
        rng = np.random.default_rng(3)
        k = min(most, len(points), max(1, round(total * len(points) / len(drawn) / per_shard)))
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(6):
            nearest = (points @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
        centroids[dim // 8] = centres
    return centroids


def assign_shards(units: DataFrame, centroids: dict[int, np.ndarray], overlap: float = 0.1, most: int = 4) -> DataFrame:
    """One row per vector and shard: those whose centroids are within ``overlap`` of the nearest; ``home`` marks that."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shards, homes = [], [], []
            for i, unit in enumerate(batch.column("unit").to_pylist()):
                v = np.frombuffer(unit, float)
                centres = centroids.get(len(v))
                close = np.zeros(1) if centres is None else centres @ v
                best = np.argsort(-close, kind="stable")[:most]
                best = best[close[best] >= close[best[0]] - overlap]
                rows += [i] * len(best)
                shards += (best + len(v) * 1_000_000).tolist()
                homes += [True] + [False] * (len(best) - 1)
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows, pa.int64())) for c in batch.columns), pa.array(shards, pa.int64()), pa.array(homes, pa.bool_())],
                names=["vec_id", "copies", "unit", "shard", "home"])

    return units.select("vec_id", "copies", "unit").mapInArrow(
        assign, "vec_id long, copies long, unit binary, shard long, home boolean")


def pruned_neighbours(units: np.ndarray, degree: int = DEGREE, slack: float = 1.2) -> np.ndarray:
    """For each vector, up to ``degree`` neighbours of which none lies much closer to another; -1 fills up.

    Candidates are the nearest vectors and a few distant ones, which keep groups of copies reachable.
    """
    n = len(units)
    rng = np.random.default_rng(5)
    near = min(CANDIDATES, n - 1)
    out = np.full((n, degree), -1)
    for at in range(0, n if near else 0, 512):
        rows = np.arange(at, min(at + 512, n))
        close = units[rows] @ units.T
        close[np.arange(len(rows)), rows] = -np.inf
        picked = np.argpartition(-close, near - 1, axis=1)[:, :near]
        picked = np.concatenate([picked, rng.integers(0, n, (len(rows), 8))], axis=1)
        sims = np.take_along_axis(close, picked, 1)
        order = np.argsort(-sims, axis=1)
        picked, sims = np.take_along_axis(picked, order, 1), np.take_along_axis(sims, order, 1)
        alive, here = sims > -np.inf, np.arange(len(rows))
        away = np.maximum(1 - sims, 0)
        vectors = units[picked]
        for d in range(degree):
            first = alive.argmax(axis=1)
            some = alive[here, first]
            out[rows[some], d] = picked[here[some], first[some]]
            between = np.maximum(1 - np.einsum("nck,nk->nc", vectors, vectors[here, first]), 0)
            alive &= (slack * between > away) & (picked != picked[here, first][:, None]) & some[:, None]
    return out


def _graph(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    ids = table.column("vec_id").to_numpy()
    for a, b in zip(starts, starts[1:]):
        near = pruned_neighbours(binary_matrix(table.column("unit").slice(a, b - a), float))
        lists = [ids[a + row[row >= 0]] for row in near]
        yield pa.RecordBatch.from_arrays([pa.array(ids[a:b]), pa.array(lists, pa.list_(pa.int64()))], names=["vec_id", "near"])


def range_search(query: np.ndarray, units: np.ndarray, near: np.ndarray, entries: list[int], least: float,
                 beam: int = 48) -> np.ndarray:
    """Vectors within ``least`` of the query: a greedy search by beam, then outwards from all that are in range."""
    seen = np.zeros(len(units) + 1, bool)
    seen[-1] = True
    pool = np.unique(entries)
    seen[pool] = True
    sims, opened = units[pool] @ query, np.zeros(len(pool), bool)
    while True:
        keep = np.argsort(-sims, kind="stable")[:max(beam, int((sims >= least - 0.05).sum()))]
        pool, sims, opened = pool[keep], sims[keep], opened[keep]
        ahead = np.flatnonzero(~opened)
        ahead = np.union1d(ahead[:4], ahead[sims[ahead] >= least - 0.05]).astype(int)
        if not len(ahead):
            return pool[sims >= least]
        opened[ahead] = True
        new = np.unique(near[pool[ahead]])
        new = new[~seen[new]]
        seen[new] = True
        pool, sims = np.concatenate([pool, new]), np.concatenate([sims, units[new] @ query])
        opened = np.concatenate([opened, np.zeros(len(new), bool)])


def _search(least: float, beam: int):
    def search(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in zip(starts, starts[1:]):
            part = table.slice(a, b - a)
            ids, copies = part.column("vec_id").to_numpy(), part.column("copies").to_numpy()
            hosted, asks = (part.column(c).to_numpy() for c in ("hosted", "asks"))
            units = binary_matrix(part.column("unit"), float)
            nodes = np.flatnonzero(hosted)
            nodes = nodes[np.argsort(ids[nodes])]
            near = np.full((len(nodes), 1), -1)
            if len(nodes):
                lists = part.column("near").take(pa.array(nodes)).to_pylist()
                owner = np.repeat(np.arange(len(nodes)), [len(x or ()) for x in lists])
                to = np.concatenate([np.array(x or (), np.int64) for x in lists])
                at = np.minimum(np.searchsorted(ids[nodes], to), len(nodes) - 1)
                there = ids[nodes][at] == to
                # Links lead both ways, so every vector can be reached from those it lists.
                ends = np.unique(np.concatenate([np.stack([owner, at], 1)[there], np.stack([at, owner], 1)[there]]), axis=0)
                degrees = np.bincount(ends[:, 0], minlength=len(nodes))
                near = np.full((len(nodes), max(1, degrees.max())), -1)
                near[ends[:, 0], np.arange(len(ends)) - np.repeat(np.cumsum(degrees) - degrees, degrees)] = ends[:, 1]
            medoid = int((units[nodes] @ units[nodes].mean(axis=0)).argmax()) if len(nodes) else 0
            place = {int(row): i for i, row in enumerate(nodes)}
            labels, found = Labels(len(ids)), []
            rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
            rows = np.flatnonzero(asks)
            for row in rows:
                entries = [medoid, place.get(int(row), medoid)]
                hits = nodes[range_search(units[row], units[nodes], near, entries, least, beam)] if len(nodes) else nodes
                hits = hits[ids[hits] != ids[row]]
                found.append(int(copies[hits].sum()))
                if len(hits):
                    labels.link(int(rank[row]), rank[hits])
            in_order = np.sort(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(found, pa.int64()), pa.array(in_order[labels.of[rank[rows]]])],
                names=["vec_id", "found", "least"])

    return search


def _found_links(placed: DataFrame, cosine: float, shard_rows: int, beam: int) -> DataFrame:
    """``vec_id, found, least`` for each vector and each part of its home shard: links found, and a node to join."""
    sizes = placed.groupBy("shard").agg(F.ceil(F.count("*") / (2 * shard_rows)).alias("parts"))
    placed = placed.join(F.broadcast(sizes), "shard").withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)"))
    keyed = placed.withColumn("key", F.xxhash64("shard", "part"))
    graph = map_groups(keyed.select("key", "vec_id", "unit"), "key", _graph, "vec_id long, near array<long>")
    united = staged(graph.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")
    asked = (
        placed.join(united, "vec_id", "left")
        .withColumn("at", F.explode(F.expr("if(home, sequence(0L, parts - 1), array(part))")))
        .select(F.xxhash64("shard", "at").alias("key"), "vec_id", "copies", "unit", "near",
                (F.col("at") == F.col("part")).alias("hosted"), F.col("home").alias("asks"))
    )
    return staged(map_groups(asked, "key", _search(cosine, beam), "vec_id long, found long, least long"), "found-links")


def near_vectors(rows: DataFrame, cosine: float = 0.95, shard_rows: int = 2000, recall: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector in ``vec_id, embedding``.

    Equal vectors are searched once and count as links of each other.  A shard too large for one task
    is dealt over several, each of which its vectors search.  Vectors without a direction link with
    nothing, and vectors of different lengths do not link.  Rows without a vec_id are ignored as links.
    The search is repeated with more overlap until it finds at least ``recall`` of a sample's links.
    """
    units = staged(unit_vectors(rows), "unit-vectors")
    classes = staged(units.where("unit is not null and vec_id is not null").groupBy("unit").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    centroids = fit_centroids(classes, shard_rows)
    true = staged(sampled_links(classes, cosine), "sampled-links")
    overlap, most, beam = 0.1, 4, 48
    while True:
        placed = staged(assign_shards(classes, centroids, overlap, most), "shards")
        found = _found_links(placed, cosine, shard_rows, beam)
        counts = found.groupBy("vec_id").agg(F.sum("found").alias("found"))
        reached = share_found(true, counts)
        if reached >= recall:
            break
        if overlap >= 2 and most >= max(map(len, centroids.values())) and beam >= 4 * shard_rows:
            raise RuntimeError(f"only {reached:.3f} of the sampled links were found with every vector in every shard")
        overlap, most, beam = 2 * overlap, 2 * most, 2 * beam
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    linked = classes.join(counts, "vec_id").join(components.withColumnRenamed("node", "vec_id"), "vec_id").select(
        "unit", (F.col("found") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    return units.join(linked, "unit", "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def sampled_links(units: DataFrame, cosine: float, sample: int = 2000) -> DataFrame:
    """``vec_id, n``: true links of about ``sample`` vectors of ``vec_id, unit, copies``, by comparison with all others."""
    share = max(1, units.count() // sample)
    asked = units.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).limit(2 * sample).select("vec_id", "unit").toPandas()
    ids, lengths = asked["vec_id"].to_numpy(np.int64), asked["unit"].map(len).to_numpy(np.int64)
    asks = {int(n): binary_matrix(pa.array(asked["unit"][lengths == n], pa.binary()), float) for n in np.unique(lengths)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                few = batch.slice(at, 1000)
                others, copies = few.column("vec_id").to_numpy(), few.column("copies").to_numpy()
                sizes = np.array([len(u) for u in few.column("unit").to_pylist()])
                for n, mine in asks.items():
                    theirs = np.flatnonzero(sizes == n)
                    if len(theirs):
                        near = mine @ binary_matrix(few.column("unit").take(pa.array(theirs)), float).T >= cosine
                        near &= ids[lengths == n][:, None] != others[theirs]
                        counts[lengths == n] += near @ copies[theirs]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], names=["vec_id", "n"])

    return units.select("vec_id", "unit", "copies").mapInArrow(compare, "vec_id long, n long").groupBy("vec_id").agg(
        F.sum("n").alias("n"))


def share_found(true: DataFrame, counts: DataFrame) -> float:
    """Share of the links in ``vec_id, n`` that ``vec_id, found`` has: of all links or the mean of vectors, the lesser.

    So neither a large group nor many small ones can hide what the other lacks.
    """
    got = F.least(F.coalesce("found", F.lit(0)), "n")
    shares = true.where("n > 0").join(counts, "vec_id", "left").agg(F.sum(got) / F.sum("n"), F.avg(got / F.col("n"))).first()
    return 1.0 if shares[0] is None else min(shares)


def audit_recall(rows: DataFrame, result: DataFrame, cosine: float = 0.95, sample: int = 200) -> float:
    """Share of the links of about ``sample`` vectors that ``result`` counted, against a comparison with all vectors."""
    units = unit_vectors(rows).where("unit is not null and vec_id is not null").withColumn("copies", F.lit(1).cast("long"))
    return share_found(sampled_links(units, cosine, sample), result.select("vec_id", F.col("n_links").alias("found")))
