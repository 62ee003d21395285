"""Group near-duplicate vectors with navigable small-world graphs.

Vectors of one label are dealt to shards of bounded size.  Each shard gets a
hierarchical navigable small-world graph, built in growing batches; its beam
width is doubled until a sample of searches finds what brute force finds.
Every two shards of a label are then searched once, and each shard in itself.
A search walks from the top layer to the nearest vectors, and on from there
through all vectors within the threshold, whose cosine is computed in double
precision.  Each pair found counts once for both of its vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.operators.graph import connected_components
from chartline.session import cut_lineage, read_table

COSINE = 0.93
SHARD = 16_384
LINKS = 32  # neighbours of a vector in one layer
CHOSEN = 24  # of them taken at a time; the others stay free, so that lists are seldom chosen anew
BUILD_BEAM = 48
LAYER_SHARE = 1 / 16  # of the vectors in a layer that are in the next one too
AUDITED = 64
RECALL = 0.99


class SmallWorld:
    """Layered neighbour graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, layers: list, beam: int = 16):
        self.vectors, self.layers, self.beam = vectors, layers, beam
        self.near = vectors.astype(np.float32)  # for finding the way; links are decided by the vectors themselves

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        """Insert all vectors in batches, each at most as large as the graph so far."""
        n = len(vectors)
        top = np.minimum(np.random.default_rng(n).geometric(1 - LAYER_SHARE, n) - 1, 6)
        top[0] = max(top, default=0)
        graph = cls(vectors, [np.full((n, LINKS), -1, np.int32) for _ in range(top[0] + 1)])
        done = 1
        while done < n:
            new = np.arange(done, min(n, done + min(done, 512)))
            start = np.zeros((len(new), 1), np.int64)
            for layer in range(top[0], -1, -1):
                near = graph._beam(layer, graph.near[new], start, BUILD_BEAM if layer <= top[new].max() else 4)
                start = np.where(near >= 0, near, 0)[:, :4]
                here = top[new] >= layer
                graph._connect(layer, new[here], near[here])
            done = new[-1] + 1
        return graph

    def _beam(self, layer: int, queries: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nearest vectors that a beam search from ``start`` reaches, nearest first, -1 where fewer."""
        links, rows = self.layers[layer], np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True
        beam = np.full((len(queries), width), -1, np.int64)
        score = np.full((len(queries), width), -np.inf, np.float32)
        opened = np.ones((len(queries), width), bool)
        fresh = start
        while True:
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh = np.where(seen[rows, fresh], -1, fresh)
            seen[rows, fresh] = True
            value = np.where(fresh >= 0, (self.near[fresh] @ queries[:, :, None])[:, :, 0], -np.inf)
            all_ids, all_scores = np.hstack([beam, fresh]), np.hstack([score, value])
            all_open = np.hstack([opened, fresh < 0])
            best = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
            beam, score, opened = all_ids[rows, best], all_scores[rows, best], all_open[rows, best]
            waiting = ~opened
            if not waiting.any():
                return beam
            # Open the two best vectors that are still closed.
            turn = np.argsort(~waiting, axis=1, kind="stable")[:, :2]
            chosen = np.where(waiting[rows, turn], beam[rows, turn], -1)
            opened[rows, turn] = True
            fresh = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(queries), -1).astype(np.int64)

    def _connect(self, layer: int, new: np.ndarray, near: np.ndarray) -> None:
        """Link new vectors to near ones, those of their own batch included, spread over all directions."""
        if not len(new):
            return
        links, vectors = self.layers[layer], self.near
        among = vectors[new] @ vectors[new].T
        np.fill_diagonal(among, -np.inf)
        mates = np.argsort(-among, axis=1)[:, :LINKS]
        mates = np.where(np.take_along_axis(among, mates, 1) > -np.inf, new[mates], -1)
        both = np.hstack([near, mates])
        links[new] = self._spread(vectors[new], both)
        self._link_back(layer, np.repeat(new, LINKS), links[new].ravel())

    def _link_back(self, layer: int, a: np.ndarray, b: np.ndarray) -> None:
        """Let each of ``b`` link to its ``a`` too; where links run out, some are given up for good directions."""
        links = self.layers[layer]
        there = b >= 0
        a, b = a[there], b[there]
        there = (links[b] == a[:, None]).any(axis=1)
        a, b = a[~there], b[~there]
        if not len(a):
            return
        score = np.einsum("kd,kd->k", self.near[a], self.near[b])
        order = np.lexsort((-score, b))
        a, b = a[order], b[order]
        of, first, count = np.unique(b, return_index=True, return_counts=True)
        place = np.arange(len(b)) - np.repeat(first, count)
        near = place < LINKS
        added = np.full((len(of), LINKS), -1, np.int32)
        added[np.repeat(np.arange(len(of)), count)[near], place[near]] = a[near]
        both = np.hstack([links[of], added])
        both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)
        full = both[:, LINKS] >= 0
        links[of[~full]] = both[~full, :LINKS]
        of, both = of[full], both[full]
        for at in range(0, len(of), 1024):
            part = slice(at, at + 1024)
            width = (both[part] >= 0).sum(axis=1).max()
            links[of[part]] = self._spread(self.near[of[part]], both[part, :width])

    def _spread(self, of: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to CHOSEN neighbours: first those nearer to the vector than to any chosen one, then the nearest others."""
        score = np.where(near >= 0, (self.near[near] @ of[:, :, None])[:, :, 0], -np.inf)
        order = np.argsort(-score, axis=1, kind="stable")
        near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
        points = self.near[near]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            hidden = (chosen & (between[:, i] > score[:, i : i + 1])).any(axis=1)
            chosen[:, i] = (near[:, i] >= 0) & ~hidden & (chosen.sum(axis=1) < CHOSEN - CHOSEN // 3)
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :CHOSEN]
        out = np.take_along_axis(near, rank, 1)
        if out.shape[1] < LINKS:
            out = np.hstack([out, np.full((len(out), LINKS - out.shape[1]), -1)])
        return out.astype(np.int32)

    def within(self, queries: np.ndarray, cosine: float) -> list:
        """For each query, the vectors found at ``cosine`` or more."""
        start = np.zeros((len(queries), 1), np.int64)
        for layer in range(len(self.layers) - 1, -1, -1):
            near = self._beam(layer, queries.astype(np.float32), start, self.beam)
            start = np.where(near >= 0, near, 0)
        found = []
        for query, first in zip(queries, start):
            seen = np.zeros(len(self.vectors), bool)
            fresh, inside = np.unique(first), []
            while len(fresh):
                seen[fresh] = True
                fresh = fresh[self.vectors[fresh] @ query >= cosine]
                inside.append(fresh)
                fresh = np.unique(self.layers[0][fresh])
                fresh = fresh[fresh >= 0]
                fresh = fresh[~seen[fresh]]
            found.append(np.concatenate(inside))
        return found

    def audit(self, cosine: float) -> None:
        """Double the beam until sampled vectors find, on average, their share of what brute force finds.

        Each vector that has others near it weighs the same, so that a large
        group does not hide what small ones miss.
        """
        at = np.arange(0, len(self.vectors), max(1, len(self.vectors) // AUDITED))
        there = (self.vectors[at] @ self.vectors.T >= cosine).sum(axis=1) - 1
        at, there = at[there > 0], there[there > 0]
        while len(at) and self.beam < len(self.vectors):
            found = self.within(self.vectors[at], cosine)
            if np.mean([np.count_nonzero(f != i) for f, i in zip(found, at)] / there) >= RECALL:
                break
            self.beam *= 2


def _local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest number reachable from each of ``n`` nodes over the links (a, b)."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _unit(vectors: list) -> np.ndarray:
    matrix = np.array(vectors, np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build(rows: pa.Table) -> pa.Table:
    """One row holding a shard's graph."""
    graph = SmallWorld.build(_unit(rows.column("vector").to_pylist()))
    graph.audit(COSINE)
    keep = ["space", "shard"]
    return pa.table(
        {
            **{c: rows.column(c)[:1] for c in keep},
            "ids": [rows.column("node").to_pylist()],
            "weights": [rows.column("copies").to_pylist()],
            "vectors": pa.array([graph.vectors.tobytes()], pa.binary()),
            "layers": pa.array([[x.tobytes() for x in graph.layers]], pa.list_(pa.binary())),
            "beam": pa.array([graph.beam], pa.int32()),
        }
    )


def _links_within(pairs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weight of all vectors linked to each, given found pairs as packed bits; a pair found from one side counts for both."""
    n = len(weights)
    links = np.zeros(n, np.int64)
    for first in range(0, n, 1024):
        there = np.unpackbits(pairs[first : first + 1024], axis=1, count=n)
        back = np.unpackbits(pairs[:, first // 8 : first // 8 + 128], axis=1)[:, : len(there)]
        links[first : first + 1024] = (there | back.T) @ weights
    return links


def _search(batches):
    """Links between two shards, or within one: their number for each vector, and the smallest vector joined to it by them."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, weights = np.array(row["ids"]), np.array(row["weights"])
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            layers = [np.frombuffer(x, np.int32).reshape(len(ids), LINKS) for x in row["layers"]]
            graph = SmallWorld(vectors, layers, row["beam"])
            asked, copies = np.array(row["asked"]), np.array(row["copies"])
            queries = np.frombuffer(row["queries"]).reshape(len(asked), -1)
            nodes, at = np.unique(np.concatenate([asked, ids]), return_inverse=True)
            asked_at, ids_at = at[: len(asked)], at[len(asked) :]
            every = np.arange(len(nodes))
            root, links = every, np.zeros(len(nodes), np.int64)
            within = row["by"] == row["shard"]
            pairs = np.zeros((len(ids), -(-len(ids) // 8)) if within else 0, np.uint8)
            for first in range(0, len(asked), 256):
                found = graph.within(queries[first : first + 256], COSINE)
                a = np.repeat(np.arange(first, first + len(found)), [len(f) for f in found])
                b = np.concatenate(found)
                if within:
                    bits = np.eye(len(found), len(ids), first, dtype=bool)  # each vector counts itself
                    bits[a - first, b] = True
                    pairs[first : first + len(found)] = np.packbits(bits, axis=1)
                else:
                    np.add.at(links, asked_at[a], weights[b])
                    np.add.at(links, ids_at[b], copies[a])
                root = _local_roots(np.append(asked_at[a], every), np.append(ids_at[b], root), len(nodes))
            if within:
                np.add.at(links, ids_at, _links_within(pairs, weights))
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array(links[some]), pa.array(nodes[root[some]])], ["node", "links", "root"]
            )


def link_vectors(embeddings: DataFrame, shard_size: int = SHARD) -> DataFrame:
    """Links and component of every vector.

    Needs ``vec_id`` (a whole number), ``embedding`` and ``label``.  Two vectors
    link when their labels are equal and their cosine is 0.93 or more.  Returns
    one row per input row: ``vec_id``, ``n_links``, ``component_id`` (smallest
    id reachable by links) and ``kept`` (whether that is the vector's own).

    Vectors without an id or a label, null or zero vectors, and those with null
    or non-finite components link with nothing, nor do vectors of different
    lengths.  Equal vectors are searched once and all counted.  An empty table
    gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ok, F.lit(False))
    space = F.xxhash64("label", F.size("embedding"))
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.when(usable, space).alias("space"),
        F.when(usable, F.xxhash64(space, vector)).alias("content"),
        F.when(usable, vector).alias("vector"),
    )
    distinct = cut_lineage(
        rows.where("content is not null")
        .groupBy("content")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("space").alias("space"), F.first("vector").alias("vector"))
    )
    # Few rows mean much work here, so tasks are not merged by the size of their data.
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = distinct.groupBy("space").agg(F.ceil(F.count(F.lit(1)) / F.lit(shard_size)).alias("shards"))
    dealt = cut_lineage(distinct.join(counts, "space").withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards"))))
    graphs = cut_lineage(
        dealt.repartition(tasks, "space", "shard").groupBy("space", "shard").applyInArrow(
            _build,
            "space long, shard long, ids array<long>, weights array<long>, vectors binary, layers array<binary>, beam int",
        )
    )
    asked = graphs.select(
        "space", F.col("shard").alias("by"), F.col("ids").alias("asked"), F.col("weights").alias("copies"), F.col("vectors").alias("queries")
    )
    both = asked.join(graphs, "space").where("by <= shard")
    found = cut_lineage(both.repartition(tasks).mapInArrow(_search, "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    edges = found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    components = connected_components(distinct.select(F.col("node").alias("id")), edges)
    of_content = (
        distinct.select("content", "node").join(links, "node").join(components.withColumnRenamed("id", "node"), "node")
    )
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "content").join(of_content, "content", "left").select(
        "vec_id",
        F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
