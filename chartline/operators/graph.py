"""Graph algorithms on edge DataFrames: connected components and PageRank.

Both are iterative and distributed: every round is a join and an aggregate
over the edge list, and lineage is cut with reliable checkpoints so long runs
neither grow their plans nor lose work when an executor goes away.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartline.session import cut_lineage


def _canonical(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Undirected edges as distinct (a, b) with a < b, self-loops removed."""
    return (
        pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = d.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # In canonical form (a < b), each node b's smaller neighbours are the a's.
    m = edges.groupBy("b").agg(F.min("a").alias("m"))
    spokes = edges.join(m, "b").select(F.col("a"), F.col("m").alias("b"))
    hub = m.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(hub))


def _signature(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes, which tell two edge sets apart."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("hashes")
    ).first()
    return row["n"], row["hashes"]


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest member id) and size for every vertex.

    Alternates the large-star and small-star rewrites (Kiveris et al., 2014)
    until the edge set stops changing; every component then is a star around
    its smallest vertex.  ``vertices`` has ``id``; ``edges`` has ``a`` and
    ``b``.  Vertices without edges form components of size 1.
    """
    current = cut_lineage(_canonical(edges))
    before, now = None, _signature(current)
    while now != before and now[0]:
        current = cut_lineage(_small_star(_large_star(current)))
        before, now = now, _signature(current)
    # Every edge now leads from a component's smallest vertex to another member.
    labels = current.select(F.col("b").alias("id"), F.col("a").alias("component"))
    all_ids = vertices.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    sizes = all_ids.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return all_ids.join(sizes, "component").select("id", "component", "component_size")


def pagerank(
    vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, check_every: int = 5
) -> DataFrame:
    """PageRank of an undirected, unweighted graph with isolated vertices as dangling nodes.

    Scores solve r(v) = (1-d)/N + d * (sum over neighbours u of r(u)/deg(u)
    + D/N), where D is the total score of vertices without edges, and sum to
    1.  The uniform part c = (1-d)/N + d*D/N is the same for every vertex and
    isolated vertices score exactly c, which gives c = (1-d) / (N - d*n0) for
    n0 isolated vertices.  What remains, x = r / c, solves
    x(v) = 1 + d * sum x(u)/deg(u) over the vertices with edges.

    With y = D^-1/2 x that becomes (I - d N) y = D^-1/2 1, where
    N = D^-1/2 A D^-1/2 is symmetric with eigenvalues in [-1, 1], so the
    spectrum lies in [1 - d, 1 + d].  Chebyshev iteration over that known
    interval converges at a fixed rate, faster than power iteration, and runs
    until the relative change is below ``tol``.  A round is one distributed
    matrix-vector product.

    Returns ``id``, ``rank`` and ``degree``.
    """
    directed = cut_lineage(_both_ways(_canonical(edges)))
    degrees = cut_lineage(directed.groupBy("u").agg(F.count(F.lit(1)).alias("degree")).withColumnRenamed("u", "id"))
    ids = vertices.select("id").distinct()
    n, connected = ids.count(), degrees.count()
    c = (1.0 - damping) / (n - damping * (n - connected)) if n else 0.0

    root = F.sqrt(F.col("degree").cast("double"))
    state = degrees.select("id", root.alias("sd"), F.lit(0.0).alias("y"), (1 / root).alias("r"), (1 / root).alias("dk"))
    rho, rounds, change = damping, 0, float("inf") if connected else 0.0
    while change >= tol:
        flow = state.select(F.col("id").alias("u"), (F.col("dk") / F.col("sd")).alias("q"))
        sums = directed.join(flow, "u").groupBy("v").agg(F.sum("q").alias("s")).withColumnRenamed("v", "id")
        rho_next = 1.0 / (2.0 / damping - rho)
        r_next = F.col("r") - (F.col("dk") - damping * F.col("s") / F.col("sd"))
        state = state.join(sums, "id").select(
            "id",
            "sd",
            (F.col("y") + F.col("dk")).alias("y"),
            r_next.alias("r"),
            (rho_next * rho * F.col("dk") + (2.0 * rho_next / damping) * r_next).alias("dk"),
        )
        rho, rounds = rho_next, rounds + 1
        if rounds % check_every == 0:
            state = cut_lineage(state)
            change = state.select(F.max(F.abs(F.col("dk")) / F.abs(F.col("y")))).first()[0]
    x = state.select("id", (F.col("sd") * F.col("y")).alias("x")).join(degrees, "id")
    return ids.join(x, "id", "left").select(
        "id",
        (F.lit(c) * F.coalesce("x", F.lit(1.0))).alias("rank"),
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
    )
