"""Connected components and shortest paths on an undirected graph.

Edges are a DataFrame with ``node`` and ``neighbour`` columns. Neighbours are never collected into
adjacency lists, so high-degree nodes are safe. Every iteration is materialized to shared storage,
so losing an executor requires recomputing at most that iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.combine import lookup, union_all
from tenderlens.sources.scratch import materialize, materialize_if_any

# Number of BFS levels to traverse before switching to contraction to handle long chains.
BFS_LEVELS = 12
# Maximum degree of a node that can be eliminated by connecting its neighbours directly.
MAX_BYPASSED_DEGREE = 8

_WEIGHTED_EDGE_COLUMNS = ("node", "neighbour", "length")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (minimum node ID) and the component's ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    lowest-hash node in its neighbourhood until no edges remain. The graph shrinks by a constant
    factor per iteration, so even a long chain takes a logarithmic number of iterations.
    """
    leader_mappings = []
    remaining_edges = materialize(_deduplicate_edges(edges), "links")
    while remaining_edges is not None:
        leaders = materialize(
            _select_leaders(remaining_edges, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        remaining_edges = materialize_if_any(
            _contract_edges(remaining_edges, leaders), "links"
        )

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        leaders_with_roots = lookup(leaders, roots.toDF("leader", "root"), "leader")
        roots = leaders_with_roots.select(
            "node", F.coalesce("root", "leader").alias("leader")
        )
    roots = materialize(roots, "roots")
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, "leader").drop("leader")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, plain_levels: int = BFS_LEVELS
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties are broken by the smallest source ID. ``sources`` must have a ``node`` column; nodes
    without any edges are ignored.
    """
    directed_edges = materialize(_symmetrize_edges(_deduplicate_edges(edges)), "arcs")
    source_edges = lookup(
        directed_edges, sources.select("node").distinct(), "node", how="left_semi"
    )
    initial_frontier = source_edges.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    ).distinct()
    weighted_edges = directed_edges.withColumn("length", F.lit(1))
    frontier = materialize(initial_frontier, "level")
    levels = []
    while frontier is not None and len(levels) < max(plain_levels, 1):
        levels.append(frontier)
        # In an undirected graph, any visited neighbour is in one of the last two levels.
        next_frontier = _expand_frontier(frontier, weighted_edges).join(
            union_all(levels[-2:]), "node", "left_anti"
        )
        frontier = materialize_if_any(next_frontier, "level")
    if frontier is not None:
        for endpoint in ("node", "neighbour"):
            visited = union_all(levels).select(F.col("node").alias(endpoint))
            weighted_edges = lookup(weighted_edges, visited, endpoint, how="left_anti")
        levels.append(
            _relax_with_contraction(
                frontier,
                materialize(weighted_edges.select(*_WEIGHTED_EDGE_COLUMNS), "arcs"),
            )
        )
    return union_all(levels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    return (
        edges.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "neighbour").union(edges.select("neighbour", "node"))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "neighbour")
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(F.least(node_key, neighbour_key))["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        joined = lookup(edges, leaders.toDF(endpoint, "leader"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _deduplicate_edges(edges.filter(F.col("node") != F.col("neighbour")))


def _expand_frontier(frontier: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the minimum candidate distance for each node adjacent to the frontier."""
    return _keep_min_distances(_propagate_distances(frontier, steps))


def _propagate_distances(distances: DataFrame, steps: DataFrame) -> DataFrame:
    hops = (F.col("hops") + F.col("length")).alias("hops")
    joined = lookup(steps, distances, "node", how="inner")
    return joined.select(F.col("neighbour").alias("node"), hops, "source")


def _keep_min_distances(candidates: DataFrame) -> DataFrame:
    sort_key = F.struct(*(column for column in candidates.columns if column != "node"))
    return (
        candidates.groupBy("node")
        .agg(F.min(sort_key).alias("best"))
        .select("node", "best.*")
    )


def _relax_with_contraction(frontier: DataFrame, steps: DataFrame) -> DataFrame:
    """Relax distances until convergence, contracting the graph between iterations.

    Uses rake and compress (Miller and Reif, 1985): each pass eliminates an independent set of
    leaves and other low-degree nodes while preserving distances between the remaining nodes.
    Chains and trees of any degree shrink by a constant factor. Distances for the eliminated
    nodes are computed last, in reverse elimination order.
    """
    distances = frontier
    elimination_rounds = []
    can_contract = True
    while True:
        candidates = _propagate_distances(distances, steps).withColumn(
            "improved", F.lit(True)
        )
        current_distances = distances.withColumn("improved", F.lit(False))
        relaxed = materialize(
            _keep_min_distances(current_distances.union(candidates)), "hops"
        )
        distances = relaxed.drop("improved")
        if relaxed.filter("improved").isEmpty():
            break
        if can_contract:
            elimination_edges = materialize_if_any(
                _select_elimination_edges(steps, seed=len(elimination_rounds)), "thin"
            )
            can_contract = elimination_edges is not None
        if can_contract:
            elimination_rounds.append(
                (
                    elimination_edges,
                    distances.join(elimination_edges, "node", "left_semi"),
                )
            )
            distances = distances.join(elimination_edges, "node", "left_anti")
            steps = materialize(_bypassed(steps, elimination_edges), "arcs")

    final_distances = [distances]
    for elimination_edges, tentative_distances in reversed(elimination_rounds):
        incoming_edges = elimination_edges.select("neighbour", "node", "length").toDF(
            *_WEIGHTED_EDGE_COLUMNS
        )
        candidates = _propagate_distances(union_all(final_distances), incoming_edges)
        final_distances.append(
            materialize(
                _keep_min_distances(tentative_distances.union(candidates)), "hops"
            )
        )
    return union_all(final_distances)


def _select_elimination_edges(steps: DataFrame, seed: int) -> DataFrame:
    """Return the outgoing edges of an independent set of low-degree nodes.

    A node is selected if it sorts before all its low-degree neighbours by (degree, hash, ID),
    so leaves are eliminated first.
    """
    degrees = (
        steps.groupBy("node").count().filter(F.col("count") <= MAX_BYPASSED_DEGREE)
    )
    candidate_edges = lookup(steps, degrees, "node", how="inner")
    adjacent_candidates = lookup(
        candidate_edges,
        degrees.toDF("neighbour", "rival_count"),
        "neighbour",
        how="inner",
    )

    def build_sort_key(degree_col: str, node_col: str) -> Column:
        fields = F.col(degree_col), F.xxhash64(F.lit(seed), node_col), F.col(node_col)
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("degree", "hash", "id"))
            )
        )

    deferred_nodes = adjacent_candidates.filter(
        build_sort_key("rival_count", "neighbour") < build_sort_key("count", "node")
    ).select("node")
    return candidate_edges.join(deferred_nodes, "node", "left_anti").select(
        *_WEIGHTED_EDGE_COLUMNS
    )


def _bypassed(steps: DataFrame, thin: DataFrame) -> DataFrame:
    """Eliminate the selected nodes, replacing each path through one with a shortcut edge.

    ``steps`` holds the graph's weighted edges, and ``thin`` holds the outgoing edges of the
    nodes to eliminate.
    """
    shortcut_edges = (
        thin.alias("a")
        .join(thin.alias("b"), "node")
        .filter("a.neighbour != b.neighbour")
        .select("a.neighbour", "b.neighbour", F.col("a.length") + F.col("b.length"))
    )
    remaining_edges = steps.union(shortcut_edges)
    eliminated_nodes = thin.select("node").distinct()
    for endpoint in ("node", "neighbour"):
        remaining_edges = lookup(
            remaining_edges, eliminated_nodes.toDF(endpoint), endpoint, how="left_anti"
        )
    return remaining_edges.groupBy("node", "neighbour").agg(
        F.min("length").alias("length")
    )
