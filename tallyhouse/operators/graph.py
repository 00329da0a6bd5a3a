"""Connected components, shortest distances and score diffusion on graphs stored as DataFrames.

Nodes that share an attribute are represented by bipartite ``links``, rows of (``node``, ``hub``),
rather than node pairs, so a hub with a billion nodes takes a billion rows. Every step is an
aggregation or a splittable join, and its result is written to shared storage to survive executor
loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join, skew_join
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import find_hot_keys, hot_key_rows
from tallyhouse.session import write_and_count, materialize, release

_DIFFUSION_STEPS_PER_WRITE = 5
_DISTANCE_STEPS_PER_MERGE = 32


def filter_shared_links(links: DataFrame) -> DataFrame:
    """Keep links to hubs with more than one distinct node, adding each hub's ``smallest`` node.

    ``links`` may contain duplicates. It is read three times, so it should be materialized.
    """
    bounds = links.groupBy("hub").agg(
        F.min("node").alias("smallest"), F.max("node").alias("largest")
    )
    shared_hubs = bounds.filter(F.col("smallest") < F.col("largest")).drop("largest")
    return salted_join(links, shared_hubs, "hub")


def build_spanning_edges(links: DataFrame) -> DataFrame:
    """Convert links to edges (``a``, ``b``) with the same connectivity, using one star per hub."""
    return filter_shared_links(links).select(
        F.col("node").alias("a"), F.col("smallest").alias("b")
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge so that ``a`` < ``b``, dropping self-loops and duplicates."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` with an edge to another node.

    A component is identified by its smallest node. Each iteration merges every node into the
    neighbour with the lowest hash, itself included. This contracts any graph by a constant factor
    on average, so a chain of n nodes takes about log n iterations (Boegeholz, Brand and Todor,
    ICDE 2020). A leaf takes its neighbour's label, so a star collapses in one iteration.
    """
    small_graph_threshold = hot_key_rows(edges.sparkSession)
    label_maps = []
    remaining, n_edges = write_and_count(canonicalize_edges(edges))
    is_small_input = n_edges <= small_graph_threshold
    while n_edges or not label_maps:
        # Every graph eventually becomes small enough that shuffle overhead outweighs the work.
        is_small = n_edges <= small_graph_threshold
        superseded = remaining
        contracted = remaining.coalesce(1) if is_small else remaining
        label_maps.append(
            materialize(_assign_merge_labels(contracted, step=len(label_maps)))
        )
        label_map = F.broadcast(label_maps[-1]) if is_small else label_maps[-1]
        for endpoint in ("a", "b"):
            joined = skew_join(
                contracted, label_map.withColumnRenamed("node", endpoint), endpoint
            )
            contracted = joined.withColumn(endpoint, F.col("label")).drop("label")
        remaining, n_edges = write_and_count(canonicalize_edges(contracted))
        release(superseded)

    labels = label_maps[-1]
    for earlier_labels in reversed(label_maps[:-1]):
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        resolved = skew_join(earlier_labels, final_labels, "label", "left")
        labels = resolved.select("node", F.coalesce("final", "label").alias("label"))
    labels = materialize(labels)
    release(remaining, *label_maps)
    component_aggs = [F.min("node").alias("component"), F.count("*").alias("size")]
    hot_keys = None if is_small_input else find_hot_keys(labels, ["label"])
    return skew_join(
        labels, labels.groupBy("label").agg(*component_aggs), "label", hot=hot_keys
    ).drop("label")


def shortest_distances(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``nearest`` source and the distance in ``hops``.

    Ties go to the smallest source. Arcs are relaxed until no distance improves. Unbranched chains
    are contracted first, so the iteration count depends on the branch points along a path and only
    logarithmically on its length.
    """
    # Node and hub ids are both strings, so a one-letter prefix distinguishes their vertices.
    vertex = F.concat(F.lit("n"), "node")
    hub = F.concat(F.lit("h"), "hub")
    bidirectional = F.stack(F.lit(2), vertex, hub, hub, vertex).alias(
        "vertex", "origin"
    )
    arcs = materialize(
        filter_shared_links(links)
        .select("node", "hub")
        .distinct()
        .select(bidirectional)
    )

    source_vertices = sources.select(
        vertex.alias("vertex"), F.col("node").alias("nearest")
    ).distinct()
    frontier, frontier_size = write_and_count(
        source_vertices.withColumn("distance", F.lit(0).cast("bigint"))
    )
    arcs = _contract_chains(arcs, ends=frontier.select("vertex"))
    hot_keys = find_hot_keys(arcs, ["origin"])
    # Each iteration writes only improved vertices; a vertex's distance is the minimum of its rows.
    deltas = [frontier]
    while frontier_size:
        candidates = skew_join(
            arcs, frontier.withColumnRenamed("vertex", "origin"), "origin", hot=hot_keys
        )
        candidates = _min_distance_per_vertex(
            candidates.withColumn("distance", F.col("distance") + F.col("length"))
        )
        visited = union_all(deltas).select(
            F.col("vertex").alias("known"), _distance_sort_key().alias("at")
        )
        not_improved = (F.col("vertex") == F.col("known")) & (
            F.col("at") <= _distance_sort_key()
        )
        frontier, frontier_size = write_and_count(
            candidates.join(visited, not_improved, "left_anti")
        )
        if len(deltas) == _DISTANCE_STEPS_PER_MERGE:
            superseded = deltas
            deltas = [materialize(_min_distance_per_vertex(union_all(deltas)))]
            release(*superseded)
        deltas.append(frontier)
    nodes = _min_distance_per_vertex(
        union_all(deltas).filter(F.col("vertex").startswith("n"))
    )
    return nodes.selectExpr(
        "substr(vertex, 2) AS node", "distance DIV 2 AS hops", "nearest"
    )


def propagate_scores(
    seeds: DataFrame, links: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Propagate ``seeds`` (``node``, ``seed``) over the links and add the resulting ``score``.

    In each iteration, a hub's score is the mean score of its nodes. A node's new score is
    ``damping`` times the mean of its hubs plus ``1 - damping`` times its seed. Nodes with no shared
    hub are skipped and keep their seed. Each remaining node's unshared hubs are collapsed into a
    single weighted hub.
    """
    shared_links = materialize(
        filter_shared_links(links).select("node", "hub").distinct()
    )
    degrees = links.groupBy("node").agg(F.count_distinct("hub").alias("degree"))
    nodes = materialize(
        shared_links.groupBy("node")
        .count()
        .join(degrees, "node")
        .join(seeds["node", "seed"], "node")
    )
    shared_weights = skew_join(shared_links, nodes, "node").selectExpr(
        "node", "seed", "concat(hub, ' shared') AS hub", "1L AS weight"
    )
    unshared_weights = nodes.selectExpr(
        "node", "seed", "concat(node, ' own') AS hub", "degree - count AS weight"
    )
    weighted = materialize(
        shared_weights.unionByName(unshared_weights.filter(F.col("weight") > 0))
    )
    hot_nodes = find_hot_keys(weighted, ["node"])
    hot_hubs = find_hot_keys(weighted, ["hub"])

    mean_hub_score = F.sum(F.col("score") * F.col("weight")) / F.sum("weight")
    next_score = ((1 - damping) * F.max("seed") + damping * mean_hub_score).alias(
        "score"
    )
    scores = nodes.select("node", F.col("seed").alias("score"))
    last_checkpoint = scores
    for step in range(1, steps + 1):
        node_messages = skew_join(
            weighted.select("node", "hub"), scores, "node", hot=hot_nodes
        )
        hub_scores = node_messages.groupBy("hub").agg(F.avg("score").alias("score"))
        hub_messages = skew_join(weighted, hub_scores, "hub", hot=hot_hubs)
        scores = hub_messages.groupBy("node").agg(next_score)
        if step % _DIFFUSION_STEPS_PER_WRITE == 0:
            scores = materialize(scores)
            release(last_checkpoint)
            last_checkpoint = scores
    return seeds.join(scores, "node", "left").withColumn(
        "score", F.coalesce("score", "seed")
    )


def _contract_chains(arcs: DataFrame, ends: DataFrame) -> DataFrame:
    """Extend each arc (``origin`` to ``vertex``) back to the start of its chain by pointer jumping.

    A chain runs through degree-2 vertices that are not in ``ends``. In each iteration, an
    unresolved arc takes the origin of its predecessor arc, which doubles its ``length``.
    """
    neighbours = [F.min("origin").alias("one"), F.max("origin").alias("other")]
    interior = arcs.groupBy("vertex").agg(F.count("*").alias("degree"), *neighbours)
    interior = interior.filter(F.col("degree") == 2).join(ends, "vertex", "left_anti")
    predecessor = F.when(F.col("one") == F.col("vertex"), F.col("other")).otherwise(
        F.col("one")
    )
    arcs = materialize(
        skew_join(
            arcs, interior.withColumnRenamed("vertex", "origin"), "origin", "left"
        )
        .withColumns(
            {
                "via": F.col("origin"),
                "length": F.lit(1).cast("bigint"),
                "behind": predecessor,
            }
        )
        .select("vertex", "via", "origin", "length", "behind")
    )

    # Each iteration resolves an arc in every unresolved chain. If none resolves, only cycles remain.
    is_unresolved = F.col("behind").isNotNull()
    prev_count = None
    while (n_unresolved := arcs.filter(is_unresolved).count()) not in (0, prev_count):
        predecessor_arcs = arcs.toDF(
            "origin", "behind", "its_origin", "its_length", "its_behind"
        )
        extended = skew_join(
            arcs.filter(is_unresolved), predecessor_arcs, ["origin", "behind"]
        ).selectExpr("vertex", "via", "its_origin", "length + its_length", "its_behind")
        superseded = arcs
        arcs = materialize(arcs.filter(~is_unresolved).union(extended))
        prev_count = n_unresolved
        release(superseded)
    return arcs.filter(~is_unresolved).select("vertex", "origin", "length")


def _distance_sort_key() -> Column:
    return F.struct("distance", "nearest")


def _min_distance_per_vertex(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("vertex")
        .agg(F.min(_distance_sort_key()).alias("at"))
        .select("vertex", "at.*")
    )


def _assign_merge_labels(edges: DataFrame, step: int) -> DataFrame:
    """Assign each ``node`` the ``label`` it is merged into for the next iteration."""
    a, b = F.col("a"), F.col("b")
    sort_keys = [
        F.struct(F.xxhash64(node, F.lit(step)), node.alias("label")) for node in (a, b)
    ]
    arcs = edges.select(F.stack(F.lit(2), a, b, b, a), F.least(*sort_keys))
    leader = F.when(F.count("*") == 1, F.max("other")).otherwise(F.col("node"))
    assignments = (
        arcs.toDF("node", "other", "lower")
        .groupBy("node")
        .agg(F.min("lower")["label"].alias("label"), leader.alias("leader"))
    )
    leader_labels = assignments.select(F.col("node").alias("leader"), "label")
    return skew_join(
        assignments.select("node", "leader"), leader_labels, "leader"
    ).drop("leader")
