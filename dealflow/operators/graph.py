"""Graph jobs over link tables: following parent pointers and connected components.

Both are iterative DataFrame jobs. Each round is a join of the current state
with itself (or with the edge list) and an aggregation; the state is written
to the shared checkpoint folder after every round, so plans stay small and a
lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.session import cut_lineage


def _jump(state: DataFrame) -> DataFrame:
    """One doubling round: every unfinished node jumps to its ancestor's ancestor."""
    a = state.select(
        F.col("id").alias("_a_id"), F.col("anc").alias("_a_anc"), F.col("dist").alias("_a_dist"),
        F.col("done").alias("_a_done"),
    )
    todo = state.where(~F.col("done"))
    fin = state.where(F.col("done"))
    moved = todo.join(a, todo["anc"] == a["_a_id"], "inner").select(
        "id", F.col("_a_anc").alias("anc"), (F.col("dist") + F.col("_a_dist")).alias("dist"),
        F.col("_a_done").alias("done"),
    )
    return fin.unionByName(moved)


def jump_to_terminal(state: DataFrame) -> DataFrame:
    """Pointer doubling until no node finishes in a round.

    ``state`` has ``id, anc, dist, done``: a finished node points at its
    terminal with its distance; an unfinished one at a node ``dist`` steps
    ahead. Nodes that never finish lie on, or lead into, a cycle.
    """
    state = cut_lineage(state)
    finished = state.where("done").count()
    while True:
        state = cut_lineage(_jump(state))
        now = state.where("done").count()
        if now == finished:
            break
        finished = now
    return state


def follow_parents(nodes: DataFrame, id_col: str = "uuid", parent_col: str = "parent_uuid") -> DataFrame:
    """For each node: the last node reached by following parent links, the steps taken and whether a cycle stopped it.

    A chain stops at a NULL parent, at a parent that is not a node, or at a
    node already visited. On a cycle of length L, a node on the cycle ends at
    its predecessor after L - 1 steps; a node t steps before the cycle ends at
    the predecessor of the node where it enters, after t + L - 1 steps.
    """
    ids = nodes.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    links = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("p")).where(F.col("id").isNotNull())
    known = ids.select(F.col("id").alias("_k"))
    nxt = links.join(known, links["p"] == known["_k"], "left").select(
        "id", F.when(F.col("_k").isNotNull(), F.col("p")).alias("next")
    ).dropDuplicates(["id"])
    nxt = cut_lineage(nxt)

    init = nxt.select(
        "id",
        F.coalesce(F.col("next"), F.col("id")).alias("anc"),
        F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.col("next").isNull().alias("done"),
    )
    state = jump_to_terminal(init)
    chained = state.where("done").select(
        "id", F.col("anc").alias("ultimate"), F.col("dist").alias("hops"), F.lit(False).alias("in_cycle")
    )
    cyc = state.where(~F.col("done")).select("id")
    if cyc.limit(1).count() == 0:
        return chained

    # Cycle-bound nodes (rare). Double until 2^k >= their number, so every
    # ancestor is on a cycle and every window covers a whole cycle.
    sub = nxt.join(cyc, "id", "left_semi")
    size = sub.count()
    st = sub.select("id", F.col("next").alias("anc"), F.col("id").alias("mn"))
    span = 1
    st = cut_lineage(st)
    while span < size:
        a = st.select(F.col("id").alias("_a"), F.col("anc").alias("_aa"), F.col("mn").alias("_am"))
        st = cut_lineage(
            st.join(a, st["anc"] == a["_a"]).select("id", F.col("_aa").alias("anc"), F.least("mn", "_am").alias("mn"))
        )
        span *= 2
    on_cycle = st.select(F.col("anc").alias("id")).distinct()
    cycle_min = st.join(on_cycle, "id", "left_semi").select("id", F.col("mn").alias("cycle"))
    lengths = cycle_min.groupBy("cycle").agg(F.count(F.lit(1)).alias("L"))
    cycle_nodes = cycle_min.join(lengths, "cycle")
    # Predecessor of each cycle node along the cycle.
    pred = sub.join(on_cycle, "id", "left_semi").select(F.col("next").alias("id"), F.col("id").alias("pred"))
    # Distance of every cycle-bound node to the cycle, treating cycle nodes as terminals.
    on = on_cycle.withColumn("_on", F.lit(True))
    tail = sub.join(on, "id", "left").select(
        "id",
        F.when(F.col("_on"), F.col("id")).otherwise(F.col("next")).alias("anc"),
        F.when(F.col("_on"), 0).otherwise(1).cast("long").alias("dist"),
        F.coalesce(F.col("_on"), F.lit(False)).alias("done"),
    )
    entry = jump_to_terminal(tail).select("id", F.col("anc").alias("entry"), F.col("dist").alias("t"))
    ends = cycle_nodes.join(pred, "id").select(F.col("id").alias("entry"), "pred", "L")
    looped = entry.join(ends, "entry").select(
        "id", F.col("pred").alias("ultimate"), (F.col("t") + F.col("L") - 1).alias("hops"), F.lit(True).alias("in_cycle")
    )
    return chained.unionByName(looped)


def _star(edges: DataFrame) -> DataFrame:
    """Hang every node and its neighbours on the smallest of them, in two steps that keep the components.

    First the larger neighbours of each node move to its smallest neighbour,
    then the smaller ones do. Neighbourhoods are reduced to their minimum and
    joined back, so that no node needs its neighbours in one task.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.where("a != b").unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every left node has one neighbour, which is no left node itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("left")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("left"))
    )
    counts = ends.groupBy("node").agg(F.sum("left").alias("left"), F.min("left").alias("least"))
    return counts.where("left > 1 OR (left = 1 AND least = 0)").isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``edges`` has columns ``a, b`` (undirected). The edges are rehung until each
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of a component's size, also for long chains; edges that
    are such stars from the start need none. Returns ``node, cluster``.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    stars = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _is_star_forest(stars):
        stars = cut_lineage(_star(stars))
    centres = stars.select(F.col("b").alias("node")).distinct()
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("cluster")).unionByName(
        centres.withColumn("cluster", F.col("node"))
    )
    if nodes is None:
        return found
    alone = nodes.select("node").distinct().join(found, "node", "left_anti")
    return found.unionByName(alone.withColumn("cluster", F.col("node")))
