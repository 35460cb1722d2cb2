"""Walks up a manager hierarchy stored as (id, parent) rows, at any size.

A chain starts at a node and moves to its parent while the parent exists, is not
NULL and is not already on the chain.  Depth and top of every chain are found by
pointer jumping: each round replaces a node's pointer by its pointer's pointer, so
a chain of length D is resolved in about log2(D) shuffle joins instead of D.
Chains that run into a cycle are detected and resolved in the same way.  Every
round is written to the shared folder and read back, which cuts the lineage (a
lost executor recovers from the last round instead of from the start) and keeps
the optimizer's size estimates real.

Descendant counts are summed with the same doubling; no (node, ancestor) pairs are
ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, materialize_counting


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "hierarchy_round")


def _cut_counting(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    return materialize_counting(df, "hierarchy_round", condition)


def valid_parents(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``(id, nxt)``: the parent when it is another existing node, else NULL.

    A node pointing at itself ends its own chain, so it behaves as a root.
    """
    ids = nodes.select(F.col(node).alias("_pid")).distinct()
    base = nodes.select(F.col(node).alias("id"), F.col(parent).alias("_p"))
    joined = base.join(ids, base["_p"] == ids["_pid"], "left")
    nxt = F.when(F.col("_pid").isNotNull() & (F.col("_p") != F.col("id")), F.col("_p"))
    return joined.select("id", nxt.alias("nxt"))


def _jump(state: DataFrame) -> tuple[DataFrame, int]:
    """One pointer-jumping round over ``(id, anc, dist, done)``; also returns how
    many nodes are still unresolved, counted while the round is written."""
    active = state.filter(~F.col("done"))
    look = state.select(
        F.col("id").alias("_aid"), F.col("anc").alias("_anc"), F.col("dist").alias("_dist"), F.col("done").alias("_done")
    )
    stepped = active.join(look, active["anc"] == look["_aid"]).select(
        "id", F.col("_anc").alias("anc"), (F.col("dist") + F.col("_dist")).alias("dist"), F.col("_done").alias("done")
    )
    return _cut_counting(state.filter(F.col("done")).unionByName(stepped), ~F.col("done"))


def _init_state(edges: DataFrame, terminal: Column) -> tuple[DataFrame, int]:
    return _cut_counting(
        edges.select(
            "id",
            F.when(terminal, F.col("id")).otherwise(F.col("nxt")).alias("anc"),
            F.when(terminal, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
            terminal.alias("done"),
        ),
        ~F.col("done"),
    )


def _resolve(edges: DataFrame, terminal: Column) -> tuple[DataFrame, int]:
    """Jump until no node resolves any more.  Returns the state and how many nodes
    stayed unresolved (those whose chain never reaches a terminal)."""
    state, left = _init_state(edges, terminal)
    while left:
        state, now = _jump(state)
        if now == left:
            break
        left = now
    return state, left


def chain_tops(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``(id, depth, top, cycle)`` for every node.

    ``depth`` is the number of moves of the chain, ``top`` its last node; ``cycle``
    is true for nodes whose chain ends by running into a cycle of length >= 2.
    """
    edges = valid_parents(nodes, node, parent)
    state, unresolved = _resolve(edges, F.col("nxt").isNull())
    done = state.filter(F.col("done")).select(
        "id", F.col("dist").cast("int").alias("depth"), F.col("anc").alias("top"), F.lit(False).alias("cycle")
    )
    if unresolved == 0:
        return done
    return done.unionByName(_cycle_chains(edges, state.filter(~F.col("done")), unresolved))


def _cycle_chains(edges: DataFrame, pending: DataFrame, n_pending: int) -> DataFrame:
    """Resolve nodes whose chain enters a cycle (of length >= 2).

    After n_pending or more moves every such chain is on its cycle, so the distinct
    far pointers are exactly the cycle nodes.  A cycle is named by its smallest id
    (a minimum over a window that doubles each round).  For a cycle of k nodes the
    chain from a cycle node c goes round once and stops at c's predecessor after
    k - 1 moves; a node d moves before its first cycle node c adds d moves.
    """
    sub = edges.join(pending.select("id"), "id")  # the pending nodes; closed under nxt
    state = pending
    steps = 1
    while steps < n_pending:  # pointers of pending nodes are now 2^rounds ahead
        state, _ = _jump(state.withColumn("done", F.lit(False)))
        steps *= 2
    cycle_ids = state.select(F.col("anc").alias("id")).distinct()
    cyc = sub.join(cycle_ids, "id").select("id", "nxt").transform(_cut)
    lab = _label_cycles(cyc)
    sizes = lab.groupBy("mn").agg(F.count(F.lit(1)).alias("k"))
    pred = cyc.select(F.col("nxt").alias("cid"), F.col("id").alias("pred"))
    info = (
        lab.select(F.col("id").alias("cid"), "mn")
        .join(sizes, "mn")
        .join(pred, "cid")
        .select("cid", "k", "pred")
    )
    is_cycle = sub.join(cyc.select(F.col("id").alias("_c")), sub["id"] == F.col("_c"), "left")
    entry_state, _ = _resolve(
        is_cycle.select("id", "nxt", F.col("_c").isNotNull().alias("_is_c")), F.col("_is_c")
    )
    return entry_state.join(info, entry_state["anc"] == info["cid"]).select(
        "id",
        (F.col("dist") + F.col("k") - 1).cast("int").alias("depth"),
        F.col("pred").alias("top"),
        F.lit(True).alias("cycle"),
    )


def subtree_counts(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``(id, n_direct, n_total)`` for every node that is the parent of another node.

    ``n_direct`` counts the other nodes naming it as parent; ``n_total`` counts the
    other nodes whose chain passes through it.

    Descendant counts use the same doubling as the chain walk.  With ``anc_j(z)`` the
    2^j-th ancestor of z and ``D_j(y)`` the number of nodes having y among their
    first 2^j ancestors, ``D_{j+1}(y) = D_j(y) + sum of D_j(z) over z with
    anc_j(z) = y``.  Each round is one aggregation and one join, so a hierarchy of
    depth D needs about log2(D) rounds and every node is touched once per round.
    The count of nodes whose pointer is still set falls every round unless some
    chains run into a cycle; only then are cycles located, their nodes treated as
    chain ends, and the counts redone, each cycle node adding its cycle and
    everything that drains into it.
    """
    edges = valid_parents(nodes, node, parent)
    total = _descendants(edges)
    cyc_ids = None
    if total is None:
        edges = edges.transform(_cut)
        state, unresolved = _resolve(edges, F.col("nxt").isNull())
        tops = state.filter(F.col("done")).select("id", F.col("anc").alias("top"), F.lit(False).alias("cycle"))
        tops = tops.unionByName(
            _cycle_chains(edges, state.filter(~F.col("done")), unresolved).select("id", "top", "cycle")
        )
        cyc_ids = _cycle_members(edges, tops).transform(_cut)
        flag = cyc_ids.select(F.col("id").alias("_c"))
        forest = edges.join(flag, edges["id"] == flag["_c"], "left").select(
            "id", F.when(F.col("_c").isNull(), F.col("nxt")).alias("nxt")
        )
        total = _descendants(forest)
        with_below = cyc_ids.join(total, "id").select("id", "mn", F.col("n_total").alias("_b"))
        per_cycle = with_below.groupBy("mn").agg(F.sum("_b").alias("_below"), F.count(F.lit(1)).alias("_k"))
        cyc_total = cyc_ids.join(per_cycle, "mn").select("id", (F.col("_k") - 1 + F.col("_below")).alias("n_total"))
        total = total.join(cyc_ids.select("id"), "id", "left_anti").unionByName(cyc_total)
    direct = (
        nodes.filter(F.col(parent).isNotNull() & (F.col(parent) != F.col(node)))
        .groupBy(F.col(parent).alias("id"))
        .agg(F.count(F.lit(1)).alias("n_direct"))
        .join(edges.select("id"), "id")
    )
    return direct.join(total, "id").select("id", "n_direct", "n_total")


def _descendants(forest: DataFrame) -> DataFrame | None:
    """``(id, n_total)`` by doubling over ``(id, nxt)``, or None when some chain never
    ends (the graph has a cycle)."""
    children = forest.filter(F.col("nxt").isNotNull()).groupBy(F.col("nxt").alias("id")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    acc, pending = _cut_counting(
        forest.join(children, "id", "left").select(
            "id", F.col("nxt").alias("anc"), F.coalesce("_c", F.lit(0)).alias("d")
        ),
        F.col("anc").isNotNull(),
    )
    while pending:
        add = acc.filter(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("id")).agg(F.sum("d").alias("_add"))
        up = acc.select(F.col("id").alias("_a"), F.col("anc").alias("_aa"))
        acc, now = _cut_counting(
            acc.join(add, "id", "left")
            .join(up, acc["anc"] == up["_a"], "left")
            .select("id", F.col("_aa").alias("anc"), (F.col("d") + F.coalesce("_add", F.lit(0))).alias("d")),
            F.col("anc").isNotNull(),
        )
        if now == pending:
            return None
        pending = now
    return acc.select("id", F.col("d").alias("n_total"))


def _cycle_members(edges: DataFrame, tops: DataFrame) -> DataFrame | None:
    """``(id, mn)`` of nodes lying on a cycle, ``mn`` naming the cycle, or None."""
    cyc_nodes = tops.filter("cycle")
    if cyc_nodes.limit(1).count() == 0:
        return None
    # A node lies on its cycle exactly when its chain's top is its own predecessor,
    # i.e. the top names it as parent.
    with_top_parent = cyc_nodes.join(edges.select(F.col("id").alias("top"), F.col("nxt").alias("_tn")), "top")
    members = with_top_parent.filter(F.col("_tn") == F.col("id")).select("id")
    return _label_cycles(members.join(edges, "id").select("id", "nxt")).select("id", "mn")


def _label_cycles(cyc: DataFrame) -> DataFrame:
    """``(id, mn)`` for cycle nodes ``(id, nxt)``: ``mn`` is the smallest id on the
    node's cycle, found with a minimum over a window that doubles each round."""
    n = cyc.count()
    lab = cyc.select("id", F.col("nxt").alias("anc"), F.least("id", "nxt").alias("mn")).transform(_cut)
    span = 1
    while span < n:
        look = lab.select(F.col("id").alias("_i"), F.col("anc").alias("_a"), F.col("mn").alias("_m"))
        lab = lab.join(look, lab["anc"] == look["_i"]).select(
            "id", F.col("_a").alias("anc"), F.least("mn", "_m").alias("mn")
        ).transform(_cut)
        span *= 2
    return lab.select("id", "mn")
