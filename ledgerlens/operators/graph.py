"""Iterative graph jobs: parent chains, reporting closure, connected components.

Each runs a short loop of joins whose number of rounds grows with the
logarithm of the chain length (pointer jumping / path doubling), not with
the data size. Every round is materialised with a reliable checkpoint in
the session's checkpoint folder, so the plan (and recovery after a lost
executor) never depends on the whole history of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_tops(edges: DataFrame) -> DataFrame:
    """Depth and top of each node's parent chain.

    ``edges`` has columns ``node`` (unique) and ``parent``. From each node,
    follow ``parent`` while it is non-NULL and names an existing node.
    Returns ``node, level, top``: the number of steps and the last node
    reached; both NULL when the chain comes back to a node already visited.
    """
    nodes = edges.select("node", "parent")
    known = nodes.select(F.col("node").alias("parent"))
    linked = nodes.join(known, "parent", "left_semi").select("node", "parent")
    state = (nodes.join(linked.withColumnRenamed("parent", "p"), "node", "left")
             .select("node",
                     F.coalesce("p", "node").alias("anc"),
                     F.when(F.col("p").isNull(), 0).otherwise(1).alias("dist"),
                     F.col("p").isNull().alias("done")))
    state = _materialise(state)
    done_count = state.where("done").count()
    while True:
        todo = state.where(~F.col("done"))
        target = state.select(F.col("node").alias("anc"), F.col("anc").alias("t_anc"),
                              F.col("dist").alias("t_dist"), F.col("done").alias("t_done"))
        jumped = todo.join(target, "anc", "inner").select(
            "node", F.col("t_anc").alias("anc"), (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"))
        state = _materialise(state.where("done").unionByName(jumped))
        new_done = state.where("done").count()
        if new_done == done_count:
            break
        done_count = new_done
    return state.select(
        "node",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("level"),
        F.when(F.col("done"), F.col("anc")).alias("top"))


def ancestor_pairs(edges: DataFrame) -> DataFrame:
    """All (node, ancestor) pairs reachable through one or more parent links.

    ``edges`` has ``node`` and ``parent`` (both non-NULL, parent existing).
    Path doubling: each round adds paths up to twice as long, so a chain of
    depth d needs about log2(d) rounds. Output size is the number of
    reachable pairs (nodes times depth for a tree). On a cycle every node
    reaches itself; callers drop such pairs if they do not want them.
    """
    pairs = _materialise(edges.select("node", F.col("parent").alias("anc")).distinct())
    size = pairs.count()
    while True:
        step = (pairs.alias("a").join(pairs.alias("b"), F.col("a.anc") == F.col("b.node"))
                .select(F.col("a.node").alias("node"), F.col("b.anc").alias("anc")))
        pairs = _materialise(pairs.unionByName(step).distinct())
        new_size = pairs.count()
        if new_size == size:
            break
        size = new_size
    return pairs


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, labelled by smallest node.

    ``links`` has ``node`` and ``other`` (a node with ``other`` NULL is a
    node without links). Hook-and-shortcut: every node points to a parent
    no larger than itself; each round hooks the parent of each edge end to
    the smaller parent of the other end and then halves pointer paths.
    Returns ``node, component``.
    """
    sym = (links.where(F.col("other").isNotNull())
           .select("node", "other")
           .unionByName(links.where(F.col("other").isNotNull())
                        .select(F.col("other").alias("node"), F.col("node").alias("other")))
           .where(F.col("node") != F.col("other"))
           .distinct())
    sym = _materialise(sym)
    nodes = links.select("node").unionByName(
        links.where(F.col("other").isNotNull()).select(F.col("other").alias("node"))).distinct()
    first = sym.groupBy("node").agg(F.min("other").alias("m"))
    parent = (nodes.join(first, "node", "left")
              .select("node", F.least("node", F.coalesce("m", "node")).alias("p")))
    parent = _materialise(parent)
    while True:
        ends = (sym.join(parent, "node")
                .select(F.col("p").alias("pu"), F.col("other").alias("node"))
                .join(parent, "node")
                .select("pu", F.col("p").alias("pv")))
        proposals = (ends.where(F.col("pv") < F.col("pu"))
                     .groupBy(F.col("pu").alias("node")).agg(F.min("pv").alias("prop")))
        hooked = (parent.join(proposals, "node", "left")
                  .select("node", F.least("p", F.coalesce("prop", "p")).alias("p")))
        grand = hooked.select(F.col("node").alias("p"), F.col("p").alias("pp"))
        shortcut = hooked.join(grand, "p", "left").select("node", F.coalesce("pp", "p").alias("p"))
        shortcut = _materialise(shortcut)
        changed = (shortcut.alias("n").join(parent.alias("o"), "node")
                   .where(F.col("n.p") != F.col("o.p")).count())
        parent = shortcut
        if changed == 0:
            break
    return parent.select("node", F.col("p").alias("component"))
