"""Graphs between companies: looked at together, and filing together.

Iterative algorithms run as a loop of DataFrame joins and aggregates, with
results checkpointed into the shared checkpoint folder at fixed intervals, so
plans stay short and a lost executor recomputes at most one interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingscope.session import checkpoint_dir


def _baskets(base_table: DataFrame) -> DataFrame:
    """(access_date, ciks): the companies that one client asked for on one day, sorted.

    Because the cleaning rule keeps only client-days with fewer than 50 lines, a
    basket holds at most 49 companies: that bound is what makes pairing within a
    basket safe.
    """
    return (base_table.groupBy("ip_address", "access_date").agg(F.sort_array(F.collect_set("cik")).alias("ciks"))
            .select("access_date", "ciks"))


def _pairs(baskets: DataFrame) -> DataFrame:
    """(cik_a < cik_b, client_days): dated baskets that hold both companies."""
    later = F.slice("ciks", F.col("place") + 2, F.size("ciks"))
    return (baskets.where(F.col("access_date").isNotNull())
            .select("ciks", F.posexplode("ciks").alias("place", "cik_a"))
            .select("cik_a", F.explode(later).alias("cik_b"))
            .groupBy("cik_a", "cik_b").agg(F.count(F.lit(1)).alias("client_days")))


def co_requested_pairs(base_table: DataFrame) -> DataFrame:
    """(cik_a < cik_b, client_days): client-days that asked for both companies."""
    return _pairs(_baskets(base_table))


def co_requested_companies(base_table: DataFrame, min_client_days: int = 3) -> DataFrame:
    """Pairs of companies looked at by the same client on the same day,
    in at least ``min_client_days`` client-days."""
    return co_requested_pairs(base_table).where(F.col("client_days") >= min_client_days)


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Score vectors up to this many nodes (16 bytes a row) are broadcast to the
# tasks holding the links; larger graphs join by shuffle.
BROADCAST_NODE_LIMIT = 2_000_000


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-12, max_rounds: int = 500) -> DataFrame:
    """Weighted PageRank over an undirected graph, solved to its fixed point.

    ``nodes(node)`` and ``edges(a, b, w)`` with each undirected edge listed
    once.  Nodes without edges spread their score evenly over all nodes.

    Because that spread is uniform, like the random jump, the scores are
    proportional to the solution of x = (1 - d) / N + d * P'x, where P' drops
    the nodes without edges; one sum normalises x at the end.  As edges have no
    direction, this system is symmetric once nodes are weighted by the inverse
    of their edges' total weight, so conjugate gradients solve it: each round
    passes over the links once, as a plain PageRank round does, but far fewer
    rounds are needed.  Ends when one plain round would change x by less than
    ``tolerance`` in all; it raises rather than return an unconverged result.
    """
    nodes = _checkpoint(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("score"))
    edges = _checkpoint(edges.select("a", "b", "w"))
    directed = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    small = n <= BROADCAST_NODE_LIMIT

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    totals = _checkpoint(directed.groupBy("a").agg(F.sum("w").cast("double").alias("total")))
    # The links into a node lie together, so that a round adds them up where they are.
    links = _checkpoint(directed.join(side(totals), "a").select("a", "b", (F.col("w") / F.col("total")).alias("p"))
                        .repartition("b"))

    def passed_on(state: DataFrame, column: str) -> DataFrame:
        """``state`` with ``received``: what each node gets of its neighbours' ``column``."""
        sent = (links.join(side(state.select(F.col("node").alias("a"), F.col(column).alias("__sent"))), "a")
                .groupBy(F.col("b").alias("node")).agg(F.sum(F.col("p") * F.col("__sent")).alias("received")))
        return state.join(sent, "node")

    jump = (1 - damping) / n
    start = totals.select(F.col("a").alias("node"), "total", F.lit(1.0 / n).alias("x"))
    rest = F.lit(jump) + damping * F.col("received") - F.col("x")
    state = passed_on(start, "x").select("node", "total", "x", rest.alias("rest"), rest.alias("way"))
    for _ in range(max_rounds):
        moved = _checkpoint(passed_on(state, "way").select(
            "node", "total", "x", "rest", "way", (F.col("way") - damping * F.col("received")).alias("drop")))

        def product(a: str, b: str):
            return F.coalesce(F.sum(F.col(a) * F.col(b) / F.col("total")), F.lit(0.0))

        left, rest_rest, way_drop, rest_drop, drop_drop = moved.agg(
            F.coalesce(F.sum(F.abs("rest")), F.lit(0.0)), product("rest", "rest"), product("way", "drop"),
            product("rest", "drop"), product("drop", "drop")).first()
        if left < tolerance:
            x = moved.select("node", "x").unionByName(
                nodes.join(totals, nodes["node"] == totals["a"], "left_anti").select("node", F.lit(jump).alias("x")))
            total = x.agg(F.sum("x")).first()[0]
            return x.select("node", (F.col("x") / F.lit(total)).alias("score"))
        step = rest_rest / way_drop
        turn = max(rest_rest - 2 * step * rest_drop + step * step * drop_drop, 0.0) / rest_rest
        rest = F.col("rest") - step * F.col("drop")
        state = moved.select("node", "total", (F.col("x") + step * F.col("way")).alias("x"), rest.alias("rest"),
                             (rest + turn * F.col("way")).alias("way"))
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")


def company_coaccess_rank(base_table: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of companies in the graph of companies looked at together.

    Nodes are all companies in ``base_table``; an edge's weight is the number
    of client-day baskets holding both ends.  The requests are read once.
    """
    baskets = _checkpoint(_baskets(base_table))
    nodes = baskets.select(F.explode("ciks").alias("node"))
    edges = _pairs(baskets).select(
        F.col("cik_a").alias("a"), F.col("cik_b").alias("b"), F.col("client_days").alias("w"))
    return pagerank(nodes, edges, damping).select(F.col("node").alias("cik"), "score")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes(node)``, ``edges(a, b)`` undirected.  Minimum labels spread along
    edges and, each round, jump along label chains (a node takes its label's
    label), which shortens long paths quickly.  Runs until no label changes.
    """
    directed = (edges.select("a", "b")
                .unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                .where(F.col("a") != F.col("b")).distinct())
    directed = _checkpoint(directed)
    labels = _checkpoint(nodes.select("node", F.col("node").alias("label")).distinct())
    while True:
        spread = (directed.join(labels.select(F.col("node").alias("a"), "label"), "a")
                  .groupBy(F.col("b").alias("node")).agg(F.min("label").alias("__in")))
        step = (labels.join(spread, "node", "left")
                .select("node", F.least("label", F.coalesce("__in", "label")).alias("label"),
                        F.col("label").alias("__old")))
        jumped = (step.join(step.select(F.col("node").alias("__l"), F.col("label").alias("__ll")),
                            F.col("label") == F.col("__l"), "left")
                  .select("node", F.least("label", F.coalesce("__ll", "label")).alias("label"),
                          "__old"))
        jumped = _checkpoint(jumped)
        changed = jumped.where(F.col("label") != F.col("__old")).limit(1).count()
        labels = jumped.drop("__old")
        if not changed:
            return labels


def co_filer_groups(company: DataFrame, filing: DataFrame) -> DataFrame:
    """Groups of companies linked, directly or through others, by filing under
    a shared accession: ``cik, group_id`` (smallest cik) and ``group_size``.

    Each accession links its filers to its smallest filer (a star, not all
    pairs), which keeps the edge count linear in the filing rows.
    """
    hub = filing.groupBy("accession").agg(F.min("cik").alias("__hub"))
    edges = (filing.join(hub, "accession").where(F.col("cik") != F.col("__hub"))
             .select(F.col("cik").alias("a"), F.col("__hub").alias("b")).distinct())
    nodes = company.select(F.col("cik").alias("node"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("cik"), F.col("label").alias("group_id"), "group_size")
