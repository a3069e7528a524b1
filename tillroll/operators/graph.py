"""Graph analyses of co-purchase and shared-invoice links.

Connected components use the alternating large-star / small-star rounds of
Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii ("Connected
Components in MapReduce and Beyond", SoCC 2014): every round is a pair of
aggregations and joins over the edge list, the number of rounds grows with
the logarithm of the graph size, and no node's neighbourhood is ever
gathered in one place.  PageRank is power iteration over a weighted edge
list, which stays where it is: only the ranks, one row per node, move between
rounds.  Both cut the lineage every round with a reliable checkpoint in the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.insights import basket_pairs, baskets, product_pairs
from tillroll.session import stored

_FIRST_BASKETS = 16


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u < v, no loops, no repeats."""
    return (edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour-or-self."""
    d = _both_ways(edges)
    low = d.groupBy("x").agg(F.min("y").alias("_m"))
    star = d.join(low, "x").where(F.col("y") > F.col("x"))
    return _normalise(star.select(F.col("y").alias("u"), F.least("x", "_m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(edges).where(F.col("y") < F.col("x"))
    low = smaller.groupBy("x").agg(F.min("y").alias("_m"))
    spokes = smaller.join(low, "x").select(F.col("y").alias("u"), F.col("_m").alias("v"))
    hub = low.select(F.col("x").alias("u"), F.col("_m").alias("v"))
    return _normalise(spokes.unionByName(hub))


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and two order-free sums of their hashes."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
        F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component of every node on an edge: node and label (smallest node id).

    ``edges`` has columns ``u`` and ``v`` of one orderable type.
    """
    current = _normalise(edges).checkpoint()
    seen = _fingerprint(current)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    # Every component is now a star around its smallest node.
    pairs = current.select(F.col("v").alias("node"), F.col("u").alias("label")).unionByName(
        current.select(F.col("u").alias("node"), F.col("u").alias("label")))
    return pairs.groupBy("node").agg(F.min("label").alias("label"))


def component_groups(edges: DataFrame, node_name: str) -> DataFrame:
    """Every linked node with its group id (smallest member) and group size."""
    comps = connected_components(edges)
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "label").select(
        F.col("node").alias(node_name), F.col("label").alias("group_id"), "group_size")


def copurchase_groups(valid: DataFrame, min_invoices: int = 5, max_basket: int = 500) -> DataFrame:
    """Products linked by pairs bought together on at least ``min_invoices`` invoices.

    Pairs that reach this count on one in ``_FIRST_BASKETS`` invoices are links
    already.  All invoices are then searched for links between the groups that
    these make, so that the many pairs within a group are never counted.
    """
    bought = baskets(valid)

    def links(*args) -> DataFrame:
        return basket_pairs(*args).select(F.col("product_a").alias("u"), F.col("product_b").alias("v"))

    some = bought.where(F.pmod(F.xxhash64("InvoiceNo"), F.lit(_FIRST_BASKETS)) == 0)
    groups = connected_components(links(some, min_invoices, max_basket)).checkpoint()
    between = links(bought, min_invoices, max_basket, groups)
    within = groups.select(F.col("label").alias("u"), F.col("node").alias("v"))
    return component_groups(within.unionByName(between), "StockCode")


def linked_customers(valid: DataFrame) -> DataFrame:
    """Customer ids linked by appearing on one invoice, links chaining.

    Each invoice links its customers to its smallest one (a star), which
    gives the same components as linking every pair without emitting the
    pairs.
    """
    members = (valid.where(F.col("InvoiceNo").isNotNull() & F.col("CustomerID").isNotNull())
               .select("InvoiceNo", "CustomerID").distinct())
    hubs = members.groupBy("InvoiceNo").agg(F.min("CustomerID").alias("_hub"))
    edges = (members.join(hubs, "InvoiceNo").where(F.col("CustomerID") != F.col("_hub"))
             .select(F.col("_hub").alias("u"), F.col("CustomerID").alias("v")))
    return component_groups(edges, "CustomerID")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 500, check_every: int = 5) -> DataFrame:
    """Weighted PageRank of an undirected graph: node and rank (ranks sum to 1).

    ``edges`` has ``u``, ``v`` and weight ``w``.  Every node lies on an edge,
    so none is dangling.  Iterates until the total change of a round drops
    below ``tol``.  Every task gets all ranks, so use this for graphs whose nodes fit
    in memory, such as products; edges may be many more.
    """
    edges = stored(edges.select("u", "v", "w"), "edges")
    both = edges.select("u", "v", "w").unionByName(
        edges.select(F.col("v").alias("u"), F.col("u").alias("v"), "w"))
    out = both.groupBy("u").agg(F.sum("w").alias("_out"))
    flows = stored(both.join(F.broadcast(out), "u").select("u", "v", (F.col("w") / F.col("_out")).alias("share")), "flows")
    nodes = flows.select(F.col("u").alias("node")).distinct()
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in range(1, max_iter + 1):
        sent = flows.join(F.broadcast(ranks.withColumnRenamed("node", "u")), "u").select(
            F.col("v").alias("node"), (F.col("rank") * F.col("share")).alias("c"))
        new = sent.groupBy("node").agg(
            (F.lit((1 - damping) / n) + F.lit(damping) * F.sum("c")).alias("rank")).checkpoint()
        if i % check_every == 0:
            change = (new.join(ranks.withColumnRenamed("rank", "_old"), "node")
                      .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
            if change is None or change < tol:
                return new
        ranks = new
    raise RuntimeError(f"ranks did not settle in {max_iter} rounds")


def product_pagerank(valid: DataFrame, max_basket: int = 500) -> DataFrame:
    """Products ranked by centrality in the co-purchase graph (pairs on 2+ invoices)."""
    pairs = product_pairs(valid, min_invoices=2, max_basket=max_basket)
    edges = pairs.select(F.col("product_a").alias("u"), F.col("product_b").alias("v"),
                         F.col("invoices").cast("double").alias("w"))
    return pagerank(edges).select(F.col("node").alias("StockCode"), "rank")
