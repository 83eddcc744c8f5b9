"""Graph reachability over edge DataFrames, in a logarithmic number of passes.

Each pass is materialized to shared storage to truncate the query plan and survive executor loss.
"""

from pyspark.sql import DataFrame

from mastermill.functions.sql import columns
from mastermill.operators.salting import find_hot_keys, join_salted
from mastermill.sources.scratch import materialize, temporary_folder

JUMPS_PER_PASS = 4


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Follow ``node`` -> ``target`` edges, at most one per node, to each chain's terminal node.

    Returns ``node``, ``last`` (the first node with no outgoing edge) and ``hops``, excluding nodes
    whose chain leads to a cycle. Each pointer-jumping pass multiplies the distance covered.
    Iteration stops when a pass resolves no chains: if any could still terminate, the one closest
    to its terminal node would have done so in that pass.
    """
    chains_df = edges_df.selectExpr("node", "target", "1L AS hops", "false AS ended")
    with temporary_folder(edges_df.sparkSession) as scratch_dir:
        prev_unresolved_count = None
        while True:
            chains_df = materialize(_jump_pointers(chains_df), scratch_dir)
            unresolved_count = chains_df.filter("NOT ended").count()
            if unresolved_count in (0, prev_unresolved_count):
                break
            prev_unresolved_count = unresolved_count
        return materialize(
            chains_df.filter("ended").selectExpr("node", "target AS last", "hops")
        )


def connected_components(
    edges_df: DataFrame, parent_dir: str | None = None
) -> DataFrame:
    """Find the connected components of a graph with undirected (``node``, ``other``) edges.

    Returns ``node`` and ``root`` (the smallest node in its component) for every non-root node.
    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). It needs only neighbourhood minima, never full
    adjacency lists, and salts the edges of high-degree nodes. The result is written under
    ``parent_dir``, if given.
    """
    directed_df = edges_df.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    with temporary_folder(edges_df.sparkSession) as scratch_dir:
        directed_df = materialize(directed_df.distinct(), scratch_dir)
        while not _is_star_forest(directed_df):
            hot_keys_df = find_hot_keys(directed_df.groupBy("node").count(), "node")
            directed_df = materialize(
                _small_star(_large_star(directed_df), hot_keys_df), scratch_dir
            )
        return materialize(directed_df, parent_dir)


def _jump_pointers(chains_df: DataFrame) -> DataFrame:
    """Extend each unresolved chain by its target's chain, ``JUMPS_PER_PASS`` times."""
    successors_df = chains_df.selectExpr(
        "node AS target", "struct(target, hops, ended) AS onward"
    )
    extended_df = chains_df.filter("NOT ended")
    for _ in range(JUMPS_PER_PASS):
        extended_df = extended_df.join(successors_df, "target", "left").selectExpr(
            "node",
            "IF(onward IS NULL, target, onward.target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
    return chains_df.filter("ended").unionByName(extended_df)


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(*columns(smallest="min(root)"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return join_salted(
        edges_df, min_neighbours_df, "root", "node", how="left"
    ).selectExpr("node", "coalesce(smallest, root) AS root", "root AS former_root")


def _small_star(edges_df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        join_salted(
            edges_df, _get_min_neighbours(edges_df), "node", "former_root", hot_keys_df
        )
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    return (
        edges_df.selectExpr("stack(2, node, 1, root, 0) AS (member, outgoing)")
        .groupBy("member")
        .agg(*columns(outgoing="sum(outgoing)", links="count(*)"))
        .filter("outgoing > 0 AND links > 1")
        .isEmpty()
    )
