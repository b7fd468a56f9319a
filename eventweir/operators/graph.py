"""Graph algorithms implemented as iterative joins. Each runs to convergence, with no limit on path length.

Every iteration is checkpointed to shared storage, which truncates the lineage and tolerates executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr

from eventweir.operators.joins import BROADCAST_ROWS, find_hot_keys, skew_join
from eventweir.workspace import ScratchTables, create_scratch_folder, write_table


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, label each `node` with the smallest node in its `component`.

    The smallest nodes themselves are omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and path lengths halve with each iteration.
    """
    edges_df = (
        edges_df.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS lower")
        .distinct()
    )
    with ScratchTables() as scratch:
        edges_df, changed_count = scratch.measure(edges_df)
        while changed_count:
            previous_df = edges_df
            edges_df, changed_count = scratch.measure(
                _run_star_steps(previous_df), "count_if(moved)"
            )
            scratch.release(previous_df)
        return scratch.keep(edges_df).selectExpr("node", "lower AS component")


def _run_star_steps(edges_df: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(
        edges_df.selectExpr("explode(array(node, lower)) AS vertex"), ["vertex"]
    )
    # Large-star: replace each edge's lower endpoint with that endpoint's smallest neighbour.
    min_neighbours_df = _smallest_neighbours(edges_df).withColumnRenamed(
        "node", "lower"
    )
    edges_df = skew_join(
        edges_df, min_neighbours_df, ["lower"], "left", hot_keys
    ).selectExpr(
        "node", "coalesce(smallest, lower) AS lower", "smallest IS NOT NULL AS moved"
    )
    # Small-star: keep only each node's smallest lower neighbour, and connect its other lower neighbours to that one.
    edges_df = skew_join(
        edges_df, _smallest_neighbours(edges_df), ["node"], hot=hot_keys
    ).selectExpr(
        "if(lower = smallest, node, lower) AS node",
        "smallest AS lower",
        "moved OR lower != smallest AS moved",
    )
    return edges_df.groupBy("node", "lower").agg(expr("max(moved) AS moved"))


def _smallest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(expr("min(lower) AS smallest"))


def hop_distances(memberships_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Compute shortest paths by breadth-first search, treating nodes that share a hub as adjacent.

    Each hop joins only the frontier, and joins through hubs instead of enumerating node pairs. The graph is
    undirected, so a neighbour of the frontier is unvisited unless it is in the current or previous frontier.

    Args:
        memberships_df: Materialized, distinct `(node, hub)` string pairs.
        seeds_df: The distinct `node` values to start the search from.

    Returns:
        Every reachable `node`, its `hops` from the nearest seed, and `via`, its smallest predecessor on a
        shortest path.
    """
    spark = memberships_df.sparkSession
    output_path = create_scratch_folder(spark).path

    def write_frontier(nodes_df: DataFrame, hops: int) -> tuple[DataFrame, int]:
        """Write a frontier and return it with an upper bound on the number of its nodes and their hubs."""
        observation = Observation()
        nodes_df = nodes_df.observe(observation, expr("sum(degree + 1) AS reach"))
        return (
            write_table(nodes_df, f"{output_path}/hops={hops}"),
            observation.get["reach"] or 0,
        )

    with ScratchTables() as scratch:
        edges_df = _shared_memberships(memberships_df, scratch)
        hot_keys = {key: find_hot_keys(edges_df, [key]) for key in ("node", "hub")}

        def join_by_size(
            left_df: DataFrame,
            right_df: DataFrame,
            key: str,
            max_rows: int,
            how: str = "inner",
        ) -> DataFrame:
            if max_rows <= BROADCAST_ROWS:
                return left_df.join(broadcast(right_df), key, how)
            return skew_join(left_df, right_df, [key], how, hot_keys[key])

        initial_df = seeds_df.select("node").join(
            edges_df.select("node", "degree").distinct(), "node", "left"
        )
        frontier_df, size_bound = write_frontier(
            initial_df.selectExpr(
                "node", "coalesce(degree, 0) AS degree", "string(NULL) AS via"
            ),
            0,
        )
        previous_df, previous_bound, hops = frontier_df.limit(0), 0, 0
        while size_bound:
            hubs_df = (
                join_by_size(edges_df, frontier_df.select("node"), "node", size_bound)
                .groupBy("hub")
                .agg(expr("min(node) AS via"))
            )
            visited_df = frontier_df.union(previous_df).select("node")
            unvisited_df = join_by_size(
                join_by_size(edges_df, hubs_df, "hub", size_bound),
                visited_df,
                "node",
                size_bound + previous_bound,
                "left_anti",
            )
            previous_df, previous_bound, hops = frontier_df, size_bound, hops + 1
            frontier_df, size_bound = write_frontier(
                unvisited_df.groupBy("node", "degree").agg(expr("min(via) AS via")),
                hops,
            )
    return (
        spark.read.schema("node string, via string, hops int")
        .parquet(output_path)
        .select("node", "hops", "via")
    )


def _shared_memberships(memberships_df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Keep memberships in hubs with more than one node, and add `degree`, each node's count of such hubs."""
    hubs_df = memberships_df.groupBy("hub").count().where("count > 1")
    shared_df = scratch.write(
        skew_join(memberships_df.select("node", "hub"), hubs_df, ["hub"], "left_semi")
    )
    return scratch.write(
        skew_join(
            shared_df,
            shared_df.groupBy("node").agg(expr("count(*) AS degree")),
            ["node"],
        )
    )


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest of `(node, parent)` pairs.

    Uses pointer jumping, so a chain of n nodes takes log n iterations.
    """
    with ScratchTables() as scratch:
        initial_df = parents_df.selectExpr(
            "node", "parent AS root", "1 AS depth", "true AS climbing"
        )
        paths_df, unresolved_count = scratch.measure(initial_df)
        while unresolved_count:
            previous_df, ancestors_df = paths_df, paths_df.selectExpr(
                "node AS root", "struct(root, depth, climbing) AS ahead"
            )
            updated_df = skew_join(
                paths_df.where("climbing"), ancestors_df, ["root"], "left"
            ).selectExpr(
                "node",
                "coalesce(ahead.root, root) AS root",
                "depth + coalesce(ahead.depth, 0) AS depth",
                "coalesce(ahead.climbing, false) AS climbing",
            )
            paths_df, unresolved_count = scratch.measure(
                paths_df.where("NOT climbing").unionByName(updated_df),
                "count_if(climbing)",
            )
            scratch.release(previous_df)
        return scratch.keep(paths_df).drop("climbing")
