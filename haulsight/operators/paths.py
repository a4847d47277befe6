"""Multi-source shortest paths computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.operators.joins import Lookup, salted_join
from haulsight.runtime import checkpoint_and_measure


def _with_next_edges(paths: DataFrame, edges: Lookup) -> DataFrame:
    """Join `paths` to their outgoing edges. Hub nodes skew both sides, so a shuffle join must be salted."""
    return (
        edges.join(paths, "inner")
        if edges.fits_broadcast
        else salted_join(paths, edges.table, edges.keys)
    )


def shortest_paths(
    sources: DataFrame, edges: DataFrame, with_route: bool = False
) -> DataFrame:
    """Return the shortest path's `length`, `legs` and optional `route` for each `source` and reachable `node`.

    `edges` holds directed edges as `node`, `next_node` and a non-negative `step` weight. Ties on length are
    broken by the fewest legs, so paths contain no cycles.

    Runs Bellman-Ford for all sources at once. Each iteration extends only the paths improved by the previous
    one and keeps one path per source and node, until convergence. There is no limit on the number of legs.
    """
    edge_lookup = Lookup(edges, ["node"])
    route_cols = ["route"] if with_route else []
    path_cols = ["length", "legs", "settled", *route_cols]
    paths = sources.select(
        "source",
        F.col("source").alias("node"),
        F.lit(0).cast(edges.schema["step"].dataType).alias("length"),
        F.lit(0).alias("legs"),
        F.lit(False).alias("settled"),
        *(F.array("source").alias(name) for name in route_cols),
    )
    while True:
        extended_paths = _with_next_edges(
            paths.filter(~F.col("settled")), edge_lookup
        ).select(
            "source",
            "next_node",
            F.col("length") + F.col("step"),
            F.col("legs") + 1,
            "settled",
            *(F.array_append(name, F.col("next_node")) for name in route_cols),
        )
        candidates = paths.withColumn("settled", F.lit(True)).union(extended_paths)
        best_paths = candidates.groupBy("source", "node").agg(
            F.min(F.struct(*path_cols)).alias("best")
        )
        paths, metrics = checkpoint_and_measure(
            best_paths.select("source", "node", "best.*"),
            improved=F.count_if(~F.col("settled")),
        )
        if not metrics["improved"]:
            return paths.drop("settled")
