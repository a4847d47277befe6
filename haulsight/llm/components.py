"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.llm.corpus import GroupStats, store
from haulsight.sources.folders import scratch_folder
from haulsight.sources.tables import write_parquet


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints as `high` and `low`, dropping self-loops and duplicates."""
    endpoints = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    return endpoints.filter(F.col("high") > F.col("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = GroupStats(
        edges.groupBy("high").agg(
            F.min("low").alias("least"), F.count("*").alias("members")
        ),
        "high",
    )
    return min_neighbours.join(edges).select(F.explode(F.array("high", "low")), "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum node of its `component`, ignoring self-loops.

    Iterates until every component is a star, which takes about log(component size) iterations. Adjacency lists
    are never collected: the minimum neighbour is aggregated and joined back with skew handling for high-degree nodes.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        for iteration in count():
            # Unlike a checkpoint, writing a table also resets the planner's size estimates, which each join multiplies.
            edges = write_parquet(
                _canonicalize_edges(edges), f"{scratch_dir}/{iteration}"
            )
            endpoints = edges.select(
                F.explode(F.array("high", "low")).alias("node"), "low"
            )
            nodes = endpoints.groupBy("node").agg(
                F.min("low").alias("component"), F.count("*").alias("members")
            )
            is_unconverged = (F.col("component") < F.col("node")) & (
                F.col("members") > 1
            )
            min_neighbours = GroupStats(
                nodes, "node", unsettled=F.count_if(is_unconverged)
            )
            if not min_neighbours.measures["unsettled"]:
                return min_neighbours.table.select("node", "component")
            # Large star: connect each node's larger neighbours to the minimum of the node and its neighbours.
            large_star_edges = min_neighbours.join(
                edges.withColumnRenamed("low", "node")
            ).select("high", "component")
            edges = _small_star(store(large_star_edges.toDF("high", "low")))
