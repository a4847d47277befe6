"""Partition MinHash LSH buckets into tiles of bounded size, regardless of bucket size.

A bucket's *lead* component is the one with the highest centrality, and its other nodes are the *rest*. Both are
split into blocks, and a *tile* is a pair of blocks whose nodes are compared in one task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.batches import map_batches
from haulsight.llm.corpus import GroupStats, store, with_group_stats
from haulsight.llm.minhash import SIGNATURE_DTYPE, MinHash

# Target block size in shingles. Each node adds a fixed overhead of `NODE_WEIGHT` to its shingle count.
BLOCK_WEIGHT = 500_000
NODE_WEIGHT = 1_000
# A bucket with at least this many rest blocks is *large*: pruning them is cheaper than comparing all block pairs.
LARGE_BUCKET_BLOCKS = 5

TILE_KEYS = ("bucket", "band", "low_block", "high_block")


def bucket_members(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return the nodes that share `buckets` with other nodes. `centrality` is the total size of those buckets."""
    band_bytes = method.band_width() * SIGNATURE_DTYPE.itemsize
    bands = range(method.hashes // method.band_width())
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in bands
    ]
    memberships = nodes.select(
        "node",
        "n_shingles",
        F.posexplode(F.array(*band_hashes)).alias("band", "bucket"),
    )
    return (
        with_group_stats(memberships, ["bucket"], min_members=2)
        .groupBy("node", "n_shingles")
        .agg(
            F.sum("members").alias("centrality"),
            F.collect_list(F.struct("bucket", "band")).alias("buckets"),
        )
    )


def _with_block(memberships: DataFrame) -> DataFrame:
    """Assign each node to a `block` by hash. Lead blocks are numbered down from -1, and rest blocks up from 0."""
    is_lead = F.col("component") == F.col("leader")
    node_hash = F.xxhash64("node")
    block = F.when(is_lead, -1 - F.pmod(node_hash, "lead_blocks")).otherwise(
        F.pmod(node_hash, "rest_blocks")
    )
    return memberships.withColumn("block", block)


def _replicate_to_tiles(
    memberships: DataFrame, rest_paired_blocks: Column
) -> DataFrame:
    """Replicate each node to every tile that contains its block.

    Lead blocks are paired with all rest blocks, and rest blocks with those in `rest_paired_blocks`.
    """
    paired_blocks = F.when(
        F.col("block") < 0, F.sequence(F.lit(0), F.col("rest_blocks") - 1)
    ).otherwise(rest_paired_blocks)
    low = F.least("block", "other").alias("low_block")
    high = F.greatest("block", "other").alias("high_block")
    return memberships.withColumn("other", F.explode(paired_blocks)).select(
        "bucket", "band", "node", "component", "block", low, high
    )


def _find_unmatchable_nodes(texts: DataFrame, method: MinHash) -> DataFrame:
    """Return the nodes that share too few shingles with other components in `texts` to reach the similarity threshold."""

    def shingle_batch(batch: pa.RecordBatch) -> Sequence:
        shingle_arrays = [
            method.shingles(text).view(np.int64) for text in batch["text"].to_pylist()
        ]
        return batch["node"], batch["component"], shingle_arrays

    shingle_sets = store(
        map_batches(
            texts, shingle_batch, "node long, component long, shingles array<long>"
        )
    )
    shingles = shingle_sets.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("members"),
        (F.min("component") < F.max("component")).alias("is_shared"),
    )
    by_node = (
        GroupStats(shingle_stats.filter("is_shared"), "shingle")
        .join(shingles, "left")
        .groupBy("node")
    )
    can_match = 100 * F.count("is_shared") >= method.percent * F.count("*")
    return (
        by_node.agg(can_match.alias("may_link"))
        .filter(~F.col("may_link"))
        .select("node")
    )


class BlockLayout:
    """The block layout of the buckets in `members` with at least `min_members` nodes and more than one `component`.

    `crowd` is the total number of rest blocks across all large buckets.
    """

    def __init__(self, members: DataFrame, block_weight: int, min_members: int = 2):
        self.members = members
        weight = (F.col("n_shingles") + NODE_WEIGHT).alias("weight")
        self._places = members.select(
            "node", "component", "centrality", weight, F.inline("buckets")
        )
        component_stats = self._places.groupBy("bucket", "component").agg(
            F.sum(F.col("centrality").cast("double")).alias("centrality"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("members"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.max(F.struct("centrality", "component", "weight", "members")).alias(
                "lead"
            ),
            F.sum("weight").alias("weight"),
            F.sum("members").alias("members"),
        )
        block_counts = bucket_stats.filter(
            (F.col("members") > F.col("lead.members"))
            & (F.col("members") >= min_members)
        ).select(
            "bucket",
            "members",
            F.col("lead.component").alias("leader"),
            F.least(F.ceil(F.col("lead.weight") / block_weight), "lead.members").alias(
                "lead_blocks"
            ),
            F.ceil((F.col("weight") - F.col("lead.weight")) / block_weight).alias(
                "rest_blocks"
            ),
        )
        self._buckets = GroupStats(
            block_counts,
            "bucket",
            crowd=F.sum(F.when(self._is_crowded(), F.col("rest_blocks"))),
        )
        self.crowd = self._buckets.measures["crowd"] or 0

    @staticmethod
    def _is_crowded() -> Column:
        return F.col("rest_blocks") >= LARGE_BUCKET_BLOCKS

    def _crowded_places(self) -> DataFrame:
        return GroupStats(
            self._buckets.table.filter(self._is_crowded()), "bucket"
        ).join(self._places)

    def first_tiles(self, only_crowded: bool = False) -> DataFrame:
        """Return tiles that pair each bucket's rest blocks with one lead block. The tile count grows linearly."""
        memberships = _with_block(
            self._crowded_places() if only_crowded else self._buckets.join(self._places)
        )
        return _replicate_to_tiles(
            memberships.filter(F.col("block") >= -1), F.array(F.lit(-1))
        )

    def all_tiles(self) -> DataFrame:
        """Return tiles that cover every node pair in a bucket, except pairs within the lead component."""
        memberships = _with_block(self._buckets.join(self._places))
        return _replicate_to_tiles(
            memberships, F.sequence(-F.col("lead_blocks"), F.col("rest_blocks") - 1)
        )

    def thinned(self, texts: DataFrame, method: MinHash) -> DataFrame:
        """Return the members after pruning nodes from large buckets in which they cannot form a new edge.

        Boilerplate shared by many documents fills buckets with otherwise dissimilar texts. Counting their
        shingles takes linear time and prunes nearly all of them, with no false negatives.
        """
        by_node = self._crowded_places().groupBy("node", "component")
        large_bucket_nodes = store(
            by_node.agg(F.collect_list(F.struct("bucket", "band")).alias("crowded"))
        )
        unmatchable = large_bucket_nodes.join(
            _find_unmatchable_nodes(
                large_bucket_nodes.drop("crowded").join(texts, "node"), method
            ),
            "node",
        )
        flagged_members = self.members.join(
            unmatchable.select("node", "crowded"), "node", "left"
        )
        remaining_buckets = F.coalesce(F.array_except("buckets", "crowded"), "buckets")
        return store(
            flagged_members.withColumn("buckets", remaining_buckets).drop("crowded")
        )
