"""Near-duplicate document detection using MinHash LSH.

Documents with identical shingle sets collapse into one *node*. Nodes whose signatures match on a whole band share
a *bucket*. A pair in a bucket gets an edge if it passes the signature check and then the exact Jaccard check.

A bucket's pairs are never materialized. Each bucket is split into *tiles* of bounded size, and a tile emits only
edges that connect two components.

1. Compare each node with the most central node of its buckets, which connects most groups in linear time.
2. If buckets remain oversized, prune the nodes that provably have no edge in them. Compare the rest with one
   block of the dominant component, and repeat as long as each pass halves the backlog (`BlockLayout.crowd`).
3. Compare any node still outside a bucket's dominant component with all nodes in the bucket, so no edge is missed.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from haulsight.llm.batches import map_batches, map_groups
from haulsight.llm.buckets import BLOCK_WEIGHT, TILE_KEYS, BlockLayout, bucket_members
from haulsight.llm.components import connected_components
from haulsight.llm.corpus import (
    DOC_KEY_SCHEMA,
    GroupStats,
    annotate,
    doc_key,
    select_distinct_docs,
    store,
    materialize_lookup,
    text_bytes,
    with_group_stats,
)
from haulsight.llm.minhash import SIGNATURE_DTYPE, MinHash, signature

_CANDIDATE_SCHEMA = "bucket long, band int, low_block long, high_block long, node long, component long, partners array<long>"


def _min_doc_by_id(doc_col: str) -> Column:
    """Aggregate to the document with the smallest id, with null ids last."""
    return F.min_by(doc_col, F.struct(F.isnull(f"{doc_col}.id"), doc_col))


def _compute_signatures(texts: DataFrame, method: MinHash) -> DataFrame:
    hash_functions = method.hash_functions()

    def sketch_batch(batch: pa.RecordBatch) -> Sequence:
        shingle_sets = map(method.shingles, batch["text"].to_pylist())
        sketches = [
            (len(hashes), xxh3_128_digest(hashes), signature(hashes, hash_functions))
            for hashes in shingle_sets
        ]
        return batch["doc"], *zip(*sketches)

    return map_batches(
        texts,
        sketch_batch,
        f"{DOC_KEY_SCHEMA}, n_shingles long, set_digest binary, signature binary",
    )


def _verify_signatures(
    tile: list[dict], band_width: int, min_agreement: int
) -> Iterator[tuple]:
    """Yield the nodes of pairs that pass the signature check. One node of each pair lists the other in `partners`.

    Pairs that match on an earlier band are skipped, since that band's bucket handles them.
    """
    low, high = (
        [row for row in tile if row["block"] == row[block_col]]
        for block_col in ("low_block", "high_block")
    )
    smaller, larger = sorted((low, high), key=len)
    if not smaller or len(tile) == 1:
        return
    tile_key = bucket, band, low_block, high_block = [
        tile[0][name] for name in TILE_KEYS
    ]
    signatures = np.frombuffer(
        b"".join(row["signature"] for row in larger), SIGNATURE_DTYPE
    ).reshape(len(larger), -1)
    nodes, components = (
        np.array([row[name] for row in larger]) for name in ("node", "component")
    )
    partners = {}
    is_partner = np.zeros(len(larger), bool)
    for index, row in enumerate(smaller):
        stop = index if low_block == high_block else len(larger)
        matches = signatures[:stop] == np.frombuffer(row["signature"], SIGNATURE_DTYPE)
        hits = np.flatnonzero(
            (matches.sum(axis=1) >= min_agreement)
            & (components[:stop] != row["component"])
        )
        in_prior_band = (
            matches[hits, : band * band_width]
            .reshape(len(hits), band, band_width)
            .all(axis=2)
            .any(axis=1)
        )
        if len(hits := hits[~in_prior_band]):
            partners[row["node"]], is_partner[hits] = nodes[hits], True
    candidate_nodes = partners.keys() | set(nodes[is_partner].tolist())
    for row in tile:
        if row["node"] in candidate_nodes:
            yield *tile_key, row["node"], row["component"], partners.get(
                row["node"], nodes[:0]
            )


def _verify_candidate_pairs(
    tile: list[dict], method: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield edges between components for pairs that pass the exact Jaccard check and are not already connected."""
    shingle_sets = {row["node"]: method.shingles(row["text"]) for row in tile}
    component_by_node = {row["node"]: row["component"] for row in tile}
    parents = {component: component for component in component_by_node.values()}

    def find_root(node: int) -> int:
        component = component_by_node[node]
        while parents[component] != component:
            parents[component] = component = parents[parents[component]]
        return component

    for row in tile:
        for partner in row["partners"]:
            node_root = find_root(row["node"])
            partner_root = find_root(partner)
            if node_root != partner_root and method.are_similar(
                shingle_sets[row["node"]], shingle_sets[partner]
            ):
                parents[partner_root] = node_root
                yield node_root, partner_root


def _find_duplicate_components(
    texts: DataFrame, nodes: DataFrame, method: MinHash, block_weight: int
) -> DataFrame:
    """Return the connected `component` of each `node` that has a near duplicate."""
    members = store(bucket_members(nodes, method))
    node_lookup = materialize_lookup(
        nodes.join(members, "node", "left_semi").select("doc", "node", "signature"),
        "doc",
    )
    signatures = node_lookup.table.drop("doc")
    node_texts = store(
        node_lookup.join(texts, "inner", skewed=False)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    verify = partial(
        _verify_signatures,
        band_width=method.band_width(),
        min_agreement=method.min_agreement(),
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = map_groups(
            tiles.join(signatures, "node"), TILE_KEYS, verify, _CANDIDATE_SCHEMA
        ).join(node_texts, "node")
        return map_groups(
            candidates,
            TILE_KEYS,
            partial(_verify_candidate_pairs, method=method),
            "node long, component long",
        )

    def assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
        joined = df.drop("component").join(components, "node", "left")
        return store(joined.withColumn("component", F.coalesce("component", "node")))

    layout = BlockLayout(members.withColumn("component", F.col("node")), block_weight)
    components = connected_components(find_edges(layout.first_tiles()))
    # Skip two-node buckets, since their only pair has already been compared.
    layout = BlockLayout(
        assign_components(members, components), block_weight, min_members=3
    )
    prev_backlog = inf
    if layout.crowd:
        layout = BlockLayout(layout.thinned(node_texts, method), block_weight)
    while 0 < layout.crowd <= prev_backlog / 2:
        components = connected_components(
            components.union(find_edges(layout.first_tiles(only_crowded=True)))
        )
        layout, prev_backlog = (
            BlockLayout(assign_components(layout.members, components), block_weight),
            layout.crowd,
        )
    return connected_components(components.union(find_edges(layout.all_tiles())))


def _group_near_duplicates(
    docs: DataFrame, method: MinHash, block_weight: int
) -> DataFrame:
    """Return each distinct `doc` with its `n_shingles` and its group's canonical document (`keeper`)."""
    texts = docs.select(doc_key(), text_bytes())
    sketches = store(_compute_signatures(texts, method))
    has_words = F.col("n_shingles") > 0
    by_shingle_set = sketches.filter(has_words).groupBy("set_digest", "n_shingles")
    shingle_sets = by_shingle_set.agg(
        _min_doc_by_id("doc").alias("doc"),
        F.first("signature").alias("signature"),
        F.count("*").alias("rows"),
    )
    nodes = store(shingle_sets.withColumn("node", F.monotonically_increasing_id()))

    clustered = nodes.join(
        _find_duplicate_components(texts, nodes, method, block_weight), "node", "left"
    )
    clustered = store(
        clustered.select(
            "set_digest",
            "doc",
            "rows",
            F.coalesce("component", "node").alias("component"),
        )
    )
    with_canonical = with_group_stats(
        clustered, ["component"], _min_doc_by_id("doc").alias("keeper")
    )
    by_digest = GroupStats(
        with_canonical.select("set_digest", "keeper", F.col("rows").alias("members")),
        "set_digest",
    )
    grouped = by_digest.join(sketches.filter(has_words)).select(
        "doc", "n_shingles", "keeper"
    )
    return grouped.union(
        sketches.filter(~has_words).select("doc", "n_shingles", "doc")
    ).distinct()


def mark_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` (true for that id).

    Texts that are null or contain no words have no shingles and match nothing. Duplicate rows get the same
    result, so rows that tie for the smallest id are all marked as kept. Null ids sort last.
    """
    groups = _group_near_duplicates(docs, method, block_weight).select(
        "doc", "n_shingles", F.col("keeper.id").alias("component_id")
    )
    marked = annotate(docs, materialize_lookup(groups, "doc"))
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return exactly one full row per group, chosen from the rows that `mark_near_duplicates` marks as kept."""
    groups = _group_near_duplicates(docs, method, BLOCK_WEIGHT)
    return select_distinct_docs(
        docs, groups.filter(F.col("doc") == F.col("keeper")).select("doc")
    )
