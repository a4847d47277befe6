"""Exact substring deduplication using a distributed suffix array.

A *window* is `min_bytes` consecutive bytes of a document. Shuffling one suffix per window would multiply the corpus
size by that length, so the array is sparse. Each window has an *anchor* (its minimizer): the position with the
smallest hash. The anchor depends only on the window's bytes, so equal windows have it at the same offset, and
adjacent windows usually share it. The array holds the suffixes that start at anchors, each with its left context
back to the start of its first window. Two windows are equal if and only if their suffixes and left contexts match
for enough bytes, so no duplicate is missed and hash collisions cause no false positives.

1. Drop suffixes whose prefix occurs only once in the corpus, as they cannot have a duplicate window.
2. Range-partition the rest into equal-sized buckets using sampled boundaries. Ties are broken by position to avoid
   skew, so a passage that makes up a third of the corpus is spread over a third of the buckets.
3. Sort each bucket's suffixes with multikey quicksort and find the duplicate windows among them.
4. Compare the distinct windows of each bucket's first and last runs of suffixes across bucket boundaries, since
   those runs may continue in adjacent buckets.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.llm.batches import (
    OUTPUT_ROWS,
    flatten,
    to_column_batches,
    map_batches,
    map_partitions,
)
from haulsight.llm.corpus import (
    DOC_KEY_SCHEMA,
    annotate,
    doc_key,
    store,
    materialize_lookup,
    text_bytes,
    with_group_stats,
)
from haulsight.llm.suffix_sort import WORD_BYTES, sort_strings
from haulsight.operators.columns import update_where
from haulsight.operators.joins import Lookup
from haulsight.runtime import default_settings

BUCKET_BYTES = 16 << 20
WINDOWS_PER_BLOCK = 1 << 18

# Spark samples three times this many suffixes per range partition, up to three million in total.
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SUFFIX_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, anchor long, suffix binary, before binary, periodic_to long"
)
_MATCH_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, end long, window binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _iter_anchors(text: bytes, min_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per block, each anchor's prefix hash, its position, and the start and end of the windows it covers."""
    prefix_words = max(1, min_bytes // (4 * WORD_BYTES))
    n_candidates = min_bytes - prefix_words * WORD_BYTES + 1
    for offset in range(0, len(text) - min_bytes + 1, WINDOWS_PER_BLOCK):
        block_size = min(len(text) - offset, WINDOWS_PER_BLOCK + min_bytes - 1)
        n_windows = block_size - min_bytes + 1
        hashes = (
            np.ndarray(block_size - WORD_BYTES + 1, "<u8", text, offset, (1,))
            * _HASH_MULTIPLIER
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        changes = (
            np.flatnonzero(minimizers[1:n_windows] != minimizers[: n_windows - 1]) + 1
        )
        bounds = np.concatenate(([0], changes, [n_windows]))
        anchors = (minimizers[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
        word_hashes = hashes[anchors[:, None] + WORD_BYTES * np.arange(prefix_words)]
        prefix_hashes = (word_hashes ^ word_hashes >> np.uint64(32)) @ np.full(
            prefix_words, _HASH_MULTIPLIER
        ).cumprod()
        yield prefix_hashes.view(np.int64), offset + anchors, offset + bounds[
            :-1
        ], offset + bounds[1:] - 1 + min_bytes


def _find_repeated_prefixes(texts: DataFrame, min_bytes: int) -> Lookup:
    """Build a lookup from each `doc` to its prefix hashes (`leads`) that occur more than once in the corpus."""

    def get_capped_hashes(text: bytes) -> np.ndarray:
        hashes = np.sort(
            np.concatenate([hashes for hashes, *_ in _iter_anchors(text, min_bytes)])
        )
        return np.concatenate((hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]))

    def hash_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["doc"], [
            get_capped_hashes(text) for text in batch["text"].to_pylist()
        ]

    hash_lists = store(
        map_batches(texts, hash_batch, f"{DOC_KEY_SCHEMA}, leads array<long>")
    )
    prefix_hashes = hash_lists.select("doc", F.explode("leads").alias("lead"))
    by_doc = with_group_stats(
        prefix_hashes, ["lead"], min_members=2, how="left_semi"
    ).groupBy("doc")
    repeated_prefixes = by_doc.agg(
        F.collect_set("lead").alias("leads"), F.count("*").alias("suffixes")
    )
    return materialize_lookup(repeated_prefixes, "doc", suffixes=F.sum("suffixes"))


def _iter_candidate_suffixes(doc: dict, min_bytes: int) -> Iterator[list]:
    """Yield a document's suffixes that may have a duplicate window, each with its reversed left context (`before`).

    Periodic text, such as one repeated word, produces the same suffix at every period. Such a run is emitted once,
    with its end position.
    """
    text = doc["text"]
    repeated_hashes = set(doc["leads"])
    pending = None
    for block in _iter_anchors(text, min_bytes):
        for prefix_hash, anchor, start, end in zip(
            *(column.tolist() for column in block)
        ):
            if prefix_hash not in repeated_hashes:
                continue
            contexts = [text[anchor:end], text[start:anchor][::-1]]
            if (
                pending
                and pending[2:4] == contexts
                and start <= max(pending[1] + len(contexts[0]), pending[4])
            ):
                pending[4] = end
                continue
            if pending:
                yield pending
            pending = [doc["doc"], anchor, *contexts, 0]
    if pending:
        yield pending


def _match_bucket(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[Sequence]:
    """Yield the duplicate spans within a bucket, plus the windows (with their bytes) that may match other buckets."""
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    batches.clear()
    anchors = bucket["anchor"].to_numpy()
    periodic_to = bucket["periodic_to"].to_numpy()
    (after, after_bounds), (before, before_bounds) = flatten(bucket["suffix"]), flatten(
        bucket["before"]
    )
    sorted_after = sort_strings(after, after_bounds)
    sorted_before = sort_strings(before, before_bounds)
    min_offsets = min_bytes - np.diff(after_bounds)
    max_offsets = np.diff(before_bounds)

    def get_window(row: int, offset: int) -> bytes:
        head = before[before_bounds[row] :][:offset]
        tail = after[after_bounds[row] :][: min_bytes - offset]
        return head[::-1].tobytes() + tail.tobytes()

    # Every window of a suffix contains its anchor, so its duplicate windows form one contiguous span.
    starts, ends, edges = (
        np.where(periodic_to > 0, anchors - max_offsets, anchors),
        periodic_to.copy(),
        [],
    )
    for offset in range(max_offsets.max() + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        run_ids = sorted_after.classes(min_bytes - offset)
        window_keys = run_ids[rows] << 32 | sorted_before.classes(offset)[rows]
        _, first, inverse, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        duplicate_rows, distinct_rows = rows[counts[inverse] > 1], rows[first]
        starts[duplicate_rows] = np.minimum(
            starts[duplicate_rows], anchors[duplicate_rows] - offset
        )
        ends[duplicate_rows] = np.maximum(
            ends[duplicate_rows], anchors[duplicate_rows] - offset + min_bytes
        )

        edges += [
            (row, offset)
            for row in distinct_rows[
                np.isin(run_ids[distinct_rows], (1, run_ids.max()))
            ].tolist()
        ]
        if edges and (len(edges) >= OUTPUT_ROWS or offset == max_offsets.max()):
            edge_rows, offsets = np.array(edges).T
            edge_starts = anchors[edge_rows] - offsets
            yield bucket["doc"].take(edge_rows), edge_starts, edge_starts + min_bytes, [
                get_window(*edge) for edge in edges
            ]
            edges = []

    matched_rows = np.flatnonzero(ends)
    yield bucket["doc"].take(matched_rows), starts[matched_rows], ends[
        matched_rows
    ], pa.nulls(len(matched_rows))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in order. The array must not be empty."""
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    prev_ends = F.array_prepend(ends, -1)
    next_starts = F.slice(starts, 2, F.size(spans))
    merged_starts = F.zip_with(
        starts, prev_ends, lambda start, end: F.when(start > end, start)
    )
    merged_ends = F.zip_with(
        ends,
        next_starts,
        lambda end, start: F.when(start.isNull() | (start > end), end),
    )
    return F.arrays_zip(
        F.array_compact(merged_starts), F.array_compact(merged_ends)
    ).cast(_SPANS_TYPE)


def mark_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add `spans` to `docs`: the maximal UTF-8 byte ranges covered by duplicate substrings of `min_bytes` bytes.

    Each span has a zero-based `start` and an exclusive `end`. Every occurrence is marked, including the first,
    within or across documents and whether or not they overlap, so a duplicate row is marked in full. A match never
    crosses a document boundary. Text that is null, empty or shorter than `min_bytes` has no spans. Each task sorts
    at most about `bucket_bytes` of suffixes.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    texts = docs.select(doc_key(), text_bytes()).filter(
        F.octet_length("text") >= min_bytes
    )
    prefix_lookup = _find_repeated_prefixes(texts, min_bytes)

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return to_column_batches(
            row
            for batch in batches
            for doc in batch.to_pylist()
            for row in _iter_candidate_suffixes(doc, min_bytes)
        )

    suffixes = store(
        map_partitions(
            prefix_lookup.join(texts, "inner", skewed=False),
            extract_suffixes,
            _SUFFIX_SCHEMA,
        )
    )
    n_buckets = (
        prefix_lookup.measures["suffixes"] or 0
    ) * 2 * min_bytes // bucket_bytes + 1
    buckets = suffixes.repartitionByRange(
        n_buckets, "suffix", "before", "anchor", F.monotonically_increasing_id()
    )
    with default_settings(docs.sparkSession, _RANGE_SAMPLING_CONF):
        matches = store(
            map_partitions(
                buckets, partial(_match_bucket, min_bytes=min_bytes), _MATCH_SCHEMA
            )
        )

    # Each bucket emits a given window once, so the rows per partition key are bounded by the number of buckets.
    edges = matches.filter(F.isnotnull("window")).withColumn(
        "seen", F.count("*").over(Window.partitionBy("window"))
    )
    duplicates = matches.filter(F.isnull("window")).union(
        edges.filter(F.col("seen") > 1).drop("seen")
    )
    by_doc = duplicates.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    marked = annotate(
        docs,
        materialize_lookup(
            by_doc.withColumn("spans", _merge_spans(F.col("spans"))), "doc"
        ),
    )
    return marked.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))


def _outside_spans(
    concat: Callable[[Iterator[bytes]], bytes | str], kind: str
) -> Column:
    def iter_segments(text: bytes, spans: list[dict]) -> Iterator[bytes]:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return (text[start:end] for start, end in zip(starts, ends))

    @F.arrow_udf(kind)
    def outside_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        remainders = (
            concat(iter_segments(text.as_py(), doc_spans.as_py()))
            for text, doc_spans in zip(texts, spans)
        )
        return pa.array(remainders, pa.type_for_alias(kind), size=len(texts))

    return outside_spans(text_bytes(), "spans")


def remaining_bytes() -> Column:
    """Return the bytes of `text` outside its `spans`. A span can split a character, so they may be invalid UTF-8."""
    return _outside_spans(b"".join, "binary")


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Run `mark_repeats` and remove the spans from `text`, including any partially covered characters.

    Text without spans, including null, is unchanged. Fully duplicated text becomes an empty string.
    """
    remainder = _outside_spans(
        lambda parts: "".join(part.decode(errors="ignore") for part in parts), "string"
    )
    return update_where(
        mark_repeats(docs, min_bytes), F.size("spans") > 0, {"text": remainder}
    )
