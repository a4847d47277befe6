"""Exact document deduplication using composable polynomial fingerprints, verified byte for byte."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.records import make_struct
from haulsight.llm.batches import flatten, map_batches
from haulsight.llm.corpus import (
    DOC_KEY_SCHEMA,
    annotate,
    doc_key,
    select_distinct_docs,
    store,
    materialize_lookup,
    text_bytes,
    text_or_empty,
    with_group_stats,
)

COMPARED_BYTES_PER_KEY = 1 << 20


def fold_case(data: Column) -> Column:
    """Lowercase the ASCII letters in binary `data`. Many times faster than `translate` on long values."""

    @F.arrow_udf("binary")
    def lowercase_ascii(values: pa.Array) -> pa.Array:
        return pa.array(
            (value.as_py().lower() for value in values), pa.binary(), size=len(values)
        )

    return lowercase_ascii(data)


@dataclass(frozen=True)
class Fingerprints:
    """Polynomial text fingerprints, defined as `sum(byte[i] * base ** i) % modulus`.

    The fingerprint of a concatenation is the first fingerprint plus the second shifted by the first text's length,
    so chunks of `chunk_bytes` can be hashed in separate tasks. `ignore_case` applies to ASCII letters only.
    """

    ignore_case: bool = True
    chunk_bytes: int = 1 << 16
    modulus: int = (1 << 61) - 1
    base: int = 0x1F3D5B79A2C4E687

    def __post_init__(self) -> None:
        if not (0 < self.chunk_bytes <= 1 << 22 and 1 < self.modulus < 1 << 62):
            raise ValueError(
                "chunk_bytes must be at most 4 MiB and the modulus below 2 ** 62"
            )

    def chunks(self, texts: DataFrame) -> DataFrame:
        """Explode binary `text` into (`offset`, `chunk`) rows, keeping other columns. Empty text yields one row."""

        def split_into_chunks(text: Column) -> Column:
            size = F.lit(self.chunk_bytes)
            offsets = F.sequence(
                F.lit(0), F.greatest(F.octet_length(text) - 1, F.lit(0)), size
            )
            return F.transform(
                offsets,
                lambda offset: make_struct(
                    offset=offset, chunk=text.substr(offset + 1, size)
                ),
            )

        # Passing the text as a lambda argument reads it once per row instead of once per chunk.
        return texts.select(
            "*", F.inline(F.transform(F.array("text"), split_into_chunks)[0])
        ).drop("text")

    def _terms(self, chunks: DataFrame) -> DataFrame:
        """Compute each chunk's contribution to its document's fingerprint."""
        powers = accumulate(
            repeat(self.base, self.chunk_bytes - 1),
            lambda acc, x: acc * x % self.modulus,
            initial=1,
        )
        # Split the powers into high and low halves so that dot products with bytes cannot overflow int64.
        power_halves = np.stack(np.divmod(np.fromiter(powers, np.int64), 1 << 31))
        byte_values = np.array(
            list(bytes(range(256)).lower() if self.ignore_case else range(256)),
            np.int64,
        )

        def hash_chunks(
            data: np.ndarray, bounds: list[int], offsets: list[int]
        ) -> Iterator[int]:
            for start, stop, offset in zip(bounds, bounds[1:], offsets):
                high, low = (
                    power_halves[:, : stop - start] @ byte_values.take(data[start:stop])
                ).tolist()
                yield ((high << 31) + low) * pow(
                    self.base, offset, self.modulus
                ) % self.modulus

        def compute_terms(batch: pa.RecordBatch) -> Sequence:
            data, bounds = flatten(batch["chunk"])
            hashes = hash_chunks(data, bounds.tolist(), batch["offset"].to_pylist())
            return batch["doc"], batch["offset"], np.diff(bounds), list(hashes)

        return map_batches(
            chunks,
            compute_terms,
            f"{DOC_KEY_SCHEMA}, offset int, n_bytes long, term long",
        )

    def of(self, docs: DataFrame) -> DataFrame:
        """Compute `fingerprint`, `n_bytes` and the `rows` count per `doc`. Chunks of long texts are repartitioned."""
        is_long = F.octet_length(text_or_empty()) > self.chunk_bytes
        short, long = (
            self.chunks(docs.filter(cond).select(doc_key(), text_bytes()))
            for cond in (~is_long, is_long)
        )
        terms = self._terms(short.union(long.repartition("doc", "offset")))
        distinct_terms = terms.groupBy(*terms.columns).agg(F.count("*").alias("rows"))
        return distinct_terms.groupBy("doc").agg(
            (F.sum(F.col("term").cast("decimal(28)")) % self.modulus)
            .cast("long")
            .alias("fingerprint"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("rows").alias("rows"),
        )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, method: Fingerprints
) -> DataFrame:
    """Return the `candidates` with any chunk that differs from the corresponding chunk of their `leader`.

    Chunks are compared in a join, so no task holds a whole group in memory. Large groups are salted to avoid skew,
    with the leader's chunks replicated for each salt.
    """
    group_bytes = F.col("members") * F.least("n_bytes", F.lit(method.chunk_bytes))
    n_salts = F.floor(group_bytes / COMPARED_BYTES_PER_KEY) + 1
    lookup = materialize_lookup(
        candidates.filter(F.col("n_bytes") > 0).select(
            "doc", "leader", n_salts.alias("salts")
        ),
        "doc",
    )
    chunks = method.chunks(
        lookup.join(docs.select(doc_key(), text_bytes()), "inner", skewed=False)
    )
    chunks = store(
        chunks.withColumn("chunk", fold_case(F.col("chunk")))
        if method.ignore_case
        else chunks
    )

    is_leader = F.col("doc") == F.col("leader")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    leader_chunks = chunks.filter(is_leader).select(
        "leader", "offset", F.col("chunk").alias("expected"), all_salts
    )
    member_chunks = chunks.filter(~is_leader).withColumn(
        "salt", F.pmod(F.xxhash64("doc"), "salts")
    )
    chunk_pairs = member_chunks.join(leader_chunks, ["leader", "offset", "salt"])
    return (
        chunk_pairs.filter(F.col("chunk") != F.col("expected")).select("doc").distinct()
    )


def _group_exact_duplicates(docs: DataFrame, method: Fingerprints) -> DataFrame:
    """Return each `doc` with its `rows` count, whether its fingerprint `is_repeated`, and its group's `leader`.

    Documents that share their leader's fingerprint but not its text are regrouped in the next iteration.
    """
    group_keys = ("fingerprint", "n_bytes")
    leader = F.max("doc").alias("leader")
    unresolved, resolved = store(method.of(docs)), []
    while True:
        grouped = store(
            with_group_stats(unresolved, group_keys, leader, min_members=2, how="left")
        )
        candidates = grouped.filter(F.isnotnull("leader"))
        collisions = materialize_lookup(
            _find_hash_collisions(docs, candidates, method), "doc", docs=F.count("*")
        )
        is_repeated = (F.isnotnull("leader") | (F.col("rows") > 1)).alias("is_repeated")
        assignments = grouped.select(
            "doc", "rows", is_repeated, F.coalesce("leader", "doc").alias("leader")
        )
        if not collisions.measures["docs"]:
            return reduce(DataFrame.union, resolved, assignments)
        resolved.append(collisions.join(assignments, "left_anti", skewed=False))
        unresolved = store(collisions.join(unresolved, "left_semi", skewed=False))


def mark_copies(docs: DataFrame, method: Fingerprints = Fingerprints()) -> DataFrame:
    """Add `keep_id` (the largest id among rows with the same text), `group_size` and `kept` to `docs`.

    Null and empty texts are treated as equal. Duplicate rows each count towards the group size, and rows that tie
    for the largest id are all marked as kept. Null ids sort first.
    """
    duplicates = _group_exact_duplicates(docs, method).filter("is_repeated")
    groups = with_group_stats(duplicates, ["leader"], F.sum("rows").alias("group_size"))
    annotations = groups.select(
        "doc", F.col("leader.id").alias("keep_id"), "group_size"
    )
    marked = annotate(docs, materialize_lookup(annotations, "doc"))
    keep_id = F.when(F.isnull("group_size"), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    size = F.coalesce("group_size", F.lit(1))
    return marked.withColumns(
        {
            "keep_id": keep_id,
            "group_size": size,
            "kept": keep_id.eqNullSafe(F.col("doc_id")),
        }
    )


def drop_copies(docs: DataFrame, method: Fingerprints = Fingerprints()) -> DataFrame:
    """Return exactly one full row per distinct text, chosen from the rows that `mark_copies` marks as kept."""
    return select_distinct_docs(
        docs,
        _group_exact_duplicates(docs, method)
        .filter(F.col("doc") == F.col("leader"))
        .select("doc"),
    )
