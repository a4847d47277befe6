"""Sequence packing: concatenate encoded documents and split them into fixed-length training sequences."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.batches import flatten, map_partitions, unflatten
from haulsight.llm.bpe import count_ids
from haulsight.llm.corpus import doc_id, store
from haulsight.llm.vocabulary import TOKEN_ID_DTYPE

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _packed_ids_literal(*ids: int) -> Column:
    return F.lit(np.array(ids, TOKEN_ID_DTYPE).tobytes())


def _split_into_pieces(
    docs: pa.RecordBatch, global_offset: int, sequence_length: int
) -> Sequence:
    """Split consecutive documents at sequence boundaries. The first starts at `global_offset` in the token stream."""
    ids, bounds = flatten(docs["ids"], TOKEN_ID_DTYPE)
    split_points = np.union1d(
        bounds, np.arange(-global_offset % sequence_length, len(ids), sequence_length)
    )
    starts = split_points[:-1]
    doc_indices = np.searchsorted(bounds, starts, side="right") - 1
    return (
        docs["doc_id"].take(doc_indices),
        starts - bounds[doc_indices],
        np.diff(split_points),
        np.diff(bounds)[doc_indices],
        *np.divmod(global_offset + starts, sequence_length),
        unflatten(ids, split_points),
    )


def pack(encoded: DataFrame, length: int, end_id: int) -> DataFrame:
    """Pack documents (`doc_id`, binary `ids`), each followed by `end_id`, into sequences of `length` tokens.

    Returns one boundary record per piece: `doc_id`, its `start` in the document, its `length`, the document's
    `doc_tokens`, the zero-based `sequence_id`, its `offset` in that sequence, and its `ids`. Only the last sequence
    can be short. A document with null or empty ids contributes only `end_id`, and duplicate rows are each packed.

    The first pass counts the tokens per partition, and prefix sums of those counts give each partition's global
    offset. The second pass splits each partition locally, so no tokens are shuffled. The documents are
    materialized so that both passes, and any retried task, see them in the same order.
    """
    if length < 1:
        raise ValueError("length must be positive")
    ids = F.concat(
        F.coalesce("ids", _packed_ids_literal()), _packed_ids_literal(end_id)
    )
    docs = store(
        encoded.select(doc_id(), ids.alias("ids"), F.spark_partition_id().alias("part"))
    )
    token_counts = dict(sorted(docs.groupBy("part").agg(F.sum(count_ids())).collect()))
    partition_offsets = dict(
        zip(token_counts, accumulate(token_counts.values(), initial=0))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        offsets = dict(partition_offsets)
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            for partition_id in np.unique(partition_ids):
                columns = _split_into_pieces(
                    batch.filter(partition_ids == partition_id),
                    offsets[partition_id],
                    length,
                )
                offsets[partition_id] += int(columns[2].sum())
                yield columns

    return map_partitions(docs, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Aggregate `pack` output into one row per sequence: `sequence_id`, `n_tokens`, `ids` and piece `boundaries`.

    A short sequence is padded to `length` with `pad_id`, unless its token count is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces", _packed_ids_literal(), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_ids = F.rpad(
        ids, length * TOKEN_ID_DTYPE.itemsize, _packed_ids_literal(pad_id)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )
