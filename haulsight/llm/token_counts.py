"""Per-document token counts, computed without materializing token ids."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.llm.batches import map_batches
from haulsight.llm.bpe import TOKENIZER_BATCH_BYTES
from haulsight.llm.corpus import (
    doc_id,
    top_rows_by_weight,
    store,
    materialize_lookup,
    valid_text,
)
from haulsight.llm.vocabulary import Vocabulary

MAX_COMMON_BYTES = 32


def count_pre_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `pre_token` in the corpus with its `occurrences` and BPE token count (`pieces`)."""

    def count_occurrences(batch: pa.RecordBatch) -> Sequence:
        pre_tokens, occurrences, _ = vocabulary.pre_tokenize(batch["text"])
        return pre_tokens, np.bincount(occurrences)

    def add_piece_counts(batch: pa.RecordBatch) -> Sequence:
        return *batch.columns, vocabulary.count_pieces(batch["pre_token"])

    schema = "pre_token binary, occurrences long"
    partial_counts = map_batches(
        docs.select(valid_text()), count_occurrences, schema, TOKENIZER_BATCH_BYTES
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(total_counts, add_piece_counts, f"{schema}, pieces long")


def _doc_token_frequencies(
    docs: DataFrame, vocabulary: Vocabulary, common: pa.Table
) -> DataFrame:
    """Return each document's token count from `common` pre-tokens and the frequency of each `rare` pre-token."""
    common_broadcast = docs.sparkSession.sparkContext.broadcast(common)

    def join_common(batch: pa.RecordBatch) -> Sequence:
        pre_tokens, occurrences, bounds = vocabulary.pre_tokenize(batch["text"])
        rows = np.arange(batch.num_rows + 1)
        pairs, counts = np.unique(
            np.repeat(rows[:-1] << 32, np.diff(bounds)) | occurrences,
            return_counts=True,
        )
        row_idx = pairs >> 32
        pre_token_idx = pairs & 0xFFFFFFFF

        common_idx = pc.index_in(
            pre_tokens, common_broadcast.value["pre_token"].cast(pre_tokens.type)
        )
        piece_counts = (
            common_broadcast.value["pieces"]
            .take(common_idx)
            .fill_null(0)
            .to_numpy()[pre_token_idx]
        )
        subtotals = np.bincount(row_idx, piece_counts * counts, batch.num_rows).astype(
            np.int64
        )
        is_rare = piece_counts == 0
        rare = pa.StructArray.from_arrays(
            [pre_tokens.take(pre_token_idx[is_rare]), counts[is_rare]],
            ["pre_token", "times"],
        )
        rare_by_row = pa.LargeListArray.from_arrays(
            np.searchsorted(row_idx[is_rare], rows), rare
        )
        return batch["doc_id"], pc.binary_length(batch["text"]), subtotals, rare_by_row

    schema = "doc_id long, n_bytes long, common long, rare array<struct<pre_token: binary, times: long>>"
    return map_batches(
        docs.select(doc_id(), valid_text()), join_common, schema, TOKENIZER_BATCH_BYTES
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, common_pre_tokens: int = 250_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, without adding BOS or EOS tokens.

    BPE merges run once per distinct pre-token in the corpus, and the piece counts are joined to the per-document
    pre-token frequencies. The most frequent pre-tokens would be hot join keys, so up to `common_pre_tokens` of
    them, each at most `MAX_COMMON_BYTES` long, are broadcast. The rest use a shuffle join, with the same results.

    Null or empty text has a count of 0. Rows with null or duplicate ids are counted separately.
    """
    lookup = materialize_lookup(count_pre_tokens(docs, vocabulary), "pre_token")
    eligible = lookup.table.filter(
        (F.octet_length("pre_token") <= MAX_COMMON_BYTES) & (F.col("occurrences") > 1)
    )
    common = (
        top_rows_by_weight(eligible, F.col("occurrences"), common_pre_tokens)
        .select("pre_token", "pieces")
        .toArrow()
    )
    frequencies = store(
        _doc_token_frequencies(docs, vocabulary, common).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    rare = lookup.join(frequencies.select("row", F.inline("rare")), "inner")
    rare_totals = rare.groupBy("row").agg(
        F.sum(F.col("pieces") * F.col("times")).alias("others")
    )
    n_tokens = F.col("common") + F.coalesce("others", F.lit(0))
    return frequencies.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
