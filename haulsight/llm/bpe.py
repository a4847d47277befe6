"""Encode documents as BPE token ids and decode them back to text. Neither step requires a shuffle."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.llm.batches import map_batches
from haulsight.llm.corpus import doc_id, valid_text
from haulsight.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

# BPE merges run once per distinct word in a batch, and larger batches have a lower proportion of distinct words.
TOKENIZER_BATCH_BYTES = 8 << 20


def count_ids(ids_col: str = "ids") -> Column:
    """Count the token ids in a packed binary column."""
    return (F.octet_length(ids_col) / TOKEN_ID_DTYPE.itemsize).cast("long")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document in full, returning `doc_id` and packed token `ids` without BOS or EOS tokens.

    Null or empty text produces no tokens. Null and duplicate document ids pass through; other columns are dropped.
    """

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["doc_id"], vocabulary.encode(batch["text"])

    return map_batches(
        docs.select(doc_id(), valid_text()),
        encode_batch,
        "doc_id long, ids binary",
        TOKENIZER_BATCH_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `text` column decoded from the packed `ids`, including special tokens. Null ids decode to empty text."""
    df = df.drop("text")
    schema = StructType(list(df.schema)).add("text", "string")
    return map_batches(
        df, lambda batch: [*batch.columns, vocabulary.decode(batch["ids"])], schema
    )
