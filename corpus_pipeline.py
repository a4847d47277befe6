"""Five-stage pipeline that turns raw documents into packed training sequences, writing each stage to Parquet.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return only
the columns of the `documents` table. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm import bpe
from haulsight.llm.exact_dedup import drop_copies
from haulsight.llm.jobs import EOS_TOKEN_ID, SEQUENCE_LENGTH, WORD_VOCABULARY
from haulsight.llm.language_id import LanguageIdentifier
from haulsight.llm.minhash import MinHash
from haulsight.llm.near_dedup import drop_near_duplicates
from haulsight.llm.packing import pack
from haulsight.llm.quality import WORD_PATTERN
from haulsight.llm.suffix_dedup import remove_repeats
from haulsight.llm.vocabulary import Vocabulary, tokenizer_file
from haulsight.operators.columns import update_where
from haulsight.runtime import resolve_output_dir
from haulsight.sources.folders import is_complete, write_complete
from haulsight.sources.tables import input_table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the labels.

    Unlabelled rows are classified like any other, and labels are never modified. Duplicate rows are all kept or
    all dropped. Labels are not validated: a text mislabelled as a known language is used to train that
    language's model, and may be kept.
    """
    return LanguageIdentifier.fit(docs).drop_rejected(docs.select(*COLUMNS))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_copies(docs.select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% similarity of five-word shingles, keeping one row with the smallest id in each.

    Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), MinHash(shingle_words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and drop documents left with no words as a result.

    `n_chars` is recomputed for modified documents. All others pass through unchanged, even if null or empty.
    """
    is_modified = F.size("spans") > 0
    deduped = remove_repeats(docs.select(*COLUMNS), min_bytes=200).filter(
        ~is_modified | F.col("text").rlike(WORD_PATTERN)
    )
    return update_where(deduped, is_modified, {"n_chars": F.length("text")}).select(
        *COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token ids. Every row is packed; an empty one yields only EOS."""
    encoded = bpe.encode(docs, Vocabulary(tokenizer_file(WORD_VOCABULARY)))
    return pack(encoded, SEQUENCE_LENGTH, EOS_TOKEN_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    To resume an interrupted run on the same documents, pass its `output` directory; completed stages are skipped.
    """
    output_dir = resolve_output_dir(spark, output, "corpus")
    docs = spark.read.parquet(input_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        if not is_complete(spark, f"{output_dir}/{name}"):
            write_complete(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
