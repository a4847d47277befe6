"""Jobs that run each corpus operator on a full table from a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm import bpe
from haulsight.llm.corpus import text_bytes, text_or_empty
from haulsight.llm.exact_dedup import fold_case, mark_copies
from haulsight.llm.language_id import LanguageIdentifier
from haulsight.llm.minhash import MinHash
from haulsight.llm.near_dedup import mark_near_duplicates
from haulsight.llm.packing import pack
from haulsight.llm.quality import SYMBOL_PATTERN, evaluate_quality
from haulsight.llm.suffix_dedup import mark_repeats, remaining_bytes
from haulsight.llm.token_counts import count_tokens
from haulsight.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    match_longest_rule,
    split_url,
)
from haulsight.llm.vocabulary import Vocabulary, tokenizer_file
from haulsight.llm.warc import WarcArchive
from haulsight.runtime import resolve_output_dir
from haulsight.sources.tables import input_table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
MAX_SYMBOL_SHARE = 0.05
# URL keywords that suggest gambling, adult content, drug spam or advertising.
SUSPECT_WORDS = (
    "adult ads bets betting casino escort pills poker porn spam viagra xxx".split()
)
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def _read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(input_table_path(data_dir, table))


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read back and report each record."""
    archive = WarcArchive(spark, resolve_output_dir(spark, output, "archive"))
    archive.write(_read_table(spark, data_dir, "pages"))
    records = archive.read(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and decoded text."""
    vocabulary = Vocabulary(tokenizer_file(BYTE_VOCABULARY, tokenizers))
    return bpe.decode(
        bpe.encode(_read_table(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        bpe.count_ids().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate them against the baseline for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    outliers = F.array_join("outliers", ",").alias("outliers")
    return evaluate_quality(_read_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", outliers
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report which member of its exact-duplicate group is kept, ignoring ASCII case."""
    docs = _read_table(spark, data_dir).select(
        "doc_id", "text", F.sha2(fold_case(text_bytes()), 256).alias("text_sha256")
    )
    return mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and report each piece's position and token id checksum."""
    encoded = bpe.encode(
        _read_table(spark, data_dir),
        Vocabulary(tokenizer_file(WORD_VOCABULARY, tokenizers)),
    )
    pieces = pack(encoded, SEQUENCE_LENGTH, EOS_TOKEN_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _weak_page_label() -> Column:
    """Build a weak label that flags pages with a blocked URL, a suspect URL keyword or a high symbol ratio.

    The label is null if the page has no visible text and neither URL check flags it.
    """
    is_blocked = match_longest_rule(*split_url(), URL_RULES)["verdict"].eqNullSafe(
        BLOCK
    )
    has_suspect_word = text_or_empty("url").rlike(
        rf"(?i)\b(?:{'|'.join(SUSPECT_WORDS)})\b"
    )
    text = F.regexp_replace(text_or_empty("html"), r"<[^<>]*+>|&#?\w++;", "")
    is_symbol_heavy = (
        F.try_divide(F.regexp_count(text, F.lit(SYMBOL_PATTERN)), F.length(text))
        > MAX_SYMBOL_SHARE
    )
    return is_blocked | has_suspect_word | is_symbol_heavy


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the weak labels of similar pages if none matches."""
    return classify_urls(
        _read_table(spark, data_dir, "pages"), _weak_page_label(), URL_RULES
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """For each document, report the number of bytes in duplicate passages and a digest of the remaining text."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return mark_repeats(_read_table(spark, data_dir), min_bytes).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter are held out of training, so that accuracy can be measured."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_table(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions = LanguageIdentifier.fit(docs.filter(~F.col("held_out"))).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 2048, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document, and flag documents that exceed the context length `limit`."""
    counts = count_tokens(
        _read_table(spark, data_dir),
        Vocabulary(tokenizer_file(WORD_VOCABULARY, tokenizers)),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Report each document's near-duplicate group and whether the document is kept."""
    marked = mark_near_duplicates(
        _read_table(spark, data_dir), MinHash(shingle_words, percent)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")
