"""Fixtures for the tokenizers and the documents in the smallest dataset."""

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from haulsight.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from haulsight.llm.vocabulary import Vocabulary, tokenizer_file


@pytest.fixture(scope="session", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def tokenizer_pair(request: pytest.FixtureRequest) -> tuple[Vocabulary, Tokenizer]:
    """Load a Vocabulary and the reference Hugging Face tokenizer from the same file."""
    path = tokenizer_file(request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


@pytest.fixture(scope="session")
def small_rows(spark: SparkSession, small_dir: str) -> list[tuple]:
    return [
        tuple(row)
        for row in spark.read.parquet(f"{small_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    ]
