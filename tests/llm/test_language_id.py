"""Tests for the Kneser-Ney character models and for language identification on held-out texts."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haulsight.llm import jobs
from haulsight.llm.kneser_ney import ngrams, symbol_table
from haulsight.llm.language_id import LanguageIdentifier
from tests.llm.building import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

UNKNOWN_LANGUAGE_TEXTS = [
    "съешь же ещё этих мягких французских булок " * 5,
    "qxzj vkwq zzxq jjqv kqxw " * 20,
]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, generate_text(i, 150, lang), lang) for lang in SYLLABLES for i in range(80)
    ]
    invalid_rows = [
        (None, None, "en"),
        (1, "123", "digits"),
        (2, UNKNOWN_LANGUAGE_TEXTS[0], None),
    ]
    return LanguageIdentifier.fit(
        with_conflicting_columns(documents(spark, rows + invalid_rows))
    )


def four_grams(text):
    symbols = "\0\0\0" + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[start : start + 4] for start in range(len(symbols) - 3)]


def reference_probability(counts, gram):
    if not gram:
        return 1 / 65536
    lower_order_prob = reference_probability(
        Counter(ngram[1:] for ngram in counts), gram[1:]
    )
    successor_counts = [
        count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    smoothed_count = (
        max(counts[gram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    )
    return (
        smoothed_count / sum(successor_counts) if successor_counts else lower_order_prob
    )


def test_probabilities_match_kneser_ney_formula(spark):
    texts = [
        generate_text(1, 60),
        "A",
        "",
        f"  {generate_text(2, 40, 'fr').upper()}, 12 한국어!",
    ]
    model = LanguageIdentifier.fit(documents(spark, enumerate(texts))).models["en"]
    eval_texts = ["a", "-", generate_text(3, 10), "Zèle: 한국 ж"]

    actual = 2 ** -model.bits(ngrams(pa.array(eval_texts), symbol_table())[0])

    counts = Counter(gram for text in texts for gram in four_grams(text))
    assert actual == pytest.approx(
        [
            reference_probability(counts, gram)
            for text in eval_texts
            for gram in four_grams(text)
        ]
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    model = LanguageIdentifier.fit(
        documents(spark, [(1, generate_text(1, 300))]), max_ngrams=150
    ).models["en"]

    for gram in ngrams(pa.array(["ther zq"]), symbol_table())[0]:
        continuations = gram >> np.uint64(16) << np.uint64(16) | np.arange(
            65536, dtype=np.uint64
        )
        assert (2 ** -model.bits(continuations)).sum() == pytest.approx(1)


def test_identifies_unseen_texts_regardless_of_label(spark, identifier):
    languages = list(SYLLABLES) * 30
    rows = [
        (i, generate_text(-i, 4 + i, lang), "wrong") for i, lang in enumerate(languages)
    ]

    predictions = (
        identifier.identify(documents(spark, rows)).orderBy("doc_id").collect()
    )

    assert [row.lang_pred for row in predictions] == languages
    assert all(0.9 < row.score <= 1 and not row.rejected for row in predictions)


def test_identify_handles_edge_case_rows(spark, identifier):
    predictions = identifier.identify(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()

    assert to_sorted_tuples(row[:2] for row in predictions) == to_sorted_tuples(
        make_edge_case_rows()
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )


def test_prediction_uses_full_text(spark, identifier):
    mostly_french = documents(
        spark, [(1, f"{generate_text(1, 20_000)} {generate_text(2, 60_000, 'fr')}")]
    )

    assert identifier.identify(mostly_french).first().lang_pred == "fr"


def test_drops_texts_in_unknown_languages(spark, identifier):
    rows = [(1, generate_text("new", 50))] * 2 + [
        (None, generate_text("new", 50, "de"), None, None)
    ]
    rows += enumerate([*UNKNOWN_LANGUAGE_TEXTS, None, "42"])
    docs = with_conflicting_columns(documents(spark, rows))

    assert identifier.drop_rejected(docs).collect() == docs.collect()[:3]


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])

    assert {
        (row.lang_pred, row.score)
        for row in LanguageIdentifier.fit(docs).identify(docs).collect()
    } == {("a", 0.5)}


def test_empty_training_set(spark):
    untrained = LanguageIdentifier.fit(documents(spark, []))

    assert untrained.identify(documents(spark, [])).collect() == []
    assert untrained.identify(documents(spark, [(1, "text")]))[
        "lang_pred", "rejected"
    ].collect() == [("und", False)]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")

    predictions = (
        jobs.document_languages(spark, medium_dir).join(docs, "doc_id").collect()
    )

    assert len(predictions) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01
