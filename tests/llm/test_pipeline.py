"""Tests for the five-stage pipeline: end to end on injected bad rows and empty input, and per stage on edge cases."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from haulsight.llm.jobs import WORD_VOCABULARY
from haulsight.llm.vocabulary import tokenizer_file
from tests.llm import brute_force
from tests.llm.building import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    unpacked,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = list(corpus_pipeline.COLUMNS)


def test_pipeline_removes_bad_rows_and_packs_remaining_documents(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (i, generate_text(i, 200, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 60)
    ]
    passage = generate_text("passage", 60)
    prefix = generate_text("before", 90) + "."
    suffix = "!" + generate_text("after", 90)
    bad_rows = [
        (200, "съешь же ещё этих мягких булок " * 9, None),
        (201, None),
        (202, clean_rows[0][1].upper()),
    ]
    bad_rows += [
        (203, clean_rows[3][1] + " the end"),
        (204, prefix + passage),
        (205, passage + suffix),
        (206, passage),
    ]
    documents(spark, clean_rows + bad_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    expected_texts = {row[0]: row[1] for row in clean_rows + bad_rows}
    for name, dropped_ids, trimmed_texts in zip(
        STAGES,
        [(200, 201), (0,), (203,), (206,)],
        [{}, {}, {}, {204: prefix, 205: suffix}],
    ):
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        } | trimmed_texts
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == documents(spark, []).dtypes
        actual = stage_df.select("doc_id", "text", "n_chars").collect()
        assert to_sorted_tuples(actual) == to_sorted_tuples(
            (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
        )

    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    tokens_by_doc = {}
    for piece in sorted(pieces):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(unpacked(piece.ids))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in expected_texts.items()
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in STAGES]
    )
    assert sorted(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    ) == sorted(pieces)


def run_stage(spark, stage_name):
    unlabelled_docs = documents(
        spark, [(*row, None, None) for row in make_edge_case_rows()]
    )
    return STAGES[stage_name](spark, with_conflicting_columns(unlabelled_docs), "")


def get_texts_after_stage(spark, stage_name):
    stage_df = run_stage(spark, stage_name)
    assert stage_df.columns == COLUMNS
    return [row.text for row in stage_df.collect()]


def test_language_id_stage_drops_texts_without_letters(spark):
    texts_with_letters = [
        text for _, text in make_edge_case_rows() if any(map(str.isalpha, text or ""))
    ]

    assert sorted(get_texts_after_stage(spark, "language_id")) == sorted(
        texts_with_letters
    )


def test_exact_dedup_stage_keeps_one_row_per_text(spark):
    distinct_texts = {text or "" for _, text in make_edge_case_rows()}

    assert sorted(
        text or "" for text in get_texts_after_stage(spark, "exact_dedup")
    ) == sorted(distinct_texts)


def test_near_dedup_stage_keeps_all_blank_texts(spark):
    texts = [text or "" for _, text in make_edge_case_rows()]
    blank_texts = [text for text in texts if not brute_force.split_words(text)]

    actual = get_texts_after_stage(spark, "minhash_near_dedup")

    assert sorted(text or "" for text in actual) == sorted(
        [*blank_texts, *set(texts) - set(blank_texts)]
    )


def test_suffix_dedup_stage_drops_fully_repeated_texts(spark):
    spans_per_row = brute_force.find_repeated_spans(make_edge_case_rows(), 200)
    expected = [
        text
        for (_, text), spans in zip(make_edge_case_rows(), spans_per_row)
        if not spans
    ]

    assert sorted(
        get_texts_after_stage(spark, "suffix_array_dedup"), key=repr
    ) == sorted(expected, key=repr)


def test_packing_stage_includes_all_edge_case_rows(spark):
    first_pieces = (
        run_stage(spark, "packing").filter("start = 0").select("doc_id").collect()
    )

    assert to_sorted_tuples(first_pieces) == to_sorted_tuples(
        row[:1] for row in make_edge_case_rows()
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
