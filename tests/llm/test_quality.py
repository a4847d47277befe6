"""Tests for quality counts against a plain Python reference, and for per-group outlier thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulsight.llm import jobs, quality
from haulsight.llm.quality import (
    QualityRules,
    Signal,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm import brute_force
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_symbol_heavy_text(seed):
    return " ".join(
        f"{word}#" if i % 2 else word for i, word in enumerate(words(seed, 100))
    )


def test_quality_counts_for_edge_case_rows(spark):
    phrase = generate_text("twelve", 12)
    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        "a " * 8,
        "a " * 9,
        "ab c " * 20 + "a bc " * 3,
        "x\n \n \nx\nx \n\nx\r\nx",
    ]
    texts += [
        f"{phrase} | {generate_text(2, count)} {phrase}" for count in (54, 55)
    ] + [f"{generate_text(3, 30_000)}\n" * 2]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = with_conflicting_columns(
        documents(spark, [(*row, None, None) for row in rows])
    )

    actual = evaluate_quality(docs).select("doc_id", *COUNT_COLUMNS, "kept").collect()

    expected = [
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows
    ]
    assert to_sorted_tuples(row[:-1] for row in actual) == to_sorted_tuples(expected)
    assert all(row.kept is False for row in actual if row.base_failed)
    assert [row.kept for row in actual if row.doc_id == -1] == [True, True]


def test_window_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    monkeypatch.setattr(quality, "_START_BITS", 62)
    rows = [
        (
            i,
            f"{generate_text(1, 5 + i)} {generate_text(i + 2, 40)} {generate_text(1, 12)}",
        )
        for i in range(8)
    ]

    actual = (
        evaluate_quality(documents(spark, rows))
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )

    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows
    )


def test_large_document_is_counted_without_truncation(spark):
    text = " ".join(map(str, [*range(500_000), *range(1_000)]))

    assert evaluate_quality(documents(spark, [(1, text)]))[
        "n_words", "n_repeat_words"
    ].collect() == [(501_000, 2_000)]


def test_thresholds_fall_back_from_source_to_language_to_corpus(
    spark, without_broadcasts
):
    rows = [(i, generate_text(i, 100), "en", "web") for i in range(200)]
    rows += [(200 + i, make_symbol_heavy_text(i), "en", None) for i in range(20)]
    rows += [(300 + i, make_symbol_heavy_text(i), "markup", "code") for i in range(20)]
    small_groups = [("en", "web"), ("en", "rare"), ("markup", "rare"), (None, None)]
    rows += [
        (400 + i, make_symbol_heavy_text(i), *group)
        for i, group in enumerate(small_groups)
    ]

    actual = evaluate_quality(
        documents(spark, rows), QualityRules(min_group_docs=10)
    ).collect()

    assert {
        row.doc_id: row.outliers for row in actual if not row.kept
    } == dict.fromkeys([400, 401, 403], ["symbols"])


def test_approximate_quartiles_are_accurate_and_independent_of_partitioning(spark):
    sizes = [20 + i * i % 997 for i in range(120)]
    docs = documents(spark, [(size, generate_text(size, size)) for size in sizes])
    rules = QualityRules(
        signals=[Signal("line_length", "n_words", "n_lines", min_spread=0.0)], fence=0.0
    )

    single_partition_limits, multi_partition_limits = (
        evaluate_quality(docs.repartition(n), rules).first().limits.line_length
        for n in (1, 7)
    )

    assert single_partition_limits == multi_partition_limits
    assert tuple(single_partition_limits) == pytest.approx(
        tuple(np.percentile(sizes, [25, 75])), rel=rules.relative_error
    )


def test_drop_low_quality_leaves_passing_rows_unchanged(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100)) for doc_id in (1, 1, 2, 3, 4, None)
    ] + [(5, make_symbol_heavy_text(5)), (6, None)]
    rows += [(7, " ".join(word for word in words(7, 10) for _ in range(4)))]
    docs = with_conflicting_columns(documents(spark, rows))

    assert to_sorted_tuples(drop_low_quality(docs).collect()) == to_sorted_tuples(
        docs.collect()[:6]
    )


def test_no_valid_documents_to_fit_thresholds(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert [
        row.kept for row in evaluate_quality(documents(spark, [(1, "short")])).collect()
    ] == [False]


def test_job_matches_quality_labels(spark, medium_dir):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_df = (
        jobs.quality_verdicts(spark, medium_dir)
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
    )

    assert all(
        tuple(row[1:]) == brute_force.compute_quality_counts(row.text)
        for row in result_df["text", *COUNT_COLUMNS].collect()
    )
    pass_rate_by_label = dict(
        result_df.filter(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.98
    assert pass_rate_by_label[0] < 0.1
