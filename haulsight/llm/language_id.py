"""Language identification using character language models, with rejection of documents that fit no model."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.batches import map_partitions, split_batch
from haulsight.llm.corpus import store, valid_text
from haulsight.llm.kneser_ney import (
    CharacterModel,
    fit_character_models,
    ngrams,
    symbol_table,
)

UNDETERMINED = "und"
# Up to about this many symbols, sampling noise affects a text's cross-entropy more than its topic does.
SHORT_TEXT_SYMBOLS = 200

_BATCH_BYTES = 2 << 20
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, n_symbols long"
)


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count occurrences of each `gram` by `lang` and calibration split (`set_aside`)."""
    symbols = symbol_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            groups = (
                batch.select(["lang", "set_aside"])
                .to_pandas()
                .groupby(["lang", "set_aside"])
                .indices
            )
            for (lang, is_held_out), rows in groups.items():
                grams, counts = (
                    pa.array(ngrams(batch["text"].take(rows), symbols)[0])
                    .value_counts()
                    .flatten()
                )
                yield pa.repeat(lang, len(grams)), pa.repeat(
                    is_held_out, len(grams)
                ), grams.view(pa.int64()), counts

    partial_counts = map_partitions(
        labelled,
        count_partition,
        "lang string, set_aside boolean, gram long, count long",
    )
    return partial_counts.groupBy("lang", "set_aside", "gram").agg(
        F.sum("count").alias("count")
    )


def _predict(models: Mapping[str, CharacterModel]) -> Column:
    """Return a prediction struct for the language whose model gives `text` the lowest per-symbol cross-entropy."""
    symbols = symbol_table()
    languages = np.array([*models, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        grams, bounds = ngrams(texts, symbols)
        lengths = np.diff(bounds)
        best = np.full(len(texts), len(models))
        score = np.zeros(len(texts))
        min_entropy = np.full(len(texts), np.nan)
        if models and len(rows := np.flatnonzero(lengths)):
            codes, unique_grams = pd.factorize(grams)
            totals = [
                np.add.reduceat(model.bits(unique_grams).take(codes), bounds[rows])
                for model in models.values()
            ]
            entropies = np.array(totals) / lengths[rows]
            best[rows], min_entropy[rows] = entropies.argmin(axis=0), entropies.min(
                axis=0
            )
            # Adjacent symbols are strongly correlated, so scale the evidence by the square root of the length.
            score[rows] = 1 / np.exp2(
                (min_entropy[rows] - entropies) * np.sqrt(lengths[rows])
            ).sum(axis=0)
        columns = (
            pa.array(languages[best], pa.string()),
            score,
            pa.array(min_entropy, from_pandas=True),
            lengths,
        )
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "cross_entropy", "n_symbols"]
        )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        batches = split_batch(pa.record_batch([texts], ["text"]), _BATCH_BYTES)
        return pa.concat_arrays([predict_batch(batch["text"]) for batch in batches])

    return predict_language(valid_text())


def _lookup_by_predicted_language(mapping: Mapping[str, float]) -> Column:
    """Look up the predicted language in `mapping`, returning null if it is missing."""
    keys = F.lit(list(mapping)).cast("array<string>")
    values = F.lit(list(mapping.values())).cast("array<double>")
    return F.try_element_at(F.map_from_arrays(keys, values), F.col("lang_pred"))


def _excess_cross_entropy(baselines: Mapping[str, float]) -> Column:
    """Return the bits per symbol above the predicted language's baseline, scaled down for short texts."""
    noise_scale = F.sqrt(
        1 + F.try_divide(F.lit(SHORT_TEXT_SYMBOLS), F.col("n_symbols"))
    )
    return (
        F.col("cross_entropy") - _lookup_by_predicted_language(baselines)
    ) / noise_scale


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, baseline cross-entropies (`typical`) and rejection thresholds on the excess (`limits`)."""

    models: Mapping[str, CharacterModel]
    typical: Mapping[str, float] = field(default_factory=dict)
    limits: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_ngrams: int = 1_000_000,
        calibration_percent: int = 10,
        false_reject_rate: float = 0.001,
        min_limit: float = 1.0,
    ) -> "LanguageIdentifier":
        """Train on the full `text` of every row that has a `lang`, keeping at most `max_ngrams` across all models.

        For calibration, `calibration_percent` of the texts are held out and scored by models trained without them or
        their duplicates. Each language's threshold rejects `false_reject_rate` of its correctly classified texts,
        but is at least `min_limit` bits per symbol. A language with no such texts rejects nothing.
        """
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(100)) < calibration_percent
        labelled = (
            docs.select(F.col("lang").cast("string"), valid_text())
            .dropna()
            .withColumn("set_aside", is_held_out)
        )
        counts = store(_count_ngrams(labelled))

        prediction = _predict(
            fit_character_models(counts.filter(~F.col("set_aside")), max_ngrams)
        )
        scored = (
            labelled.filter("set_aside")
            .select("lang", prediction.alias("found"))
            .select("lang", "found.*")
        )
        correct_by_lang = (
            store(scored)
            .filter(F.col("lang") == F.col("lang_pred"))
            .dropna()
            .groupBy("lang_pred")
        )
        baselines = dict(
            correct_by_lang.agg(F.percentile_approx("cross_entropy", 0.5)).collect()
        )
        limit = F.greatest(
            F.percentile_approx(
                _excess_cross_entropy(baselines), 1 - false_reject_rate
            ),
            F.lit(min_limit),
        )
        return cls(
            fit_character_models(counts, max_ngrams),
            baselines,
            dict(correct_by_lang.agg(limit).collect()),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its `score` from 0 to 1, `cross_entropy`, `n_symbols` and `rejected` to `docs`.

        Predictions depend only on `text`, so duplicate texts get the same result. Ties are broken by language name.
        Rejected texts still get their closest language. If a text is null or has no letters, or there are no
        models, the language is `und` and the score is 0. Of these, only texts without letters are rejected.
        """
        prediction = F.col("lang_pred")
        fields = {
            name: prediction[name]
            for name in ("lang_pred", "score", "cross_entropy", "n_symbols")
        }
        is_outlier = F.coalesce(
            _excess_cross_entropy(self.typical)
            > _lookup_by_predicted_language(self.limits),
            F.lit(False),
        )
        scored = docs.withColumn("lang_pred", _predict(self.models)).withColumns(fields)
        return scored.withColumn("rejected", (F.col("n_symbols") == 0) | is_outlier)

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that `identify` rejects, leaving the input columns unchanged."""
        rows = docs.select("text", F.struct("*").alias("row"))
        return self.identify(rows).filter(~F.col("rejected")).select("row.*")
