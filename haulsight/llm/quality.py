"""Quality rules whose thresholds are learned from the corpus, per language and source, in built-in functions only."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.records import make_struct
from haulsight.llm.corpus import (
    annotate,
    doc_key,
    store,
    materialize_lookup,
    text_or_empty,
)
from haulsight.operators.joins import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

_GROUP_KEYS = ("lang", "source")
_START_BITS = 30


@dataclass(frozen=True)
class Signal:
    """The ratio of two counts, which is suspicious when unusually high, and if `two_sided` also when low.

    Clean text has next to no symbols or repeated lines, so their quartiles can coincide. The distance between
    the quartiles counts as `min_spread` at least.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("capital_words", "n_capital_words", "n_words", 0.05),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.08),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.06),
    Signal("doubled_words", "n_doubled_words", "n_words", 0.05),
)


@dataclass(frozen=True)
class QualityRules:
    """A document fails outright with under `min_words`, or over `max_repeat_percent` of them in repeated windows.

    Otherwise it fails if a signal lies more than `fence` interquartile ranges outside the quartiles of its
    language and source. Those with fewer than `min_group_docs` use the quartiles of their language, and
    failing that of the corpus. The quartiles come from sketches, and are within `relative_error` of the true ones.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    signals: Sequence[Signal] = SIGNALS
    fence: float = 4.0
    min_group_docs: int = 50
    relative_error: float = 0.005


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once; the optimiser would otherwise repeat it for each array element."""
    return F.transform(F.array(value), body)[0]


def _find_adjacent_duplicates(
    in_order: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements of a sorted array that have the same `key` as a neighbour."""

    def kept(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, at: key(item).isin(
                key(F.get(items, at - 1)), key(F.get(items, at + 1))
            ),
        )

    return _let(in_order, kept)


def _count_repeated_ngram_words(words: Column) -> Column:
    """The number of words in windows that occur twice.

    A window is marked by one integer, its hash above its start, so even a huge text takes little memory. Sorting
    the marks finds the few windows that share a hash, and only those are compared word by word.
    """

    def marks(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(hashes) - REPEAT_WINDOW + 1),
            lambda start: F.shiftleft(
                F.xxhash64(F.slice(hashes, start, REPEAT_WINDOW)), _START_BITS
            )
            + start,
        )

    def hash_of(mark: Column) -> Column:
        return F.shiftright(mark, _START_BITS)

    def start_of(mark: Column) -> Column:
        return F.pmod(mark, 1 << _START_BITS).cast("int")

    def content(mark: Column) -> Column:
        return make_struct(
            hash=hash_of(mark), words=F.slice(words, start_of(mark), REPEAT_WINDOW)
        )

    def compare(one: Column, other: Column) -> Column:
        return (
            F.when(content(one) == content(other), 0)
            .when(content(one) < content(other), -1)
            .otherwise(1)
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    suspects = _find_adjacent_duplicates(
        F.sort_array(_let(F.transform(words, lambda word: F.xxhash64(word)), marks)),
        hash_of,
    )
    repeated = F.transform(
        _find_adjacent_duplicates(F.array_sort(suspects, compare), content), start_of
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, _let(F.sort_array(repeated), covered)
    ).otherwise(0)


def _count_consecutive_repeats(words: Column) -> Column:
    """The number of words that equal the one before. Such stutter need not fill a whole window twice."""
    return F.size(F.filter(words, lambda word, at: word == F.get(words, at - 1)))


def _measure(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    split = docs.select(
        doc_key(),
        *(F.col(name).cast("string") for name in _GROUP_KEYS),
        text,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_capital_words": F.regexp_count(
            "text", F.lit(r"\p{Lu}{2,}+[^\x20\x09-\x0D]*+")
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _let(words, _count_repeated_ngram_words),
        "n_doubled_words": _let(words, _count_consecutive_repeats),
    }
    counted = split.select(
        "doc",
        *_GROUP_KEYS,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return counted.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def _build_quantile_sketches(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """A quantile sketch of each `signal` per language and source: the `docs` in the bucket around each `value`.

    The buckets are evenly spaced on a log scale (DDSketch: Masson, Rim and Lee, 2019), so a sketch has a few
    thousand at most. Sketches merge by adding their counts, which gives the same result in any order. Each task
    sketches its own rows, and the buckets of a large source are merged by different tasks.
    """
    growth = (1 + rules.relative_error) ** 2
    values = F.posexplode(F.array(*(signal.value() for signal in rules.signals))).alias(
        "signal", "value"
    )
    bucket = F.coalesce(
        F.pow(growth, F.rint(F.log(growth, "value"))), F.lit(0.0)
    ).alias("value")
    return (
        measured.select(*_GROUP_KEYS, values)
        .groupBy(*_GROUP_KEYS, "signal", bucket)
        .agg(F.count("*").alias("docs"))
    )


def _compute_thresholds(sketches: DataFrame, rules: QualityRules) -> Lookup:
    """The `limits` of every signal for each language and source, from its own sketches or from merged ones."""

    def limits(number: int, signal: Signal) -> Column:
        quartiles = F.percentile(
            F.when(F.col("signal") == number, F.col("value")),
            [0.25, 0.75],
            F.col("docs"),
        )
        margin = rules.fence * F.greatest(
            quartiles[1] - quartiles[0], F.lit(signal.min_spread)
        )
        return make_struct(low=quartiles[0] - margin, high=quartiles[1] + margin).alias(
            signal.name
        )

    all_limits = F.struct(
        *(limits(*numbered) for numbered in enumerate(rules.signals))
    ).alias("limits")
    size = (F.sum("docs") / len(rules.signals)).alias("size")
    levels = store(
        sketches.rollup(*_GROUP_KEYS).agg(
            F.grouping_id().alias("level"), size, all_limits
        )
    )

    trusted = F.when(F.col("size") >= rules.min_group_docs, F.col("limits"))
    by_source, by_language, overall = (
        levels.filter(F.col("level") == level) for level in (0, 1, 3)
    )
    languages = materialize_lookup(
        by_language.select("lang", trusted.alias("of_language")), "lang"
    )
    chosen = F.coalesce(trusted, "of_language", overall.select("limits").scalar())
    return materialize_lookup(
        languages.join(by_source).select(*_GROUP_KEYS, chosen.alias("limits")),
        *_GROUP_KEYS,
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def if_outside(signal: Signal) -> Column:
        limits = F.col("limits")[signal.name]
        # A small count varies by chance by about its square root, so short texts get that much slack.
        slack = F.try_divide(F.sqrt(signal.count), signal.per)
        is_low = F.lit(signal.two_sided) & (signal.value() + slack < limits["low"])
        return F.when(is_low | (signal.value() - slack > limits["high"]), signal.name)

    measured = store(_measure(docs, rules))
    thresholds = _compute_thresholds(
        _build_quantile_sketches(measured.filter(~F.col("base_failed")), rules), rules
    )
    outliers = F.array_compact(F.array(*map(if_outside, rules.signals)))
    judged = thresholds.join(measured).withColumn("outliers", outliers)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each row: `doc_id`, `lang`, `source`, its counts, `base_failed`, `limits`, `outliers` and `kept`.

    `outliers` names the signals outside the `limits` of the row's group. A null language or source is a group
    of its own. A null or empty text has no words and fails. Repeated rows all count, and get the same verdict.
    """
    return (
        _apply_quality_rules(docs, rules)
        .select(F.col("doc.id").alias("doc_id"), "*")
        .drop("doc")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows, with all their columns, that have the id and text of a row that `judge_quality` keeps."""
    kept = _apply_quality_rules(docs, rules).filter("kept").select("doc").distinct()
    return annotate(docs, materialize_lookup(kept, "doc"), "left_semi")
