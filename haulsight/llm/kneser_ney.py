"""Interpolated Kneser-Ney character models, estimated with Spark and stored in sorted hash arrays.

Letters are lowercased and each run of non-letters is collapsed to one space. Symbols are 16 bits wide, so an n-gram
of up to four packs into one integer, with its last symbol in the lowest bits and zero padding at the start of a text.
"""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.llm.batches import flatten
from haulsight.llm.corpus import top_rows_by_weight, store, with_group_stats

ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(SYMBOL_BITS)


def _mask(n_symbols: int) -> int:
    return (1 << SYMBOL_BITS * n_symbols) - 1


@cache
def symbol_table() -> np.ndarray:
    """Map each code point to a symbol. The rare letters beyond 16 bits share the 2,048 surrogate code points."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        code_point = ord(letter.lower()[0])
        table[ord(letter)] = (
            code_point if code_point <= _mask(1) else 0xD800 + code_point % 2048
        )
    return table


def ngrams(texts: pa.Array, symbol_lookup: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and word end, and the offsets that delimit each text's n-grams."""
    data, _ = flatten(texts)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy())
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    symbols = np.insert(symbol_lookup.take(code_points), ends, _SPACE)
    is_letter = symbols != _SPACE
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    starts = np.concatenate(([0], ends[:-1])) + np.arange(len(texts))
    bounds = np.concatenate(
        ([0], np.add.reduceat(keep_mask, starts, dtype=np.int64).cumsum())
    )

    # Once reversed, four little-endian symbols form one integer with the last symbol in its lowest bits.
    reversed_symbols = np.concatenate(
        (symbols[keep_mask][::-1], np.zeros(ORDER, np.uint16))
    ).astype("<u2", copy=False)
    grams = np.ndarray(bounds[-1], "<u8", reversed_symbols, strides=(2,))[::-1].copy()
    for prefix_len in range(1, ORDER):
        grams[bounds[:-1][np.diff(bounds) >= prefix_len] + prefix_len - 1] &= np.uint64(
            _mask(prefix_len)
        )
    return grams, bounds


class HashArray(NamedTuple):
    """Lookup table sorted by key hash. The hash is one-to-one, so keys never collide."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        key_hashes = keys * _HASH_MULTIPLIER
        indices = np.minimum(self.hashes.searchsorted(key_hashes), len(self.hashes) - 1)
        return np.where(
            self.hashes[indices] == key_hashes, self.values[indices], default
        )


def _build_hash_array(keys: np.ndarray, values: np.ndarray) -> HashArray:
    sort_order = (keys * _HASH_MULTIPLIER).argsort()
    return HashArray(keys[sort_order] * _HASH_MULTIPLIER, values[sort_order])


class CharacterModel:
    """Character language model with discounted n-gram probabilities and context backoff weights for each order."""

    def __init__(
        self, orders: np.ndarray, grams: np.ndarray, discounted_probs: np.ndarray
    ):
        self._levels = []
        for order in range(1, ORDER + 1):
            keys = grams[orders == order]
            probs = discounted_probs[orders == order]
            contexts, context_ids = np.unique(keys >> _SHIFT, return_inverse=True)
            self._levels.append(
                (
                    _build_hash_array(keys, probs),
                    _build_hash_array(contexts, 1 - np.bincount(context_ids, probs)),
                )
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal of each n-gram's last symbol, in bits. Unigrams back off to a uniform distribution."""
        probability = np.full(len(grams), 0.5**SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(self._levels, 1):
            keys = grams & np.uint64(_mask(order))
            probability = (
                discounted_probs.get(keys, 0.0)
                + backoff_weights.get(keys >> _SHIFT, 1.0) * probability
            )
        return -np.log2(probability)


def fit_character_models(
    counts: DataFrame, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Fit one model per `lang` from the `count` of each highest-order `gram`.

    Lower orders use continuation counts: the number of distinct symbols that precede an n-gram. At most `max_ngrams`
    are collected to the driver, ranked by relative frequency within their language and order. The probability mass
    of pruned n-grams goes to the next lower order.
    """
    level = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    levels = level.withColumn("order", F.lit(ORDER))
    for order in range(ORDER - 1, 0, -1):
        level = level.groupBy(
            "lang", F.col("gram").bitwiseAND(_mask(order)).alias("gram")
        ).count()
        levels = levels.union(level.withColumn("order", F.lit(order)))
    levels = store(levels)

    count = F.col("count")
    n_singletons = F.count_if(count == 1) + 1
    n_doubletons = F.count_if(count == 2) + 1
    discount = (n_singletons / (n_singletons + 2 * n_doubletons)).alias("discount")
    ngram_stats = with_group_stats(
        levels, ["lang", "order"], discount, F.sum(count).alias("all")
    )
    # Window partitions are bounded: each context has at most one row per symbol.
    context_window = Window.partitionBy(
        "lang", "order", F.shiftrightunsigned("gram", SYMBOL_BITS)
    )
    ngram_stats = ngram_stats.withColumn(
        "discounted", (count - F.col("discount")) / F.sum(count).over(context_window)
    )
    top_ngrams = top_rows_by_weight(ngram_stats, count / F.col("all"), max_ngrams)
    table = (
        top_ngrams.select("lang", "order", "gram", "discounted")
        .toArrow()
        .to_pandas(strings_to_categorical=True)
    )
    return {
        lang: CharacterModel(
            rows["order"].values,
            rows["gram"].values.view(np.uint64),
            rows["discounted"].values,
        )
        for lang, rows in sorted(
            table.groupby("lang", observed=True), key=lambda group: group[0]
        )
    }
