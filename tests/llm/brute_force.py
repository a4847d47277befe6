"""Brute-force reference implementations of the corpus operators, on lists of (id, text)."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

Rows = Sequence[Sequence]


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            start + i
            for start, window in enumerate(windows)
            if counts[window] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def copies(rows: Rows) -> list[tuple]:
    """Group exact duplicates, ignoring ASCII case, and return (doc_id, keep_id, group_size, kept) for each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[utf8(text).lower()].append(doc_id)
    keep_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    return [
        (doc_id, keep_ids[text], len(ids), doc_id == keep_ids[text])
        for text, ids in groups.items()
        for doc_id in ids
    ]


def find_repeated_spans(rows: Rows, length: int) -> list[list[tuple[int, int]]]:
    """Return each row's maximal byte spans covered by `length`-byte windows that occur more than once in the corpus."""
    texts = [utf8(text) for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    spans_per_row = []
    for text in texts:
        covered = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                covered[start : start + length] = b"\1" * length
        spans_per_row.append([match.span() for match in re.finditer(b"\1+", covered)])
    return spans_per_row


def find_near_duplicate_groups(
    rows: Rows, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Cluster rows by Jaccard similarity and return (doc_id, n_shingles, component_id, kept) for each row.

    The component id is the smallest id in the connected component, and rows with that id are kept.
    """
    word_lists = [utf8(text).lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in word_lists
    ]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        smaller, larger = sorted((shingle_sets[left], shingle_sets[right]), key=len)
        if (
            smaller
            and components[left] is not components[right]
            and 100 * len(smaller) >= threshold_percent * len(larger)
        ):
            intersection_size = len(smaller & larger)
            if 100 * intersection_size >= threshold_percent * (
                len(smaller) + len(larger) - intersection_size
            ):
                components[left] |= components[right]
                for i in components[left]:
                    components[i] = components[left]
    min_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in components
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]
