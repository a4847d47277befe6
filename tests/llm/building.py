"""Helpers for building small synthetic test documents."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er an re on in ed nd ha at es ing tion ly wh".split(),
    "de": "en ch ein ung sch ie ge be ver keit ü ö ß pf tz".split(),
    "fr": "é è eau oi eux ai que ment elle ier aux ç ê le".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "two  spaces and   three,\ttabs\r\nand lines \n",
    "\x00nul\x00\x00 bytes\x00",
    "It's HE'LL they'RE 'd '' 12345 3.14",
    "İstanbul ΟΔΟΣ Straße ǅ e\u0301 \u212b",
    "no\xa0break \xa0 next\x85line \u2028 \u3000wide \x1c\x1f",
    "日本語のテキスト 한국어 👩‍👩‍👧 \U00020000",
    "a  <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|> <|endof",
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """doc row rows count part ids spans start end keep_id group_size kept leader node component
    component_id n_shingles signature words lines limits lang_pred score rejected content first refers_to host path
    shape template is_bad offset chunk n_bytes n_tokens _right_doc""".split()


def words(seed: object, count: int, lang: str = "en") -> list[str]:
    """Generate `count` synthetic words deterministically from `seed`."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed: object, word_count: int, lang: str = "en") -> str:
    return " ".join(words(seed, word_count, lang))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows with optional language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, *exclude: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in exclude
        }
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate id, null ids and a very long text."""
    id_edge_cases = [(-1, generate_text("twice", 60))] * 2 + [
        (-2, generate_text("one", 60)),
        (-2, generate_text("other", 60)),
    ]
    id_edge_cases += [
        (None, generate_text("nameless", 60)),
        (None, generate_text("other", 60)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *id_edge_cases,
        (1 << 40, generate_text("long", 70_000)),
    ]


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
