"""Synthetic test documents and the edge-case rows that every operator must handle."""

import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, added to the input to catch name collisions.
CONFLICTING_COLUMNS = [
    "count",
    "size",
    "words",
    "spans",
    "digest",
    "before",
    "row",
    "kept",
    "part",
    "signature",
    "score",
    "name",
]

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "an", "the", "ß", "in"]


@cache
def _vocabulary() -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(5000)]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences from the synthetic vocabulary."""
    words = rng.choices(_vocabulary(), k=num_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    sentence_starts = [True, *("." in sep for sep in separators)]
    parts = zip(words, separators, sentence_starts, strict=False)
    return "".join(
        (word.title() if capitalize else word) + sep for word, sep, capitalize in parts
    ).rstrip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.choice([0, 1, 1])] = rng.choices(
            _vocabulary(), k=rng.choice([0, 1, 1])
        )
    return " ".join(words)


def make_edge_case_rows(
    rng: random.Random, long_words: int = 200_000
) -> list[tuple[int | None, str | None]]:
    """Build edge-case ``(doc_id, text)`` rows.

    Covers null, empty, blank, very short and very long texts, Unicode whitespace, boundary and null IDs,
    and duplicate rows and IDs.
    """
    duplicate_text = generate_text(rng, 70)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r "),
        (-4, "Word"),
        (-5, "wORD"),
        (-6, "a\u00a0b\u2003c\x1cd\x85e 😀 É é \x00"),
        (-7, generate_text(rng, long_words)),
        (-8, "x" * 100_000),
        (-9, duplicate_text),
        (-9, duplicate_text),
        (-10, "first version"),
        (-10, "second version"),
        (-(2**63), duplicate_text),
        (2**63 - 1, duplicate_text),
        (None, generate_text(rng, 60)),
    ]


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame with the full schema plus conflicting columns from ``(doc_id, text[, lang, source])`` rows."""
    full_rows = [
        (doc_id, text, *(metadata or ("en", "web")), len(text or ""))
        for doc_id, text, *metadata in rows
    ]
    return with_conflicting_columns(
        make_df(spark, full_rows, DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def sample_rows(tables: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{tables}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
