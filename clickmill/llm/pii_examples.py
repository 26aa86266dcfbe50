"""Weakly labelled PII training data, built from corpus excerpts with regex labels and data augmentation.

Regex labels alone would only teach the model what the patterns already detect. Each excerpt is therefore augmented
with synthetic PII in formats the patterns miss, and with hard negatives that only resemble PII.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    sequence,
    substring,
    when,
    xxhash64,
)

from clickmill.llm.corpus import null_to_empty
from clickmill.llm.pii_patterns import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
)
from clickmill.plans.scratch import materialize

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
EXAMPLE_CHARACTERS = 80

# Placeholders: # is a digit, % an integer up to 255, ~ a word from the excerpt and ^ eight hexadecimal digits.
PII_TEMPLATES = {
    "email": [
        "~@~.com",
        "~.~@~.~.org",
        "~_##@~#.net",
        "~ [at] ~ [dot] com",
        "~.~[at]~[dot]org",
        "~(at)~.de",
        "~## (at) ~ (dot) net",
        "~.~ [at] ~.com",
    ],
    "ip": ["%.%.%.%", "%[.]%[.]%[.]%", "%.%.%[.]%", "%(.)%(.)%(.)%"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0###/#######",
        "0# ## ## ## ##",
    ],
    None: [
        "#.#",
        "v#.##.#",
        "20##-0#-1#",
        "##.0#.19##",
        "20##-0#-2# 1#:##",
        "$%,###.##",
        "%,###,###,###",
        "(19##)",
        "[%]",
        "% - %",
        "######",
        "978-#-###-#####-#",
        'key = "^^^^"',
        "^^",
        "www.~.com/~",
        "@~",
        "(~)",
        "[~]",
        "at ~.org",
    ],
}


def _generate_synthetic_value(
    template: str, words: list[str], rng: random.Random
) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "~": lambda: rng.choice(words)[:9],
        "^": lambda: rng.randbytes(4).hex(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _insert_synthetic_value(
    excerpt: str, spans: list[Span], words: list[str], rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert a synthetic value at a word boundary and return the updated excerpt and spans."""
    kind = rng.choice([*PII_TEMPLATES, "email", "phone", None, None])
    value = _generate_synthetic_value(rng.choice(PII_TEMPLATES[kind]), words, rng)
    insertion = value + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
    boundaries = [
        0,
        *(
            match.end()
            for match in re.finditer(
                r"\s", excerpt[: EXAMPLE_CHARACTERS - len(insertion)]
            )
        ),
    ]
    offset = rng.choice(
        [
            pos
            for pos in boundaries
            if not any(span.start < pos < span.end for span in spans)
        ]
    )
    shifted_spans = [
        (
            Span(span.start + len(insertion), span.kind, span.end + len(insertion))
            if span.start >= offset
            else span
        )
        for span in spans
    ]
    synthetic_spans = (
        [Span(offset, PII_KINDS.index(kind), offset + len(value))] if kind else []
    )
    return (
        excerpt[:offset] + insertion + excerpt[offset:],
        shifted_spans + synthetic_spans,
    )


def _augment_excerpt(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Label the excerpt and insert one synthetic value, or two to mimic an email signature or a table."""
    words = re.findall("[A-Za-z]{2,}", excerpt) or ["example"]
    example = (excerpt, find_pattern_spans(excerpt))
    for _ in range(rng.randint(1, 2)):
        example = _insert_synthetic_value(*example, words, rng)
    return example


def _label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    for batch in batches:
        examples = [
            _augment_excerpt(row["excerpt"], random.Random(row["seed"]))
            for row in batch.to_pylist()
        ]
        spans = [
            [(PII_KINDS[span.kind], span.start, span.end) for span in spans]
            for _, spans in examples
        ]
        texts = pa.array([text for text, _ in examples], pa.string())
        yield pa.record_batch({"text": texts, "spans": pa.array(spans, span_type)})


def build_weakly_labelled_examples(docs: DataFrame, num_examples: int) -> DataFrame:
    """Build roughly ``num_examples`` excerpts labelled with ``spans``, sampled from that many documents or fewer."""
    texts = docs.select(null_to_empty("text").alias("text"))
    num_docs = docs.count()
    # Half of the excerpts start at a pseudo-random offset, the rest shortly before the first digit or @, if any.
    text_hash = xxhash64("text")
    match_pos = regexp_instr("text", lit(PREFILTER_PATTERN))
    random_start = (
        pmod(text_hash, greatest(length("text") - EXAMPLE_CHARACTERS, lit(1))) + 1
    )
    start = when(
        (text_hash > 0) & (match_pos > 0), greatest(match_pos - 30, lit(1))
    ).otherwise(random_start)
    sampled = texts.filter(pmod(text_hash, lit(max(num_docs, 1))) < num_examples)
    excerpts = sampled.select(
        substring("text", start.cast("int"), EXAMPLE_CHARACTERS).alias("excerpt")
    ).distinct()
    # Add an empty excerpt so that every template can produce examples regardless of the corpus contents.
    excerpts = materialize(excerpts.union(docs.sparkSession.sql("SELECT ''")))
    variant = explode(sequence(lit(1), lit(-(-num_examples // excerpts.count()))))
    seeded = excerpts.withColumn("variant", variant).selectExpr(
        "excerpt", "xxhash64(excerpt, variant) AS seed"
    )
    return seeded.coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(_label_batches, LABELLED_SCHEMA)
