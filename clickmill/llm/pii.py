"""PII detection and redaction, using regexes for standard formats and a trained tagger for the rest."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from clickmill.functions.text import ColumnOrName, as_column
from clickmill.llm.corpus import load_corpus_table, null_to_empty
from clickmill.llm.pii_examples import (
    EXAMPLE_CHARACTERS,
    build_weakly_labelled_examples,
)
from clickmill.llm.pii_patterns import (
    PII_KINDS,
    PII_CANDIDATE_PATTERN,
    Span,
    is_plausible,
    find_pattern_spans,
)
from clickmill.llm.tagger import Tagger
from clickmill.llm.words import slice_batches
from clickmill.plans.scratch import materialize

TRAINING_EXAMPLES = 4096
TRAINING_STEPS = 400
MAX_BATCH_BYTES = 4 << 20

PII_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, learned: boolean>>"


def train_tagger(
    labelled: DataFrame,
    examples: int = TRAINING_EXAMPLES,
    steps: int = TRAINING_STEPS,
    further_kinds: Sequence[str] = (),
) -> Tagger:
    """Train a tagger on up to ``examples`` excerpts of texts labelled with ``spans`` (``kind``, ``start``, ``end``).

    The tagger learns the standard PII kinds plus ``further_kinds`` that no regex can match, such as names. Each
    span produces one excerpt around it, and a text without spans produces one from its start. Null texts and span
    arrays are treated as empty, and spans of unknown kinds are ignored. Raises ``ValueError`` if there are no rows.
    """
    tagger = Tagger(further_kinds)
    valid_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(*tagger.kinds) & (span["start"] < span["end"]),
    )
    texts = labelled.select(
        null_to_empty("text").alias("text"), valid_spans.alias("spans")
    )
    context_length_sql = f"greatest({EXAMPLE_CHARACTERS} - (span.end - span.start), 1)"
    excerpts = texts.selectExpr("*", "explode_outer(spans) AS span").selectExpr(
        f"int(greatest(span.start - pmod(hash(text, span), {context_length_sql}), 0)) AS skip",
        f"substring(text, skip + 1, {EXAMPLE_CHARACTERS}) AS excerpt",
        """transform(
            filter(coalesce(spans, array()), one -> one.end > skip AND one.start < skip + length(excerpt)),
            one -> (one.kind, greatest(one.start - skip, 0), least(one.end - skip, length(excerpt)))) AS spans""",
    )
    excerpts = materialize(excerpts.drop("skip").withColumn("draw", xxhash64("*")))
    candidates = excerpts.filter(
        pmod("draw", lit(max(excerpts.count(), 1))) < 2 * examples
    )
    sample = [
        (
            text,
            [Span(start, tagger.kinds.index(kind), end) for kind, start, end in spans],
        )
        for text, spans, _ in candidates.orderBy("draw").limit(examples).collect()
    ]
    if not sample:
        raise ValueError("there are no labelled texts to learn from")
    tagger.fit(sample, steps)
    return tagger


def fit_corpus_tagger(
    docs: DataFrame, examples: int = TRAINING_EXAMPLES, steps: int = TRAINING_STEPS
) -> Tagger:
    """Train a tagger for an unlabelled corpus on up to ``examples`` weakly labelled excerpts."""
    return train_tagger(build_weakly_labelled_examples(docs, examples), examples, steps)


def _find_additional_spans(
    text: str, pattern_spans: Sequence[Span], predicted_spans: Sequence[Span]
) -> Iterator[Span]:
    """Yield the parts of predicted spans that lie outside all pattern matches and pass ``is_plausible``."""
    unmatched_mask = bytearray(b"x" * len(text))
    for span in pattern_spans:
        unmatched_mask[span.start : span.end] = bytes(span.end - span.start)
    for span in predicted_spans:
        for start, end in (
            match.span()
            for match in re.compile(b"x+").finditer(
                unmatched_mask, span.start, span.end
            )
        ):
            fragment = text[start:end]
            trimmed = span._replace(
                start=end - len(fragment.lstrip()), end=start + len(fragment.rstrip())
            )
            if is_plausible(text, trimmed):
                yield trimmed


def _iter_pii_spans(
    tagger: Tagger, column: pa.Array
) -> Iterator[tuple[str, list[Span]]]:
    for batch in slice_batches(
        [pa.record_batch({"text": column.fill_null("")})], limit=MAX_BATCH_BYTES
    ):
        texts = batch["text"].to_pylist()
        candidate_mask = pc.match_substring_regex(
            batch["text"], PII_CANDIDATE_PATTERN
        ).to_pylist()
        # Non-candidates cannot contain a valid span of a standard kind, but custom kinds can appear in any text.
        rows = [
            row
            for row, is_candidate in enumerate(candidate_mask)
            if is_candidate or tagger.kinds != PII_KINDS
        ]
        predicted_spans = [[] for _ in texts]
        for index, span in tagger.spans([texts[row] for row in rows]):
            predicted_spans[rows[index]].append(span)
        for text, is_candidate, spans in zip(
            texts, candidate_mask, predicted_spans, strict=True
        ):
            matches = find_pattern_spans(text) if is_candidate else []
            yield text, (
                sorted([*matches, *_find_additional_spans(text, matches, spans)])
                if spans
                else matches
            )


def detect_pii(text: ColumnOrName, tagger: Tagger) -> Column:
    """Return the PII spans in the full text as a ``PII_SPANS_SCHEMA`` column, sorted by start and then kind.

    Offsets are in code points with an exclusive end. All pattern matches are reported, even if different kinds
    overlap, and the tagger adds ``learned`` spans outside them. Null or empty text has no spans. Rows are processed
    independently, so duplicate rows get identical results.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "learned": pa.bool_(),
    }

    @arrow_udf(PII_SPANS_SCHEMA)
    def find_personal_data(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            [
                (tagger.kinds[span.kind], span.start, span.end, span.learned)
                for span in spans
            ]
            for _, spans in _iter_pii_spans(tagger, texts)
        ]
        return pa.array(spans_per_text, pa.list_(pa.struct(fields)))

    return find_personal_data(null_to_empty(text))


def _redact_spans(text: str, spans: Sequence[Span], kinds: Sequence[str]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{kinds[span.kind].upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_pii(text: ColumnOrName, tagger: Tagger) -> Column:
    """Replace each span found by ``detect_pii`` with an uppercase placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first span. Null text stays null.
    """

    @arrow_udf("string")
    def redact_personal_data(texts: pa.Array) -> pa.Array:
        redacted = pa.array(
            [
                _redact_spans(*row, tagger.kinds)
                for row in _iter_pii_spans(tagger, texts)
            ],
            texts.type,
        )
        return pc.if_else(texts.is_valid(), redacted, texts)

    return redact_personal_data(as_column(text).cast("string"))


def corpus_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's pattern match counts by kind, a digest of matches, and all spans as ``kind:start:end``."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = load_corpus_table(spark, tables)
    detections = docs.select(
        "doc_id", detect_pii("text", fit_corpus_tagger(docs)).alias("found")
    )
    return detections.withColumn(
        "matches", expr("filter(found, span -> NOT span.learned)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(matches, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_sql('matches')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
        "bigint(size(found) - size(matches)) AS n_learned",
    )
