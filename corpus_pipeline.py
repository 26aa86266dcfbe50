"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact PII and pack.

Each stage takes the Spark session, the previous stage's output and the corpus tables directory. All but the last
return the columns of ``documents``; other columns are dropped. Rows with a null ``doc_id`` are dropped, and rows
are deduplicated by ``doc_id``, keeping the lexicographically greatest text. Empty input produces empty output.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickmill.llm.corpus import load_corpus_table, deduplicate_by_doc_id
from clickmill.llm.decontamination import find_contamination
from clickmill.llm.jaccard import near_duplicate_groups
from clickmill.llm.packing import token_pieces_with_checksums, pack_pieces
from clickmill.llm.pii import fit_corpus_tagger, redact_pii
from clickmill.llm.quality_rules import judge_quality
from clickmill.operators.skew import join_lookup
from clickmill.plans.scratch import temporary_steps, new_scratch_path
from clickmill.sources.folders import Journal
from clickmill.sources.tables import write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Document columns other than doc_id and text.
METADATA_COLUMNS = ["lang", "source", "n_chars"]


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(docs, *METADATA_COLUMNS)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return join_lookup(docs, excluded_docs.select("doc_id"), "doc_id", "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts are dropped as too short."""
    docs = _deduplicate_by_id(docs)
    return _exclude_documents(docs, judge_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (5-word shingles, Jaccard >= 0.8). Texts with no words are kept."""
    docs = _deduplicate_by_id(docs)
    return _exclude_documents(
        docs, near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts with no words are kept."""
    scored = find_contamination(
        docs,
        load_corpus_table(spark, sf_dir, "benchmark"),
        carried=["text", *METADATA_COLUMNS],
    )
    return scored.filter("NOT contaminated").select("doc_id", "text", *METADATA_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``. Null texts stay null."""
    docs = _deduplicate_by_id(docs)
    redacted = docs.withColumn("text", redact_pii("text", fit_corpus_tagger(docs)))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and sequence position. Null texts are treated as empty."""
    return pack_pieces(token_pieces_with_checksums(docs))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def resume(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the stages not yet completed in ``folder`` and return the final stage's output.

    Each output is written to a new table there, recorded in the journal and read back, so a failed run loses only
    the stage in progress. The input tables must not change between runs that share a folder.
    """
    journal = Journal(spark, f"{folder}/_progress")
    last_completed, state = journal.latest()
    if state and state["tables"] != sf_dir:
        raise ValueError(f"{folder} holds the stages of {state['tables']}")
    docs = (
        spark.read.parquet(state["result"])
        if state
        else load_corpus_table(spark, sf_dir)
    )
    for stage_index, (name, stage) in enumerate(
        STAGES[last_completed + 1 :], last_completed + 1
    ):
        output_path = f"{folder}/{name}-{uuid.uuid4().hex}"
        with temporary_steps(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
        journal.record(
            stage_index, {"tables": sf_dir, "stage": name, "result": output_path}
        )
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing their outputs to a new path under the shared checkpoint folder."""
    return resume(spark, sf_dir, new_scratch_path(spark, "corpus_pipeline"))
