"""Run corpus operators from the command line, reading Parquet tables and writing a Parquet table or a fitted model."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickmill.llm.chat import format_conversations
from clickmill.llm.corpus import load_corpus_table
from clickmill.llm.decontamination import find_contamination
from clickmill.llm.jaccard import near_duplicate_groups
from clickmill.llm.license_notices import common_notices
from clickmill.llm.licenses import CONTAINMENT, scan_licenses
from clickmill.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_pieces
from clickmill.llm.pii import fit_corpus_tagger, redact_pii, train_tagger
from clickmill.llm.quality_model import (
    QualityModel,
    apply_quality,
    learn_quality,
    score_quality,
)
from clickmill.llm.quality_rules import judge_quality
from clickmill.llm.saved import load_model, save_model
from clickmill.llm.sharding import (
    ROWS_PER_FILE,
    SHARDS,
    assign_shards,
    join_shard_assignments,
    shard_by_text,
    write_shards,
)
from clickmill.llm.substrings import remove_repeated_passages
from clickmill.llm.tagger import Tagger
from clickmill.llm.tokens import END_OF_DOCUMENT_ID, tokenize_into_pieces
from clickmill.session import build_session
from clickmill.sources.tables import write_table


def _run_apply_quality(docs: DataFrame, model: str) -> DataFrame:
    return apply_quality(docs, load_model(docs.sparkSession, QualityModel, model))


def _run_license_scan(
    docs: DataFrame, templates: str | None = None, containment: float = CONTAINMENT
) -> DataFrame:
    spark = docs.sparkSession
    return scan_licenses(
        docs,
        spark.read.parquet(templates) if templates else common_notices(spark),
        containment,
    )


def _redact(docs: DataFrame, model: str | None = None) -> DataFrame:
    tagger = (
        load_model(docs.sparkSession, Tagger, model)
        if model
        else fit_corpus_tagger(docs)
    )
    return docs.select("doc_id", redact_pii("text", tagger).alias("text"))


def _write_shards(
    docs: DataFrame,
    save_to: str,
    shards: int = SHARDS,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    manifest = write_shards(
        join_shard_assignments(docs, shard_by_text(docs, shards)),
        save_to,
        rows_per_file,
    )
    manifest.write.parquet(f"{save_to}/_manifest")


def _pack(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    return assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(docs, capacity, tokenizer_file, end_id), capacity
        )
    )


# A command's DataFrame parameters are loaded from --tables. Parameters with a type in OPTION_TYPES become CLI options.
COMMANDS: dict[str, tuple[Callable, str]] = {
    "contamination": (find_contamination, "find passages of the benchmark"),
    "near-duplicates": (near_duplicate_groups, "group exact and near copies"),
    "cut-repeats": (
        remove_repeated_passages,
        "cut passages that an earlier document has",
    ),
    "quality-rules": (judge_quality, "reject junk without labels"),
    "quality-scores": (
        score_quality,
        "learn quality from labels and score all documents",
    ),
    "learn-quality": (learn_quality, "learn quality from labels and store the model"),
    "apply-quality": (_run_apply_quality, "score all documents with a stored model"),
    "licenses": (
        _run_license_scan,
        "find common licence notices, or those in a table of templates",
    ),
    "learn-tagger": (
        train_tagger,
        "learn personal data from labelled spans and store the model",
    ),
    "redact": (
        _redact,
        "replace personal data, with a stored model or one fitted to these documents",
    ),
    "shard": (shard_by_text, "assign even shards that keep copies together"),
    "shard-linked": (
        assign_shards,
        "assign even shards that cut few of the given links",
    ),
    "write-shards": (
        _write_shards,
        "write even shards and their manifest to a new folder",
    ),
    "pack": (_pack, "pack token ids into training sequences"),
    "format-chats": (format_conversations, "format conversations with a loss mask"),
}
# Maps parameter names to table names where they differ.
TABLE_NAMES = {
    "docs": "documents",
    "turns": "conversations",
    "labelled": "labelled_spans",
}
OPTION_TYPES: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
}


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _get_input_tables(function: Callable) -> dict[str, str]:
    """Map each DataFrame parameter to the name of its input table."""
    names = (
        parameter.name
        for parameter in _get_parameters(function)
        if parameter.annotation is DataFrame
    )
    return {name: TABLE_NAMES.get(name, name) for name in names}


def _get_option_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in _get_parameters(function)
        if parameter.annotation in OPTION_TYPES
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (function, summary) in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(function) or summary
        )
        files = " and ".join(
            f"{table}.parquet" for table in _get_input_tables(function).values()
        )
        command.add_argument("--tables", required=True, help=f"the folder with {files}")
        command.add_argument(
            "--save-to",
            required=True,
            help="the result to write or replace; shards need a new one",
        )
        for option in _get_option_parameters(function):
            if option.name != "save_to":
                optional = {"default": option.default, "help": "default: %(default)s"}
                settings = (
                    {"required": True} if option.default is option.empty else optional
                )
                command.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    **settings | OPTION_TYPES[option.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or build_session(f"clickmill {args.command}")
    function, _ = COMMANDS[args.command]
    tables = {
        name: load_corpus_table(spark, args.tables, table)
        for name, table in _get_input_tables(function).items()
    }
    match function(
        **tables,
        **{
            option.name: getattr(args, option.name)
            for option in _get_option_parameters(function)
        },
    ):
        case DataFrame() as df:
            write_table(df, args.save_to)
        case QualityModel() | Tagger() as model:
            save_model(spark, model, args.save_to)


if __name__ == "__main__":
    main()
