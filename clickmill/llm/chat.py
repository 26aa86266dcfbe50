"""Format conversations for fine-tuning with a loss mask, and parse them back, using only native Spark expressions."""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnull,
    lag,
    lead,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from clickmill.llm.corpus import null_to_empty
from clickmill.operators.ranking import with_position
from clickmill.operators.skew import HeavyKeys, Lookup, join_lookup
from clickmill.plans.shaping import with_column_once

# Maximum number of turns of one conversation that a task collects into a single row.
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that format each run of same-role turns as ``opening role body text (next_turn text)* closing``.

    In a text or role, markers and ``reserved`` strings are escaped with a backslash after their first character, and
    backslashes are doubled. This prevents marker injection and keeps the formatting reversible.
    """

    opening: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    next_turn: str = "<|im_next|>"
    closing: str = "<|im_end|>"
    # Control strings of other common templates, which a tokenizer may also treat as special tokens.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.body, self.next_turn, self.closing, *self.reserved

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters and may hold no backslash"
            )
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(
                    f"{left!r} and {right!r} can overlap, so texts could not be read back"
                )

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn's ``conv_id``, its sort keys ``place`` and ``text``, and an order-preserving ``part`` key."""
    turn = col("turn").cast("bigint")
    rows = turns.select(
        "conv_id",
        expr(
            f"coalesce(shiftright(bigint(turn), {turns_per_part.bit_length() - 1}), {2**63 - 1}) AS block"
        ),
        struct(isnull(turn), turn, null_to_empty("role").alias("role")).alias("place"),
        null_to_empty("text").alias("text"),
    ).withColumn("key", xxhash64("conv_id", "block"))
    # Bucketing by turn number avoids a sort, unless repeated turn numbers make a block too large.
    skewed_keys = Lookup(
        rows.groupBy("key").count().filter(col("count") > turns_per_part)
    )
    numbered = rows.withColumn("position", lit(0))
    if skewed_keys.count:
        skewed = with_position(
            join_lookup(rows, skewed_keys, "key", "left_semi").orderBy(
                "conv_id", "place", "text"
            )
        )
        numbered = join_lookup(numbered, skewed_keys, "key", "left_anti").unionByName(
            skewed
        )
    return numbered.selectExpr(
        "conv_id", f"(block, position div {turns_per_part}) AS part", "place", "text"
    )


def _link_parts_by_window(parts: DataFrame) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy("part")
    return parts.select(
        "conv_id",
        "part",
        (row_number().over(window).cast("bigint") - 1).alias("number"),
        lag("last_role").over(window).alias("previous_role"),
        lead("part").over(window).isNull().alias("is_last"),
    )


def _link_parts_by_position(parts: DataFrame) -> DataFrame:
    # Wrap the id in a struct to make the join key null-safe.
    numbered = with_position(parts.orderBy("conv_id", "part")).withColumn(
        "key", struct("conv_id")
    )
    bounds = numbered.groupBy("key").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    previous_roles = numbered.selectExpr(
        "key", "position + 1 AS position", "last_role AS previous_role"
    )
    linked = join_lookup(numbered, bounds, "key").join(
        previous_roles, ["key", "position"], "left"
    )
    return linked.selectExpr(
        "conv_id",
        "part",
        "position - first AS number",
        "previous_role",
        "position = last AS is_last",
    )


def _compute_part_boundaries(rows: DataFrame, heavy_keys: HeavyKeys) -> DataFrame:
    """Compute each part's ``number`` within its conversation, its ``previous_role`` and its ``is_last`` flag.

    A regular conversation is windowed in a single task. Conversations in ``heavy_keys`` use a distributed sort.
    """
    regular, skewed = heavy_keys.split(
        rows.groupBy("conv_id", "part").agg(F.max("place")["role"].alias("last_role"))
    )
    boundaries = _link_parts_by_window(regular)
    return (
        boundaries.unionByName(_link_parts_by_position(skewed))
        if heavy_keys.found
        else boundaries
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Group sorted turns into runs of the same ``role``, each with its ``texts``."""

    def append_turn(runs: Column, turn: Column) -> Column:
        last_run = try_element_at(runs, lit(-1))
        extended_run = last_run.withField(
            "texts", array_append(last_run["texts"], turn["text"])
        )
        new_run = struct(turn["role"].alias("role"), array(turn["text"]).alias("texts"))
        updated_runs = array_append(F.slice(runs, 1, size(runs) - 1), extended_run)
        return when(last_run["role"] == turn["role"], updated_runs).otherwise(
            array_append(runs, new_run)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_turns(template: ChatTemplate) -> Column:
    """Render each turn in a part's ``runs`` as its marker prefix (``lead``), escaped ``text`` and ``trained`` flag."""

    def render_run(run: Column, run_index: Column) -> Column:
        header = concat(
            lit(template.opening), template.escape(run["role"]), lit(template.body)
        )
        prefix = (
            when((run_index == 0) & isnull("previous_role"), header)
            .when(
                (run_index == 0) & (col("previous_role") == run["role"]),
                template.next_turn,
            )
            .otherwise(concat(lit(template.closing), header))
        )
        return transform(
            run["texts"],
            lambda text, i: struct(
                when(i == 0, prefix).otherwise(template.next_turn).alias("lead"),
                template.escape(text).alias("text"),
                (run["role"] == template.trained_role).alias("trained"),
            ),
        )

    return flatten(transform("runs", render_run))


_LOSS_SPANS_SQL = """
    aggregate(
        entries,
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>)),
        (done, entry) -> named_struct(
            'at', done.at + length(entry.lead) + length(entry.text),
            'spans', IF(NOT entry.trained, done.spans, array_append(done.spans, named_struct(
                'start', done.at + length(entry.lead), 'end', done.at + length(entry.lead) + length(entry.text))))),
        done -> done.spans)"""


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) into one ``text`` per ``conv_id`` and ``part``.

    A part holds at most ``turns_per_part`` turns, so a typical conversation is one row, while a very long one is
    distributed across tasks. The concatenated text does not depend on the part size. ``loss_spans`` are the code point
    ranges within a part (``start`` inclusive, ``end`` exclusive) that cover exactly the trained role's texts.
    ``previous_role`` is the last role of the preceding part, and ``is_last`` marks the final part.

    Ties on turn number are broken by role and then text, and null turn numbers sort last. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces no rows.
    """
    rows = _assign_parts(turns, turns_per_part)
    # Compute boundary metadata without the texts, then shuffle it together with each part's turns.
    boundaries = _compute_part_boundaries(rows, HeavyKeys(turns, "conv_id"))
    sorted_turns = sort_array(
        collect_list(when(isnull("number"), struct("place", "place.role", "text")))
    )
    parts = rows.unionByName(boundaries, allowMissingColumns=True).groupBy(
        "conv_id", "part"
    )
    parts = parts.agg(
        sorted_turns.alias("turns"),
        *(F.max(name).alias(name) for name in boundaries.columns[2:]),
    )
    merged = with_column_once(parts, "runs", _merge_consecutive_turns(col("turns")))
    suffix = when(col("is_last"), template.closing).otherwise("")
    rendered_text = array_join(
        transform("entries", lambda entry: concat(entry["lead"], entry["text"])), ""
    )
    return with_column_once(merged, "entries", _render_turns(template)).select(
        "conv_id",
        col("number").alias("part"),
        concat(rendered_text, suffix).alias("text"),
        expr(_LOSS_SPANS_SQL).alias("loss_spans"),
        "previous_role",
        "is_last",
    )


def parse_turns(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``turns`` (``role``, ``text``) parsed from each part returned by ``format_conversations``.

    Also adds ``trained_text``, the unescaped text in the loss spans. Both are derived only from the formatted output.
    """
    opening, body, next_turn, closing = map(re.escape, template.controls[:4])

    def parse_run(run: Column, run_index: Column) -> Column:
        # Text before a part's first opening marker continues the previous part's last role.
        role = when(run_index == 0, col("previous_role")).otherwise(
            template.unescape(run[0])
        )
        texts = F.filter(run, lambda _, i: i > 0)
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    runs = split(regexp_replace("text", closing, ""), opening)
    turns = flatten(
        transform(
            transform(runs, lambda run: split(run, f"{body}|{next_turn}")), parse_run
        )
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: substring("text", span["start"] + 1, span["end"] - span["start"]),
    )
    return formatted.withColumns(
        {"turns": turns, "trained_text": template.unescape(array_join(loss_texts, ""))}
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and digests of the parsed turns and trained text per ``conv_id``, to reconcile with the source.

    Spark can't compute a SHA-256 incrementally across rows. Unlike formatting, this audit therefore collects all parts
    of a long conversation, which must fit in one task. Single-part conversations are not shuffled.
    """
    parts = parse_turns(formatted, template).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "bigint(length(text)) AS formatted_chars",
        r"""array(struct(
            part,
            array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS spoken,
            trained_text)) AS pieces""",
        "part = 0 AND is_last AS is_whole",
    )
    merged = parts.filter("NOT is_whole").groupBy("conv_id")
    merged = merged.agg(
        F.sum("n_turns"),
        F.sum("formatted_chars"),
        sort_array(flatten(collect_list("pieces"))),
    )
    return (
        parts.filter("is_whole")
        .drop("is_whole")
        .union(merged)
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(array_join(pieces.spoken, ''), 256) AS turns_sha256",
            "bigint(length(array_join(pieces.trained_text, ''))) AS loss_chars",
            "sha2(array_join(pieces.trained_text, ''), 256) AS loss_sha256",
            "formatted_chars",
        )
    )
