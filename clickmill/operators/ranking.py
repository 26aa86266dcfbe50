"""Top-k selection and exact order statistics that avoid sorting a table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    desc,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from clickmill.functions.text import json_literal
from clickmill.plans.scratch import materialize

# Relative rank error of the quantile sketch used to bound an order statistic.
BRACKET_ERROR = 1e-4


def top_by_score(df: DataFrame, score_col: str, name_col: str, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows, breaking ties by ascending name."""
    return df.orderBy(desc(score_col), name_col).limit(k)


def numbered_top(df: DataFrame, score_col: str, name_col: str, k: int) -> DataFrame:
    """Build a vocabulary of the ``k`` highest-scoring names, each with a 0-based ``position`` in name order."""
    return (
        top_by_score(df, score_col, name_col, k)
        .agg(sort_array(collect_list(struct(name_col, score_col))).alias("entries"))
        .selectExpr("posexplode(entries) AS (position, entry)")
        .select(f"entry.{name_col}", "position", f"entry.{score_col}")
    )


def with_position(df: DataFrame) -> DataFrame:
    """Add a consecutive 0-based ``position`` to a DataFrame of any size, following its order if it is sorted."""
    with_ids = materialize(df.withColumn("position", monotonically_increasing_id()))
    # The generated ID holds the partition ID in the upper bits and the row offset in the lower 33 bits.
    partition_id = shiftright("position", 33).cast("int")
    row_offset = col("position") % (1 << 33)
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    return with_ids.withColumn(
        "position",
        get(json_literal(offsets, "array<bigint>"), partition_id) + row_offset,
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, name_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ordered as in ``top_by_score``, with a 1-based rank as ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc(score_col), name_col)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str | Column], version_col: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_col`` and dropping that column."""
    row = struct(*(name for name in df.columns if name != version_col))
    return df.groupBy(*keys).agg(max_by(row, version_col).alias("row")).select("row.*")


def order_statistics(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[int], count: int
) -> dict[str, list[int]]:
    """Return each integer column's exact values at the 1-based ascending ``ranks``, given the row ``count``.

    A quantile sketch gives lower and upper bounds for each rank. Rows below the lower bound are only
    counted, so just the few distinct values within the bounds need sorting.
    """
    margin = 2 * BRACKET_ERROR + 1 / count
    probabilities = [
        min(max(rank / count + delta, 0.0), 1.0)
        for rank in ranks
        for delta in (-margin, margin)
    ]
    probes = []
    for name, bounds in zip(
        columns,
        df.approxQuantile(list(columns), probabilities, BRACKET_ERROR),
        strict=True,
    ):
        for target, (low, high) in enumerate(
            zip(bounds[::2], bounds[1::2], strict=True)
        ):
            value = f"CASE WHEN {name} >= {low!r}D THEN CAST({name} AS bigint) END"
            probe = (
                f"named_struct('name', '{name}', 'target', {target}, 'value', {value})"
            )
            probes.append(f"CASE WHEN {name} <= {high!r}D THEN {probe} END")
    candidates = df.selectExpr(f"inline(array({', '.join(probes)}))").filter(
        "name IS NOT NULL"
    )
    window = Window.partitionBy("name", "target").orderBy(asc_nulls_first("value"))
    ranked = (
        candidates.groupBy("name", "target", "value")
        .count()
        .withColumn("rank", F.sum("count").over(window))
    )
    matches = (
        ranked.filter(col("rank") >= get(lit(list(ranks)), "target"))
        .groupBy("name", "target")
        .min("value")
    )
    values = {(name, target): value for name, target, value in matches.collect()}
    return {
        name: [values[name, target] for target in range(len(ranks))] for name in columns
    }
