"""Pivot and unpivot between long-format cells and wide tables.

Counts are computed and shuffled in long format, one row per key and label. They are pivoted to a
column per label only on output, because the wide table is very sparse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, get, posexplode

from clickmill.functions.text import json_literal, quoted
from clickmill.functions.vectors import (
    array_sum,
    to_dense_array,
    collect_sparse_entries,
)
from clickmill.plans.shaping import with_column_once

WIDTH_SETTING = "spark.sql.pivotMaxValues"

# Spark settings for building and writing wide tables.
WIDE_TABLE_SETTINGS = {
    # Labels come from the data and may differ only in case.
    "spark.sql.caseSensitive": "true",
    # Rows grow a hundredfold after the last shuffle, so its partitions must be smaller than usual.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def label_to_column(label: str) -> str:
    """Convert a label to a column name, escaping ``${name}`` to prevent Spark and Hadoop variable substitution."""
    return label.replace("${", "$ {")


def column_to_label(column: str) -> str:
    """Convert a column name back to its label. This is unambiguous because labels never contain spaces."""
    return column.replace("$ {", "${")


class TooManyLabels(ValueError):
    """Raised when the number of labels exceeds the pivot column limit."""


def column_labels(cells: DataFrame, label: str, also: Sequence[str] = ()) -> list[str]:
    """Return the sorted distinct labels in ``cells`` and ``also``. Raise if they exceed Spark's pivot limit."""
    limit = int(cells.sparkSession.conf.get(WIDTH_SETTING))
    distinct_rows = (
        cells.select(label)
        .dropna()
        .distinct()
        .orderBy(label)
        .limit(limit + 1)
        .collect()
    )
    labels = sorted({*(row[0] for row in distinct_rows), *also})
    if len(labels) > limit:
        raise TooManyLabels(
            f"a column per {label} makes over {limit}; raise {WIDTH_SETTING} or store cells instead"
        )
    return labels


def _label_array(labels: Sequence[str]) -> Column:
    return json_literal(list(labels), "array<string>")


def label_rows(spark: SparkSession, labels: Sequence[str], label: str) -> DataFrame:
    """Return one row per label of a wide table, with its ``position``."""
    return spark.range(0, 1, 1, 1).select(
        posexplode(_label_array(labels)).alias("position", label)
    )


def gather_cells(
    cells: DataFrame, key: str, label: str, value: str, labels: Sequence[str]
) -> DataFrame:
    """Collect a sparse ``cells`` array per key for ``spread_cells``. Each (key, label) pair must be unique."""
    # Safe to broadcast: the labels are already in memory and bounded by the table's width.
    indexed = cells.join(
        broadcast(label_rows(cells.sparkSession, labels, label)), label, "left"
    )
    return indexed.groupBy(key).agg(
        collect_sparse_entries("position", value).alias("cells")
    )


def spread_cells(df: DataFrame, labels: Sequence[str], fill: int | None) -> DataFrame:
    """Replace ``cells`` with a column per label, using ``fill`` for missing values. Null ``cells`` yield nulls."""
    columns = [
        f"get(cells, {position}) AS {quoted(label_to_column(label))}"
        for position, label in enumerate(labels)
    ]
    cells_index = df.columns.index("cells")
    dense = with_column_once(df, "cells", to_dense_array("cells", len(labels), fill))
    return dense.selectExpr(
        *df.columns[:cells_index], *columns, *df.columns[cells_index + 1 :]
    )


def pivot_cells(
    cells: DataFrame,
    key: str,
    label: str,
    value: str,
    labels: Sequence[str],
    fill: int | None = 0,
) -> DataFrame:
    """Pivot cells to one row per key, with a column for each of ``labels``."""
    return spread_cells(gather_cells(cells, key, label, value, labels), labels, fill)


def unpivot_cells(
    wide: DataFrame,
    keys: Sequence[str],
    label: str,
    value: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Unpivot to one row per non-null, non-zero cell. With ``keep_empty``, rows without any get a null label and value.

    ``DataFrame.unpivot`` compiles a projection per column, which is far slower with hundreds of columns.
    """
    value_cols = [name for name in wide.columns if name not in keys]
    labels = [column_to_label(name) for name in value_cols]
    counts_expr = f"CAST(array({', '.join(map(quoted, value_cols))}) AS array<bigint>)"
    packed = wide.selectExpr(*keys, f"{counts_expr} AS cells")
    entries = f"transform(filter(sequence(0, {len(value_cols)}), at -> get(cells, at) != 0), at -> (at, cells[at]))"
    cells = packed.selectExpr(*keys, f"inline_outer({entries}) AS (position, {value})")
    filtered = cells if keep_empty else cells.filter("position IS NOT NULL")
    return filtered.select(
        *keys, get(_label_array(labels), "position").alias(label), value
    )


def row_total(columns: Sequence[str]) -> Column:
    """Sum count columns row-wise, avoiding the deep expression tree that chained ``+`` would build."""
    return array_sum(expr(f"array({', '.join(['0L', *map(quoted, columns)])})"))
