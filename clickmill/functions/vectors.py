"""Vector expressions. Vectors are shuffled as sparse entries and converted to their output format afterwards."""

import operator
from collections.abc import Callable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    flatten,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from clickmill.functions.text import ColumnOrName, as_column


def collect_sparse_entries(position: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate function: collect sorted ``(position, value)`` pairs, skipping null positions.

    Positions must be unique within a group, so the list length is bounded by the vector size.
    """
    position = as_column(position)
    entry = struct(position.alias("position"), as_column(value).alias("value"))
    return sort_array(collect_list(when(position.isNotNull(), entry)))


def array_sum(counts: ColumnOrName) -> Column:
    """Sum an array of counts."""
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def dot_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two equal-length arrays, or null if either is null."""
    return aggregate(zip_with(left, right, operator.mul), lit(0.0), operator.add)


def solve_linear_system(augmented_matrix: Column, size: int) -> Column:
    """Solve ``size`` linear equations by Gauss-Jordan elimination.

    Each row holds its coefficients followed by its right-hand side. The coefficient matrix must be positive definite.
    """

    def eliminate(rows: Column, pivot: Column) -> Column:
        def reduce_row(row: Column, index: Column) -> Column:
            factor = (row[pivot] - (index == pivot).cast("int")) / rows[pivot][pivot]
            return zip_with(
                row,
                rows[pivot],
                lambda value, pivot_row_value: value - factor * pivot_row_value,
            )

        return transform(rows, reduce_row)

    return transform(
        aggregate(lit(list(range(size))), augmented_matrix, eliminate),
        lambda row: row[size],
    )


def to_dense_array(
    entries: ColumnOrName, size: int, fill_value: int | None = 0
) -> Column:
    """Convert ``collect_sparse_entries`` output to an array of length ``size``, padding gaps with ``fill_value``."""
    entries = as_column(entries)

    def fill_gap(previous_entry: Column, end_position: Column) -> Column:
        return array_repeat(
            lit(fill_value),
            end_position - coalesce(previous_entry["position"] + 1, lit(0)),
        )

    def pad_entry(entry: Column, index: Column) -> Column:
        return concat(
            fill_gap(get(entries, index - 1), entry["position"]), array(entry["value"])
        )

    return concat(
        flatten(transform(entries, pad_entry)),
        fill_gap(try_element_at(entries, lit(-1)), lit(size)),
    )


def to_sparse_vector(
    entries: ColumnOrName, size: int, rescale: Callable[[Column], Column] | None = None
) -> Column:
    """Convert ``collect_sparse_entries`` output to an MLlib sparse vector, applying ``rescale`` to each value.

    Uses a JSON round trip, the only conversion to this type that Spark offers without a Python UDF.
    """
    entries = as_column(entries)
    values = transform(entries["value"], rescale) if rescale else entries["value"]
    vector = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["position"].alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(vector.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
