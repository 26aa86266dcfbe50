"""Count the users shared by each pair of items without emitting a row per user and pair.

Each user's items are encoded as a sparse binary vector, and the vectors of an item's users are summed
into that item's row of the co-occurrence matrix: the "stripes" method of Lin and Dyer (2010). The
columns are split into tiles, so vector size doesn't grow with the catalogue or a user's item count.

The full matrix suits low-cardinality data, such as categories or the largest sites. For nearest
neighbours over high-cardinality data, see ``neighbours``.
"""

import math

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode_outer, row_number

from clickmill.functions.vectors import collect_sparse_entries, to_sparse_vector
from clickmill.operators.skew import Lookup, join_in_tiles, join_lookup
from clickmill.plans.scratch import materialize

TILE_WIDTH = 2048
MIN_TILE_WIDTH = 16


def shared_users(
    members: DataFrame, others: DataFrame | None = None, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return a row for each ``name`` in ``members`` and ``other_name`` in ``others`` that have a user in common.

    Each row has the ``shared_users`` count and the totals ``users`` and ``other_users``. Both inputs must
    have distinct (``uid``, ``name``) rows and are read more than once. If ``others`` is omitted, the names
    in ``members`` are paired with one another, in both orders.
    """
    is_self_join = others is None
    others = members if is_self_join else others
    user_counts = _audience_sizes(members)
    column_index = _assign_tiles(
        user_counts if is_self_join else _audience_sizes(others), tile_width
    )

    stripes = materialize(
        join_in_tiles(
            members, materialize(_build_tile_vectors(others, column_index)), "uid"
        )
        .groupBy("name", "tile")
        .agg(vector_to_array(Summarizer.numNonZeros(col("basket"))).alias("counts"))
    )
    cells = (
        join_lookup(stripes, user_counts, "name")
        .select(
            "name",
            "users",
            "tile",
            posexplode_outer("counts").alias("position", "shared"),
        )
        .filter("shared > 0")
    )
    pairs = join_lookup(cells, column_index, ["tile", "position"]).selectExpr(
        "name", "other_name", "bigint(shared) AS shared_users", "users", "other_users"
    )
    return pairs.filter("name != other_name") if is_self_join else pairs


def _audience_sizes(members: DataFrame) -> Lookup:
    return Lookup(members.groupBy("name").agg(count("*").alias("users")))


def _assign_tiles(user_counts: Lookup, tile_width: int) -> Lookup:
    """Assign each name a ``tile`` by hash, and a ``position`` within that tile.

    Up to ``tile_width`` names fit in a single tile. Beyond that, tiles get narrower as the matrix
    grows sparser, because stripes are dense arrays that also store zeros.
    """
    num_names = max(user_counts.count, 1)
    num_tiles = math.ceil(
        min((num_names / tile_width) ** 2, num_names / MIN_TILE_WIDTH)
    )
    columns = user_counts.rows.selectExpr(
        "name AS other_name",
        "users AS other_users",
        f"pmod(hash(name), {num_tiles}) AS tile",
    )
    position = row_number().over(Window.partitionBy("tile").orderBy("other_name")) - 1
    return Lookup(columns.withColumn("position", position), width=F.max("position") + 1)


def _build_tile_vectors(members: DataFrame, column_index: Lookup) -> DataFrame:
    """Build a sparse binary vector per user and tile, marking the user's names in that tile."""
    return (
        join_lookup(
            members.withColumnRenamed("name", "other_name"), column_index, "other_name"
        )
        .groupBy("uid", "tile")
        .agg(collect_sparse_entries("position", lit(1)).alias("basket"))
        .withColumn(
            "basket", to_sparse_vector("basket", column_index.figures["width"] or 1)
        )
    )
