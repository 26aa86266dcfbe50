"""Exact top-k nearest neighbours by user overlap for high-cardinality items, without dropping any users.

Co-occurrences for regular users are counted in sparse tiles and fed into the top-k selection without being
materialized. A shared machine that has seen half the catalogue would generate more pairs than all other users
combined, so the heaviest users generate none. Instead, each item gets a bitmask of its heavy users. For two items
that share no regular user, the Jaccard index then depends only on their masks and user counts. Among items with
the same mask, only those with the fewest users can therefore reach the top k through heavy users alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    pmod,
    row_number,
)

from clickmill.functions.measures import jaccard
from clickmill.operators.ranking import numbered_top, top_per_group
from clickmill.operators.skew import HeavyKeys, Lookup, join_in_tiles, join_lookup
from clickmill.plans.scratch import materialize

# A user's items are hashed into buckets of about this size. Each bucket pair forms a tile that any task can process.
BUNDLE_NAMES = 256
# Maximum number of multi-bucket users tracked in the bitmask. The remaining users are tiled.
MASK_BITS = 63


def tiled_pairs(members: DataFrame, bucket_size: int) -> DataFrame:
    """Emit each user's (``name``, ``other_name``) pairs with ``shared`` = 1. ``names`` is the user's item count."""
    with_bucket_count = members.withColumn("bundles", ceil(col("names") / bucket_size))
    by_bucket = with_bucket_count.groupBy(
        "uid", "bundles", pmod(F.hash("name"), "bundles").alias("row")
    )
    tiles = by_bucket.agg(collect_list("name").alias("bundle")).selectExpr(
        "uid", "row", "explode(sequence(0, bundles - 1)) AS column", "bundle"
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    transposed = tiles.selectExpr(
        "uid", "column AS row", "row AS column", "bundle AS stripe"
    ).hint("merge")
    return (
        tiles.repartition(num_partitions, "uid", "row", "column")
        .join(transposed, ["uid", "row", "column"])
        .selectExpr("explode(bundle) AS name", "stripe")
        .selectExpr("name", "explode(stripe) AS other_name", "1L AS shared")
    )


def _least_frequent_per_group(
    df: DataFrame, group_cols: list[str], k: int
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("other_users", "other_name")
    return (
        df.withColumn("rank", row_number().over(window))
        .filter(col("rank") <= k)
        .drop("rank")
    )


def _candidates_by_mask(items: DataFrame, others: DataFrame, k: int) -> DataFrame:
    """For each ``name``, return every ``other_name`` that could reach its top ``k`` through bitmask users alone."""

    def explode_bits(df: DataFrame, mask_col: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"explode(filter(sequence(0, {MASK_BITS}), at -> getbit({mask_col}, at) = 1)) AS bit",
        )

    # Keep one extra candidate, since an item can't be its own neighbour.
    top = materialize(
        _least_frequent_per_group(
            others.filter("other_mask != 0"), ["other_mask"], k + 1
        )
    )
    pairs = join_in_tiles(
        explode_bits(items.select("mask").distinct(), "mask"),
        explode_bits(top, "other_mask"),
        "bit",
    )
    deduplicated = pairs.filter("(mask & other_mask & (shiftleft(1L, bit) - 1)) = 0")
    overlaps = deduplicated.withColumn("common", expr("bit_count(mask & other_mask)"))
    candidates = _least_frequent_per_group(overlaps, ["mask", "common"], k + 1).select(
        "mask", "other_name"
    )
    return join_lookup(items, candidates, "mask").selectExpr(
        "name", "other_name", "0L AS shared"
    )


def nearest_by_audience(
    members: DataFrame, k: int, bucket_size: int = BUNDLE_NAMES
) -> DataFrame:
    """Find each ``name``'s ``k`` nearest neighbours by Jaccard index, given distinct (``uid``, ``name``) rows.

    Returns ``name``, a 1-based ``place``, ``other_name``, ``shared_users`` and ``jaccard``. Ties are broken by
    ascending name, and names without a user in common are never neighbours.
    """
    members = materialize(members.select("uid", "name"))
    users = materialize(members.groupBy("uid").agg(count("*").alias("names")))
    heavy_users = numbered_top(
        users.filter(col("names") > bucket_size), "names", "uid", MASK_BITS
    )
    users = users.join(
        broadcast(heavy_users.selectExpr("uid", "shiftleft(1L, position) AS bit")),
        "uid",
        "left",
    )
    enriched = join_lookup(members, users, "uid")
    items = Lookup(
        enriched.groupBy("name").agg(
            count("*").alias("users"), expr("nvl(bit_or(bit), 0) AS mask")
        )
    )
    others = Lookup(items.rows.toDF("other_name", "other_users", "other_mask"))

    regular_pairs = tiled_pairs(enriched.filter("bit IS NULL"), bucket_size)
    pairs = regular_pairs.union(_candidates_by_mask(items.rows, others.rows, k)).filter(
        "name != other_name"
    )
    pairs = pairs.groupBy("name", "other_name").agg(F.sum("shared").alias("shared"))
    # Items with the most users have the most pairs, so sample members for skewed keys to avoid computing pairs twice.
    pairs = join_lookup(
        pairs,
        others,
        "other_name",
        heavy=HeavyKeys(members.toDF("uid", "other_name"), "other_name"),
    )
    pairs = join_lookup(pairs, items, "name", heavy=HeavyKeys(members, "name"))
    scored = pairs.withColumn(
        "shared_users", expr("shared + bit_count(mask & other_mask)")
    )
    scored = scored.withColumn(
        "jaccard", jaccard("shared_users", "users", "other_users")
    )
    nearest = top_per_group(scored, ["name"], "jaccard", "other_name", k)
    return nearest.select("name", "place", "other_name", "shared_users", "jaccard")
