"""Joins and aggregations that handle data skew from heavy keys, such as shared machines, bots, portals and nulls."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from clickmill.plans.scratch import materialize_sorted, materialize_with

BROADCAST_SETTING = "spark.clickmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
HEAVY_SETTING = "spark.clickmill.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 50_000

# Expected number of sampled rows for a key exactly at the heavy-key threshold.
SAMPLE_HITS = 100
# Any key excluded by this limit accounts for less than 1/10,000 of the rows.
MAX_HEAVY_KEYS = 10_000
# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1024


class HeavyKeys:
    """Keys of ``df`` with too many rows for a single task, detected lazily by sampling.

    The sample only selects which of two exact strategies handles a key and never affects results. ``df``
    can therefore be any cheap proxy with the same keys, such as a log before URL parsing.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.rows = df
        self.keys = keys
        self.threshold = int(
            df.sparkSession.conf.get(HEAVY_SETTING, str(DEFAULT_HEAVY_ROWS))
        )

    @cached_property
    def _hashes(self) -> list[int]:
        min_hits = min(SAMPLE_HITS, self.threshold)
        sample = self.rows.select(*self.keys).sample(min_hits / self.threshold, seed=0)
        counts = (
            sample.groupBy(xxhash64(*self.keys))
            .count()
            .filter(col("count") >= min_hits)
        )
        return [
            row[0]
            for row in counts.orderBy(desc("count")).limit(MAX_HEAVY_KEYS).collect()
        ]

    @property
    def found(self) -> bool:
        return bool(self._hashes)

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a heavy key. Never null."""
        if not self.found:
            return lit(False)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in self._hashes)})"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with heavy keys."""
        return df.filter(~self.matches), df.filter(self.matches)

    @cached_property
    def _salts(self) -> int:
        return int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt(self, df: DataFrame) -> DataFrame:
        """Add a ``salt`` column that distributes heavy-key rows across all partitions. Other keys get 0."""
        # Unlike a random salt, a hash is stable across task retries. The partition ID spreads out duplicate rows.
        salt_value = pmod(F.hash(spark_partition_id(), *df.columns), lit(self._salts))
        return df.withColumn("salt", when(self.matches, salt_value).otherwise(0))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per possible ``salt`` value of its key."""
        max_salt = when(self.matches, self._salts - 1).otherwise(0)
        return df.withColumn("salt", explode(sequence(lit(0), max_salt)))


class Lookup:
    """A materialized lookup table with few rows per key, along with its row count and estimated size.

    Any extra ``aggregates`` are also computed and stored by name in ``self.figures``.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        row_bytes = sum(
            (_estimate_field_bytes(field) for field in df.schema),
            lit(8 + 8 * len(df.columns)),
        )
        self.rows, self.figures = materialize_with(
            df, count=count("*"), bytes=F.sum(row_bytes), **aggregates
        )
        self.count = self.figures["count"]
        self.is_small = (self.figures["bytes"] or 0) <= _broadcast_limit(
            df.sparkSession
        )


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or 0 if the session has broadcast joins disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_field_bytes(field: StructField) -> Column | int:
    """Estimate the bytes a value uses beyond its fixed-width row slot. Complex types are sized from their JSON."""
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, AtomicType):
        return 0
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        element_bytes = (
            4 if field.dataType.elementType.simpleString() in ("int", "float") else 8
        )
        return coalesce(
            16 + element_bytes * array_size(field.name).cast("bigint"), lit(0)
        )
    return 2 * octet_length(to_json(struct(field.name)))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    on: str | Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table using a skew-resistant inner, left, semi or anti join.

    A small lookup is broadcast to avoid shuffling the facts. A larger one uses a sort-merge join,
    in which facts with heavy keys are salted across all partitions and only the lookup rows for
    those keys are replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be joined with how={how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = lookup if isinstance(lookup, Lookup) else Lookup(lookup)
    if lookup.is_small:
        return facts.join(broadcast(lookup.rows), join_keys, how)
    heavy = heavy or HeavyKeys(facts, *join_keys)
    if not heavy.found:
        return facts.join(lookup.rows.hint("merge"), join_keys, how)
    return (
        heavy.salt(facts)
        .join(heavy.repeat(lookup.rows).hint("merge"), [*join_keys, "salt"], how)
        .drop("salt")
    )


def with_key_aggregates(
    df: DataFrame, heavy: HeavyKeys, **aggregates: Column
) -> DataFrame:
    """Add aggregates computed over all rows with the same non-null key.

    Regular keys use a window, which needs only one shuffle. Heavy keys are aggregated first and joined back.
    """
    regular_df, heavy_df = heavy.split(df)
    key_window = Window.partitionBy(*heavy.keys)
    regular_result = regular_df.withColumns(
        {name: agg.over(key_window) for name, agg in aggregates.items()}
    )
    if not heavy.found:
        return regular_result
    heavy_aggregates = heavy_df.groupBy(*heavy.keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return regular_result.unionByName(
        join_lookup(heavy_df, heavy_aggregates, heavy.keys, heavy=heavy)
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, balancing tasks by their number of output rows.

    Both inputs are counted per key, so they are read twice. If a key has more than ``tile_rows`` rows on
    either side, its cross product is split into a grid of tiles that can run in separate tasks.
    """
    grouped = (
        left.selectExpr(key, "1 AS l", "0 AS r")
        .union(right.selectExpr(key, "0", "1"))
        .groupBy(key)
    )
    grids = grouped.agg(
        expr(f"array(sum(l) div {tile_rows}, sum(r) div {tile_rows}) AS last_tile")
    )
    grids = Lookup(grids.filter("array_max(last_tile) > 0"))
    if not grids.count:
        return left.join(right.hint("merge"), key)

    def assign_tiles(df: DataFrame, axis: int, other_axis: int) -> DataFrame:
        hashed_tile = pmod(F.hash(*df.columns), expr(f"nvl(last_tile[{axis}], 0) + 1"))
        replicated_tiles = expr(
            f"explode(sequence(0, nvl(last_tile[{other_axis}], 0)))"
        )
        with_grid = join_lookup(df, grids, key, "left")
        return with_grid.select(
            *df.columns,
            hashed_tile.alias(f"tile_{axis}"),
            replicated_tiles.alias(f"tile_{other_axis}"),
        )

    # Pin the partition count: AQE would coalesce partitions by input size, which is a poor proxy for a tile's cost.
    tile_keys = [key, "tile_0", "tile_1"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        assign_tiles(left, 0, 1)
        .repartition(num_partitions, *tile_keys)
        .join(assign_tiles(right, 1, 0).hint("merge"), tile_keys)
    )


class RepeatedJoin:
    """Joins materialized facts, such as graph edges, to successive lookups on the same key.

    If the lookups are too large to broadcast, the facts are salted, shuffled and sorted only once.
    """

    def __init__(self, facts: DataFrame, key: str):
        self.facts = facts
        self.key = key
        self.heavy = HeavyKeys(facts, key)

    @cached_property
    def _arranged(self) -> DataFrame:
        return materialize_sorted(self.heavy.salt(self.facts), self.key, "salt")

    def join(self, lookup: Lookup) -> DataFrame:
        if lookup.is_small:
            return self.facts.join(broadcast(lookup.rows), self.key)
        return self._arranged.join(
            self.heavy.repeat(lookup.rows).hint("merge"), [self.key, "salt"]
        ).drop("salt")
