"""Per-key lookback windows and as-of joins that avoid pairwise row comparisons.

Rows with regular keys are sorted once, in a single window. For heavy keys, duplicate rows are collapsed
first and the timeline is split into slices whose size is bounded regardless of the key's row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from clickmill.functions.times import HOUR_MS, time_bucket
from clickmill.operators.ranking import with_position
from clickmill.operators.skew import HeavyKeys, join_lookup
from clickmill.plans.scratch import materialize

# Slice duration as a multiple of the lookback period, which is replicated from the previous slice.
LOOKBACKS_PER_SLICE = 4


def with_time_slices(df: DataFrame, heavy: HeavyKeys, lookback_ms: int) -> DataFrame:
    """Prepare rows for a window partitioned by key and ``slice`` that looks back at most ``lookback_ms``.

    Each slice of a heavy key also includes the tail of the previous slice, flagged ``is_context``. Drop
    those rows after applying the window. ``copies`` is the number of identical input rows a row represents.
    """
    regular_df, heavy_df = heavy.split(df)
    unsliced = regular_df.selectExpr(
        "*", "1L AS copies", "0L AS slice", "false AS is_context"
    )
    if not heavy.found:
        return unsliced
    base_slice, last_slice = (
        time_bucket(col("ms") + offset, LOOKBACKS_PER_SLICE * lookback_ms)
        for offset in (0, lookback_ms)
    )
    deduplicated = heavy_df.groupBy(*df.columns).agg(count("*").alias("copies"))
    sliced = deduplicated.withColumn("slice", explode(sequence(base_slice, last_slice)))
    return unsliced.unionByName(
        sliced.withColumn("is_context", col("slice") != base_slice)
    )


def with_row_slices(df: DataFrame, heavy: HeavyKeys, *order_by: str) -> DataFrame:
    """Prepare rows for a one-row lookback window partitioned by key and ``slice`` and sorted by ``order_by``.

    Heavy-key rows are deduplicated and split into fixed-size slices. Each slice also includes the last
    row of the previous slice, flagged ``is_context``. Drop those rows after applying the window.
    """
    regular_df, heavy_df = heavy.split(df)
    unsliced = regular_df.selectExpr("*", "0L AS slice", "false AS is_context")
    if not heavy.found:
        return unsliced
    base_slice, last_slice = (
        expr(f"(position + {offset}) div {heavy.threshold}") for offset in (0, 1)
    )
    numbered = with_position(heavy_df.distinct().orderBy(*heavy.keys, *order_by))
    sliced = numbered.withColumn("slice", explode(sequence(base_slice, last_slice)))
    return unsliced.unionByName(
        sliced.withColumn("is_context", col("slice") != base_slice).drop("position")
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    span_ms: int | None = None,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join each probe row to its latest matching event and count all of its matching events.

    An event matches if it has the same non-null keys and its ``ms`` is at or before the probe's and, when
    ``span_ms`` is set, at most that much earlier. Adds ``matches``, the match count, and ``latest``, the
    maximum matching event as a struct of ``ms`` followed by the other non-key event columns.
    """
    payload_columns = [name for name in events.columns if name not in (*keys, "ms")]
    event_rows = events.select(
        *keys, "ms", lit(1).alias("n"), struct("ms", *payload_columns).alias("latest")
    )
    timeline = probes.withColumn("n", lit(0)).unionByName(
        event_rows, allowMissingColumns=True
    )
    heavy = heavy or HeavyKeys(timeline, *keys)
    regular_df, heavy_df = heavy.split(timeline)
    result = _scan_unsliced(regular_df, keys, span_ms).select(
        *probes.columns, "matches", "latest"
    )
    if heavy.found:
        heavy_matches = _scan_in_slices(heavy_df, keys, span_ms)
        result = result.unionByName(
            join_lookup(probes.filter(heavy.matches), heavy_matches, [*keys, "ms"])
        )
    return result.withColumn("latest", when(col("matches") > 0, col("latest")))


def _scan_unsliced(
    timeline: DataFrame, keys: Sequence[str], span_ms: int | None
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("ms")
    running_window = key_window.rangeBetween(Window.unboundedPreceding, 0)
    match_count = F.sum("n").over(running_window)
    if span_ms is not None:
        # Subtracting two running sums takes one pass, whereas a sliding frame is re-aggregated for every row.
        match_count -= coalesce(
            F.sum("n").over(
                key_window.rangeBetween(Window.unboundedPreceding, -span_ms - 1)
            ),
            lit(0),
        )
    return timeline.withColumns(
        {"matches": match_count, "latest": F.max("latest").over(running_window)}
    ).filter("n = 0")


def _scan_in_slices(
    timeline: DataFrame, keys: Sequence[str], span_ms: int | None
) -> DataFrame:
    """Compute ``matches`` and ``latest`` for each probed key and timestamp.

    Each hour is scanned independently, starting from the state carried over from earlier hours.
    """
    deltas = timeline.selectExpr(*keys, "ms", "n", "latest", "n = 0 AS probed")
    if span_ms is not None:
        expirations = deltas.filter("n > 0").selectExpr(
            *keys, f"ms + {span_ms + 1} AS ms", "-n AS n"
        )
        deltas = deltas.unionByName(expirations, allowMissingColumns=True)
    state_aggregates = [F.sum("n").alias("n"), F.max("latest").alias("latest")]
    deltas = deltas.groupBy(*keys, "ms").agg(
        *state_aggregates, bool_or("probed").alias("probed")
    )
    deltas = materialize(deltas.withColumn("hour", time_bucket("ms", HOUR_MS)))

    prior_hours = (
        Window.partitionBy(*keys)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly = deltas.groupBy(*keys, "hour").agg(*state_aggregates)
    initial_state = hourly.withColumns(
        {"n": F.sum("n").over(prior_hours), "latest": F.max("latest").over(prior_hours)}
    )

    running_window = Window.partitionBy(*keys, "hour").orderBy(asc_nulls_first("ms"))
    cumulative = deltas.unionByName(
        initial_state, allowMissingColumns=True
    ).withColumns(
        {
            "matches": F.sum("n").over(running_window),
            "latest": F.max("latest").over(running_window),
        }
    )
    return cumulative.filter("probed").select(*keys, "ms", "matches", "latest")
