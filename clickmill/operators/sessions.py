"""Sessionization: split each user's activity wherever inactivity exceeds the session gap.

Activity is represented as spans from ``first_ms`` to ``last_ms`` that contain no session break. A span
can be a single event, all events in a time bucket the size of the gap, or a complete session.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lag, lit, when

from clickmill.functions.times import MINUTE_MS, time_bucket
from clickmill.operators.skew import HeavyKeys, join_lookup
from clickmill.operators.timeline import with_row_slices
from clickmill.plans.scratch import materialize

SESSION_GAP_MS = 30 * MINUTE_MS


def aggregate_into_spans(
    df: DataFrame, gap_ms: int, *keys: str, **aggregations: Column
) -> DataFrame:
    """Aggregate to one span per ``uid``, ``keys`` and gap-sized ``interval``, bounding span count by the time range."""
    return df.groupBy("uid", *keys, time_bucket("ms", gap_ms).alias("interval")).agg(
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )


def with_session_start(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Add the ``start_ms`` of the session that each span belongs to. Spans may overlap."""
    window = Window.partitionBy("uid").orderBy("first_ms")
    prev_end_ms = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        coalesce(col("first_ms") - prev_end_ms > gap_ms, lit(True)), col("first_ms")
    )
    return spans.withColumn("start_ms", session_start).withColumn(
        "start_ms", F.max("start_ms").over(window)
    )


def browsing_sessions(
    visits: DataFrame, heavy_keys: HeavyKeys, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Aggregate visits (``uid``, ``ms``, ``domain``) into sessions with their time range, counts and entry domain."""
    regular_visits, heavy_visits = heavy_keys.split(visits)
    spans = regular_visits.selectExpr(
        "uid", "domain", "ms AS first_ms", "ms AS last_ms", "1L AS visits"
    )
    sessions = _summarise_sessions(with_session_start(spans, gap_ms))
    if not heavy_keys.found:
        return sessions
    # To limit skew, sessionize heavy users from one row per interval, then join back to the per-domain spans.
    domain_spans = materialize(
        aggregate_into_spans(heavy_visits, gap_ms, "domain", visits=count("*"))
    )
    intervals = domain_spans.groupBy("uid", "interval").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
    session_starts = with_session_start(intervals, gap_ms).select(
        "uid", "interval", "start_ms"
    )
    return sessions.unionByName(
        _summarise_sessions(
            join_lookup(domain_spans, session_starts, ["uid", "interval"])
        )
    )


def _summarise_sessions(spans: DataFrame) -> DataFrame:
    return spans.groupBy("uid", "start_ms").agg(
        F.max("last_ms").alias("end_ms"),
        F.sum("visits").alias("visits"),
        count_distinct("domain").alias("domains"),
        F.min(when(col("first_ms") == col("start_ms"), col("domain"))).alias(
            "entry_domain"
        ),
    )


def site_transitions(
    visits: DataFrame, heavy_keys: HeavyKeys, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return one row (``uid``, ``from_domain``, ``to_domain``) for each change of site within a session."""
    window = Window.partitionBy("uid", "slice").orderBy("ms", "domain")
    lagged = with_row_slices(visits, heavy_keys, "ms", "domain").withColumns(
        {"from_domain": lag("domain").over(window), "from_ms": lag("ms").over(window)}
    )
    transitions = lagged.filter(
        f"NOT is_context AND from_domain != domain AND ms - from_ms <= {gap_ms}"
    )
    return transitions.selectExpr("uid", "from_domain", "domain AS to_domain")
