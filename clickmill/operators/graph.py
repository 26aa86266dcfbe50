"""Iterative graph algorithms. Each step is a join and an aggregation, materialized before the next begins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, monotonically_increasing_id

from clickmill.operators.skew import Lookup, RepeatedJoin, join_lookup
from clickmill.plans.scratch import materialize, materialize_table


def _assign_ids(nodes: DataFrame) -> Lookup:
    """Add a unique ``id`` to already distinct rows, so iterations join and group on 8-byte keys instead of names."""
    return Lookup(nodes.withColumn("id", monotonically_increasing_id()))


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from the edges (``source``, ``target``, ``weight``).

    Scores sum to 1, so any mass not received along an edge, including that of dangling nodes, is
    redistributed uniformly. It is tracked as a single base score per iteration.
    """
    edges = materialize(edges)
    ends = edges.selectExpr("source AS node", "weight").unionByName(
        edges.selectExpr("target AS node", "0 AS weight")
    )
    nodes = _assign_ids(ends.groupBy("node").agg(F.sum("weight").alias("exits")))
    shares = join_lookup(edges.withColumnRenamed("source", "node"), nodes, "node")
    shares = join_lookup(
        shares.selectExpr("id AS source", "target AS node", "weight / exits AS share"),
        nodes,
        "node",
    )
    # Zero-weight self-loops keep nodes with no incoming edges in every iteration's result.
    self_loops = nodes.rows.selectExpr("id", "id AS target", "0D AS share")
    shares = shares.selectExpr("source AS id", "id AS target", "share").unionByName(
        self_loops
    )
    links = RepeatedJoin(materialize(shares), "id")

    state = Lookup(nodes.rows.selectExpr("id", "0D AS received"))
    base_score = 1 / max(nodes.count, 1)
    for _ in range(iterations if nodes.count else 0):
        # Keep the base score outside the sums so Spark can reuse the generated code for the edges.
        received = expr(
            f"{damping!r}D * (sum(share * received) + sum(share) * {base_score!r}D) AS received"
        )
        state = Lookup(
            links.join(state).groupBy(expr("target AS id")).agg(received),
            passed=F.sum("received"),
        )
        base_score = (1 - state.figures["passed"]) / nodes.count
    return nodes.rows.join(state.rows, "id").select(
        "node", (col("received") + base_score).alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with an arbitrary ID for its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is relabelled to its
    minimum-hash neighbour, which shrinks the graph by a roughly constant factor regardless of topology.
    """
    mappings: list[Lookup] = []
    edges = materialize_table(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        mappings.append(_min_hash_neighbours(edges, seed=len(mappings)))
        edges = materialize_table(_contract_edges(edges, mappings[-1]))

    # Compose the mappings from the last (smallest) back to the first, which covers every node.
    composed = mappings.pop()
    for mapping in reversed(mappings):
        merged = join_lookup(
            mapping.rows.selectExpr("node AS member", "component AS node"),
            composed,
            "node",
            "left",
        )
        composed = Lookup(
            merged.selectExpr(
                "member AS node", "coalesce(component, node) AS component"
            )
        )
    return composed.rows


def _min_hash_neighbours(edges: DataFrame, seed: int) -> Lookup:
    """Map each ``node`` to a ``component``: the node with the smallest hash among itself and its neighbours."""
    min_endpoint = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS component"
    labels = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
    return Lookup(
        labels.groupBy("node").agg(
            expr(f"min_by(component, xxhash64(component, {seed})) AS component")
        )
    )


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    """Relabel both endpoints of each edge, then drop the resulting self-loops and duplicates."""
    joined = join_lookup(
        edges.selectExpr("a AS node", "b"), mapping, "node"
    ).selectExpr("component AS a", "b AS node")
    relabelled = join_lookup(joined, mapping, "node").filter("a != component")
    return relabelled.selectExpr(
        "least(a, component) AS a", "greatest(a, component) AS b"
    ).distinct()


def propagate_scores(
    pairs: DataFrame, seeds: DataFrame, iterations: int = 10, seed_weight: float = 0.5
) -> DataFrame:
    """Propagate scores from the ``seeds`` (distinct ``uid``) to users who share a ``domain`` with them.

    In each iteration, a domain's score is the mean of its users' scores. A user's score then blends their
    0/1 seed flag, weighted by ``seed_weight``, with their domains' mean score. ``pairs`` must be distinct.
    """
    pairs = materialize(pairs)
    seed_flags = (
        pairs.select("uid")
        .distinct()
        .join(seeds.selectExpr("uid", "true AS is_seed"), "uid", "left")
    )
    users = _assign_ids(seed_flags.fillna(False))
    domains = _assign_ids(pairs.select("domain").distinct())
    edges = join_lookup(
        join_lookup(pairs, users, "uid").withColumnRenamed("id", "user"),
        domains,
        "domain",
    )
    edges = materialize(edges.selectExpr("user", "is_seed", "id AS site"))
    by_user = RepeatedJoin(edges, "user")
    by_site = RepeatedJoin(edges, "site")

    blended_score = expr(
        f"{seed_weight!r}D * int(is_seed) + {1 - seed_weight!r}D * avg(score) AS score"
    )
    scores = users.rows.selectExpr("id AS user", "double(is_seed) AS score")
    for _ in range(iterations):
        site_scores = (
            by_user.join(Lookup(scores))
            .groupBy("site")
            .agg(avg("score").alias("score"))
        )
        scores = (
            by_site.join(Lookup(site_scores))
            .groupBy("user", "is_seed")
            .agg(blended_score)
            .drop("is_seed")
        )
    return users.rows.withColumnRenamed("id", "user").join(scores, "user").drop("user")
