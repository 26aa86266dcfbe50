"""Tests for the iterative graph queries against Python reference implementations."""

import random
from collections import defaultdict
from statistics import fmean

from clickmill.operators.graph import connected_components, pagerank, propagate_scores
from clickmill.reports.site_graph import cohort_affinity_spread, domain_pagerank
from clickmill.statements import load_statement
from tests.support import assert_same_rows, make_df, collect_sorted, run_sql


def reference_pagerank(edges, iterations):
    nodes = {node for edge in edges for node in edge[:2]}
    dangling_nodes = nodes - {source for source, _, _ in edges}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in dangling_nodes) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return list(scores.items())


def reference_propagation(edges, seeds, iterations):
    domains_by_user = defaultdict(list)
    users_by_domain = defaultdict(list)
    for uid, domain in edges:
        domains_by_user[uid].append(domain)
        users_by_domain[domain].append(uid)
    scores = {uid: float(uid in seeds) for uid in domains_by_user}
    for _ in range(iterations):
        means = {
            domain: fmean(scores[uid] for uid in users)
            for domain, users in users_by_domain.items()
        }
        scores = {
            uid: ((uid in seeds) + fmean(means[d] for d in domains_by_user[uid])) / 2
            for uid in domains_by_user
        }
    return [(uid, uid in seeds, score) for uid, score in scores.items()]


def test_pagerank_with_dangling_and_unreachable_nodes(spark, either_route):
    edges = [("hub", f"leaf{n}", 0.125) for n in range(8)] + [
        ("leaf0", "hub", 1.0),
        ("unreached", "leaf1", 1.0),
    ]
    scores_df = pagerank(
        make_df(spark, edges, "source string, target string, weight double"),
        iterations=3,
    )
    assert_same_rows(collect_sorted(scores_df), reference_pagerank(edges, 3))


def test_domain_pagerank(spark, awkward):
    edges = run_sql(
        f"SELECT from_domain, to_domain, share FROM ({load_statement('domain_transitions')})",
        awkward,
    )[1]
    assert_same_rows(
        collect_sorted(domain_pagerank(spark, awkward)), reference_pagerank(edges, 20)
    )


def test_scores_propagate_only_to_connected_users(spark, either_route):
    edges = (
        [(f"u{n}", "portal") for n in range(6)]
        + [("u0", f"site{n}") for n in range(5)]
        + [("hermit", "cave")]
    )
    seeds_df = make_df(spark, [("u0",), ("unseen",)], "uid string")
    scores_df = propagate_scores(
        make_df(spark, edges, "uid string, domain string"), seeds_df, iterations=2
    )
    assert_same_rows(collect_sorted(scores_df), reference_propagation(edges, {"u0"}, 2))


def test_cohort_affinity_spread(spark, awkward):
    edges = run_sql(
        f"SELECT DISTINCT uid, domain FROM ({load_statement('log_visits')})", awkward
    )[1]
    seeds = dict(run_sql(load_statement("cohort_listings"), awkward)[1])
    expected = reference_propagation(
        [edge for edge in edges if None not in edge], seeds, 10
    )
    assert_same_rows(collect_sorted(cohort_affinity_spread(spark, awkward)), expected)


def test_connected_components_with_long_chain_star_and_self_loop(spark, either_route):
    chain = list(range(300))
    random.Random(6).shuffle(chain)
    star = [(1000, 1001 + n) for n in range(20)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star,
        (2000, 2000),
        (-1, -2),
        (-2, -1),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(make_df(spark, edges, "a int, b int"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-2, -1],
        list(range(300)),
        list(range(1000, 1021)),
        [2000],
    ]
