"""Tests comparing the shared operators with brute-force results on both small-data and large-data code paths."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, spark_partition_id

from clickmill.operators import similarity
from clickmill.operators.cooccurrence import shared_users
from clickmill.operators.matrix import column_labels, pivot_cells, unpivot_cells
from clickmill.operators.neighbours import nearest_by_audience, tiled_pairs
from clickmill.operators.ranking import order_statistics, with_position
from clickmill.operators.sessions import browsing_sessions, site_transitions
from clickmill.operators.similarity import (
    partition_sets,
    find_candidate_pairs,
    similar_sets,
)
from clickmill.operators.skew import (
    BROADCAST_SETTING,
    DEFAULT_HEAVY_ROWS,
    HeavyKeys,
    Lookup,
    RepeatedJoin,
    join_in_tiles,
    join_lookup,
    with_key_aggregates,
)
from clickmill.operators.timeline import as_of_join, with_row_slices, with_time_slices
from clickmill.plans.scratch import materialize_table
from clickmill.reports.traffic import fast_visitors
from clickmill.session import session_settings
from clickmill.sources.tables import write_table
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    make_df,
    sort_rows,
    physical_plan,
    collect_sorted,
)


def skewed_facts(spark):
    """Build a 300,000-row fact table in which a third of the rows have key 0."""
    return spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "id AS ms"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, either_route, how):
    facts_df = make_df(
        spark,
        list(enumerate(["hot"] * 30 + [None] * 9 + list("abc"))),
        "n int, key string",
    )
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)],
        "key string, value int",
    )
    assert collect_sorted(
        join_lookup(facts_df, lookup_df, "key", how)
    ) == collect_sorted(facts_df.join(lookup_df, "key", how))


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    facts_df = skewed_facts(spark)
    lookup_df = spark.range(5000).selectExpr("id AS key", "repeat('x', 1000) AS text")
    assert "BroadcastHashJoin" in physical_plan(join_lookup(facts_df, lookup_df, "key"))
    with session_settings(spark, {BROADCAST_SETTING: "5000000"}):
        assert "Broadcast" not in physical_plan(join_lookup(facts_df, lookup_df, "key"))


def test_salting_balances_skewed_key_across_partitions(spark):
    with session_settings(
        spark, {BROADCAST_SETTING: "0", "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(
            skewed_facts(spark), spark.range(5000).toDF("key"), "key"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 0.22 * sum(partition_sizes)


def test_repeated_join_shuffles_only_lookup(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = RepeatedJoin(skewed_facts(spark), "key").join(
            Lookup(spark.range(5000).toDF("key"))
        )
        assert physical_plan(joined_df).count("Exchange") == 1
        assert joined_df.count() == 300_000


def test_time_slices_split_only_heavy_keys(spark):
    facts_df = skewed_facts(spark)
    counts_df = (
        with_time_slices(facts_df, HeavyKeys(facts_df, "key"), 1000)
        .groupBy("key", "slice")
        .count()
    )
    # A slice plus its overlap spans 5000 ms. Key 0 has a row every 3 ms, plus one at the multiple of 5000.
    assert counts_df.agg(
        F.max("count"), count_if(expr("key != 0 AND slice != 0"))
    ).first() == (1667 + 1, 0)


def test_row_slices_are_bounded_with_identical_timestamps(spark):
    facts_df = skewed_facts(spark).selectExpr("key", "0 AS ms", "ms AS domain")
    counts_df = (
        with_row_slices(facts_df, HeavyKeys(facts_df, "key"), "ms", "domain")
        .groupBy("key", "slice")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] == DEFAULT_HEAVY_ROWS + 1


@pytest.mark.parametrize("span", [None, 0, 5_400_000])
def test_as_of_join(spark, either_route, span):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0, rng.randrange(40)]),
            rng.randrange(-3, 20) * 1_800_000 + rng.choice([0, 0, 1, -1]),
            row_id,
        )
        for row_id in range(240)
    ]
    probes, events = rows[:120], rows[120:]
    expected = []
    for key, ms, row_id in probes:
        matches = [
            (t, tag)
            for k, t, tag in events
            if k == key and t <= ms and (span is None or ms - t <= span)
        ]
        expected.append((key, ms, row_id, len(matches), max(matches, default=None)))
    probes = make_df(spark, probes, "key int, ms bigint, id int")
    events = make_df(spark, events, "key int, ms bigint, tag int")
    assert collect_sorted(as_of_join(probes, events, ["key"], span)) == sort_rows(
        expected
    )


@pytest.fixture
def timelines():
    """Return sorted (timestamp, domain) visits per user, with ties and duplicates. User 0 has about half of them."""
    rng, visits = random.Random(3), defaultdict(list)
    for _ in range(400):
        user = rng.choice([0, rng.randrange(60)])
        visits[str(user)].append(
            (rng.randrange(-20, 900 if user == 0 else 25), rng.choice("abc"))
        )
    return {
        uid: sorted(user_visits + user_visits[:1])
        for uid, user_visits in visits.items()
    }


def make_visits_df(spark, timelines):
    rows = [
        (uid, *visit) for uid, visits in timelines.items() for visit in reversed(visits)
    ]
    return make_df(spark, rows, "uid string, ms bigint, domain string")


def test_browsing_sessions(spark, either_route, timelines):
    expected = []
    for uid, visits in timelines.items():
        boundaries = [
            i
            for i in range(len(visits))
            if i == 0 or visits[i][0] - visits[i - 1][0] > 10
        ]
        for session in (
            visits[start:end]
            for start, end in zip(boundaries, [*boundaries[1:], None], strict=True)
        ):
            expected.append(
                (
                    uid,
                    session[0][0],
                    session[-1][0],
                    len(session),
                    len({site for _, site in session}),
                    session[0][1],
                )
            )
    visits = make_visits_df(spark, timelines)
    assert collect_sorted(
        browsing_sessions(visits, HeavyKeys(visits, "uid"), gap_ms=10)
    ) == sort_rows(expected)


def test_site_transitions(spark, either_route, timelines):
    expected = [
        (uid, source, target)
        for uid, visits in timelines.items()
        for (source_ms, source), (target_ms, target) in zip(
            visits, visits[1:], strict=False
        )
        if source != target and target_ms - source_ms <= 10
    ]
    visits = make_visits_df(spark, timelines)
    assert collect_sorted(
        site_transitions(visits, HeavyKeys(visits, "uid"), gap_ms=10)
    ) == sort_rows(expected)


def test_peak_visit_rates(spark, either_route, timelines):
    expected = []
    total_visits = sum(map(len, timelines.values()))
    for uid, visits in timelines.items():
        peak, negated_end = max(
            (sum(end - 7 < ms <= end for ms, _ in visits), -end) for end, _ in visits
        )
        expected += [
            (uid, peak, -negated_end, len(visits), len(visits) / total_visits)
        ] * (peak >= 3)
    log_df = make_visits_df(spark, timelines).selectExpr(
        "uid", "string(ms) AS ts", "domain AS url"
    )
    assert_same_rows(
        collect_sorted(fast_visitors(log_df, visits=3, within_ms=7)), expected
    )


def random_sets(seed):
    """Generate sets of widely varying sizes, with several randomly perturbed copies of each."""
    rng, sets = random.Random(seed), []
    for size in [1, 2, 3, 5, 5, 7, 8, 12, 17, 30, 33, 70, 150] * 2:
        base = {"portal", *map(str, rng.sample(range(3 * size), size - 1))}
        for sample_rate in (1, 1, 0.8, 0.6, 0.45):
            sampled = {name for name in sorted(base) if rng.random() < sample_rate}
            sets.append(
                sampled | {str(rng.randrange(99)) for _ in range(rng.randrange(3))}
            )
    return {f"u{i:03}": members for i, members in enumerate(sets) if members}


def make_members_df(spark, sets, column):
    return make_df(
        spark,
        [(uid, name) for uid, names in sets.items() for name in names],
        f"uid string, {column} string",
    )


@pytest.mark.parametrize(
    ("threshold", "min_size", "part_size"),
    [("2/5", 5, 32), ("2/5", 1, 3), ("3/4", 2, 8)],
)
def test_similar_sets_matches_brute_force(
    spark, either_route, threshold, min_size, part_size
):
    sets = random_sets(4)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= min_size
        and Fraction(len(x & y), len(x | y)) >= Fraction(threshold)
    ]
    result_df = similar_sets(
        make_members_df(spark, sets, "element"),
        float(Fraction(threshold)),
        min_size,
        part_size,
    )
    assert_same_rows(collect_sorted(result_df), expected)


def test_dense_data_yields_few_candidate_pairs(spark):
    rng = random.Random(6)
    threshold = Fraction(2, 5)
    sites = [f"site{i}" for i in range(150)]
    sets = {f"u{i}": rng.sample(sites, 8) for i in range(10_000)}
    parts = Lookup(
        partition_sets(make_members_df(spark, sets, "element"), threshold, 5, 32)
    )
    # Signatures of only two sites would produce dozens of candidates per user.
    assert find_candidate_pairs(parts, threshold).count() < len(sets) / 2


def make_dense_members_df(spark, users, sites):
    rng = random.Random(9)
    names = [f"site{i}" for i in range(sites)]
    return make_members_df(
        spark, {f"u{i}": rng.sample(names, 8) for i in range(users)}, "element"
    )


def test_similar_sets_has_low_materialization_overhead(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        table = materialize_table(df)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(similarity, "materialize_table", materialize_and_count)
    members_df = make_dense_members_df(spark, users=5000, sites=80)
    assert similar_sets(members_df, 0.4).count()
    assert sum(row_counts) < 1.5 * members_df.count()


def test_signature_buckets_stay_small_on_dense_data(spark):
    threshold = Fraction(2, 5)
    parts = Lookup(
        partition_sets(
            make_dense_members_df(spark, users=20_000, sites=40), threshold, 5, 32
        )
    )
    bucket_sizes_df = (
        similarity.signatures(parts, threshold)
        .where("as_smaller")
        .groupBy("signature")
        .count()
    )
    # Single-site signatures would each be shared by thousands of users.
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 300


@pytest.mark.parametrize(("min_size", "part_size"), [(5, 32), (1, 3)])
def test_similar_sets_is_exact_with_multiple_passes_and_long_signatures(
    spark, monkeypatch, min_size, part_size
):
    for name, value in {"CROWD": 0, "PASS_ELEMENTS": 100, "MOST_PASSES": 2}.items():
        monkeypatch.setattr(similarity, name, value)
    rng = random.Random(3)
    sites = [f"site{i}" for i in range(30)]
    sets = random_sets(3) | {
        f"v{i}": set(rng.sample(sites, rng.randint(1, 12))) for i in range(300)
    }
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if min(len(x), len(y)) >= min_size and 5 * len(x & y) >= 2 * len(x | y)
    ]
    assert_same_rows(
        collect_sorted(
            similar_sets(
                make_members_df(spark, sets, "element"), 0.4, min_size, part_size
            )
        ),
        expected,
    )


def test_many_to_many_join_balances_output_across_partitions(spark, either_route):
    left_df, right_df = (
        spark.range(700).selectExpr("IF(id < 400, 0, id % 50) AS key", f"id AS {name}")
        for name in "ab"
    )
    rows = (
        join_in_tiles(left_df, right_df, "key", tile_rows=40)
        .select("key", "a", "b", spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in rows) == collect_sorted(
        left_df.join(right_df, "key")
    )
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 4


def test_key_aggregates_are_added_to_every_row(spark, either_route):
    keys = [0] * 50 + [1, 1, 2]
    df = make_df(spark, list(enumerate(keys)), "id int, key int")
    result_df = with_key_aggregates(
        df, HeavyKeys(df, "key"), n=F.count("*"), first=F.min("id")
    )
    assert collect_sorted(result_df) == [
        (i, key, keys.count(key), keys.index(key)) for i, key in enumerate(keys)
    ]


def brute_force_nearest(sets, names, top_n):
    audiences = defaultdict(set)
    for uid, items in sets.items():
        for name in items:
            audiences[name].add(uid)
    for name in sorted(names):
        shared = Counter(
            other for uid in audiences[name] for other in sets[uid] if other != name
        )
        jaccard = {
            other: n / (len(audiences[name]) + len(audiences[other]) - n)
            for other, n in shared.items()
        }
        for rank, other in enumerate(
            sorted(jaccard, key=lambda other: (-jaccard[other], other))[:top_n], start=1
        ):
            yield name, rank, other, shared[other], jaccard[other]


@pytest.mark.parametrize("bundle_names", [256, 100, 3])
def test_nearest_neighbours_with_varying_numbers_of_high_cardinality_users(
    spark, either_route, bundle_names
):
    sets = random_sets(7)
    result_df = nearest_by_audience(
        make_members_df(spark, sets, "name"), 4, bundle_names
    )
    assert collect_sorted(result_df) == list(
        brute_force_nearest(sets, set().union(*sets.values()), 4)
    )


def test_nearest_neighbours_with_large_catalogue_and_high_cardinality_user(spark):
    rng = random.Random(8)
    items = [f"item{i}" for i in range(50_000)]
    sets = {f"u{i}": rng.sample(items, 12) for i in range(10_000)} | {
        "kiosk": rng.sample(items, 20_000)
    }
    pdf = nearest_by_audience(make_members_df(spark, sets, "name"), 10).toPandas()
    assert set(pdf.name) == set().union(*sets.values())
    sample = rng.sample(items, 100)
    assert sorted(pdf[pdf.name.isin(sample)].itertuples(index=False)) == list(
        brute_force_nearest(sets, sample, 10)
    )


def test_high_cardinality_user_without_bitmask_is_spread_across_partitions(spark):
    members_df = make_df(
        spark,
        [("kiosk", name, 2000) for name in range(2000)],
        "uid string, name int, names bigint",
    )
    partition_sizes = [
        count
        for _, count in tiled_pairs(members_df, 100)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 2000**2
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


@pytest.mark.parametrize("tile_width", [2048, 40])
def test_shared_users(spark, either_route, tile_width):
    sets = random_sets(5)
    user_counts = Counter(name for names in sets.values() for name in names)
    pair_counts = Counter(
        pair for names in sets.values() for pair in permutations(names, 2)
    )
    expected = [
        (a, b, count, user_counts[a], user_counts[b])
        for (a, b), count in pair_counts.items()
    ]
    assert collect_sorted(
        shared_users(make_members_df(spark, sets, "name"), tile_width=tile_width)
    ) == sort_rows(expected)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-3, 3) | st.integers(-(2**62), 2**62), min_size=1, max_size=30)
)
def test_order_statistics_match_sorted_values(spark, values):
    ranks = [1, (len(values) + 1) // 2, len(values)]
    actual = order_statistics(
        make_df(spark, [(value,) for value in values], "x bigint"),
        ["x"],
        ranks,
        len(values),
    )
    assert actual == {"x": [sorted(values)[rank - 1] for rank in ranks]}


def test_order_statistics_are_exact_despite_sketch_error(spark):
    count = 1_000_003
    ranks = [1, 200_001, 777_777, 1_000_003]
    df = spark.range(count).selectExpr(
        f"id * 7919 % {count} AS spread", "greatest(id, 400000) AS tied"
    )
    expected = {
        "spread": [rank - 1 for rank in ranks],
        "tied": [max(rank - 1, 400_000) for rank in ranks],
    }
    assert order_statistics(df, ["spread", "tied"], ranks, count) == expected


def test_positions_follow_sort_order_across_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed_df = with_position(spark.range(1000).orderBy(desc("id")))
    assert collect_sorted(indexed_df) == [(i, 999 - i) for i in range(1000)]


@pytest.mark.parametrize("fill", [0, None])
def test_pivot_round_trip_with_special_characters_in_labels(spark, tmp_path, fill):
    non_null_rows = [("a", "x.y", 1), ("a", "it`s${spark.master}", 2), ("b", "x.y", -3)]
    cells_df = make_df(
        spark, [*non_null_rows, ("c", None, None)], "uid string, label string, n bigint"
    )
    wide_df = pivot_cells(
        cells_df, "uid", "label", "n", column_labels(cells_df, "label"), fill
    )
    wide_df = write_table(wide_df, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).columns == [
        "uid",
        "it`s$ {spark.master}",
        "x.y",
    ]
    assert collect_sorted(wide_df) == [("a", 2, 1), ("b", fill, -3), ("c", fill, fill)]
    assert collect_sorted(unpivot_cells(wide_df, ["uid"], "label", "n")) == sort_rows(
        non_null_rows
    )
    assert collect_sorted(
        unpivot_cells(wide_df, ["uid"], "label", "n", keep_empty=True)
    ) == collect_sorted(cells_df)
