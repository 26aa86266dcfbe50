"""Report tests on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from clickmill.catalog import table_queries
from clickmill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from clickmill.reports.drift import measure_drift
from clickmill.sources.tables import load_table
from clickmill.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_message,
    ms,
    collect_sorted,
    write_tables,
)

MONDAY_MS = ms("2024-03-04")


def march_date(day):
    return date(2024, 3, day)


def indexed(*events):
    """Build search index rows from (uid, event type, item, price, milliseconds after Monday, category) tuples."""
    return [
        (
            row_id,
            category,
            event_type,
            item,
            price,
            None if offset_ms is None else MONDAY_MS + offset_ms,
            uid,
        )
        for row_id, (uid, event_type, item, price, offset_ms, category) in enumerate(
            events
        )
    ]


def history(uid, *domains):
    return uid, [
        {"timestamp": MONDAY_MS, "url": f"http://{domain}/"} for domain in domains
    ]


def make_log_row(uid, domain, day=0):
    return uid, str(MONDAY_MS + day * DAY_MS), f"http://{domain}/"


@pytest.fixture
def expect(spark, tmp_path):
    def assert_report(name, expected, **tables):
        assert_same_rows(
            collect_sorted(
                table_queries()[name](spark, write_tables(tmp_path, **tables))
            ),
            expected,
        )

    return assert_report


def test_daily_sales_counts_distinct_buyers_at_each_rollup_level(expect):
    records = [
        ("buy", "Garden-tools", "x", "10.9", None, "a", "1"),
        ("buy", "garden tools", "x", "-3", None, "a", "1"),
        ("view", None, "x", "99", None, "b", "1"),
        ("buy", None, "x", "n/a", None, "a", "2"),
        ("buy", None, "x", "5", None, "c", None),
    ]
    daily_rows = [
        ("1", "garden_tools", 0, 2, 7, 1),
        ("1", "unknown", 1, 0, 0, 0),
        ("2", "unknown", 0, 1, 0, 1),
    ]
    totals = [
        ("1", None, 1, 2, 7, 1),
        ("2", None, 0, 1, 0, 1),
        (None, None, 1, 3, 7, 1),
    ]
    expect("daily_category_sales", daily_rows + totals, event_archive=records)


def test_sales_cube_includes_all_subtotals_and_excludes_non_clients(expect):
    events = indexed(
        ("a", "buy", "x", 5, 0, "Toys"),
        ("a", "buy", "x", None, 0, None),
        ("b", "buy", "x", 9, 0, "t"),
    )
    by_category = [("toys", 1, 1, 5), ("unknown", 1, 1, 0), (None, 2, 1, 5)]
    expected = [
        (gender, band, *row)
        for gender in ("unknown", None)
        for band in (">=55", None)
        for row in by_category
    ]
    expect(
        "segment_sales_cube",
        expected,
        shop_visits=events,
        client_profiles=[("a", 17, None)],
    )


def test_top_items_break_ties_by_name_and_reset_on_monday(expect):
    buys = [(None, "buy", item, 10, 0, "T") for item in "fedcba"] + [
        (None, "buy", "F", 1, 7 * DAY_MS - 1, "t")
    ]
    first_week = [
        (march_date(4), "t", 1, "f", 11, 2),
        *((march_date(4), "t", i + 2, item, 10, 1) for i, item in enumerate("abcd")),
    ]
    events = indexed(*buys, ("u", "buy", "e", None, 7 * DAY_MS, "t"))
    expect(
        "top_items_per_category",
        [*first_week, (march_date(11), "t", 1, "e", 0, 1)],
        shop_visits=events,
    )


def test_conversion_requires_purchase_at_or_after_first_view(expect):
    actions = [
        ("a", "view", 5),
        ("a", "buy", 5),
        ("b", "buy", 1),
        ("b", "view", 2),
        ("c", "view", 1),
        (None, "buy", 9),
    ]
    events = indexed(
        *((uid, action, "X-1", 1, ts, None) for uid, action, ts in actions),
        ("a", "buy", "y", 1, 0, None),
    )
    expect(
        "item_conversion",
        [("x_1", 3, 2, 1, 1 / 3), ("y", 0, 1, 0, 0.0)],
        shop_visits=events,
    )


def test_viewed_not_bought_uses_latest_snapshot(expect):
    latest = [
        ("a", "view_x", 3),
        ("a", "buy_x", 0),
        ("b", "view_x", 1),
        ("b", "buy_x", 2),
        ("b", "view_buy_y", 4),
    ]
    cells = [*((*cell, "2") for cell in latest), ("a", "buy_x", 1, "1")]
    expect(
        "viewed_not_bought",
        [("a", "x", 3, 1), ("b", "buy_y", 4, 0)],
        matrix_snapshots=cells,
    )


def test_retention_skips_empty_weeks(expect):
    active_days = [("a", 0), ("a", 6), ("b", 6), ("a", 14), ("c", 7), (None, 0)]
    events = indexed(
        *((uid, "click", None, None, day * DAY_MS, None) for uid, day in active_days)
    )
    expected = [
        (march_date(4), 0, 2, 1.0),
        (march_date(4), 2, 1, 0.5),
        (march_date(11), 0, 1, 1.0),
    ]
    expect("weekly_retention", expected, shop_visits=events)


def test_coverage_ignores_empty_histories_and_old_versions(expect):
    expect(
        "user_source_coverage",
        [
            (True, False, False, False, 2),
            (True, True, True, False, 1),
            (False, False, False, True, 1),
        ],
        client_profiles=[(uid, None, None) for uid in "abc"],
        shop_visits=indexed(*[("a", None, None, None, None, None)] * 2),
        weblogs=[("a", [None]), ("b", []), ("nobody", None)],
        matrix_snapshots=[("c", "view_x", 1, "1"), ("A", "view_x", 1, "2")],
    )


def test_domain_series_counts_visitors_over_rolling_seven_days(expect):
    log = [
        make_log_row("u", "a.test"),
        make_log_row(None, "a.test"),
        make_log_row("v", "b.test", 6),
        make_log_row("v", "b.test", 7),
    ]
    a_rows = [
        ("a.test", march_date(4), 2, 1),
        ("a.test", march_date(10), 0, 1),
        ("a.test", march_date(11), 0, 0),
    ]
    b_rows = [
        ("b.test", march_date(4), 0, 0),
        ("b.test", march_date(10), 1, 1),
        ("b.test", march_date(11), 1, 1),
    ]
    expect("domain_daily_series", a_rows + b_rows, visit_log=log)


def test_uncategorised_domains_flag_unnormalised_lookup_keys(expect):
    user_histories = [
        history("u", "a.test", "b.test", "www.B.test", "c.test"),
        history("v", "b.test"),
    ]
    expect(
        "uncategorised_domains",
        [("b.test", 3, 2, True), ("c.test", 1, 1, False)],
        weblogs=[*user_histories, history(None, "d.test")],
        domain_cats=[("a.test", "x"), (" WWW.b.test ", "x"), ("c.test", None)],
    )


def test_interest_sets_require_minimum_support_of_five_users(expect):
    weblogs = [
        history(f"u{n}", "a.test", *["b.test"] * (n < 5), *["c.test"] * (n < 4))
        for n in range(8)
    ]
    expect(
        "frequent_interest_sets",
        [
            (["cars"], 8, 1.0),
            (["big_cats"], 5, 0.625),
            (["big_cats", "cars"], 5, 0.625),
        ],
        weblogs=[*weblogs, history("elsewhere", "z.test")],
        domain_cats=[("a.test", "Cars"), ("b.test", "Big-cats"), ("c.test", "cups")],
    )


def test_segment_relevance_includes_all_users_in_domain_totals(expect):
    log = [
        *[make_log_row("f", "a.test")] * 2,
        make_log_row("f", "b.test"),
        make_log_row("guest", "a.test"),
        make_log_row("m", "b.test"),
    ]
    expected = [("F", "25-34", "a.test", 4 / 9), ("F", "25-34", "b.test", 1 / 6)]
    expect(
        "segment_domain_relevance",
        expected,
        visit_log=log,
        client_profiles=[("f", 30, "F"), ("m", 30, "m")],
    )


def test_snapshot_changes_compares_two_latest_versions(expect):
    old = [
        ("u", "same", 1, "2"),
        ("u", "grown", 1, "2"),
        ("u", "gone", 4, "2"),
        ("u", "ancient", 1, "1"),
    ]
    new = [("u", "same", 1, "3"), ("u", "grown", 2, "3"), ("v", "same", 5, "3")]
    expected = [
        ("u", "grown", 1, 2, "changed"),
        ("u", "gone", 4, 0, "removed"),
        ("v", "same", 0, 5, "added"),
    ]
    expect("snapshot_changes", expected, matrix_snapshots=old + new)


def test_delay_buckets_include_upper_bound(expect):
    delays = [
        (-1, "view"),
        (0, "buy"),
        (MINUTE_MS, "buy"),
        (MINUTE_MS + 1, "view"),
        (DAY_MS + 1, "buy"),
    ]
    messages = [
        make_message(
            10 + delay, 0, 9 + delay, event_type=action, timestamp=9, item_price=2.5
        )
        for delay, action in delays
    ]
    expected = [
        ("ahead", 1, 0, 0),
        ("up to 1 minute", 2, 2, 4),
        ("up to 15 minutes", 1, 0, 0),
        ("longer", 1, 1, 2),
    ]
    expect(
        "event_delay_profile",
        expected,
        shop_topic=[*messages, make_message(0, timestamp="never")],
    )


def test_trending_categories_counts_each_event_in_four_sliding_windows(expect):
    messages = [
        make_message(
            1, 0, 0, event_type="buy", category="A b", timestamp=75 * MINUTE_MS
        ),
        make_message(
            2,
            0,
            DAY_MS,
            event_type="view",
            category="a-B",
            timestamp=75 * MINUTE_MS - 1,
        ),
        make_message(3, 0, DAY_MS, event_type="cart", category="a_b", timestamp=0),
    ]
    windows = [(900, 1, 0), (1800, 1, 1), (2700, 1, 1), (3600, 1, 1), (4500, 0, 1)]
    expect(
        "trending_categories_stream",
        [(start, "a_b", *counts) for start, *counts in windows],
        shop_topic=messages,
    )


def test_price_history_forward_fills_days_without_views(expect):
    views = [(1, 10), (1, 10), (1, 99), (3, 10), (5, 7), (5, 8)]
    buys = [(0, 1), (1, 10), (4, 9), (5, 7), (30, 8)]
    events = [(None, "view", "X", price, day * DAY_MS, None) for day, price in views]
    events += [(None, "buy", "X", price, day * DAY_MS, None) for day, price in buys]
    expected = [
        ("x", march_date(5), march_date(9), 10, 2, 1),
        ("x", march_date(9), None, 8, 2, 1),
    ]
    expect("item_price_history", expected, shop_visits=indexed(*events))


def test_drift_detects_distribution_change_with_same_mean(spark, tmp_path):
    weblogs = [history("u", "a.test"), history("v", "a.test"), history(None, "b.test")]
    tables = write_tables(
        tmp_path,
        weblogs=weblogs,
        visit_log=[*[make_log_row("w", "a.test", 1)] * 2, ("x", "-", None)],
    )
    rows = collect_sorted(table_queries()["feature_drift"](spark, tables))
    assert len(rows) == 2 + 7 + 24
    assert [row for row in rows if any(row[2:])] == [
        ("domain", "a.test", 1.0, 1.0, 0.5),
        ("hour", "0", 1.0, 1.0, 0.5),
        ("weekday", "mon", 1.0, 0.0, 1.0),
        ("weekday", "tue", 0.0, 1.0, 0.5),
    ]


def test_drift_matches_sql_for_many_features_with_null_empty_and_duplicate_rows(
    spark, tmp_path
):
    visits = [
        (MONDAY_MS + 7 * site * HOUR_MS, f"http://s{site}.test/")
        for site in range(27)
        for _ in range(site + 1)
    ]
    weblogs = [
        ("u", visits),
        ("v", visits[::5]),
        ("v", visits[::5]),
        (None, visits[:9]),
        ("", [None, (None, None)]),
    ]
    log = [
        (uid, str(ts), url)
        for uid, step in [("u", 3), ("U", 7), (None, 2)]
        for ts, url in visits[::step]
    ]
    tables = write_tables(
        tmp_path,
        weblogs=[*weblogs, ("w", []), ("x", None)],
        visit_log=[*log, ("y", None, None)],
    )
    result_df = table_queries()["feature_drift"](spark, tables)
    assert (
        assert_matches_sql(result_df, load_statement("feature_drift"), tables)
        == 27 + 7 + 24
    )


def test_drift_counts_users_without_features(spark, tmp_path):
    weblogs = [history("u", "a.test", "a.test"), ("v", [{"url": "http://rare.test/"}])]
    tables = write_tables(
        tmp_path, weblogs=weblogs, visit_log=[("w", "-", "http://new.test/")]
    )
    drift_df = measure_drift(
        load_table(spark, tables, "weblogs"),
        load_table(spark, tables, "visit_log"),
        width=1,
    )
    assert collect_sorted(drift_df.filter("kind = 'domain'")) == [
        ("domain", "a.test", 1.0, 0.0, 0.5)
    ]


@pytest.mark.parametrize("old, new", [([], ["u"]), ([None], ["u"]), (["u"], [None])])
def test_drift_is_empty_when_either_dataset_has_no_users(expect, old, new):
    weblogs = [history(uid, "a.test") for uid in old]
    log = [make_log_row(uid, "a.test", 1) for uid in new]
    expect("feature_drift", [], weblogs=weblogs, visit_log=log)
