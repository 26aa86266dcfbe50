"""Tests that sketch-based queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from clickmill.reports.customers import visitor_summary_rollup
from clickmill.reports.sales import (
    PRICE_QUANTILES,
    price_quantiles,
    price_quantiles_approx,
)
from clickmill.reports.traffic import (
    domain_reach_approx,
    estimate_reach,
    frequent_urls,
    frequent_urls_approx,
)
from clickmill.statements import load_statement
from clickmill.streaming.hourly import hourly_unique_visitors_stream
from tests.support import sort_rows, collect_sorted, run_sql


@pytest.fixture(params=["sample", "awkward"])
def tables(request, sample_tables, awkward):
    return sample_tables("sf0.1") if request.param == "sample" else awkward


def assert_estimates(df, sql, tables, exact_columns, share, slack):
    """Assert that ``df`` approximately matches the exact result of ``sql``.

    The first ``exact_columns`` columns must be equal. The rest must be within the relative tolerance ``share``
    or the absolute tolerance ``slack``, and must be 0 where the exact count is 0.
    """
    for actual, expected in zip(
        collect_sorted(df), sort_rows(run_sql(sql, tables)[1]), strict=True
    ):
        assert actual[:exact_columns] == expected[:exact_columns]
        for estimate, count in zip(
            actual[exact_columns:], expected[exact_columns:], strict=True
        ):
            assert abs(estimate - count) <= (
                max(share * count, slack) if count else 0
            ), (actual, expected)


def test_domain_reach(spark, tables):
    sql = f"""
        SELECT domain, count(*), count(DISTINCT uid), count(DISTINCT uid) FILTER (listings > 0)
        FROM ({load_statement("log_visits")}) LEFT JOIN ({load_statement("cohort_listings")}) USING (uid)
        WHERE uid IS NOT NULL AND domain IS NOT NULL GROUP BY 1"""
    assert_estimates(
        domain_reach_approx(spark, tables),
        sql,
        tables,
        exact_columns=2,
        share=0.05,
        slack=2,
    )


def test_domain_reach_with_large_audience(spark):
    log_df = spark.range(400_000).selectExpr(
        "string(id % 200000) AS uid", "'http://a.test' AS url"
    )
    cohort_df = spark.range(50_000).selectExpr("array(string(id)) AS autousers")
    _, visits, users, members = estimate_reach(log_df, cohort_df).first()
    assert (visits, users, members) == (
        400_000,
        pytest.approx(200_000, rel=0.05),
        pytest.approx(50_000, rel=0.05),
    )


def test_weekly_visitors(spark, tables):
    sql = """
        SELECT week, tidy, count(*), count(DISTINCT uid)
        FROM (SELECT uid, date_trunc('week', epoch_ms(timestamp))::DATE AS week,
                     translate(lower(category), ' -', '__') AS tidy FROM shop_visits)
        WHERE uid IS NOT NULL AND week IS NOT NULL AND tidy IS NOT NULL GROUP BY week, ROLLUP (tidy)"""
    assert_estimates(
        visitor_summary_rollup(spark, tables),
        sql,
        tables,
        exact_columns=3,
        share=0.08,
        slack=3,
    )


def test_hourly_unique_visitors(spark, tables):
    sql = f"""
        SELECT floor(ms / 3600000)::BIGINT * 3600, count(uid), count(DISTINCT uid)
        FROM ({load_statement("parsed_messages")}) WHERE ms IS NOT NULL GROUP BY 1"""
    assert_estimates(
        hourly_unique_visitors_stream(spark, tables),
        sql,
        tables,
        exact_columns=2,
        share=0.08,
        slack=3,
    )


def test_price_quantiles(spark, tables):
    sql = """
        SELECT translate(lower(category), ' -', '__'), list(item_price ORDER BY item_price) FROM shop_visits
        WHERE event_type = 'buy' AND category IS NOT NULL AND item_price IS NOT NULL GROUP BY 1"""
    expected = sort_rows(run_sql(sql, tables)[1])
    for row, (category, prices) in zip(
        collect_sorted(price_quantiles_approx(spark, tables)), expected, strict=True
    ):
        assert row[:2] == (category, len(prices))
        rank_tol = 0.002 * len(prices) + 1
        for price, q in zip(row[2:], PRICE_QUANTILES.values(), strict=True):
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - rank_tol
                <= q * len(prices)
                <= bisect_right(prices, price) + rank_tol
            )


def test_price_quantiles_with_many_purchases(spark):
    count = 500_009
    buys_df = spark.range(count).selectExpr(
        "'buy' AS event_type", "'a' AS category", f"id * 7919 % {count} AS item_price"
    )
    expected = [q * count for q in PRICE_QUANTILES.values()]
    assert list(price_quantiles(buys_df).first()[2:]) == pytest.approx(
        expected, abs=0.002 * count
    )


def assert_frequent(rows, counts, total_visits):
    estimates = {url: estimate for url, estimate, _ in rows}
    assert {total for *_, total in rows} == {total_visits}
    assert {
        url for url, count in counts.items() if count >= 0.001 * total_visits
    } <= set(estimates)
    for url, estimate in estimates.items():
        assert counts[url] >= 0.0005 * total_visits
        assert abs(estimate - counts[url]) <= 0.0005 * total_visits


def test_frequent_urls(spark, tables):
    counts = dict(
        run_sql(
            "SELECT url, count(*) FROM visit_log WHERE url IS NOT NULL GROUP BY 1",
            tables,
        )[1]
    )
    assert_frequent(
        collect_sorted(frequent_urls_approx(spark, tables)),
        counts,
        sum(counts.values()),
    )


def test_frequent_urls_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = "IF(id % 1000 = 0, 'even', IF(id < 1002, 'burst', IF(id % 2500 = 1, 'rare', string(id))))"
    result_df = frequent_urls(
        spark.range(0, 1_000_000, 1, 5).selectExpr(f"{url_expr} AS url")
    )
    assert_frequent(
        collect_sorted(result_df), {"even": 1000, "burst": 1000, "rare": 399}, 1_000_000
    )
