"""Tests that sketch-based estimates match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from bursar.plans import estimates
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    settings,
)


@pytest.fixture(params=["messy", "sf0.1"])
def data_dir(request, spark, messy_dir):
    # Small input partitions produce several sketches per group, which also exercises sketch merging.
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.files.maxPartitionBytes": "1m"}
    ):
        yield messy_dir if request.param == "messy" else sample_dir(request.param)


def sorted_amounts(
    data_dir: str, group_columns: str, source_sql: str
) -> dict[tuple, list[float]]:
    _, groups = run_sql(
        data_dir,
        f"SELECT {group_columns}, list(amount::DOUBLE ORDER BY amount) {source_sql} GROUP BY ALL",
    )
    return {tuple(key): amounts for *key, amounts in groups}


def is_near_quantile(
    value: float, amounts: list[float], quantile: float, rank_error: float
) -> bool:
    upper_rank = bisect_right(amounts, value)
    lower_rank = bisect_left(amounts, value)
    return upper_rank >= (quantile - rank_error) * len(amounts) and lower_rank <= (
        quantile + rank_error
    ) * len(amounts)


def test_customer_medians(spark, data_dir):
    source_sql = """FROM bank_transactions WHERE transaction_date >= '2024-01-01'
              AND customer_id NOT NULL AND amount NOT NULL AND transaction_type IN ('Deposit', 'Withdrawal')"""
    result = estimates.approx_customer_medians(spark, data_dir)
    exact_columns = "customer_id, transaction_type, count(*) AS amount_count, sum(amount)::DOUBLE / count(*) AS avg_amount"
    assert_matches_sql(
        result.drop("approx_median"),
        data_dir,
        f"SELECT {exact_columns} {source_sql} GROUP BY ALL",
    )
    amounts = sorted_amounts(data_dir, "customer_id, transaction_type", source_sql)
    for row in result.collect():
        assert is_near_quantile(
            row.approx_median, amounts[row.customer_id, row.transaction_type], 0.5, 0.01
        ), row


def test_customer_medians_are_independent_of_hot_key_threshold(spark, messy_dir):
    baseline = collect_sorted_rows(estimates.approx_customer_medians(spark, messy_dir))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            collect_sorted_rows(estimates.approx_customer_medians(spark, messy_dir))
            == baseline
        )


def test_amount_quantiles(spark, data_dir):
    source_sql = "FROM bank_transactions WHERE amount NOT NULL AND transaction_type IN ('Deposit', 'Withdrawal', 'Transfer')"
    result = estimates.approx_amount_quantiles(spark, data_dir)
    exact_columns = "transaction_type, location, count(*) AS amount_count, count(*) FILTER (amount > 5000) AS over_limit"
    assert_matches_sql(
        result.drop("p50", "p95", "p99"),
        data_dir,
        f"SELECT {exact_columns} {source_sql} GROUP BY ALL",
    )
    amounts = sorted_amounts(data_dir, "transaction_type, location", source_sql)
    for row in result.collect():
        assert row.p50 <= row.p95 <= row.p99
        for value, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert is_near_quantile(
                value, amounts[row.transaction_type, row.location], quantile, 0.002
            ), row


def test_active_customers(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """WITH usable AS (FROM bank_transactions WHERE customer_id NOT NULL AND transaction_date NOT NULL),
           days AS (SELECT transaction_date AS day, count(*) AS transaction_count FROM usable GROUP BY ALL),
           spells AS (
               SELECT transaction_date AS seen,
                      lead(seen, 1, DATE '9999-01-01') OVER (PARTITION BY customer_id ORDER BY seen) AS seen_again
               FROM (SELECT DISTINCT customer_id, transaction_date FROM usable)
           )
           SELECT day, transaction_count, count(*) FILTER (day - seen < 1), count(*) FILTER (day - seen < 30),
                  count(*) FILTER (day - seen < 365)
           FROM days JOIN spells ON seen <= day AND day < seen_again GROUP BY ALL""",
    )
    estimated_rows = sorted(
        estimates.approx_active_customers(spark, data_dir).collect()
    )
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for row, exact_row in zip(estimated_rows, exact_rows):
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2), row


def test_heavy_hitter_customers(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT date_trunc('month', transaction_date)::DATE AS month_start, customer_id, count(*),
                  sum(count(*)) OVER (PARTITION BY month_start)
           FROM bank_transactions WHERE customer_id NOT NULL AND transaction_date NOT NULL GROUP BY 1, 2""",
    )
    estimated_rows = estimates.approx_heavy_customers(spark, data_dir).collect()
    estimates_by_key = {
        (row.month_start, row.customer_id): row for row in estimated_rows
    }
    assert len(estimates_by_key) == len(estimated_rows)
    for month, customer_id, exact_count, month_total in exact_rows:
        row = estimates_by_key.pop((month, customer_id), None)
        if row is None:
            assert exact_count <= 0.004 * month_total
        else:
            assert (
                exact_count >= 0.002 * month_total
                and row.month_transactions == month_total
            )
            assert abs(row.estimated_count - exact_count) <= 0.002 * month_total
    assert not estimates_by_key
