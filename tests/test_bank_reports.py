"""Tests for the four bank reports, using boundary cases with hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from bursar.operators.activity import (
    customer_activity_report,
    customer_activity_report_lifetime,
)
from bursar.operators.risk import (
    fraud_risk_report,
    build_lifetime_fraud_risk_report,
    order_risk_report,
)
from tests.support import collect_sorted_rows, table

AS_OF = date(2024, 7, 1)

# Customer 1 has no transactions.
LEDGER = [
    (
        1,
        2,
        "Deposit",
        "50000.00",
        "2023-07-01",
        "ES",
    ),  # on the cutoff, at the medium tier's upper bound
    (
        2,
        3,
        "Deposit",
        "50000.01",
        "2023-06-30",
        "ES",
    ),  # before the cutoff, just above the high tier threshold
    (
        3,
        4,
        "Deposit",
        "3000.00",
        "2024-03-01",
        "ES",
    ),  # the threshold applies to the daily total, not each row
    (4, 4, "Deposit", "2000.01", "2024-03-01", "ES"),
    (5, 4, "Withdrawal", "5000.01", "2024-03-01", "ES"),
    (6, 4, "Deposit", "15000.00", "2024-03-02", "ES"),
    (
        7,
        4,
        "Withdrawal",
        "5000.00",
        "2024-03-02",
        "ES",
    ),  # exactly 5000 does not count as large
    (
        8,
        5,
        "Deposit",
        "100.00",
        "2024-04-01",
        "ES",
    ),  # duplicate detection ignores the transaction type
    (9, 5, "Withdrawal", "100.00", "2024-04-01", "ES"),
    (
        10,
        5,
        "Transfer",
        "100.00",
        "2024-04-01",
        "ES",
        1,
    ),  # the receiver is not credited
    (11, 6, "Withdrawal", "10.00", "2024-05-01", "ES"),
    (
        12,
        6,
        "Deposit",
        "20.00",
        "2024-05-01",
        "FR",
    ),  # foreign deposits count as cross-country activity
    (13, 6, "Deposit", "30.00", "2024-05-01", "FR"),
    (14, 6, "Deposit", "40.00", "2024-05-01", None),
    (15, 7, "Transfer", "25.00", "2024-05-02", "ES", 7),
    (16, 8, "Withdrawal", "1.00", "2024-01-01", "ES"),  # on the six-month cutoff
    (
        17,
        8,
        "Withdrawal",
        "1.01",
        "2024-02-01",
        "ES",
    ),  # the median falls on half a cent
    (18, 8, "Withdrawal", "1.02", "2024-03-01", "ES"),
    (
        19,
        8,
        "Withdrawal",
        "100.00",
        "2024-08-01",
        "ES",
    ),  # future-dated rows are included
    (20, 9, None, "7.00", "2024-06-01", "ES"),  # a null type is treated as a debit
    (
        21,
        9,
        "Deposit",
        None,
        "2024-06-02",
        "ES",
    ),  # rows with null amounts are not duplicates
    (22, 9, "Deposit", None, "2024-06-02", "ES"),
    (23, 9, "Deposit", "5.00", None, "ES"),  # rows with null dates are not duplicates
    (24, 9, "Deposit", "5.00", None, "ES"),
]


@pytest.fixture(scope="module")
def bank(spark):
    customers = [
        (customer_id, f"Customer {customer_id}", "Savings", "ES", customer_id == 3)
        for customer_id in range(1, 10)
    ]
    return table(spark, "bank_customers", customers), table(
        spark, "bank_transactions", LEDGER
    )


def format_rows(rows: list[tuple]) -> list[str]:
    return [
        " ".join("-" if value is None else str(value).split()[0] for value in row)
        for row in rows
    ]


def test_activity_report(bank):
    assert format_rows(
        collect_sorted_rows(
            customer_activity_report(*bank, AS_OF).drop("full_name", "account_type")
        )
    ) == [
        "1 - - - - Low 0",
        "2 50000.00 0.00 50000.00 50000.00 Medium 0",
        "3 - - - 50000.01 High 0",
        "4 20000.01 10000.01 10000.00 10000.00 Medium 1",
        "5 100.00 100.00 0.00 -100.00 Low 0",
        "6 90.00 10.00 80.00 80.00 Low 0",
        "7 0.00 0.00 0.00 -25.00 Low 0",
        "8 0.00 103.03 -103.03 -103.03 Low 0",
        "9 0.00 0.00 0.00 3.00 Low 0",
    ]


def test_lifetime_activity_report(bank):
    assert format_rows(
        collect_sorted_rows(
            customer_activity_report_lifetime(*bank).drop("full_name", "account_type")
        )
    ) == [
        "1 - - - - Low 0",
        "2 50000.00 - - 50000.00 Medium 0",
        "3 50000.01 - - 50000.01 High 0",
        "4 20000.01 10000.01 10000.00 10000.00 Medium 3",
        "5 100.00 100.00 0.00 -100.00 Low 0",
        "6 90.00 10.00 80.00 80.00 Low 0",
        "7 - - - -25.00 Low 0",
        "8 - 103.03 - -103.03 Low 0",
        "9 10.00 - - 3.00 Low 0",
    ]


def test_fraud_report_rows_and_order(bank):
    count_columns = (
        "cross_country_withdrawals",
        "duplicate_transactions",
        "self_transfers",
    )
    columns = (
        "customer_id",
        "avg_withdrawal",
        "median_withdrawal",
        "latest_balance",
        *count_columns,
        "risk_level",
    )
    assert format_rows(fraud_risk_report(*bank, AS_OF).select(*columns).collect()) == [
        "8 25.7575 1.015 -103.03 0 0 0 Moderate",
        "1 - - - - - - Low",
        "3 - - 50000.01 0 0 0 Low",
        "2 - - 50000.00 0 0 0 Low",
        "4 5000.005 5000.005 10000.00 0 0 0 Low",
        "4 5000.005 5000.005 15000.00 0 0 0 Low",
        "9 - - -7.00 0 0 0 Low",
        "9 - - -7.00 0 0 0 Low",
        "5 100.0 100.0 -100.00 0 3 0 High",
        "5 100.0 100.0 0.00 0 3 0 High",
        "5 100.0 100.0 100.00 0 3 0 High",
        "6 10.0 10.0 -10.00 2 0 0 High",
        "6 10.0 10.0 10.00 2 0 0 High",
        "6 10.0 10.0 40.00 2 0 0 High",
        "6 10.0 10.0 80.00 2 0 0 High",
        "7 - - -25.00 0 0 1 High",
    ]


def test_fraud_report_options(bank):
    report = fraud_risk_report(*bank, AS_OF, closing_only=True, withdrawals_only=True)
    sorted_by_severity = order_risk_report(report, by_severity=True).select(
        "customer_id", "latest_balance", "risk_level"
    )
    assert format_rows(sorted_by_severity.collect()) == [
        "5 -100.00 High",
        "7 -25.00 High",
        "8 -103.03 Moderate",
        "1 - Low",
        "3 50000.01 Low",
        "2 50000.00 Low",
        "4 10000.00 Low",
        "6 80.00 Low",
        "9 -7.00 Low",
    ]


def test_lifetime_fraud_report(bank):
    columns = (
        "customer_id",
        "latest_balance",
        "cross_country_withdrawals",
        "risk_level",
    )
    assert format_rows(
        collect_sorted_rows(build_lifetime_fraud_risk_report(*bank), *columns)
    ) == [
        "1 - 0 Low",
        "2 50000.00 0 Low",
        "3 50000.01 0 Low",
        "4 10000.00 3 Low",
        "5 -100.00 0 High",
        "6 80.00 0 Low",
        "7 -25.00 0 Low",
        "8 -103.03 0 Moderate",
        "9 3.00 0 Low",
    ]


def test_fraud_report_handles_null_dates_and_amounts(spark, bank):
    transactions = [
        (1, 1, "Transfer", "5", None, "ES", 1),
        (2, 2, "Deposit", None, "2024-01-02"),
        (3, 2, "Deposit", "4", "2024-01-02"),
        (4, 2, "Deposit", "9", None),
    ]
    report = fraud_risk_report(
        bank[0].filter("customer_id < 3"),
        table(spark, "bank_transactions", transactions),
        AS_OF,
    )
    assert collect_sorted_rows(
        report, "customer_id", "latest_balance", "self_transfers"
    ) == [
        (1, None, 1),
        (2, Decimal(4), 0),
        (2, None, 0),
    ]


def test_mean_of_exactly_twice_the_median_is_not_skewed(spark, bank):
    amounts = [
        (1, "0.10"),
        (1, "0.10"),
        (1, "0.40"),
        (2, "0.10"),
        (2, "0.10"),
        (2, "0.41"),
    ]
    transactions = [
        (tx_id, customer_id, "Withdrawal", amount)
        for tx_id, (customer_id, amount) in enumerate(amounts)
    ]
    report = build_lifetime_fraud_risk_report(
        bank[0].filter("customer_id < 3"),
        table(spark, "bank_transactions", transactions),
    )
    assert collect_sorted_rows(report, "customer_id", "risk_level") == [
        (1, "Low Risk"),
        (2, "Moderate Risk"),
    ]
