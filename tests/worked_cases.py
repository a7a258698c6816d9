"""Small boundary-case input tables and the hand-calculated expected output of each job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from bursar.sources.schemas import TABLES


class Case(NamedTuple):
    """Expected schema and rows of a job's output, optionally filtered by the `where` predicate."""

    schema: str
    rows: Sequence[Sequence]
    where: str = "true"


class Scenario(NamedTuple):
    """Input tables and the expected output of each job run against them."""

    tables: Mapping[str, Sequence[Sequence]]
    cases: Mapping[str, Case]


IN = "Deposit"
OUT = "Withdrawal"
MOVE = "Transfer"
HIGH = "High Risk"
MODERATE = "Moderate Risk"
LOW = "Low Risk"
LEAP_DAY, NOW = "2024-02-29", "2024-07-01T00:00"
SUM, CLAIMED = "decimal(22,2)", "decimal(10,2)"
COUNTS_SCHEMA = "cross_country_withdrawals bigint, duplicate_transactions bigint, self_transfers bigint"
TOTALS_SCHEMA = f"customer_id bigint, total_deposits {SUM}, total_withdrawals {SUM}, transaction_count bigint"
STATS_SCHEMA = (
    "customer_id bigint, avg_deposit double, median_deposit double, avg_withdrawal double, median_withdrawal double,"
    " skewed_withdrawals boolean"
)
POSTING_SCHEMA = "transaction_id bigint, customer_id bigint, transaction_date date"


def _build_signals_scenario() -> Scenario:
    transactions = [
        # Three equal amounts; both the deposit and the withdrawal exceed the threshold by one cent.
        (1, 1, IN, "5000.01", LEAP_DAY, "ES", None),
        (2, 1, OUT, "5000.01", LEAP_DAY, "ES", None),
        (3, 1, MOVE, "5000.01", LEAP_DAY, "ES", 2),
        # Deposits exactly at the threshold, a day before the reporting year; the withdrawal is in a different country.
        (4, 2, IN, "5000", "2023-06-30", "FR", None),
        (5, 2, OUT, "6000", "2023-06-30", "ES", None),
        (6, 2, "Fee", None, "2023-06-30", "FR", None),
        (7, 3, MOVE, "10", None, None, 3),
        # Withdrawals are skewed within the six-month window.
        (8, 4, OUT, "10", "2024-01-01", "ES", None),
        (9, 4, OUT, "11", "2024-01-02", "es", None),
        (10, 4, OUT, "100", "2024-01-03", None, None),
        # Withdrawals are skewed only if rows before the six-month window are included.
        (11, 6, OUT, "1", "2023-12-31", "ES", None),
        (12, 6, OUT, "2", "2023-12-30", "ES", None),
        (13, 6, OUT, "90", "2024-01-01", "ES", None),
        # Rows with a null customer_id are not duplicates of each other.
        (14, None, IN, "7", "2023-07-01", "ES", None),
        (15, None, IN, "7", "2023-07-01", "ES", None),
    ]
    tables = {
        "bank_customers": [
            (customer_id, name, "Savings", "ES", is_vip)
            for customer_id, (name, is_vip) in enumerate(
                zip("ABCDEF", (True, False, None, False, True, False)), 1
            )
        ],
        "bank_transactions": transactions,
        "suspicious_transactions": [
            (1, 2),
            (2, 2),
            (3, 4),
            (4, 10),
            (5, None),
            (6, 999),
        ],
        "evaluates": [
            (1, 1, 40, LEAP_DAY),
            (2, 1, 50, LEAP_DAY),
            (3, 1, 999, "2024-03-01"),
            (4, 4, 70, None),
        ],
        "suspicious_activity": [
            (1, 4, "", "2024-01-30"),
            (2, 4, "", "2024-01-31"),
            (3, 4),
            (4, 1, "", LEAP_DAY),
        ],
        "claims": [(1, 5), (2, 5)],
        "fraud_cases": [(5, 1, "Possible Fraud", NOW)] * 2,
    }

    def build_transactions_case(*txn_ids: int) -> Case:
        return Case(
            TABLES["bank_transactions"].schema,
            [row for row in transactions if row[0] in txn_ids],
        )

    months = [date(2023 + month // 12, month % 12 + 1, 1) for month in range(7, 19)]
    low_risk = (0, 0, 0, LOW)
    moderate_risk = (0, 0, 0, MODERATE)
    histories = {
        1: [low_risk] * 7 + [(0, 3, 0, HIGH)] * 5,
        2: [(2, 0, 0, HIGH)] * 12,
        3: [low_risk] * 12,
        4: [low_risk] * 6 + [moderate_risk] * 6,
        5: [low_risk] * 12,
        6: [low_risk] * 6 + [moderate_risk] * 5 + [low_risk],
    }
    recent_stats = [
        (1, 5000.01, 5000.01, 5000.01, 5000.01, False),
        (4, None, None, 121 / 3, 11.0, True),
    ]
    cases = {
        "transaction_fraud_signals": Case(
            f"{POSTING_SCHEMA}, is_duplicate boolean, is_cross_country boolean, is_self_transfer boolean,"
            " on_large_flow_day boolean",
            [
                *[
                    (txn_id, 1, LEAP_DAY, True, False, False, True)
                    for txn_id in (1, 2, 3)
                ],
                *[
                    (txn_id, 2, "2023-06-30", False, True, False, False)
                    for txn_id in (4, 6)
                ],
                (7, 3, None, False, False, True, False),
            ],
        ),
        "fraud_signal_counts": Case(
            f"customer_id bigint, {COUNTS_SCHEMA}",
            [(1, 0, 3, 0), (2, 2, 0, 0), (3, 0, 0, 1), (4, 0, 0, 0), (6, 0, 0, 0)],
        ),
        "duplicate_transactions": build_transactions_case(1, 2, 3),
        "cross_location_transactions": build_transactions_case(4, 6),
        "self_transfers": build_transactions_case(7),
        "transactions_on_large_flow_days": build_transactions_case(1, 2, 3),
        "recent_transactions": build_transactions_case(1, 2, 3, *range(8, 16)),
        "large_flow_days": Case(
            f"customer_id bigint, transaction_date date, daily_deposits {SUM}, daily_withdrawals {SUM},"
            " transaction_count bigint",
            [(1, LEAP_DAY, "5000.01", "5000.01", 3)],
        ),
        "suspicious_day_counts": Case(
            "customer_id bigint, suspicious_days bigint",
            [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0)],
        ),
        "suspicious_transaction_counts": Case(
            "customer_id bigint, suspicious_transactions bigint",
            [(1, 3), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0)],
        ),
        "fraud_review_queue": Case(
            f"customer_id bigint, queue_position bigint, risk_level string, {COUNTS_SCHEMA}",
            [(1, 1, HIGH, 0, 3, 0), (3, 2, HIGH, 0, 0, 1), (4, 3, MODERATE, 0, 0, 0)],
        ),
        "risk_version_comparison": Case(
            "lifetime_level string, current_level string, customer_count bigint",
            [
                (HIGH, HIGH, 1),
                (LOW, HIGH, 2),
                (MODERATE, MODERATE, 1),
                (LOW, LOW, 1),
                (MODERATE, LOW, 1),
            ],
        ),
        "risk_level_history": Case(
            f"customer_id bigint, as_of date, {COUNTS_SCHEMA}, risk_level string",
            [
                (customer_id, month, *state)
                for customer_id, states in histories.items()
                for month, state in zip(months, states)
            ],
        ),
        "fraud_rule_backtest": Case(
            "rule_name string, hits bigint, flagged_hits bigint, hit_precision double, hit_recall double",
            [
                ("duplicate", 3, 1, 1 / 3, 1 / 3),
                ("cross_country", 2, 1, 1 / 2, 1 / 3),
                ("self_transfer", 1, 0, 0.0, 0.0),
                ("large_flow_day", 3, 1, 1 / 3, 1 / 3),
                ("any", 6, 2, 1 / 3, 2 / 3),
            ],
        ),
        "transaction_summary": Case(
            TOTALS_SCHEMA, [(1, "5000.01", "5000.01", 3), (4, 0, 121, 3), (6, 0, 93, 3)]
        ),
        "transaction_totals_lifetime": Case(
            TOTALS_SCHEMA,
            [
                (1, "5000.01", "5000.01", 3),
                (2, 5000, 6000, 3),
                (3, None, None, 1),
                (4, None, 121, 3),
                (6, None, 93, 3),
            ],
        ),
        "transaction_stats": Case(
            STATS_SCHEMA, [*recent_stats, (6, None, None, 90.0, 90.0, False)]
        ),
        "transaction_stats_lifetime": Case(
            STATS_SCHEMA,
            [
                *recent_stats,
                (2, 5000.0, 5000.0, 6000.0, 6000.0, False),
                (6, None, None, 31.0, 2.0, True),
            ],
        ),
        "ledger_balances": Case(
            f"customer_id bigint, final_balance {SUM}",
            [(1, "-5000.01"), (2, -1000), (3, -10), (4, -121), (6, -93)],
        ),
        "latest_balances": Case(
            f"{POSTING_SCHEMA}, latest_balance {SUM}",
            [
                *[
                    (txn_id, 1, LEAP_DAY, balance)
                    for txn_id, balance in ((1, "5000.01"), (2, 0), (3, "-5000.01"))
                ],
                *[
                    (txn_id, 2, "2023-06-30", balance)
                    for txn_id, balance in ((4, 5000), (5, -1000), (6, -1000))
                ],
                (10, 4, "2024-01-03", -121),
                (13, 6, "2024-01-01", -93),
            ],
        ),
        "vip_high_value_activity": Case(
            "vip_group string, customer_count bigint, transaction_count bigint, high_value_count bigint,"
            f" high_value_total {SUM}, high_value_customers bigint, high_value_share double",
            [
                ("vip", 2, 3, 3, "15000.03", 1, 1.0),
                ("regular", 3, 9, 1, 6000, 1, 1 / 9),
                ("unknown", 1, 1, 0, 0, 0, 0.0),
            ],
        ),
        "flagged_transaction_context": Case(
            f"{POSTING_SCHEMA}, flag_count bigint, balance_before {SUM}, days_since_previous int, score decimal(3,0)",
            [
                (2, 1, LEAP_DAY, 2, "5000.01", 0, 50),
                (4, 2, "2023-06-30", 1, 0, None, None),
                (10, 4, "2024-01-03", 1, -21, 1, None),
            ],
        ),
        "customer_risk_profile": Case(
            "customer_id bigint, latest_score decimal(3,0), report_count bigint, last_report_date date,"
            f" flagged_transactions bigint, flagged_amount {SUM}, claim_count bigint, claims_with_case bigint",
            [
                (1, 999, 1, LEAP_DAY, 1, "5000.01", 0, 0),
                (2, None, 0, None, 1, 5000, 0, 0),
                (3, None, 0, None, 0, 0, 0, 0),
                (4, None, 3, "2024-01-31", 1, 100, 0, 0),
                (5, None, 0, None, 0, 0, 2, 1),
                (6, None, 0, None, 0, 0, 0, 0),
            ],
        ),
        "activity_before_reports": Case(
            "activity_id bigint, customer_id bigint, report_date date, transaction_count bigint,"
            f" deposits {SUM}, withdrawals {SUM}, transfers {SUM}, location_count bigint",
            [
                (1, 4, "2024-01-30", 3, 0, 121, 0, 2),
                (2, 4, "2024-01-31", 2, 0, 111, 0, 1),
                (3, 4, None, 0, 0, 0, 0, 0),
                (4, 1, LEAP_DAY, 3, "5000.01", "5000.01", "5000.01", 1),
            ],
        ),
    }
    return Scenario(tables, cases)


def _build_balances_scenario() -> Scenario:
    # Each row is (transaction type, amount, date, signed amount, running balance).
    transactions = [
        (IN, "10000", "2023-12-31", "10000", "10000"),
        (OUT, "5000", "2024-02-28", "-5000", "5000"),
        ("Fee", "5000.01", LEAP_DAY, "-5000.01", "-0.01"),
        (IN, "0.01", "2024-03-02", "0.01", "0"),
        (IN, "50000", "2024-06-01", "50000", "50000"),
        (IN, "0.01", "2024-06-02", "0.01", "50000.01"),
        (None, "50100.01", "2024-06-29", "-50100.01", "-100"),
        (IN, "200", "2024-07-01", "200", "100"),
        (IN, "7", None, "7", "107"),
    ]
    tables = {
        "bank_customers": [(1,), (2,)],
        "bank_transactions": [
            (-index, 1, *txn[:3]) for index, txn in enumerate(transactions)
        ],
        "account_balance": [(1, "-0.01", LEAP_DAY), (2, 5, None), (3, None, LEAP_DAY)],
    }
    high = "High Value Customer"
    medium = "Medium Value Customer"
    low = "Low Value Customer"
    daily_balance_sum = 58 * 10000 + 5000 - 2 * 0.01 + 50000 + 27 * 50000.01 - 2 * 100
    cases = {
        "running_balance": Case(
            f"{POSTING_SCHEMA}, signed_amount decimal(12,2), balance {SUM}",
            [(-index, 1, *txn[2:]) for index, txn in enumerate(transactions)],
        ),
        "daily_closing_balance": Case(
            f"customer_id bigint, balance_date date, transaction_count bigint, net_change {SUM}, closing_balance {SUM}",
            [
                (1, day, 1, change, balance)
                for _, _, day, change, balance in transactions[:-1]
            ],
        ),
        "daily_balance_table_refresh": Case(
            TABLES["daily_balance"].schema,
            [
                (row_id, 1, txn[4], txn[2])
                for row_id, txn in enumerate(transactions[:-1], 1)
            ],
        ),
        "balance_jumps": Case(
            f"customer_id bigint, balance_date date, previous_date date, previous_balance {SUM},"
            f" closing_balance {SUM}, balance_change {SUM}",
            [
                (1, "2023-12-31", None, 0, 10000, 10000),
                (1, LEAP_DAY, "2024-02-28", 5000, "-0.01", "-5000.01"),
                (1, "2024-06-01", "2024-03-02", 0, 50000, 50000),
                (1, "2024-06-29", "2024-06-02", "50000.01", -100, "-50100.01"),
            ],
        ),
        "overdraft_episodes": Case(
            f"customer_id bigint, start_date date, recovered_on date, days_overdrawn int, lowest_balance {SUM}",
            [(1, LEAP_DAY, "2024-03-02", 2, "-0.01"), (1, "2024-06-29", None, 2, -100)],
        ),
        "value_tier_history": Case(
            "customer_id bigint, valid_from date, valid_to date, customer_category string, previous_category string,"
            f" entry_balance {SUM}",
            [
                (1, "2023-12-31", "2024-02-28", medium, None, 10000),
                (1, "2024-02-28", "2024-06-01", low, medium, 5000),
                (1, "2024-06-01", "2024-06-02", medium, low, 50000),
                (1, "2024-06-02", "2024-06-29", high, medium, "50000.01"),
                (1, "2024-06-29", None, low, high, -100),
            ],
        ),
        "average_daily_balance": Case(
            f"customer_id bigint, average_balance double, lowest_balance {SUM}, highest_balance {SUM},"
            " days_overdrawn int",
            [(1, daily_balance_sum / 182, -100, "50000.01", 4), (2, 0.0, 0, 0, 0)],
        ),
        "monthly_statements": Case(
            f"customer_id bigint, month_start date, opening_balance {SUM}, deposits {SUM}, withdrawals {SUM},"
            f" other_debits {SUM}, closing_balance {SUM}, transaction_count bigint",
            [
                (1, "2024-01-01", 10000, 0, 0, 0, 10000, 0),
                (1, "2024-02-01", 10000, 0, 5000, "5000.01", "-0.01", 2),
                (2, "2024-01-01", 0, 0, 0, 0, 0, 0),
                (2, "2024-02-01", 0, 0, 0, 0, 0, 0),
            ],
            where="month(month_start) <= 2",
        ),
        "balance_reconciliation": Case(
            f"customer_id bigint, stored_balance decimal(12,2), ledger_balance {SUM}, difference {SUM}, finding string",
            [
                (1, "-0.01", "-0.01", 0, "match"),
                (2, 5, 0, 5, "mismatch"),
                (3, None, 0, None, "no_stored_balance"),
            ],
        ),
    }
    return Scenario(tables, cases)


def _build_amounts_scenario() -> Scenario:
    deposits = [
        ("1000", "2023-06-30"),
        ("10", "2023-07-01"),
        ("20", "2024-01-01"),
        ("20.01", "2024-01-31"),
        ("20.02", LEAP_DAY),
        ("40.04", "2024-03-01"),  # exactly twice the six-month median
        ("40.05", "2024-08-01"),
    ]
    cases = {
        "anomalous_amounts": Case(
            "transaction_id bigint, customer_id bigint, transaction_type string, amount decimal(12,2),"
            " median_amount double",
            [(6, 1, IN, "40.05", 20.02)],
        ),
        "anomalous_amounts_backfill": Case(
            "customer_id bigint, transaction_type string, month_start date, transaction_count bigint,"
            " baseline_count bigint, baseline_median double, anomaly_count bigint",
            [
                (1, IN, "2023-06-01", 1, 0, None, 0),
                (1, IN, "2023-07-01", 1, 1, 1000.0, 0),
                (1, IN, "2024-01-01", 2, 1, 10.0, 1),
                (1, IN, "2024-02-01", 1, 2, 20.005, 0),
                (1, IN, "2024-03-01", 1, 3, 20.01, 1),
                (1, IN, "2024-08-01", 1, 2, 30.03, 0),
            ],
        ),
        "ledger_archive": Case(
            f"customer_id bigint, live_count bigint, archived_count bigint, carried_balance {SUM},"
            f" suspicious_days bigint, {COUNTS_SCHEMA}",
            [(1, 6, 1, 1000, 0, 0, 0, 0)],
        ),
    }
    return Scenario(
        {
            "bank_transactions": [
                (txn_id, 1, IN, *deposit) for txn_id, deposit in enumerate(deposits)
            ]
        },
        cases,
    )


def _build_rankings_scenario() -> Scenario:
    tables = {
        "bank_customers": [
            (1, "A", "Savings", "ES"),
            (2, "B", "Savings", "ES"),
            (3, None, "Savings"),
            (4, "D"),
        ],
        "bank_transactions": [
            (1, 2, IN, 5, "2023-07-01"),
            (2, 2, None, None, "2024-08-31"),
            (3, 1, IN, 5, LEAP_DAY),
            (4, 1, OUT, 2, LEAP_DAY),
            (5, 3, "deposit", 9, LEAP_DAY),
            (6, 3, IN, 9, None),
            (7, 4, IN, 9, "2023-06-30"),
            (8, 99, IN, 9, LEAP_DAY),
        ],
    }
    cases = {
        "most_active_customers": Case(
            "customer_id bigint, full_name string, transaction_count bigint, activity_rank bigint",
            [(1, "A", 2, 1), (2, "B", 2, 1), (3, None, 1, 3)],
        ),
        "top_customers_by_flow": Case(
            f"transaction_type string, flow_rank int, customer_id bigint, full_name string, total_amount {SUM}",
            [(IN, 1, 1, "A", 5), (IN, 2, 2, "B", 5), (OUT, 1, 1, "A", 2)],
        ),
        "segment_activity_cube": Case(
            "rolled_up int, country string, account_type string, is_vip boolean, customer_count bigint,"
            f" active_customers bigint, total_deposits {SUM}, total_withdrawals {SUM}",
            [
                (3, "ES", None, None, 2, 2, 10, 2),
                (3, None, None, None, 2, 1, 0, 0),
                (5, None, "Savings", None, 3, 3, 10, 2),
                (5, None, None, None, 1, 0, 0, 0),
                (7, None, None, None, 4, 3, 10, 2),
            ],
            where="rolled_up IN (3, 5, 7)",
        ),
    }
    return Scenario(tables, cases)


def _build_patterns_scenario() -> Scenario:
    transactions = [
        (1, 1, IN, "4000", "2024-02-26"),
        (2, 1, IN, "5000", LEAP_DAY),
        (3, 1, IN, "4000", LEAP_DAY),
        (4, 1, IN, "3999.99", "2024-03-02"),
        (
            5,
            1,
            IN,
            "4000",
            "2024-03-04",
        ),  # four days after the previous near-threshold deposit
        (6, 1, OUT, "5000.01", "2024-03-02"),
        (7, 2, MOVE, 9, "2024-01-01", None, 3),
        (
            8,
            3,
            MOVE,
            9,
            "2024-01-08",
            None,
            2,
        ),  # returned after 7 days, within the round-trip window
        (
            9,
            2,
            MOVE,
            9,
            "2024-01-16",
            None,
            3,
        ),  # sent again 8 days later, outside the window
        (
            10,
            3,
            MOVE,
            1,
            "2024-01-15",
            None,
            4,
        ),  # one day before the flagged funds reached the sender
    ]
    tables = {
        "bank_transactions": transactions,
        "suspicious_transactions": [(1, 8)],
        "suspicious_activity": [(1, 2, "", "2024-01-01"), (2, 4, "", "2023-12-31")],
    }
    cases = {
        "split_deposit_alerts": Case(
            f"customer_id bigint, first_date date, last_date date, deposit_count bigint, deposit_total {SUM}",
            [(1, "2024-02-26", LEAP_DAY, 3, 13000)],
        ),
        "rolling_large_flows": Case(
            f"customer_id bigint, window_end date, window_deposits {SUM}, window_withdrawals {SUM}, same_day boolean",
            [
                (1, "2024-03-02", "12999.99", "5000.01", False),
                (1, "2024-03-04", "7999.99", "5000.01", False),
            ],
        ),
        "round_trip_transfers": Case(
            "transaction_id bigint, customer_id bigint, destination_customer bigint, amount decimal(12,2),"
            " return_transaction_id bigint, days_to_return int",
            [(7, 2, 3, 9, 8, 7)],
        ),
        "hops_from_reported_customers": Case(
            "customer_id bigint, hops int, nearest_source bigint",
            [(2, 0, 2), (3, 1, 2), (4, 2, 2)],
        ),
        "flagged_funds_trace": Case(
            f"customer_id bigint, first_reached date, tainted_transfers bigint, tainted_amount {SUM}",
            [(2, "2024-01-08", 1, 9), (3, "2024-01-16", 1, 9)],
        ),
        "circular_transfer_groups": Case(
            f"customer_id bigint, group_id bigint, group_size bigint, sent_within {SUM}",
            [(2, 2, 2, 18), (3, 2, 2, 9)],
        ),
    }
    return Scenario(tables, cases)


def _build_claims_scenario() -> Scenario:
    claims = [
        (1, 1, 1, "800", "2023-02-28", "Approved", "2023-03-10T23:59"),
        (
            2,
            1,
            1,
            "800",
            "2023-03-30",
            "Approved",
            "2023-03-30T08:00",
        ),  # resubmitted 30 days after claim 1
        (
            3,
            1,
            1,
            "800",
            "2023-04-30",
            "Processed",
            "2023-05-02T00:00",
        ),  # resubmitted 31 days after claim 2
        (4, 1, 1, "800.01", LEAP_DAY, "Pending", None),
        (5, 2, 2, "10", "2024-06-01", "Rejected", "2024-06-03T00:00"),
        (6, 2, 1, "1000.01", "2024-06-30", "Processed", "2024-06-29T00:00"),
        (7, 9, 3, None, None, "Approved", None),
        (8, None, 8, "5", "2024-06-02", "Rejected", "2024-06-14T00:00"),
        (9, 3, None, "7", "2024-07-15", "Pending", None),
    ]
    policies = {1: (1000, "Active"), 2: (1000, "Lapsed"), 3: (None, None)}
    payments = [
        (1, "2023-03-10", "800"),
        *[(2, "2023-03-30", "800")] * 2,
        (3, "2023-03-01", "799.99"),
        (5, "2024-07-01", "10"),
        (77, "2024-01-01", None),
        (None, "2024-01-01", "1"),
    ]
    tables = {
        "bank_customers": [(1,), (2,), (3,)],
        "policies": [(policy_id, *policy) for policy_id, policy in policies.items()],
        "claims": claims,
        "payments": [
            (claim_id, None, None, *payment) for claim_id, *payment in payments
        ],
        "fraud_cases": [(1, claim_id, "Possible Fraud", NOW) for claim_id in (3, 3, 4)],
        "claim_requests": [
            (request_id, claim_id, NOW)
            for request_id, claim_id in enumerate((4, 4, 6, 7, 88, None))
        ],
        "transaction_feed": [(1, NOW, 5), (2, NOW, 5), (3, NOW, 6)],
    }
    decisions = {4: "Approved", 6: "Rejected", 7: "Approved"}
    # Values are (flagged claims, flagged amount, fraud cases detected, fraud cases missed). max_claims=1 adds claim 5.
    metrics_by_percent = {
        80: (2, "1800.02", 1, 1),
        90: (1, "1000.01", 0, 2),
        100: (1, "1000.01", 0, 2),
    }
    metrics_by_percent |= dict.fromkeys((50, 60, 70), (5, "4200.02", 2, 0))
    # Claim month -> (maximum lag, the only lag with payments, payment count, total paid).
    payments_by_month = {
        "2023-02-01": (16, 1, 1, "800"),
        "2023-03-01": (15, 0, 2, "1600"),
        "2023-04-01": (14, 0, 1, "799.99"),
        "2024-02-01": (4, 0, 0, "0"),
        "2024-06-01": (0, 0, 0, "0"),
    }
    cases = {
        "claim_frequency_at_filing": Case(
            "claim_id bigint, customer_id bigint, claim_date date, claims_in_year bigint, frequent_at_filing boolean,"
            " frequent_today boolean",
            [
                (1, 1, "2023-02-28", 1, False, False),
                (2, 1, "2023-03-30", 2, False, False),
                (3, 1, "2023-04-30", 3, False, False),
                (4, 1, LEAP_DAY, 4, True, False),
                (5, 2, "2024-06-01", 1, False, False),
                (6, 2, "2024-06-30", 2, False, False),
                (9, 3, "2024-07-15", 1, False, False),
            ],
        ),
        "resubmitted_claims": Case(
            f"claim_id bigint, previous_claim_id bigint, customer_id bigint, claim_amount {CLAIMED}, days_apart int,"
            " both_paid boolean",
            [(2, 1, 1, 800, 30, True)],
        ),
        "claim_input_issues": Case(
            f"claim_id bigint, issue string, claim_amount {CLAIMED}",
            [
                *[
                    (7, issue, None)
                    for issue in (
                        "null_amount",
                        "null_date",
                        "null_cover",
                        "null_policy_status",
                    )
                ],
                (7, "unknown_customer", None),
                (8, "null_customer", 5),
                (8, "unknown_policy", 5),
                (9, "null_policy", 7),
            ],
        ),
        "payment_reconciliation": Case(
            f"claim_id bigint, finding string, claim_amount {CLAIMED}, payment_count bigint, paid_total {SUM}",
            [
                (2, "paid_repeatedly", 800, 2, 1600),
                (3, "wrong_amount", 800, 1, "799.99"),
                (5, "not_payable", 10, 1, 10),
                (6, "unpaid", "1000.01", 0, None),
                (7, "unpaid", None, 0, None),
                (77, "unknown_claim", None, 1, None),
            ],
        ),
        "key_violations": Case(
            "table_name string, key_value bigint, problem string, row_count bigint, distinct_rows bigint",
            [
                ("transaction_feed", 5, "repeated_key", 2, 2),
                ("payments", 2, "repeated_key", 2, 1),
                ("payments", None, "null_key", 1, 1),
                ("fraud_cases", 3, "repeated_key", 2, 1),
            ],
        ),
        "orphan_references": Case(
            "child_table string, child_column string, missing_id bigint, row_count bigint",
            [
                ("claims", "customer_id", 9, 1),
                ("claims", "policy_id", 8, 1),
                ("payments", "claim_id", 77, 1),
                ("claim_requests", "claim_id", 88, 1),
            ],
        ),
        "claim_resolution_times": Case(
            "claim_month date, status string, claim_count bigint, avg_days double, median_days double,"
            " p90_days double, max_days int",
            [
                ("2023-02-01", "Approved", 1, 10.0, 10.0, 10.0, 10),
                ("2023-03-01", "Approved", 1, 0.0, 0.0, 0.0, 0),
                ("2023-04-01", "Processed", 1, 2.0, 2.0, 2.0, 2),
                ("2024-06-01", "Rejected", 2, 7.0, 7.0, 11.0, 12),
            ],
        ),
        "claim_rings": Case(
            f"ring_id bigint, customer_count bigint, policy_count bigint, claim_count bigint, claimed_total {SUM},"
            " claims_with_case bigint",
            [(1, 2, 2, 6, "4210.02", 2)],
        ),
        "open_claim_backlog": Case(
            f"backlog_date date, open_claims bigint, open_amount {SUM}, over_90_days bigint",
            [
                ("2024-02-28", 0, 0, 0),
                (LEAP_DAY, 1, "800.01", 0),
                ("2024-05-29", 1, "800.01", 0),  # open for exactly 90 days
                ("2024-05-30", 1, "800.01", 1),
                ("2024-06-02", 3, "815.01", 1),
                ("2024-06-03", 2, "805.01", 1),
                ("2024-06-30", 1, "800.01", 1),
            ],
            where="date_format(backlog_date, 'MMdd') IN ('0228', '0229', '0529', '0530', '0602', '0603', '0630')",
        ),
        "claim_payment_triangle": Case(
            f"claim_month date, lag_months int, payment_count bigint, paid {SUM}, cumulative_paid {SUM}",
            [
                (
                    month,
                    lag,
                    count if lag == paid_lag else 0,
                    paid if lag == paid_lag else 0,
                    paid if lag >= paid_lag else 0,
                )
                for month, (max_lag, paid_lag, count, paid) in payments_by_month.items()
                for lag in range(max_lag + 1)
            ],
        ),
        "unchecked_claim_leakage": Case(
            f"claim_month date, verdict string, claim_count bigint, unchecked_paid {SUM}, overpaid {SUM},"
            " needless_cases bigint",
            [
                *[
                    (f"2023-0{month}-01", "approved", 1, 800, 0, 1)
                    for month in (2, 3, 4)
                ],
                ("2024-02-01", "approved", 1, "800.01", 0, 0),
                ("2024-06-01", "inactive_policy", 1, 10, 10, 1),
                ("2024-06-01", "over_cover", 1, "1000.01", "1000.01", 0),
                ("2024-06-01", "approved", 1, 5, 0, 1),
                ("2024-07-01", "approved", 1, 7, 0, 1),
                (None, "approved", 1, 0, 0, 1),
            ],
        ),
        "claim_fraud_threshold_sweep": Case(
            f"max_claims int, cover_percent int, flagged_claims bigint, flagged_amount {SUM},"
            " flagged_with_case bigint, missed_with_case bigint",
            [
                (
                    max_claims,
                    percent,
                    count + (max_claims == 1),
                    Decimal(amount) + 10 * (max_claims == 1),
                    detected,
                    missed,
                )
                for max_claims in range(1, 7)
                for percent, (
                    count,
                    amount,
                    detected,
                    missed,
                ) in metrics_by_percent.items()
            ],
        ),
        "unposted_claim_entries": Case(
            f"claim_id bigint, entry_type string, customer_id bigint, policy_id bigint, amount {CLAIMED},"
            " entry_time timestamp_ntz",
            [
                (4, "Payment", 1, 1, "800.01", NOW),
                (6, "Possible Fraud", 2, 1, None, NOW),
                (7, "Payment", 9, 3, None, NOW),
            ],
        ),
        "unchecked_claims_repair": Case(
            f"claim_id bigint, status string, amount_due {CLAIMED}, paid_before {SUM}, adjustment {SUM},"
            " case_action string",
            [
                (3, "Approved", 800, "799.99", "0.01", "withdrawn"),
                (6, "Rejected", 0, 0, 0, "opened"),
            ],
        ),
        "requested_claims": Case(
            TABLES["claims"].schema,
            [claim for claim in claims if claim[0] in decisions],
        ),
        "claim_status_preview": Case(
            TABLES["claims"].schema,
            [
                (
                    (*claim[:5], decisions[claim[0]], NOW)
                    if claim[0] in decisions
                    else claim
                )
                for claim in claims
            ],
        ),
        "claim_payments_due": Case(
            TABLES["payments"].schema, [(4, 1, 1, NOW, "800.01"), (7, 9, 3, NOW, None)]
        ),
        "claim_fraud_cases_due": Case(
            TABLES["fraud_cases"].schema,
            [(1, 4, "Possible Fraud", NOW), (2, 6, "Possible Fraud", NOW)],
        ),
        "claims_with_policy": Case(
            f"{TABLES['claims'].schema}, insured_amount {CLAIMED}, policy_status string",
            [(*claim, *policies.get(claim[2], (None, None))) for claim in claims],
        ),
        "recent_claim_counts": Case(
            "customer_id bigint, recent_claims bigint", [(1, 1), (2, 2), (3, 1)]
        ),
        "lifetime_claim_counts": Case(
            "customer_id bigint, lifetime_claims bigint",
            [(1, 4), (2, 2), (3, 1), (9, 1)],
        ),
    }
    return Scenario(tables, cases)


SCENARIOS = (
    _build_signals_scenario(),
    _build_balances_scenario(),
    _build_amounts_scenario(),
    _build_rankings_scenario(),
    _build_patterns_scenario(),
    _build_claims_scenario(),
)
