"""Table definitions: columns, primary keys, foreign keys and string length limits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ForeignKey(NamedTuple):
    """A column that references the primary key of another table."""

    column: str
    table: str


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    `key` is the primary key, if there is one. `parent` is the foreign key enforced at load time.
    `max_lengths` limits the length of string columns, in Unicode code points.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    parent: ForeignKey | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of `df`, filling missing columns with nulls."""
        input_columns = set(df.columns)
        return df.select(
            [
                (F.col(name) if name in input_columns else F.lit(None))
                .cast(data_type)
                .alias(name)
                for name, data_type in self.columns.items()
            ]
        )


_CUSTOMER_FK = ForeignKey("customer_id", "bank_customers")
_CLAIM_FK = ForeignKey("claim_id", "claims")

_TABLE_DEFINITIONS = (
    Table(
        "bank_customers",
        {
            "customer_id": "bigint",
            "full_name": "string",
            "account_type": "string",
            "country": "string",
            "is_vip": "boolean",
        },
        key="customer_id",
        max_lengths={"full_name": 100, "account_type": 20},
    ),
    Table(
        "bank_transactions",
        {
            "transaction_id": "bigint",
            "customer_id": "bigint",
            "transaction_type": "string",
            "amount": "decimal(12,2)",
            "transaction_date": "date",
            "location": "string",
            "destination_customer": "bigint",
        },
        key="transaction_id",
        parent=_CUSTOMER_FK,
        max_lengths={"transaction_type": 20},
    ),
    Table(
        "transaction_feed",
        {
            "message_id": "bigint",
            "sent_at": "timestamp_ntz",
            "transaction_id": "bigint",
            "customer_id": "bigint",
            "transaction_type": "string",
            "amount": "string",
            "transaction_date": "string",
            "location": "string",
            "destination_customer": "bigint",
        },
        max_lengths={"transaction_type": 20},
    ),
    Table(
        "account_balance",
        {"customer_id": "bigint", "balance": "decimal(12,2)", "last_update": "date"},
        key="customer_id",
        parent=_CUSTOMER_FK,
    ),
    Table(
        "daily_balance",
        {
            "record_id": "bigint",
            "customer_id": "bigint",
            "balance": "decimal(12,2)",
            "balance_date": "date",
        },
        key="record_id",
        parent=_CUSTOMER_FK,
    ),
    Table(
        "evaluates",
        {
            "evaluator_id": "bigint",
            "customer_id": "bigint",
            "score": "decimal(3,0)",
            "evaluation_date": "date",
        },
        key="evaluator_id",
        parent=_CUSTOMER_FK,
    ),
    Table(
        "suspicious_activity",
        {
            "activity_id": "bigint",
            "customer_id": "bigint",
            "description": "string",
            "report_date": "date",
        },
        key="activity_id",
        parent=_CUSTOMER_FK,
        max_lengths={"description": 255},
    ),
    Table(
        "suspicious_transactions",
        {
            "suspicious_id": "bigint",
            "transaction_id": "bigint",
            "reason": "string",
            "flagged_on": "date",
        },
        key="suspicious_id",
        parent=ForeignKey("transaction_id", "bank_transactions"),
        max_lengths={"reason": 255},
    ),
    Table(
        "transaction_stats",
        {
            "stat_id": "bigint",
            "customer_id": "bigint",
            "total_transactions": "bigint",
            "total_amount": "decimal(12,2)",
            "last_updated": "date",
        },
        key="stat_id",
        parent=_CUSTOMER_FK,
    ),
    Table(
        "transaction_summary",
        {
            "summary_id": "bigint",
            "customer_id": "bigint",
            "total_deposits": "decimal(12,2)",
            "total_withdrawals": "decimal(12,2)",
            "summary_date": "date",
        },
        key="summary_id",
        parent=_CUSTOMER_FK,
    ),
    Table(
        "policies",
        {
            "policy_id": "bigint",
            "insured_amount": "decimal(10,2)",
            "policy_status": "string",
        },
        key="policy_id",
        max_lengths={"policy_status": 50},
    ),
    Table(
        "claims",
        {
            "claim_id": "bigint",
            "customer_id": "bigint",
            "policy_id": "bigint",
            "claim_amount": "decimal(10,2)",
            "claim_date": "date",
            "status": "string",
            "resolution_date": "timestamp_ntz",
        },
        key="claim_id",
        parent=ForeignKey("policy_id", "policies"),
        max_lengths={"status": 20},
    ),
    Table(
        "payments",
        {
            "claim_id": "bigint",
            "customer_id": "bigint",
            "policy_id": "bigint",
            "payment_date": "timestamp_ntz",
            "amount_payment": "decimal(10,2)",
        },
        parent=_CLAIM_FK,
    ),
    Table(
        "fraud_cases",
        {
            "customer_id": "bigint",
            "claim_id": "bigint",
            "fraud_type": "string",
            "detection_date": "timestamp_ntz",
        },
        parent=_CLAIM_FK,
    ),
    Table(
        "claim_requests",
        {"request_id": "bigint", "claim_id": "bigint", "requested_at": "timestamp_ntz"},
        parent=_CLAIM_FK,
    ),
)

TABLES: Mapping[str, Table] = {table.name: table for table in _TABLE_DEFINITIONS}

# Groups of tables that are loaded together, in dependency order (parents first).
BANK_TABLES = (
    "bank_customers",
    "bank_transactions",
    "account_balance",
    "evaluates",
    "suspicious_activity",
    "suspicious_transactions",
)
CLAIM_TABLES = ("policies", "claims", "payments", "fraud_cases")

# Foreign keys that are audited but not enforced at load time.
UNENFORCED_FOREIGN_KEYS = {
    "bank_transactions": ForeignKey("destination_customer", "bank_customers"),
    "claims": _CUSTOMER_FK,
}
