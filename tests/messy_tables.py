"""Generate small test tables with many nulls, ties, boundary values and hot keys.

All names, amounts and malformed strings are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

HOT_CUSTOMER = 7
HOT_POLICY = 3

_CUSTOMERS = [-4, 0, *range(1, 36), 2**40, 2**63 - 1, -(2**63)]
_BOUNDARY_DAYS = (
    "1969-12-31 2020-02-29 2022-12-31 2023-02-28 2023-03-01 2023-06-30 2023-07-01 2023-07-31 2023-08-01 2023-12-31"
    " 2024-01-01 2024-02-28 2024-02-29 2024-03-01 2024-05-31 2024-06-01 2024-06-30 2024-07-01 2024-08-15"
).split()
_AMOUNTS = (
    "0 0.01 0.02 -0.01 -3000 10 25.50 100 2500 3999.99 4000 4500 5000 5000.01 6000 10000 50000 50000.01"
).split()
_TYPES = (
    ["Deposit"] * 8
    + ["Withdrawal"] * 7
    + ["Transfer"] * 6
    + ["deposit", "Withdrawal ", "", "é" * 20, "𝒙" * 21]
)
_LOCATIONS = ["ES"] * 8 + ["FR", "FR", "NA", "es", ""]
_STATUSES = [
    "Pending",
    "Pending",
    "Approved",
    "Approved",
    "Rejected",
    "Processed",
    "",
    "x" * 21,
]
_AMOUNT_TEXTS = [
    *(
        "12.50",
        " 7 ",
        "+0012.505",
        "-0.005",
        "20000",
        "9999999999.994",
        "",
        "  ",
        "0" * 45 + "1.5",
    ),
    *("9999999999.995", "-099999999999.9951", "1" * 45),
    *("12,50", "€12.50", "1e3", "NaN", ".5", "5.", "５", "12\n", "\t1"),
]
_DATE_TEXTS = [
    *("2024-07-02", " 2024-03-01 ", "0001-01-01", "1582-10-10", "9999-12-31", "", " "),
    *(
        "0000-01-01",
        "2023-02-29",
        "2024-7-2",
        "02/07/2024",
        "2024-07-02T00",
        "2024-07-02\n",
        "２０２４-07-02",
    ),
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table. Only the table keys are guaranteed to be valid."""
    rng = _RandomDataGenerator(seed)
    transactions = _generate_transactions(rng)
    transaction_ids = [row[0] for row in transactions]
    claims = _generate_claims(rng)
    return {
        "bank_customers": [
            (
                customer_id,
                rng.maybe(
                    rng.choice(
                        ["Ana Núñez", "", ' "Bo",\nLi ', "名" * 100, "名" * 101]
                        + ["Sam"] * 9
                    )
                ),
                rng.maybe(
                    rng.choice(["Savings", "Checking"] * 6 + ["savings ", "x" * 21])
                ),
                rng.maybe(rng.choice(_LOCATIONS)),
                rng.choice([True, False, False, None]),
            )
            for customer_id in [*_CUSTOMERS, 90, 91]
        ],
        "bank_transactions": transactions,
        "transaction_feed": _generate_feed(rng, transaction_ids),
        "account_balance": [
            (customer_id, rng.amount(), rng.day())
            for customer_id in [*_CUSTOMERS[::2], 90, 98, 99]
        ],
        "evaluates": [
            (
                key,
                rng.customer(),
                rng.maybe(rng.choice([-1, 0, 40, 75, 100, 999])),
                rng.day(),
            )
            for key in rng.ids(150)
        ],
        "suspicious_activity": [
            (key, rng.customer(), rng.text(255), rng.day()) for key in rng.ids(14)
        ],
        "suspicious_transactions": [
            (
                key,
                rng.maybe(rng.choice([*transaction_ids[:150], 5])),
                rng.text(255),
                rng.day(),
            )
            for key in rng.ids(80)
        ],
        "policies": [
            (HOT_POLICY, "9000", "Active"),
            *[
                (
                    policy_id,
                    rng.maybe(
                        rng.choice(["1000", "1000", "0.35", "0", "-5", "99999999.99"])
                    ),
                    rng.maybe(
                        rng.choice(["Active"] * 8 + ["Lapsed", "active", "", "x" * 51])
                    ),
                )
                for policy_id in range(4, 40)
            ],
        ],
        "claims": claims,
        "payments": rng.with_copies(
            [
                (*claim[:3], rng.moment(), rng.choice([claim[3], claim[3], "1", None]))
                for claim in rng.skewed(claims, 200)
            ]
        ),
        "fraud_cases": rng.with_copies(
            [
                (claim[1], claim[0], "Possible Fraud", rng.moment())
                for claim in rng.skewed(claims, 90)
            ]
        ),
        "claim_requests": rng.with_copies(
            [
                (key, claim[0], rng.moment())
                for key, claim in zip(rng.ids(150), rng.skewed(claims, 150))
            ]
        ),
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def ids(self, count: int) -> list[int]:
        """Return unique IDs in random order, sampled from widely spaced contiguous ranges."""
        starts = [-(2**62), -40, 2**20 - 40, 2**21, 2**42 - 40, 2**62]
        return self.sample(
            [start + offset for start in starts for offset in range(10, 10 + count)],
            count,
        )

    def customer(self) -> int | None:
        return self.maybe(
            HOT_CUSTOMER if self.random() < 0.35 else self.choice([*_CUSTOMERS, 99])
        )

    def day(self) -> date | str | None:
        march_date = date(2024, 3, 1) + timedelta(self.randrange(12))
        random_date = date(2022, 10, 1) + timedelta(self.randrange(660))
        return self.maybe(
            self.choice([self.choice(_BOUNDARY_DAYS), march_date, random_date])
        )

    def moment(self) -> datetime:
        start = self.choice(
            [datetime(2024, 6, 29), datetime(2024, 3, 9, 12), datetime(1969, 12, 31)]
        )
        half_hour = start + timedelta(minutes=30 * self.randrange(100))
        return half_hour + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1, 9 * 10**8])
        )

    def amount(self) -> str | None:
        extreme_amount = self.choice(["9999999999.99", "-9999999999.99"])
        typical_amount = self.choice(
            [self.choice(_AMOUNTS), f"{self.randrange(9990, 10020) / 100:.2f}"]
        )
        return self.maybe(extreme_amount if self.random() < 0.01 else typical_amount)

    def text(self, max_length: int) -> str | None:
        return self.maybe("ñ" * self.choice([0, 5, 5, max_length, max_length + 1]))

    def skewed(self, claims: list[tuple], count: int) -> list[tuple]:
        """Sample claims to reference. About a third are the same hot claim, and some do not exist."""
        nonexistent_claims = [(None,) * 4, (5, None, None, None)]
        return [
            self.choice(
                [
                    claims[0],
                    self.choice(claims),
                    self.choice(claims + nonexistent_claims * 30),
                ]
            )
            for _ in range(count)
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def _generate_transactions(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for key in rng.ids(1500):
        customer_id = rng.customer()
        tx_type = rng.maybe(rng.choice(_TYPES))
        amount = rng.amount()
        tx_date = rng.day()
        if customer_id == HOT_CUSTOMER and rng.random() < 0.4:
            tx_date = "2024-08-15"
            amount = rng.choice(["100", "100", amount])
        # Transfers stay within clusters of five customers, except for a few that connect the clusters.
        receiver_id = (
            (customer_id or 0) % 40 // 5 * 5 + rng.randrange(5)
            if rng.random() < 0.97
            else rng.customer()
        )
        if tx_type == "Transfer" and rng.random() < 0.6:
            amount = "100"
        rows.append(
            (
                key,
                customer_id,
                tx_type,
                amount,
                tx_date,
                rng.maybe(rng.choice(_LOCATIONS)),
                rng.maybe(receiver_id),
            )
        )
    return rows


def _generate_feed(rng: _RandomDataGenerator, ledger_ids: list[int]) -> list[tuple]:
    rows = [
        (
            key,
            rng.moment(),
            rng.maybe(
                rng.choice(
                    [
                        70_000,
                        rng.choice(ledger_ids),
                        *[rng.randrange(70_000, 70_250)] * 4,
                    ]
                )
            ),
            rng.customer(),
            rng.maybe(rng.choice(_TYPES)),
            rng.choice([rng.choice(_AMOUNT_TEXTS), rng.amount(), rng.amount()]),
            rng.maybe(
                rng.choice([rng.choice(_DATE_TEXTS), *rng.sample(_BOUNDARY_DAYS, 3)])
            ),
            rng.maybe(rng.choice(_LOCATIONS)),
            rng.customer(),
        )
        for key in rng.ids(500)
    ]
    return rng.with_copies(rows)


def _generate_claims(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for key in rng.ids(300):
        customer_id = rng.customer()
        resolution_date = rng.day()
        customer_policy_id = (
            HOT_POLICY if customer_id == HOT_CUSTOMER else (customer_id or 0) % 41 + 4
        )
        rows.append(
            (
                key,
                customer_id,
                rng.maybe(
                    customer_policy_id if rng.random() < 0.93 else rng.randrange(3, 45)
                ),
                rng.maybe(
                    rng.choice(
                        [
                            "0",
                            "-10",
                            "0.28",
                            "10",
                            "10",
                            "500",
                            "800",
                            "800.01",
                            "1000",
                            "1000.01",
                        ]
                    )
                ),
                rng.day(),
                rng.maybe(rng.choice(_STATUSES)),
                resolution_date and f"{resolution_date}T23:59:59",
            )
        )
    return rows
