"""Simulate payouts when each paid claim depletes its policy's cover.

Whether a claim is covered depends on which earlier claims were, so claims must be replayed in order,
which no window function can express. Each policy's claims are split into fixed-size slices, and each
slice is replayed with a fold over an array. Most policies fit in one slice. For larger policies, the
slices are replayed in parallel once the opening cover of each is known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.functions.claim_rules import ACTIVE
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join
from bursar.scale.running import with_running_aggregates
from bursar.sources.scratch import Scratch

_SLICE_KEY = ["policy_id", "slice"]


def compute_policy_cover_depletion(
    claims: DataFrame, policies: DataFrame, slice_claims: int = 256
) -> DataFrame:
    """Replay each active policy's claims by date, paying each in full if the remaining cover allows, or not at all.

    `slice_claims` is the maximum number of claims collected into one row. It does not affect the result.
    """
    active_policies = policies.filter(
        (F.col("policy_status") == ACTIVE) & F.col("insured_amount").isNotNull()
    )
    valid_claims = claims.filter(
        (F.col("claim_amount") > 0) & F.col("policy_id").isNotNull()
    )
    valid_claims = valid_claims.select(
        "claim_id", "policy_id", "claim_date", _to_cents("claim_amount").alias("cents")
    )
    hot_keys = HotKeys(valid_claims, "policy_id")
    insured_claims = lookup_join(
        valid_claims,
        active_policies.select("policy_id", _to_cents("insured_amount").alias("cover")),
        hot_keys.keys,
        "inner",
        hot_keys,
    )

    row_number_agg = {"place": (F.sum, F.lit(1))}
    sliced = (
        with_running_aggregates(
            insured_claims,
            hot_keys,
            "claim_date",
            "claim_id",
            row_number_agg,
            inclusive=True,
        )
        .groupBy(
            "policy_id",
            "cover",
            F.expr(f"(place - 1) div {slice_claims}").alias("slice"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "claim_id", "cents"))).alias(
                "claims"
            )
        )
    )
    scratch = Scratch(claims.sparkSession)
    slices = scratch.save("slices", sliced)
    # Only a full slice can have a successor. Its closing cover is the successor's opening cover.
    closing_cover = _compute_slice_closing_cover(
        slices.filter(F.size("claims") == slice_claims), hot_keys, scratch
    )
    opening_cover = closing_cover.select(
        "policy_id", (F.col("slice") + 1).alias("slice"), "closing"
    )

    def append_balance(acc: Column, cents: Column) -> Column:
        return F.array_append(acc, _deduct_if_covered(F.element_at(acc, -1), cents))

    balances = F.aggregate(
        "claims.cents", F.array(F.coalesce("closing", "cover")), append_balance
    )
    with_cover_before = F.arrays_zip(
        F.col("claims"), F.slice(balances, 1, F.size("claims"))
    )
    return (
        slices.join(opening_cover, _SLICE_KEY, "left")
        .select("policy_id", F.inline(with_cover_before).alias("claim", "before"))
        .select(
            "claim.claim_id",
            "policy_id",
            _from_cents(F.col("claim.cents")).alias("claim_amount"),
            (F.col("claim.cents") <= F.col("before")).alias("covered"),
            _from_cents(
                _deduct_if_covered(F.col("before"), F.col("claim.cents"))
            ).alias("remaining_cover"),
        )
    )


def _compute_slice_closing_cover(
    slices: DataFrame, hot_keys: HotKeys, scratch: Scratch
) -> DataFrame:
    """Compute the remaining cover at the end of each slice.

    Each pass estimates payouts by assuming that exactly the claims of at most half the remaining cover
    are paid, then replays every slice from the implied opening cover. Results are valid through the first
    slice whose payout differs from the estimate. That slice paid a large claim or rejected a small one,
    and either leaves less than half the cover. The number of passes is therefore bounded by the bit
    length of the cover. Each pass also drops claims that exceed the remaining cover.
    """
    cover = F.col("cover")
    zero = F.lit(0).cast("bigint")
    small_claims_total = F.aggregate(
        "amounts",
        zero,
        lambda acc, cents: acc + F.when(cents * 2 <= cover, cents).otherwise(0),
    )
    opening_cover = cover - F.coalesce("guessed_before", zero)
    mismatch = F.when(
        F.col("closing") != opening_cover - F.col("guess"), F.struct("slice", "closing")
    )

    pending = slices.select(
        *_SLICE_KEY,
        "cover",
        F.col("claims.cents").alias("amounts"),
        F.lit(0).alias("period"),
    )
    resolved = []
    while True:
        # Any estimate above the cover is already wrong, so cap it to keep the running sums from overflowing.
        estimated = pending.withColumn(
            "guess", F.least(small_claims_total, F.abs(cover) + 1)
        )
        replayed = with_running_aggregates(
            estimated,
            hot_keys,
            "period",
            "slice",
            {"guessed_before": (F.sum, F.col("guess"))},
        )
        replayed = replayed.withColumn(
            "closing", F.aggregate("amounts", opening_cover, _deduct_if_covered)
        )
        validated = (
            with_running_aggregates(
                replayed, hot_keys, "period", "slice", {"surprise": (F.min, mismatch)}
            )
            .select(
                *_SLICE_KEY,
                "period",
                "closing",
                "amounts",
                F.col("surprise.closing").alias("cover"),
            )
            .withColumn("amounts", F.filter("amounts", lambda cents: cents <= cover))
        )
        validated, pending_count = scratch.save_measured(
            f"pass{len(resolved)}", validated, F.count("cover")
        )
        resolved.append(validated.filter(cover.isNull()).select(*_SLICE_KEY, "closing"))
        if not pending_count:
            return reduce(DataFrame.unionByName, resolved)
        pending = validated.filter(cover.isNotNull())


def _deduct_if_covered(cover_left: Column, cents: Column) -> Column:
    return F.when(cents <= cover_left, cover_left - cents).otherwise(cover_left)


def _to_cents(column: str) -> Column:
    return (F.col(column) * 100).cast("bigint")


def _from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)")
