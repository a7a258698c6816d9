"""Claim fraud scoring, using the cases opened by adjusters as training labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.claim_rules import ACTIVE, is_near_coverage_limit
from bursar.functions.money import log_magnitude
from bursar.models.linear import as_features, clip, fit_logistic_regression
from bursar.operators.claim_decisions import with_has_entry_flag
from bursar.scale.groups import with_group_totals
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join
from bursar.sources.scratch import materialize

# A policy with more claimants than this is treated as a group policy, where multiple claimants are normal.
_MAX_RING_SIZE = 5


def claim_fraud_scores(
    claims: DataFrame, policies: DataFrame, cases: DataFrame, split_date: date
) -> DataFrame:
    """Train on resolved claims dated before `split_date`, and score all claims dated on or after it.

    Features use the claim as filed, never its status, resolution or case. Claims with a null
    `claim_date` are excluded.
    """
    claims = claims.filter(F.col("claim_date").isNotNull())
    claimant_counts = claims.groupBy("policy_id").agg(
        F.count_distinct("customer_id").alias("claimants")
    )
    aggs = {
        "customer_id": {"own_claims": F.count("*")},
        "claim_amount": {"same_claims": F.count("claim_amount")},
    }
    enriched_df = lookup_join(
        with_group_totals(
            claims, HotKeys(claims, "customer_id", "policy_id", "claim_amount"), aggs
        ),
        claimant_counts.join(policies, "policy_id", "left"),
        ["policy_id"],
        hot=HotKeys(claims, "policy_id"),
    )
    has_customer = F.col("customer_id").isNotNull()
    features = {
        "amount_size": clip(log_magnitude("claim_amount"), 3, 13) - 7,
        "share_of_cover": clip(
            log_magnitude("claim_amount") - log_magnitude("insured_amount"), -4, 0.5
        )
        + 2,
        "near_cover": is_near_coverage_limit(),
        "no_cover": F.col("insured_amount").isNull(),
        "inactive_policy": F.col("policy_status") != ACTIVE,
        "even_hundreds": (F.col("claim_amount") > 0)
        & (F.floor("claim_amount", -2) == F.col("claim_amount")),
        "shared_policy": F.col("claimants").between(2, _MAX_RING_SIZE),
        "group_policy": F.col("claimants") > _MAX_RING_SIZE,
        "filed_again": has_customer & (F.col("same_claims") > 1),
        "claim_history": F.when(has_customer, clip(F.log("own_claims"), 0, 3.5)),
    }
    is_resolved = F.col("resolution_date").isNotNull()
    features_df = enriched_df.select(
        "claim_id", "claim_date", is_resolved.alias("resolved"), *as_features(features)
    )
    labeled_df = materialize(with_has_entry_flag(features_df, cases, "has_case"))
    score = fit_logistic_regression(
        labeled_df.filter((F.col("claim_date") < split_date) & F.col("resolved")),
        list(features),
        "has_case",
    )
    return labeled_df.filter(F.col("claim_date") >= split_date).select(
        "claim_id", "resolved", "has_case", score.alias("score")
    )
