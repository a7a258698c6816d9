"""Graph analysis of customers linked by transfers or shared policies, including fund tracing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.bank_rules import STATISTICS_MONTHS
from bursar.functions.dates import filter_to_lookback
from bursar.functions.money import TRANSFER, is_transaction_type, total, sum_or_zero
from bursar.functions.nulls import count_or_zero
from bursar.operators.claim_decisions import with_has_entry_flag
from bursar.operators.flows import filter_non_null_customer
from bursar.operators.investigation import with_flagged
from bursar.scale.communities import detect_communities
from bursar.scale.components import (
    connected_components,
    strongly_connected_components,
    with_vertex_attributes,
)
from bursar.scale.joins import lookup_join
from bursar.scale.pagerank import pagerank
from bursar.scale.propagation import Travel, propagate_min_labels
from bursar.sources.scratch import Scratch, materialize

_EDGE_COLUMN_MAP = {"customer_id": "src", "destination_customer": "dst"}
_MAX_HOPS = 2**31 - 1


def filter_transfers(tx: DataFrame) -> DataFrame:
    """Return transfers between two different customer IDs, whether or not those customers exist."""
    return tx.filter(
        is_transaction_type(TRANSFER)
        & (F.col("customer_id") != F.col("destination_customer"))
    )


def filter_dated_positive_transfers(tx: DataFrame) -> DataFrame:
    """Return the rows of `filter_transfers` with a non-null date and a positive amount."""
    return filter_transfers(tx).filter(
        F.col("transaction_date").isNotNull() & (F.col("amount") > 0)
    )


def build_transfer_edges(tx: DataFrame) -> DataFrame:
    """Aggregate `filter_transfers` into edges from sender `src` to receiver `dst`, with count and total amount."""
    by_pair = (
        filter_transfers(tx).withColumnsRenamed(_EDGE_COLUMN_MAP).groupBy("src", "dst")
    )
    return by_pair.agg(F.count("*").alias("transfers"), total("amount").alias("amount"))


def find_transfer_networks(tx: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each customer's weakly connected component of transfers, with its size and reported member count."""
    members = connected_components(
        filter_transfers(tx).withColumnsRenamed(_EDGE_COLUMN_MAP)
    ).toDF("customer_id", "network_id")
    reported_customers = (
        reports.select("customer_id").distinct().withColumn("reported", F.lit(True))
    )
    networks = (
        members.join(reported_customers, "customer_id", "left")
        .groupBy("network_id")
        .agg(
            F.count("*").alias("network_size"),
            F.count("reported").alias("reported_members"),
        )
    )
    return lookup_join(members, networks, ["network_id"]).select(
        *members.columns, "network_size", "reported_members"
    )


def circular_transfer_groups(tx: DataFrame) -> DataFrame:
    """Find the transfer graph's strongly connected components and the amount each member sent within theirs."""
    edges = materialize(build_transfer_edges(tx))
    internal_edges = with_vertex_attributes(
        edges, strongly_connected_components(edges)
    ).filter(F.col("src_component") == F.col("dst_component"))
    # In a component of two or more, every member has an outgoing internal edge, so grouping by sender covers them all.
    by_sender = internal_edges.groupBy(
        F.col("src").alias("customer_id"), "src_component"
    )
    members = materialize(by_sender.agg(sum_or_zero("amount").alias("sent_within")))
    groups = members.groupBy("src_component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["src_component"]).select(
        "customer_id", "group_id", "group_size", "sent_within"
    )


def compute_transfer_influence_rank(
    tx: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each account's PageRank, weighted by transfer amount, and its number of distinct senders."""
    edges = materialize(
        build_transfer_edges(tx.filter(F.col("amount") > 0)).withColumnRenamed(
            "amount", "weight"
        )
    )
    in_degrees = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("sender_count")
    )
    return (
        pagerank(edges, damping, tolerance)
        .join(in_degrees, "id", "left")
        .select(
            F.col("id").alias("customer_id"),
            F.col("rank").alias("influence"),
            count_or_zero("sender_count"),
        )
    )


def hops_from_reported_customers(
    tx: DataFrame, reports: DataFrame, as_of: date, months: int = STATISTICS_MONTHS
) -> DataFrame:
    """Compute the shortest path, in transfers, from any recently reported customer to each reachable account.

    Ties for `nearest_source` are broken by the lowest customer ID.
    """
    scratch = Scratch(tx.sparkSession)
    edges = scratch.save(
        "edges",
        build_transfer_edges(tx).select(
            "src", "dst", F.lit(1).cast("bigint").alias("length")
        ),
    )
    sources = filter_non_null_customer(
        filter_to_lookback(reports, as_of, months, "report_date")
    ).select(
        F.col("customer_id").alias("vertex"),
        F.struct(
            F.lit(0).cast("bigint").alias("hops"), F.col("customer_id").alias("source")
        ).alias("label"),
    )
    combined_length = F.col("before.length") + F.col("length")
    rule = Travel(
        arrival=F.struct(
            (F.col("label.hops") + F.col("length")).alias("hops"),
            F.col("label.source").alias("source"),
        ),
        chained={"length": combined_length},
        # Only a chained edge that contains a cycle can be long enough to overflow the result type.
        chainable=combined_length <= _MAX_HOPS,
    )
    return propagate_min_labels(edges, sources, rule, scratch).select(
        F.col("vertex").alias("customer_id"),
        F.col("label.hops").cast("int").alias("hops"),
        F.col("label.source").alias("nearest_source"),
    )


def flagged_funds_trace(tx: DataFrame, flags: DataFrame) -> DataFrame:
    """Find accounts that could have received funds from flagged transfers, following transfers chronologically.

    The only state needed per account is the earliest date on which tainted funds reached it. That date
    is propagated through the graph and then determines which of the account's outgoing transfers are tainted.
    """
    scratch = Scratch(tx.sparkSession)
    daily_transfers = scratch.save(
        "moves",
        with_flagged(filter_dated_positive_transfers(tx), flags)
        .withColumnsRenamed(_EDGE_COLUMN_MAP)
        .groupBy("src", "dst", F.col("transaction_date").alias("day"), "flagged")
        .agg(F.count("*").alias("transfers"), total("amount").alias("amount")),
    )
    seeds = daily_transfers.filter("flagged").select(
        F.col("dst").alias("vertex"), F.col("day").alias("label")
    )
    # The collected array is bounded: each (src, dst) pair has at most one entry per calendar day.
    transfer_interval = F.struct(
        F.col("day").alias("leaves"), F.col("day").alias("lands")
    )
    temporal_edges = (
        daily_transfers.filter("NOT flagged")
        .groupBy("src", "dst")
        .agg(F.sort_array(F.collect_list(transfer_interval)).alias("trips"))
    )
    edges = scratch.save("edges", temporal_edges)

    def get_earliest_arrival(start_date: Column) -> Column:
        return F.array_min(
            F.filter("trips", lambda interval: start_date <= interval["leaves"])[
                "lands"
            ]
        )

    chained_intervals = F.transform(
        "before.trips",
        lambda interval: interval.withField(
            "lands", get_earliest_arrival(interval["lands"])
        ),
    )
    valid_intervals = F.filter(
        chained_intervals, lambda interval: interval["lands"].isNotNull()
    )
    rule = Travel(
        get_earliest_arrival(F.col("label")),
        chained={"trips": valid_intervals},
        chainable=F.size(valid_intervals) > 0,
    )
    tainted_accounts = propagate_min_labels(edges, seeds, rule, scratch).toDF(
        "src", "tainted_since"
    )
    return (
        lookup_join(daily_transfers, tainted_accounts, ["src"])
        .filter(F.col("flagged") | (F.col("tainted_since") <= F.col("day")))
        .groupBy(F.col("dst").alias("customer_id"))
        .agg(
            F.min("day").alias("first_reached"),
            F.sum("transfers").alias("tainted_transfers"),
            total("amount").alias("tainted_amount"),
        )
    )


def detect_transfer_communities(
    tx: DataFrame, max_size: int = 50, min_affinity: float = 0.02
) -> DataFrame:
    """Assign customers to communities of at most `max_size` members who mostly transfer among themselves.

    Edges are weighted by transfer count, not amount, so one very large transfer cannot merge two communities.
    `community_id` is the lowest member ID. `transfer_count` counts all transfers the customer sent or
    received, and `internal_transfers` counts those within the community. `cohesion` is the ratio of
    internal to total transfers over the whole community.
    """
    edges = materialize(
        build_transfer_edges(tx).select(
            "src", "dst", F.col("transfers").alias("weight")
        )
    )
    endpoints = [
        F.struct(
            F.col(endpoint).alias("customer_id"),
            F.col(f"{endpoint}_community").alias("community"),
        )
        for endpoint in ("src", "dst")
    ]
    internal_weight = F.when(
        F.col("src_community") == F.col("dst_community"), F.col("weight")
    ).otherwise(0)
    community_window = Window.partitionBy("community")
    return (
        with_vertex_attributes(edges, detect_communities(edges, max_size, min_affinity))
        .select(
            F.inline(F.array(*endpoints)), "weight", internal_weight.alias("internal")
        )
        .groupBy("customer_id", "community")
        .agg(
            F.sum("weight").alias("transfer_count"),
            F.sum("internal").alias("internal_transfers"),
        )
        .select(
            "customer_id",
            F.min("customer_id").over(community_window).alias("community_id"),
            F.count("*").over(community_window).alias("community_size"),
            "transfer_count",
            "internal_transfers",
            (
                F.sum("internal_transfers").over(community_window)
                / F.sum("transfer_count").over(community_window)
            ).alias("cohesion"),
        )
    )


def claim_rings(claims: DataFrame, cases: DataFrame) -> DataFrame:
    """Find groups of two or more customers connected by claims on the same policies.

    Each claimant is linked only to the policy's lowest claimant ID, which yields the same connected
    components as linking all pairs.
    """
    valid_claims = claims.dropna(subset=["customer_id", "policy_id"])
    claim_stats = materialize(
        with_has_entry_flag(valid_claims, cases, "has_case")
        .groupBy("customer_id", "policy_id")
        .agg(
            F.count("*").alias("claims"),
            total("claim_amount").alias("amount"),
            F.count_if("has_case").alias("cases"),
        )
    )
    policy_anchors = claim_stats.groupBy("policy_id").agg(
        F.min("customer_id").alias("anchor")
    )
    stats_with_anchor = lookup_join(claim_stats, policy_anchors, ["policy_id"], "inner")
    members = connected_components(
        stats_with_anchor.select(
            F.col("customer_id").alias("src"), F.col("anchor").alias("dst")
        )
    )
    return (
        stats_with_anchor.groupBy(F.col("customer_id").alias("id"))
        .agg(
            F.count_if(F.col("customer_id") == F.col("anchor")).alias("policies"),
            F.sum("claims").alias("claims"),
            total("amount").alias("amount"),
            F.sum("cases").alias("cases"),
        )
        .join(members, "id")
        .groupBy(F.col("component").alias("ring_id"))
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("policies").alias("policy_count"),
            F.sum("claims").alias("claim_count"),
            sum_or_zero("amount").alias("claimed_total"),
            F.sum("cases").alias("claims_with_case"),
        )
    )
