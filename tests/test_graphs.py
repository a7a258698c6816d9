"""Tests that compare graph operators with brute-force results on random and worst-case graphs."""

from __future__ import annotations

import random
import threading
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from bursar.catalog import plain_sql
from bursar.operators.networks import detect_transfer_communities
from bursar.plans import networks
from bursar.scale import propagation
from bursar.sources.parallel import run_in_parallel
from bursar.sources.scratch import Scratch
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    table,
    write_tables,
)

GRAPH_JOBS = [
    networks.transfer_networks,
    networks.circular_transfer_groups,
    networks.hops_from_reported_customers,
    networks.flagged_funds_trace,
]


def make_transfer_rows(edges) -> list[tuple]:
    """Build transaction rows from (sender, receiver) or (sender, receiver, day offset) edges, with IDs from 0."""
    return [
        (
            transaction_id,
            src,
            "Transfer",
            "10",
            date(2022, 1, 1) + timedelta(sum(day_offset)),
            "ES",
            dst,
        )
        for transaction_id, (src, dst, *day_offset) in enumerate(edges)
    ]


def write_graph_tables(output_dir, edges, reported, flagged) -> str:
    return write_tables(
        output_dir,
        bank_transactions=make_transfer_rows(edges),
        suspicious_activity=[
            (customer_id, customer_id, "", "2024-02-01") for customer_id in reported
        ],
        suspicious_transactions=[
            (transaction_id, transaction_id) for transaction_id in flagged
        ],
    )


def long_cycle() -> list[tuple]:
    ids = random.Random(1).sample(range(10_000), 400)
    return [
        (src, dst, step // 2)
        for step, (src, dst) in enumerate(pairwise([*ids, ids[0]]))
    ]


def two_way_chain_with_repeat_transfers() -> list[tuple]:
    indexed_edges = list(
        enumerate(pairwise(random.Random(1).sample(range(10_000), 401)))
    )
    forward_edges = [
        (src, dst, step + day_offset)
        for day_offset in (0, 1, -3)
        for step, (src, dst) in indexed_edges
    ]
    return forward_edges + [(dst, src, step) for step, (src, dst) in indexed_edges]


@pytest.fixture
def walk(spark, monkeypatch):
    """Return a runner that checks jobs against reference SQL in parallel and counts scratch writes and iterations per job."""
    thread_state = threading.local()
    original_save = Scratch.save

    def spy_save(self, name, df):
        thread_state.saves.update(
            [name, "passes"] if name.startswith("labels") else [name]
        )
        return original_save(self, name, df)

    def check_job(data_dir: str, job) -> Counter:
        thread_state.saves = Counter()
        assert_matches_sql(job(spark, data_dir), data_dir, plain_sql(job))
        return thread_state.saves

    monkeypatch.setattr(Scratch, "save", spy_save)
    return lambda data_dir, jobs: run_in_parallel(
        spark, *[partial(check_job, data_dir, job) for job in jobs]
    )


@pytest.mark.parametrize("shape", [long_cycle, two_way_chain_with_repeat_transfers])
def test_400_hop_graph_converges_in_under_40_iterations(tmp_path, walk, shape):
    edges = shape()
    data_dir = write_graph_tables(tmp_path, edges, reported=[edges[0][0]], flagged=[0])
    for job, save_counts in zip(GRAPH_JOBS, walk(data_dir, GRAPH_JOBS)):
        assert (
            len(run_sql(data_dir, plain_sql(job))[1]) >= 400
            and max(save_counts.values()) < 40
        ), job.__name__


def test_later_iterations_write_only_changed_labels(spark, monkeypatch, as_if_huge):
    row_counts = {}
    original_save_measured = Scratch.save_measured

    def spy_save_measured(self, name, df, measure):
        saved_df, count = original_save_measured(self, name, df, measure)
        row_counts[name] = saved_df.count()
        return saved_df, count

    monkeypatch.setattr(Scratch, "save_measured", spy_save_measured)
    edges = spark.createDataFrame(
        [*[(0, leaf) for leaf in range(1, 101)], (100, 101), (101, 0)],
        "src long, dst long",
    )
    seeds = spark.createDataFrame([(0, 0)], "vertex long, label long")
    labels = propagation.propagate_min_labels(
        edges, seeds, propagation.Travel(F.col("label") + 1), Scratch(spark)
    )
    assert list(row_counts.values()) == [1, 100, 1, 0] and labels.count() == 102


def test_long_chain_into_cycle_is_pruned_in_one_round(tmp_path, walk):
    ids = random.Random(1).sample(range(10_000), 100)
    data_dir = write_graph_tables(
        tmp_path, pairwise([*ids, ids[-3]]), reported=[], flagged=[]
    )
    assert "ranks2" not in walk(data_dir, [networks.circular_transfer_groups])[0]


def test_path_halving_on_every_iteration_preserves_results(tmp_path, monkeypatch, walk):
    monkeypatch.setattr(propagation, "_PLAIN_PASSES", 1)
    monkeypatch.setattr(propagation, "_PASSES_PER_HALVING", 1)
    rng = random.Random(2)
    edges = [
        (src, src + 1, src + rng.randrange(3)) for src in range(150) if src % 30 != 29
    ]
    edges += [
        (dst, src, day + rng.randrange(-2, 3))
        for src, dst, day in rng.sample(edges, 70)
    ]
    edges += [
        (src, dst, day + rng.randrange(-2, 3))
        for src, dst, day in rng.sample(edges, 70)
    ]
    for src in rng.choices(range(150), k=45):
        edges.append((src, src + rng.randrange(-12, 12), src + rng.randrange(-5, 5)))
    data_dir = write_graph_tables(
        tmp_path,
        edges,
        reported=[0, 3, 64, 95],
        flagged=rng.sample(range(len(edges)), 15),
    )
    walk(data_dir, GRAPH_JOBS)


def test_influence_matches_exact_pagerank_within_tolerance(spark):
    assert_exact_influence(spark, sample_dir("sf0.01"))


def test_influence_handles_skewed_senders_and_messy_data(spark, messy_dir, as_if_huge):
    assert_exact_influence(spark, messy_dir)


def assert_exact_influence(spark, data_dir):
    _, edges = run_sql(
        data_dir,
        """SELECT customer_id, destination_customer, sum(amount)::DOUBLE FROM bank_transactions
           WHERE transaction_type = 'Transfer' AND amount > 0 AND customer_id <> destination_customer GROUP BY ALL""",
    )
    vertex_index = {
        vertex: index
        for index, vertex in enumerate(
            sorted({endpoint for edge in edges for endpoint in edge[:2]})
        )
    }
    num_vertices = len(vertex_index)
    weights = np.zeros((num_vertices, num_vertices))
    for src, dst, amount in edges:
        weights[vertex_index[dst], vertex_index[src]] = amount
    in_degrees = (weights > 0).sum(axis=1)
    weights[:, weights.sum(axis=0) == 0] = 1
    exact_pagerank = np.linalg.solve(
        np.eye(num_vertices) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_vertices, 0.15 / num_vertices),
    )

    ids, influence, sender_counts = zip(
        *collect_sorted_rows(networks.transfer_influence_rank(spark, data_dir))
    )
    assert list(ids) == list(vertex_index) and list(sender_counts) == list(in_degrees)
    assert influence == pytest.approx(exact_pagerank, rel=0.001)
    assert sum(influence) == pytest.approx(1)


def test_communities_recover_cliques_linked_by_hub_and_noise_edges(spark):
    cliques = [range(start, start + 6) for start in range(0, 240, 6)]
    clique_edges = [pair for clique in cliques for pair in combinations(clique, 2)] * 3
    noise_edges = [(left[0], right[1]) for left, right in pairwise(cliques)]
    hub_edges = [(member, 999) for clique in cliques for member in clique[:2]]
    communities = detect_transfer_communities(
        table(
            spark,
            "bank_transactions",
            make_transfer_rows(clique_edges + noise_edges + hub_edges),
        ),
        max_size=10,
    )
    members = defaultdict(set)
    for customer_id, community_id in collect_sorted_rows(
        communities.filter("customer_id <> 999"), "customer_id", "community_id"
    ):
        members[community_id].add(customer_id)
    assert members == {clique[0]: set(clique) for clique in cliques}


def test_communities_are_size_bounded_connected_and_contain_most_transfers(spark):
    data_dir, max_size = sample_dir("sf0.01"), 12
    _, edges = run_sql(
        data_dir,
        """SELECT customer_id, destination_customer FROM bank_transactions
           WHERE transaction_type = 'Transfer' AND customer_id <> destination_customer""",
    )
    rows = networks.transfer_communities(spark, data_dir, max_size=max_size).collect()
    community_by_customer = {row.customer_id: row.community_id for row in rows}
    internal_edges = [
        edge
        for edge in edges
        if community_by_customer[edge[0]] == community_by_customer[edge[1]]
    ]
    sizes = Counter(community_by_customer.values())
    degree, internal_degree = (
        Counter(vertex for edge in edge_list for vertex in edge)
        for edge_list in (edges, internal_edges)
    )

    assert len(rows) == len(degree) and max(sizes.values()) <= max_size
    assert len(internal_edges) >= 0.65 * len(edges)
    for row in rows:
        assert (
            row.community_id <= row.customer_id
            and row.community_size == sizes[row.community_id]
        )
        assert row.transfer_count == degree[row.customer_id]
        assert row.internal_transfers == internal_degree[row.customer_id]
    reachable = set(sizes)
    for _ in range(max_size):
        reachable |= {
            vertex
            for edge in internal_edges
            if reachable.intersection(edge)
            for vertex in edge
        }
    assert reachable == set(community_by_customer)


def test_communities_include_all_transfer_customers_in_messy_data(
    spark, messy_dir, as_if_huge
):
    assert_matches_sql(
        networks.transfer_communities(spark, messy_dir, max_size=3)
        .filter("community_size <= 3")
        .select("customer_id"),
        messy_dir,
        """SELECT DISTINCT unnest([customer_id, destination_customer]) AS customer_id FROM bank_transactions tx
           WHERE transaction_type = 'Transfer' AND tx.customer_id <> destination_customer""",
    )
