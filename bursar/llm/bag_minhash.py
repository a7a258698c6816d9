"""BagMinHash signatures, whose per-slot collision probability equals the bags' weighted Jaccard similarity.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are
discretised into levels 1, 2, 3 and so on, which is lossless for counts. Each (element, level) pair
has a Poisson process of rate 1 whose points are assigned to random slots. An element contributes
the levels up to its weight, and each slot stores its minimum arrival time. Two bags collide in a
slot if and only if the earliest point of their union comes from a level they share.

Levels are not simulated individually. They form the leaves of a binary tree, in which each node is a
single process with the combined rate of its leaves. A weight is covered by the nodes (0, 1], (1, 2],
(2, 4] and so on. Points in the last node are assigned to a random leaf and accepted only if that leaf
is within the weight. A process stops once its time reaches the maximum value in its bag's signature.
"""

from __future__ import annotations

import numpy as np

from bursar.llm.arrays import GOLDEN_GAMMA, parent_indices, concat_ranges, mix64
from bursar.llm.shingles import ShingleBags


def compute_signatures(bags: ShingleBags, slots: int) -> np.ndarray:
    """Compute one signature row per bag, holding the minimum arrival time in each slot."""
    nodes_per_element = np.frexp(bags.weights - 1)[1] + 1
    element_idx = parent_indices(nodes_per_element)
    height = concat_ranges(0, nodes_per_element)
    levels_below = (1 << height) >> 1
    rate = np.maximum(levels_below, 1)
    levels_covered = np.minimum(bags.weights[element_idx] - levels_below, rate)
    seed = mix64(mix64(bags.shingles[element_idx]) + height.view(np.uint64))
    bag_idx = bags.owner[element_idx]
    last_arrival = np.zeros(len(element_idx))

    signatures = np.full((len(bags.sizes), slots), np.inf)
    active, num_draws = np.arange(len(element_idx)), 0
    while len(active):
        # Small bags need many points from each process, so the batch size grows over the iterations.
        draw_idx = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        random_bits = mix64(seed[active] + draw_idx[:, None] * GOLDEN_GAMMA)
        interarrival_times = (
            np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32) / -rate[active]
        )
        arrivals = last_arrival[active] + np.cumsum(interarrival_times, axis=0)
        last_arrival[active] = arrivals[-1]

        partial = np.flatnonzero(levels_covered[active] < rate[active])
        leaf_idx = mix64(random_bits[:, partial]).view(np.int64) & (
            rate[active[partial]] - 1
        )
        arrivals[:, partial] = np.where(
            leaf_idx < levels_covered[active[partial]], arrivals[:, partial], np.inf
        )

        slot_idx = ((random_bits & 0xFFFFFFFF) * slots >> 32).view(np.int64)
        np.minimum.at(
            signatures.ravel(),
            (bag_idx[active] * slots + slot_idx).ravel(),
            arrivals.ravel(),
        )
        active = active[last_arrival[active] < signatures.max(axis=1)[bag_idx[active]]]
        num_draws += len(draw_idx)
    return signatures


def compute_band_keys(bags: ShingleBags, num_bands: int, band_size: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each bag's signature. Each band is hashed with a different seed."""
    # Cast to float32 to mask last-bit differences in `log` across machines.
    values = (
        compute_signatures(bags, num_bands * band_size)
        .astype(np.float32)
        .view(np.uint32)
        .reshape(-1, band_size, num_bands)
    )
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot_idx in range(band_size):
        keys = mix64(keys + values[:, slot_idx])
    return keys.view(np.int64)
