"""Bin packing by linear grouping, planned from a length histogram.

1. Sort the large lengths, split them into groups of equal cardinality and round each up to its group's maximum.
2. Solve a linear program (LP) over the reduced set of sizes to choose how often to use each configuration.
3. Replace the rounded sizes with the actual lengths.
4. Pack the small lengths, and any large ones left after rounding the LP solution, with best-fit decreasing.

Sequences with identical layouts are handled as one run, so time and memory depend on the capacity and the
number of groups, but not on the number of documents.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

GROUPS = 512
SMALL_SHARE = 1 / 4

_MAX_PRICING_STEPS = 500
_TOLERANCE = 1e-7


class Placement(NamedTuple):
    """``copies`` pieces of ``length`` at ``offset`` in each of ``n_sequences`` sequences from ``first_sequence``."""

    length: int
    copies: int
    first_sequence: int
    n_sequences: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int

    def split(self, size: int) -> tuple[_SequenceRun, _SequenceRun]:
        return self._replace(size=size), _SequenceRun(
            self.room, self.first + size, self.size - size
        )


class _Plan:
    def __init__(self, capacity: int) -> None:
        self.capacity, self.n_sequences = capacity, 0
        self.placements: list[Placement] = []

    def new_run(self, size: int) -> _SequenceRun:
        self.n_sequences += size
        return _SequenceRun(self.capacity, self.n_sequences - size, size)

    def place(self, run: _SequenceRun, length: int, copies: int = 1) -> _SequenceRun:
        self.placements.append(
            Placement(length, copies, run.first, run.size, self.capacity - run.room)
        )
        return run._replace(room=run.room - copies * length)


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[Placement]:
    """Plan placements for a length-to-count histogram. Lengths up to ``small_share * capacity`` count as small."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    # Exclude full-capacity pieces: they cannot share a sequence and would waste groups.
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    # Merge groups that round up to the same length into a single LP size.
    by_size = itertools.groupby(
        linear_groups(large_counts, n_groups), key=lambda group: group[0][0]
    )
    groups = [
        deque(sum((Counter(dict(group)) for group in same_size), Counter()).items())
        for _, same_size in by_size
    ]
    sizes = np.array([group[0][0] for group in groups])
    demands = np.array([sum(count for _, count in group) for group in groups])

    lp_solution = optimal_configurations(sizes, demands, capacity)
    rounded_down = [
        (configuration, int(amount)) for configuration, amount in lp_solution
    ]
    rounded_up = [
        (configuration, 1)
        for configuration, amount in lp_solution
        if amount - int(amount) > 0.5
    ]
    plan, runs = _Plan(capacity), []
    for configuration, amount in rounded_down + rounded_up:
        size_indices = np.flatnonzero(configuration)
        n_sequences = min(
            amount, int((demands[size_indices] // configuration[size_indices]).min())
        )
        if n_sequences > 0:
            demands -= n_sequences * configuration
            slots = [
                groups[idx]
                for idx in np.repeat(size_indices, configuration[size_indices])
            ]
            runs += _fill_slots(plan, plan.new_run(n_sequences), slots)

    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for group in groups:
        remaining.update(dict(group))
    _pack_best_fit(plan, sorted(runs), remaining)
    return plan.placements


def linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> list[list[tuple[int, int]]]:
    """Split into at most ``n_groups`` equal-sized groups of (length, count), longest first. The last may be smaller."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                groups.append([])
                free_slots = cardinality
            n_assigned = min(count, free_slots)
            groups[-1].append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Solve the LP relaxation that meets the demands with the fewest sequences.

    Returns each configuration (piece counts per size) with its fractional sequence count. Uses the revised simplex
    method with column generation: a knapsack over the dual prices generates candidate configurations until none
    has a negative reduced cost.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Equal demands make the LP degenerate; a small perturbation prevents cycling.
    amounts = basis_inverse @ (
        demands / demands.max() + 1e-6 * np.random.default_rng(0).random(len(sizes))
    )
    for _ in range(_MAX_PRICING_STEPS):
        candidates = _best_configurations(sizes, basis_inverse.sum(axis=0), capacity)
        if (candidates @ basis_inverse.sum(axis=0)).max() <= 1 + _TOLERANCE:
            break
        for _ in sizes:
            candidate_values = candidates @ basis_inverse.sum(axis=0)
            if candidate_values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[candidate_values.argmax()]
            direction = basis_inverse @ entering
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (amounts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            amount = amounts[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            amounts -= amount * direction
            basis[leaving], basis_inverse[leaving], amounts[leaving] = (
                entering,
                pivot_row,
                amount,
            )
    return list(zip(basis, basis_inverse @ demands))


def _best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using a single unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[np.maximum(residuals, 0)] + prices, 0
        )
        best_value[capacities] = candidate_values.max(axis=1, initial=0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_capacity] >= 0)):
        added_items = last_item[free_capacity[active_rows]]
        configurations[active_rows, added_items] += 1
        free_capacity[active_rows] -= sizes[added_items]
    return configurations


def _fill_slots(
    plan: _Plan, run: _SequenceRun, slots: list[deque[tuple[int, int]]]
) -> list[_SequenceRun]:
    """Fill each slot in a run from that slot's group, splitting the run wherever the actual length changes."""
    runs = [run]
    for group in slots:
        filled_runs = []
        for remaining in runs:
            while remaining.size:
                length, count = group.popleft()
                assigned, remaining = remaining.split(min(count, remaining.size))
                filled_runs.append(plan.place(assigned, length))
                if count > assigned.size:
                    group.appendleft((length, count - assigned.size))
        runs = filled_runs
    return runs


def _pack_best_fit(
    plan: _Plan, runs: list[_SequenceRun], histogram: Mapping[int, int]
) -> None:
    """Pack pieces with best-fit decreasing, opening new sequences as needed."""
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_idx = bisect.bisect_left(runs, length, key=lambda run: run.room)
            run = (
                runs.pop(best_idx)
                if best_idx < len(runs)
                else plan.new_run(-(-count // (plan.capacity // length)))
            )
            # A sequence remains the best fit after receiving a piece, so add as many as fit at once.
            copies = min(run.room // length, count)
            assigned, remaining = run.split(min(run.size, count // copies))
            count -= copies * assigned.size
            bisect.insort(runs, plan.place(assigned, length, copies))
            if remaining.size:
                bisect.insort(runs, remaining)
