"""Plan byte transfers between shards from the source shard sizes and target capacities."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stockwright.llm.min_cost_flow import min_cost_flow

# Groups above this fraction of a shard are assigned first, while every transfer still has capacity.
LARGE_GROUP_SHARE = 1 / 200


class DuplicateGroup(NamedTuple):
    """All duplicates of one text within a shard."""

    shard: int
    text_hash: int
    size: int
    copies: int


class TransferPlan(NamedTuple):
    """The target shard of each large group kept intact, and the transfer matrix for the rest.

    ``amounts[source, target]`` includes the ``oversized`` groups, which fit in no single shard.
    """

    placed: dict[DuplicateGroup, int]
    oversized: list[DuplicateGroup]
    amounts: np.ndarray


def compute_shard_quotas(total_bytes: int, capacities: Sequence[float]) -> np.ndarray:
    """Return the byte quota of each target shard, proportional to its capacity."""
    weights = np.asarray(capacities, float)
    if not (np.isfinite(weights).all() and (weights >= 0).all() and weights.sum() > 0):
        raise ValueError("Capacities must be finite, not negative and not all zero")
    return np.ceil(weights / weights.sum() * total_bytes).astype(np.int64)


def plan_transfers(
    source_sizes: Sequence[int],
    quotas: Sequence[int],
    large_groups: Sequence[DuplicateGroup] = (),
    costs: np.ndarray | None = None,
) -> TransferPlan:
    """Plan the cheapest transfers that fit the source shards into the target ``quotas``.

    A minimum-cost flow gives the bytes to send from each source shard to each target, where
    ``costs[source, target]`` is the integer cost per byte: by default 0 to stay and 1 to move.
    ``large_groups`` are assigned intact along it, largest first; a second flow assigns the rest.
    """
    unassigned = np.array(source_sizes, np.int64)
    capacity = np.array(quotas, np.int64)
    if costs is None:
        costs = 1 - np.eye(len(unassigned), len(capacity), dtype=np.int64)
    costs = np.asarray(costs)[: len(unassigned)]
    has_quota = capacity > 0
    max_quota = capacity.max()
    oversized = [
        group for group in large_groups if group.size > max_quota and group.copies > 1
    ]
    flow = min_cost_flow(unassigned, capacity, costs)
    assignments = {}
    for group in sorted(
        set(large_groups) - set(oversized), key=lambda group: (-group.size, group)
    ):
        target = _choose_destination(
            group.size, flow[group.shard], np.where(has_quota, capacity, -np.inf)
        )
        assignments[group] = target
        flow[group.shard, target] -= group.size
        unassigned[group.shard] -= group.size
        capacity[target] -= group.size
    return TransferPlan(
        assignments,
        oversized,
        min_cost_flow(
            unassigned, _rescale_remaining_capacity(capacity, unassigned), costs
        ),
    )


def _rescale_remaining_capacity(
    capacity: np.ndarray, unassigned: np.ndarray
) -> np.ndarray:
    """Return the remaining capacity, scaled down proportionally to offset shards over quota."""
    remaining = capacity.clip(0)
    return (
        compute_shard_quotas(unassigned.sum(), remaining)
        if capacity.min() < 0 and remaining.any()
        else remaining
    )


def _choose_destination(group_size: int, flow: np.ndarray, capacity: np.ndarray) -> int:
    """Pick the first transfer that fits the group, else the largest, else the least full shard."""
    fits_shard = capacity >= group_size
    fits_transfer = fits_shard & (flow >= group_size)
    if fits_transfer.any():
        return int(fits_transfer.argmax())
    if (fits_shard & (flow > 0)).any():
        return int(np.where(fits_shard, flow, 0).argmax())
    return int(capacity.argmax())
