"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002) over a histogram of item lengths.

Running time depends on the bin capacity and is nearly independent of the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A group of ``repeats`` identical bins, each containing ``counts[length]`` items of each length."""

    counts: Counter[int]
    repeats: int


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns, filling each bin with the longest remaining item plus the items that minimize slack."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        longest = next(iter(remaining))
        available = remaining | {longest: remaining[longest] - 1}
        counts = Counter([longest]) + solve_bounded_subset_sum(
            available, capacity - longest
        )
        # Removing items cannot make a better pattern possible, so reuse this one while enough items remain.
        repeats = min(remaining[length] // count for length, count in counts.items())
        for length, count in counts.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(counts, repeats)


def solve_bounded_subset_sum(
    available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return counts of ``available`` lengths with the largest sum within ``capacity``, preferring earlier lengths."""
    capacity_mask = (2 << capacity) - 1
    reachable = (
        1  # Bit s is set if some subset of the item groups seen so far sums to s.
    )
    history = []
    for length, count in _binary_split_counts(available, capacity):
        history.append((length, count, reachable))
        reachable |= (reachable << length * count) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    counts = Counter()
    for length, count, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            counts[length] += count
            total -= length * count
    return counts


def _binary_split_counts(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's items into groups of 1, 2, 4, ... that can be combined into any count fitting ``capacity``."""
    for length, count in available.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining > 0:
            yield length, min(group_size, remaining)
            remaining = remaining - group_size
            group_size = group_size * 2
