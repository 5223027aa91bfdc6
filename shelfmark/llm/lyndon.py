"""Lyndon arrays from the first phase of Baier's suffix sorter, which needs no suffix array.

A Lyndon word is smaller than all of its proper suffixes. Every position starts with its own symbol
as its *context*, and positions with equal contexts form a group. Groups are processed in descending
order. Processing one appends its context to the nearest unprocessed position before each member,
which then moves to a new group just above its old one. When a position's own group is processed,
its context is the longest Lyndon word that starts there.

See U. Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016).
"""

from collections import defaultdict

import numpy as np

# Sentinel between texts and at both ends. It sorts before every other symbol and is in no word.
SEPARATOR = 0


def lyndon_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and rank of the longest Lyndon word at each position.

    Equal words have equal ranks. ``symbols`` must be small non-negative integers that begin and end
    with ``SEPARATOR``. Results at separators are undefined. The algorithm runs in place on six
    32-bit integers per symbol.
    """
    positions = np.arange(len(symbols), dtype=np.int32)
    symbol_counts = np.bincount(symbols)
    sort_idx = np.argsort(symbols, kind="stable").astype(np.int32)
    group_starts = (np.cumsum(symbol_counts) - symbol_counts).astype(np.int32)[symbols]
    slots = np.empty_like(positions)
    group_ends = positions.copy()
    slots[sort_idx], group_ends[group_starts] = (
        positions,
        group_starts + symbol_counts[symbols] - 1,
    )
    group_ends[0] = 0  # Separators are never moved.

    # A group is a range of slots in ``order``, from its ID (the first slot) through ``group_end``.
    order, slot, group, group_end = map(
        memoryview, (sort_idx, slots, group_starts, group_ends)
    )
    # The contexts of the unprocessed positions partition the text and form a doubly linked list.
    prev_pos = memoryview(positions - 1)
    context_end = memoryview(positions + 1)

    def process_group(members: list[int]) -> None:
        repeat_counts, previous_end = {}, None
        for member in sorted(members):
            if member != previous_end:
                parent = prev_pos[member]
                repeat_counts[parent] = 0
            repeat_counts[parent] += 1
            context_end[parent] = previous_end = context_end[member]
            prev_pos[previous_end] = parent
        buckets = defaultdict(list)
        for parent, count in repeat_counts.items():
            if group_end[old_group := group[parent]] != old_group:
                buckets[count, old_group].append(parent)
        for count, old_group in sorted(
            buckets, reverse=True
        ):  # More repeats rank higher.
            parents = buckets[count, old_group]
            target_slot = group_end[old_group]
            new_group = target_slot - len(parents) + 1
            group_end[old_group] = new_group - 1
            group_end[new_group] = target_slot
            for parent in parents:
                displaced = order[target_slot]
                source_slot = slot[parent]
                order[source_slot], slot[displaced] = displaced, source_slot
                order[target_slot], slot[parent], group[parent] = (
                    parent,
                    target_slot,
                    new_group,
                )
                target_slot -= 1

    last_slot = len(symbols) - 1
    n_separators = int(symbol_counts[SEPARATOR])
    while last_slot >= n_separators:
        member = order[last_slot]
        first_slot = group[member]
        if first_slot != last_slot:
            process_group(order[first_slot : last_slot + 1])
        else:  # Fast path for the common case of a single-member group.
            parent = prev_pos[member]
            context_end[parent] = next_pos = context_end[member]
            prev_pos[next_pos] = parent
            old_group = group[parent]
            if (target_slot := group_end[old_group]) != old_group:
                displaced, source_slot = order[target_slot], slot[parent]
                order[source_slot], slot[displaced] = displaced, source_slot
                order[target_slot], group[parent], group_end[old_group] = (
                    parent,
                    target_slot,
                    target_slot - 1,
                )
        last_slot = first_slot - 1
    return np.asarray(context_end) - positions, np.asarray(group)
