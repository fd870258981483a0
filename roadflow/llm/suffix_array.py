"""Suffix arrays by induced sorting, with permuted common prefixes, in array operations.

Suffixes are classified as smaller or larger than the next one. The leftmost smaller
ones are sorted and all others follow from them in two linear scans, bucket by bucket. Ranks of the
leftmost-smaller suffixes come from the names of their substrings, doubled in length until all differ.
"""

from __future__ import annotations

import numpy as np

from roadflow.llm.text import SpanHasher


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix of ``text`` (ending in a unique smallest value) is smaller than the next."""
    n = len(text)
    change = np.append(np.sign(text[1:].astype(np.int32) - text[:-1]), 1)
    following = np.where(change != 0, np.arange(n), n)
    return change[np.minimum.accumulate(following[::-1])[::-1]] > 0


def place(order: np.ndarray, found: np.ndarray, text: np.ndarray, edge: np.ndarray, step: int) -> None:
    """Put suffixes into their buckets in the order found, from each bucket's edge on."""
    value = text[found]
    by_value = np.argsort(value, kind="stable")
    value = value[by_value]
    first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    count = np.diff(np.append(first, len(value)))
    rank = np.arange(len(value)) - np.repeat(first, count)
    order[edge[value] + step * rank] = found[by_value]
    edge[value[first]] += step * count


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    order = np.full(len(text), -1, np.int64)
    tails = ends - 1
    place(order, seeds[::-1], text, tails, -1)
    filled = heads.copy()
    for c in np.flatnonzero(sizes):  # larger suffixes, from the left
        at = heads[c]
        while at < filled[c]:  # a bucket may grow while it is read
            read, at = order[at : filled[c]], filled[c]
            before = read[read > 0] - 1
            before = before[~small[before]]
            if len(before):
                place(order, before, text, filled, 1)
        seeded = order[tails[c] + 1 : ends[c]]
        if len(seeded):
            before = seeded[seeded > 0] - 1
            place(order, before[~small[before]], text, filled, 1) if len(before) else None
    free = ends - 1
    for c in np.flatnonzero(sizes)[::-1]:  # smaller suffixes, from the right
        at = ends[c] - 1
        while at > free[c]:
            read, at = order[free[c] + 1 : at + 1][::-1], free[c]
            before = read[read > 0] - 1
            before = before[small[before]]
            if len(before):
                place(order, before, text, free, -1)
        larger = order[heads[c] : filled[c]][::-1]
        before = larger[larger > 0] - 1
        before = before[small[before]]
        if len(before):
            place(order, before, text, free, -1)
    order[0] = len(text) - 1
    return order


def rank_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string of names, by doubling the length that ranks cover."""
    rank, step = names.astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        fresh = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1:
            return order
        step *= 2


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a byte array, in order."""
    if len(data) < 2:
        return np.arange(len(data))
    text = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    small = smaller_than_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = induce(text, small, leftmost)
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        ranked = order[is_leftmost[order]]
        # A substring reaches up to and including the next leftmost-smaller suffix's first value.
        end = np.zeros(len(text), np.int64)
        end[leftmost] = np.minimum(np.append(leftmost[1:] + 1, len(text)), len(data))
        spans = SpanHasher(data)(ranked.clip(max=len(data)), end[ranked])
        name = np.zeros(len(text), np.int64)
        name[ranked] = np.concatenate([[0], np.cumsum(spans[1:] != spans[:-1])])
        order = induce(text, small, leftmost[rank_names(name[leftmost])])
    return order[1:]


def permuted_prefixes(data: np.ndarray, order: np.ndarray, longest: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For each position: the suffix before it in order (-1: none), and how many bytes they share.

    At most ``longest`` may be shared; fewer than ``least`` may be given as none.

    A position whose byte before equals that of its neighbour shares one byte less than
    the position before it, so only the others are measured.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    reducible = (at > 0) & (before > 0)
    reducible[reducible] = data[at[reducible] - 1] == data[before[reducible] - 1]
    measured = np.flatnonzero(~reducible)
    a, b = measured, before[measured]
    a, b = a[b >= 0], b[b >= 0]
    hasher = SpanHasher(data)
    a, b = a[fits := np.maximum(a, b) + least <= n], b[fits]
    a, b = a[same := hasher(a, a + least) == hasher(b, b + least)], b[same]
    shared = np.full(len(a), least)
    step = 1 << (longest.bit_length() - 1)
    while step:
        fits = np.flatnonzero(np.maximum(a, b) + shared + step <= n)
        x, y = a[fits] + shared[fits], b[fits] + shared[fits]
        shared[fits[hasher(x, x + step) == hasher(y, y + step)]] += step
        step >>= 1
    prefix = np.zeros(n, np.int64)
    prefix[a] = shared
    source = np.maximum.accumulate(np.where(reducible, 0, at))
    return before, np.maximum(prefix[source] - (at - source), 0)
