"""Repeated passages of many short texts, read off an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Stands for the byte before a text's first, and for bytes that differ.
MANY = -1


def suffix_array(data: np.ndarray, bounds: np.ndarray, at_least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of at least ``at_least`` bytes in order, as their positions in ``data``, with
    the text each is from and the length of the prefix it shares with the next one.

    ``data`` holds valid UTF-8 texts on end, ``bounds`` where each begins (one more entry
    than texts).  A suffix ends with its text.
    """
    sizes = np.diff(bounds)
    counts = np.maximum(sizes - at_least + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[text]
    if not len(start):
        return start, text, start
    width = int(sizes.max())
    # UTF-8 never uses the byte 0xFF, so bytes can move up by one and leave 0 for the end.
    padded = np.concatenate((data + np.uint8(1), np.zeros(width, np.uint8)))
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[start]
    rows[np.arange(width) >= (bounds[text + 1] - start)[:, None]] = 0
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows, start, text = rows[order], start[order], text[order]
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return start, text, np.minimum(shared, (bounds[text + 1] - start)[1:])


def prefix_intervals(shared: np.ndarray, before: np.ndarray, at_least: int) -> Iterator[tuple[int, int, int]]:
    """The tree of common-prefix intervals, leaves first: ``(length, first, end)`` of each run of
    suffixes that share a longest prefix of ``at_least`` bytes or more.

    ``before`` holds the byte in front of each suffix.  Runs in which it is the same
    everywhere are left out: a longer passage, starting one byte earlier, covers them.
    """
    close = np.flatnonzero(shared >= at_least)
    cuts = np.flatnonzero(np.diff(close) > 1) + 1
    for run in np.split(close, cuts) if len(close) else []:
        first, end = int(run[0]), int(run[-1]) + 1
        lengths, fronts = shared[first:end].tolist(), before[first:end + 1].tolist()
        open_: list[tuple[int, int, int]] = []  # length, first suffix, byte in front
        for i, length in enumerate([*lengths, 0]):
            left, front = i, fronts[i]
            while open_ and open_[-1][0] > length:
                depth, left, other = open_.pop()
                front = front if front == other else MANY
                if front == MANY:
                    yield depth, first + left, first + i + 1
            if open_ and open_[-1][0] == length:
                depth, left, other = open_.pop()
                front = front if front == other else MANY
            if length:
                open_.append((length, left, front))


def repeat_groups(data: np.ndarray, bounds: np.ndarray, at_least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every passage of ``at_least`` bytes or more that occurs twice or oftener and can't be
    extended to either side without losing an occurrence.

    Returns the length of each, the positions in ``data`` of all occurrences, one group
    after the other, and where each group begins (one more entry than groups).
    """
    start, _, shared = suffix_array(data, bounds, at_least)
    before = np.where(np.isin(start, bounds), MANY, data[start - 1].astype(np.int64)) if len(start) else start
    found = np.array(list(prefix_intervals(shared, before, at_least)), np.int64).reshape(-1, 3)
    length, first, end = found.T
    sizes = end - first
    groups = np.concatenate(([0], np.cumsum(sizes)))
    places = np.arange(groups[-1]) - np.repeat(groups[:-1] - first, sizes)
    return length, start[places], groups
