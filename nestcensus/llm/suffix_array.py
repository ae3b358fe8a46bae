"""Two-stage suffix sorting of many short byte strings, and their equal windows.

A suffix is *small* if it sorts before the suffix that follows it. Only small suffixes are
sorted directly. Scanning the buckets of first bytes in ascending order then puts every
other suffix in place: its successor comes earlier in the scan. Comparing neighbours in
the finished order gives their common prefixes.
"""

from __future__ import annotations

import numpy as np


def _next_true(flags: np.ndarray) -> np.ndarray:
    """For each index, the first index at or after it whose flag is set (the last flag must be set)."""
    places = np.where(flags, np.arange(len(flags), dtype=np.int32), np.int32(len(flags)))
    return np.minimum.accumulate(places[::-1])[::-1]


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, wanted: np.ndarray,
                    depth: int) -> np.ndarray:
    """Positions in ``data`` in suffix order, compared by at least ``depth`` bytes.

    String i covers ``lengths[i]`` bytes from ``starts[i]`` and is followed by one free
    byte, its end mark. The order covers the first ``wanted[i]`` suffixes of each string
    and those needed to place them.
    """
    order_of = data.astype(np.int16) + 1
    order_of[starts + lengths] = 0
    rise = np.diff(order_of, append=np.int16(1))
    rise[-1] = 1
    small = rise[_next_true(rise != 0)] > 0
    last = _next_true(small)[starts + wanted - 1]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[last + 1] -= 1
    needed = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)

    direct = np.flatnonzero(needed & small)
    text = data.tobytes()
    ends = (starts + lengths)[np.searchsorted(starts, direct, "right") - 1]
    keys = [text[a:b] for a, b in zip(direct.tolist(), np.minimum(direct + depth, ends).tolist())]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys, text

    induced = needed & ~small
    bounds = np.searchsorted(order_of[direct], np.arange(258))
    waiting: dict[int, list[np.ndarray]] = {}
    out = []
    for first in range(257):
        bucket = []
        wave = np.concatenate(waiting.pop(first, [direct[:0]]))
        while len(wave):
            bucket.append(wave)
            before = wave - 1
            wave = before[induced[before] & (order_of[before] == first)]
        bucket.append(direct[bounds[first]:bounds[first + 1]])
        scanned = np.concatenate(bucket)
        if not len(scanned):
            continue
        out.append(scanned)
        before = scanned - 1
        before = before[induced[before] & (order_of[before] > first)]
        letters = order_of[before]
        by_letter = np.argsort(letters, kind="stable")
        cuts = np.flatnonzero(np.diff(letters[by_letter])) + 1
        for group in np.split(before[by_letter], cuts):
            if len(group):
                waiting.setdefault(int(order_of[group[0]]), []).append(group)
    return np.concatenate(out) if out else direct


def share_prefix(data: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """For each neighbouring pair of ``order``, whether their common prefix reaches ``size`` (8 or more) bytes."""
    wide = np.lib.stride_tricks.sliding_window_view(data, 8)
    same = np.zeros(max(len(order) - 1, 0), bool)
    alive = np.arange(len(same))
    for offset in [*range(0, size - 8, 8), size - 8]:
        left, right = (np.ascontiguousarray(wide[order[alive + k] + offset]).view(np.uint64)[:, 0] for k in (0, 1))
        alive = alive[left == right]
    same[alive] = True
    return same
