"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are classified as smaller or larger than their right neighbour. The leftmost
smaller ones (LMS) are sorted first, by inducing an order of the substrings between them,
naming these, and ranking the string of names. One linear pass by first character then
induces the order of all larger suffixes, and a second one that of the smaller ones. Each
pass handles all suffixes of a character at once, so NumPy does the work.
"""

from __future__ import annotations

import numpy as np

#: Prefixes are compared by single characters first, then by blocks.
SINGLE_STEPS = 24
BLOCK = 128


def _smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; equal characters follow their run."""
    n = len(text)
    rises = np.zeros(n, dtype=np.int8)
    rises[:-1] = np.sign(text[1:].astype(np.int32) - text[:-1])
    rises[-1] = 1
    decided = np.where(rises != 0, np.arange(n), n)
    return rises[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _by_character(positions: np.ndarray, text: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Positions grouped by their character, in order within each group."""
    if not len(positions):
        return []
    characters = text[positions]
    order = np.argsort(characters, kind="stable")
    grouped, characters = positions[order], characters[order]
    cuts = np.flatnonzero(characters[1:] != characters[:-1]) + 1
    starts = np.concatenate([[0], cuts])
    return list(zip(characters[starts].tolist(), np.split(grouped, cuts)))


def _with_runs(positions: np.ndarray, run: np.ndarray) -> np.ndarray:
    """``positions``, then the suffixes before them in runs of their character.

    ``run`` tells how many equal characters stand right before a place. A bucket lists those
    one step back first, then those two steps back, and so on.
    """
    steps = run[positions]
    total = int(steps.sum())
    if not total:
        return positions
    back = np.arange(total) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    order = np.argsort(back, kind="stable")
    return np.concatenate([positions, (np.repeat(positions, steps) - back)[order]])


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the order of the LMS suffixes induces."""
    alphabet = int(text.max()) + 1
    places = np.arange(len(text))
    changes = np.concatenate([[True], text[1:] != text[:-1]])
    run = places - np.maximum.accumulate(np.where(changes, places, 0))
    seeds = dict(_by_character(lms, text))
    larger: list[list[np.ndarray]] = [[] for _ in range(alphabet)]
    less: list[list[np.ndarray]] = [[] for _ in range(alphabet)]

    def spread(positions: np.ndarray, wanted: bool, buckets: list[list[np.ndarray]]) -> None:
        before = positions[(positions > 0) & (run[positions] == 0)] - 1
        for character, group in _by_character(before[smaller[before] == wanted], text):
            buckets[character].append(group)

    for c in range(alphabet):
        if larger[c]:
            larger[c] = [_with_runs(np.concatenate(larger[c]), run)]
            spread(larger[c][0], False, larger)
        if c in seeds:
            spread(seeds[c], False, larger)
    for c in range(alphabet - 1, -1, -1):
        if less[c]:
            less[c] = [_with_runs(np.concatenate(less[c]), run)]
            spread(less[c][0], True, less)
        if larger[c]:
            spread(larger[c][0][::-1], True, less)
    parts = [np.array([len(text) - 1])]
    for c in range(alphabet):
        parts += larger[c]
        if less[c]:
            parts.append(less[c][0][::-1])
    return np.concatenate(parts)


def _names(text: np.ndarray, ordered: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Ranks of the substrings from each LMS suffix to the next; equal ones share a rank."""
    length = np.ones(len(text), dtype=np.int64)
    length[lms[:-1]] = np.diff(lms) + 1
    one, other = ordered[:-1], ordered[1:]
    differs = length[one] != length[other]
    active, at = np.flatnonzero(~differs), 0
    while len(active):
        same = text[one[active] + at] == text[other[active] + at]
        differs[active[~same]] = True
        at += 1
        active = active[same & (length[one[active]] > at)]
    return np.concatenate([[0], np.cumsum(differs)])


def _rank(names: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes of ``names``, by at least their first ``depth`` names."""
    n, rank, width = len(names), names.astype(np.int64), 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: n - width] = rank[width:] + 1
        pairs = rank * (n + 1) + following
        order = np.argsort(pairs)
        ordered = pairs[order]
        steps = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = steps
        width *= 2
        if steps[-1] == n - 1 or width >= min(depth, n):
            return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of at least their first ``depth`` characters.

    ``text`` holds small unsigned integers; its last is 0, which occurs nowhere else.
    """
    smaller = _smaller_suffixes(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        is_lms = np.zeros(len(text), dtype=bool)
        is_lms[lms] = True
        induced = _induce(text, smaller, lms)
        ordered = induced[is_lms[induced]]
        named = np.zeros(len(text), dtype=np.int64)
        named[ordered] = _names(text, ordered, lms)
        lms = lms[_rank(named[lms], depth // 2 + 2)]
    return _induce(text, smaller, lms)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """By text position: how long a prefix a suffix shares with the one ordered before it.

    Where the characters before both are equal too, the length is that of the position
    before less one. Only the other positions are compared, and every ``most``-th. Lengths
    above ``most`` are given as ``most``.
    """
    n = len(text)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    positions = np.arange(n)
    follows = np.zeros(n, dtype=bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    follows[1:] &= before[1:] - 1 == before[:-1]
    follows[::most] = False
    compared = np.flatnonzero(~follows & (before >= 0))
    lengths = np.zeros(n, dtype=np.int64)
    active, at = compared, 0
    padded = np.append(text, np.zeros(BLOCK, dtype=text.dtype))
    while len(active) and at < 2 * most:
        if at < SINGLE_STEPS:
            active = active[padded[active + at] == padded[before[active] + at]]
            at += 1
            lengths[active] = at
        else:
            block = at + np.arange(BLOCK)
            for part in np.array_split(active, len(active) // 4096 + 1):
                same = padded[part[:, None] + block] == padded[before[part][:, None] + block]
                lengths[part] += np.where(same.all(axis=1), BLOCK, same.argmin(axis=1))
            at += BLOCK
            active = active[lengths[active] == at]
    source = np.maximum.accumulate(np.where(follows, 0, positions))
    return np.clip(lengths[source] - (positions - source), 0, most)


def repeated_starts(pieces: list[bytes], width: int) -> list[np.ndarray]:
    """For each piece: whether the ``width`` bytes from a start occur at another start too.

    Each answer has one entry per start that has ``width`` bytes left in its piece.
    """
    joined = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8).astype(np.uint16) + 2
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    joined[ends] = 1
    text = np.append(joined, np.uint16(0))
    suffixes = suffix_array(text, width)
    shared = common_prefixes(text, suffixes, width) >= width
    repeated = shared.copy()
    repeated[suffixes[:-1][shared[suffixes[1:]]]] = True
    return [
        repeated[end - len(p) : max(end - len(p), end - width + 1)] for p, end in zip(pieces, ends)
    ]
