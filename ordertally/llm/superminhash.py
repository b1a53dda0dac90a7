"""SuperMinHash signatures of many sets at once.

Every element of a set ranks the signature's slots by its own random
permutation: in round j it offers slot p(j) the value j + r with r uniform in
[0, 1), and a slot keeps the least value offered. The ranks of one element are
thus correlated over the slots, which lowers the variance of the estimated
similarity against independent minima. A set whose slots are all filled after
round j can't improve in later rounds and stops there; large sets stop after
one or two rounds.
"""

from __future__ import annotations

import numpy as np

from ordertally.llm.words import mix

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _draws(elements: np.ndarray, j: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """For round j: each element's value (j + fraction, as an integer) and the place it swaps with."""
    h = mix(elements + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    value = np.uint64(j << 32) | (h >> np.uint64(32))
    place = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j)) >> np.uint64(32)
    return value, place.astype(np.int64) + j


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """Signatures, one row of ``slots`` values for each of ``sets`` sets.

    ``elements`` are 64-bit hashes, ``owner`` says which set each belongs to.
    An empty set has EMPTY in every slot.
    """
    out = np.full(sets * slots, EMPTY, dtype=np.uint64)
    value, place = _draws(elements, 0, slots)
    np.minimum.at(out, owner * slots + place, value)
    ranks = None
    for j in range(1, slots):
        open_sets = (out.reshape(sets, slots) == EMPTY).any(axis=1)
        go = open_sets[owner]
        if not go.any():
            break
        if ranks is None:
            ranks = np.tile(np.arange(slots, dtype=np.int16), (int(go.sum()), 1))
            rows = np.arange(len(ranks))
            ranks[rows, place[go]] = 0
            ranks[:, 0] = place[go]
        elif not go.all():
            ranks = ranks[go]
            rows = np.arange(len(ranks))
        if not go.all():
            elements, owner, place = elements[go], owner[go], place[go]
        value, place = _draws(elements, j, slots)
        slot = ranks[rows, place].astype(np.int64)
        ranks[rows, place] = ranks[:, j]
        np.minimum.at(out, owner * slots + slot, value)
    return out.reshape(sets, slots)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of consecutive slots; different bands never share keys on purpose."""
    sets, slots = signature.shape
    rows = slots // bands
    parts = signature[:, : bands * rows].reshape(sets, bands, rows)
    total = np.arange(1, bands + 1, dtype=np.uint64)[None, :] * np.uint64(0xA0761D6478BD642F)
    for i in range(rows):
        total = mix(total ^ parts[:, :, i]) + np.uint64(i)
    return total.view(np.int64)
