"""Binary fuse filters: 9 bits a key, built once for a fixed set and never changed.

A key has one place in each of three neighbouring segments of a table of
bytes, and the three bytes there combine to its fingerprint.  A filter says yes
to all of its keys and to about 1 in 256 others.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from clubfolio.llm.textbytes import mix


class FuseFilter(NamedTuple):
    """Seed of the hashes, length of a segment, number of first segments, and the table of bytes."""

    seed: int
    segment: int
    segments: int
    table: np.ndarray

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be in the set."""
        if not len(self.table):
            return np.zeros(len(keys), bool)
        places, prints = _places(keys, self.seed, self.segment, self.segments)
        return np.bitwise_xor.reduce(self.table[places], axis=0) == prints


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three places and the fingerprint of every key (unsigned 64-bit)."""
    h = mix(keys ^ mix(np.array([seed], np.uint64)))
    first = (h >> np.uint64(32)) * np.uint64(segment * segments) >> np.uint64(32)
    inner = np.uint64(segment - 1)
    second = first + np.uint64(segment) ^ h >> np.uint64(18) & inner
    third = first + np.uint64(2 * segment) ^ h & inner
    return np.stack([first, second, third]).astype(np.int64), mix(h).astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of different keys.

    A place that only one key has left can be settled last for this key, so
    keys are taken away in layers until none is left, and the table is filled
    in the opposite order.  If some keys block each other, another seed is tried.
    """
    n = len(keys)
    if n == 0:
        return FuseFilter(0, 1, 1, np.zeros(0, np.uint8))
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    seed = 0
    while True:
        segments = max(1, math.ceil(n * spare / segment) - 2) + seed // 10
        places, prints = _places(keys, seed, segment, segments)
        layers = _layers(places, segment * (segments + 2))
        if layers is not None:
            break
        seed += 1
    table = np.zeros(segment * (segments + 2), np.uint8)
    for layer, own in reversed(layers):
        table[own] = prints[layer] ^ np.bitwise_xor.reduce(table[places[:, layer]], axis=0)
    return FuseFilter(seed, segment, segments, table)


def _layers(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys (as column numbers) and the place that each has for itself, in the order taken away; None if some stay."""
    n = places.shape[1]
    users = np.bincount(places.ravel(), minlength=size)
    total = np.zeros(size, np.int64)
    np.add.at(total, places.ravel(), np.tile(np.arange(n), 3))
    layers, left = [], n
    free = np.flatnonzero(users == 1)
    while len(free):
        layer, first = np.unique(total[free], return_index=True)
        layers.append((layer, free[first]))
        left -= len(layer)
        touched = places[:, layer].ravel()
        np.subtract.at(users, touched, 1)
        np.subtract.at(total, touched, np.tile(layer, 3))
        free = np.unique(touched[users[touched] == 1])
    return None if left else layers
