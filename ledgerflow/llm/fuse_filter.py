"""Static binary-fuse filters: about nine bits a key, no false negatives, one false positive in 256.

A key's three slots lie in neighbouring segments and XOR to its 8-bit mark. The table is solved by
peeling slots that hold a single key, many at a time.
"""

from __future__ import annotations

import math
import struct

import numpy as np

HEADER = struct.Struct("<QII")
MAX_SEEDS = 100


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Finaliser of MurmurHash3 over the keys, offset by a seed."""
    mixed = keys + np.uint64(seed)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(33))


def _slots(mixed: np.ndarray, length: int, starts: int) -> np.ndarray:
    """Three slots for each key: a start segment drawn evenly, then one slot in each of three segments."""
    first = (((mixed >> np.uint64(32)) * np.uint64(starts * length)) >> np.uint64(32)).astype(np.int64)
    inner = length - 1
    second = (first + length) ^ ((mixed >> np.uint64(18)).astype(np.int64) & inner)
    third = (first + 2 * length) ^ (mixed.astype(np.int64) & inner)
    return np.stack([first, second, third])


def _marks(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """Filter over unsigned 64-bit keys; repeats count once."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    length = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    starts = max(1, math.ceil(wanted / length) - 2)
    for seed in range(1, MAX_SEEDS):
        mixed = _mix(keys, seed * 0x9E3779B97F4A7C15 % 2**64)
        slots = _slots(mixed, length, starts)
        size = (starts + 2) * length
        held = np.bincount(slots.ravel(), minlength=size)
        total = np.bincount(slots.ravel(), np.tile(np.arange(len(keys)), 3), size).astype(np.int64)
        peeled, left = [], len(keys)
        while len(single := np.flatnonzero(held == 1)):
            own, at = np.unique(total[single], return_index=True)
            peeled.append((own, single[at]))
            gone = slots[:, own].ravel()
            np.subtract.at(held, gone, 1)
            np.subtract.at(total, gone, np.tile(own, 3))
            left -= len(own)
        if not left:
            table = np.zeros(size, np.uint8)
            for own, slot in reversed(peeled):
                table[slot] = _marks(mixed[own]) ^ np.bitwise_xor.reduce(table[slots[:, own]], axis=0)
            return HEADER.pack(seed, length, starts) + table.tobytes()
    raise ValueError("no seed gave a solvable table")


def contains(table: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those the filter was built over."""
    seed, length, starts = HEADER.unpack_from(table)
    mixed = _mix(keys, seed * 0x9E3779B97F4A7C15 % 2**64)
    values = np.frombuffer(table, np.uint8, offset=HEADER.size)
    return np.bitwise_xor.reduce(values[_slots(mixed, length, starts)], axis=0) == _marks(mixed)
