"""XXH64 of many short slices of one buffer at once.

Hashing every word sequence of a corpus one call at a time costs more than all
other work on it.  Here slices of equal remaining length advance together as
NumPy arrays; slices of 32 bytes and more go to the ``xxhash`` library.
"""

from __future__ import annotations

import numpy as np

# The five multipliers of the XXH64 specification.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64_slices(buffer: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 with ``seed`` of ``buffer[start:start + length]`` for each slice, as uint64."""
    import xxhash

    padded = buffer + bytes(8)
    count = len(padded) - 7
    eights = np.ndarray((count,), "<u8", padded, strides=(1,))
    fours = np.ndarray((count,), "<u4", padded, strides=(1,))
    ones = np.frombuffer(padded, np.uint8)
    order = np.argsort(-lengths.astype(np.int16 if lengths.max(initial=0) < 1 << 15 else np.int64), kind="stable")
    at, size = starts[order], lengths[order]
    hashes = np.uint64(seed) + P5 + size.astype(np.uint64)
    long = int(np.searchsorted(-size, -31, side="left"))
    for lane in range(3):
        n = int(np.searchsorted(-size, -8 * (lane + 1), side="right"))
        if n > long:
            own = slice(long, n)
            mixed = _turn(eights[at[own] + 8 * lane] * P2, 31) * P1
            hashes[own] = _turn(hashes[own] ^ mixed, 27) * P1 + P4
    at, rest = at + (size & ~7), size & 7
    some = np.flatnonzero(rest >= 4)
    hashes[some] = _turn(hashes[some] ^ (fours[at[some]].astype(np.uint64) * P1), 23) * P2 + P3
    at, rest = at + (rest & 4), rest & 3
    for byte in range(3):
        some = np.flatnonzero(rest > byte)
        hashes[some] = _turn(hashes[some] ^ (ones[at[some] + byte].astype(np.uint64) * P5), 11) * P1
    hashes ^= hashes >> np.uint64(33)
    hashes *= P2
    hashes ^= hashes >> np.uint64(29)
    hashes *= P3
    hashes ^= hashes >> np.uint64(32)
    for i in range(long):
        a = int(starts[order[i]])
        hashes[i] = xxhash.xxh64_intdigest(buffer[a:a + int(size[i])], seed)
    result = np.empty_like(hashes)
    result[order] = hashes
    return result
