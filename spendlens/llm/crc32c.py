"""CRC-32C checksums of many records at once, for record files that other readers check too."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# The Castagnoli polynomial, bits reversed, and the constant that record formats add to a checksum.
POLYNOMIAL = 0x82F63B78
MASK = 0xA282EAD8


def _start() -> np.ndarray:
    """The two units after which an empty checksum is all ones, as every record's has to be at first."""
    crc = 0xFFFFFFFF
    for _ in range(32):
        crc = (crc ^ POLYNOMIAL) << 1 & 0xFFFFFFFF | 1 if crc >> 31 else crc << 1
    return np.array([crc], "<u4").view("<u2")


START = _start()


@lru_cache(maxsize=None)
def _skip(power: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``2 ** power`` zero units make of a checksum, by its lower and its upper half."""
    if power:
        low, high = _skip(power - 1)
        return _after(low, power - 1), _after(high, power - 1)
    low = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        low = (low >> 1) ^ (low & 1) * np.uint32(POLYNOMIAL)
    return low, np.arange(1 << 16, dtype=np.uint32)


def _after(crc: np.ndarray, power: int) -> np.ndarray:
    low, high = _skip(power)
    return low[crc & 0xFFFF] ^ high[crc >> 16]


def masked_crc32c(units: np.ndarray, bounds: np.ndarray, lane: int = 128) -> np.ndarray:
    """The masked checksum of each record ``units[bounds[k]:bounds[k + 1]]``.

    ``units`` are little-endian unsigned 16-bit integers.  Records are cut into
    lanes of ``lane`` units (a power of 2), the first one filled up with zeros in
    front, which change nothing; lanes are summed side by side and then moved to
    their distance from the end.
    """
    if len(bounds) < 2:
        return np.empty(0, np.uint32)
    sizes = np.diff(bounds)
    lanes = -(-(sizes + len(START)) // lane)
    ends = np.cumsum(lanes)
    table = np.zeros(int(ends[-1]) * lane, np.uint16)
    for end, a, b in zip((ends * lane).tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        table[end - b + a:end] = units[a:b]
    table[(ends * lane - sizes)[:, None] + np.arange(-len(START), 0)] = START
    crc, low = np.zeros(int(ends[-1]), np.uint32), _skip(0)[0]
    for step in np.ascontiguousarray(table.reshape(-1, lane).T):
        crc = low[crc & 0xFFFF ^ step] ^ (crc >> 16)
    after = np.repeat(ends, lanes) - np.arange(len(crc)) - 1
    for power in range(int(after.max()).bit_length()):
        far = (after >> power & 1).astype(bool)
        crc[far] = _after(crc[far], power + lane.bit_length() - 1)
    crc = ~np.bitwise_xor.reduceat(crc, ends - lanes)
    return (crc >> 15 | crc << 17) + np.uint32(MASK)
