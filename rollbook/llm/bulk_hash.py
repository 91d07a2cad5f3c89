"""Vectorised 64-bit XXH3 hashing of short buffer slices, avoiding a Python call per slice.

Results match ``xxhash.xxh3_64_intdigest``. XXH3 has a separate formula for each of three length
ranges up to 16 bytes, with constants derived from its specification and default secret.
Longer slices fall back to the ``xxhash`` library.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Small enough for the intermediate arrays to fit in the CPU cache.
_SLICES_PER_BATCH = 32_768
_LOW_32_MASK = 2**32 - 1


def hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the hash of each ``data[start:stop]``. Slices must be non-empty."""
    eights = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    sizes = stops - starts
    for offset in range(0, len(starts), _SLICES_PER_BATCH):
        slice_sizes = sizes[offset : offset + _SLICES_PER_BATCH]
        for min_size, max_size, hash_fn in (
            (1, 3, _hash_len_1_to_3),
            (4, 8, _hash_len_4_to_8),
            (9, 16, _hash_len_9_to_16),
        ):
            idx = offset + np.flatnonzero(
                (min_size <= slice_sizes) & (slice_sizes <= max_size)
            )
            hashes[idx] = hash_fn(eights, starts[idx], sizes[idx].astype(np.uint64))
    for idx in np.flatnonzero(sizes > 16).tolist():
        hashes[idx] = xxhash.xxh3_64_intdigest(data[starts[idx] : stops[idx]])
    return hashes


def _hash_len_1_to_3(
    eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = eights[starts]
    first, middle, last = (
        head >> 8 * byte_idx & 255 for byte_idx in (0, sizes >> 1, sizes - 1)
    )
    mixed = (
        (middle << 24 | first << 16 | sizes << 8 | last) ^ 0x87275A9B
    ) * 0xC2B2AE3D27D4EB4F
    return _xor_shift(_xor_shift(mixed, 29) * 0x165667B19E3779F9, 32)


def _hash_len_4_to_8(
    eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = eights[starts]
    keyed = (head << 32 | head >> 8 * (sizes - 4) & _LOW_32_MASK) ^ 0xC73AB174C5ECD5A2
    mixed = (
        keyed ^ (keyed << 49 | keyed >> 15) ^ (keyed << 24 | keyed >> 40)
    ) * 0x9FB21C651E98DF25
    return _xor_shift((mixed ^ ((mixed >> 35) + sizes)) * 0x9FB21C651E98DF25, 28)


def _hash_len_9_to_16(
    eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = eights[starts] ^ 0x6782737BEA4239B9
    tail = eights[starts + sizes.view(np.int64) - 8] ^ 0xAF56BC3B0996523A
    mixed = (
        sizes + head.byteswap() + tail + (head * tail ^ _multiply_high_64(head, tail))
    )
    return _xor_shift(_xor_shift(mixed, 37) * 0x165667919E3779F9, 32)


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the high 64 bits of the 128-bit product."""
    (a, b), (c, d) = ((values >> 32, values & _LOW_32_MASK) for values in (left, right))
    middle = a * d + (b * d >> 32)
    return a * c + (middle >> 32) + ((b * c + (middle & _LOW_32_MASK)) >> 32)


def _xor_shift(values: np.ndarray, bits: int) -> np.ndarray:
    return values ^ (values >> bits)
