"""Words of a text, compared without case and punctuation."""

from __future__ import annotations

import zlib

import numpy as np

# Lower-cases A-Z and blanks every byte that is no ASCII letter, digit or part of another character.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def word_numbers(text: str | None) -> np.ndarray:
    """A 32-bit checksum of each word."""
    return np.fromiter(map(zlib.crc32, words_of(text)), np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, equal ones alike."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(numbers: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit number for each run of ``width`` words, and for its how-manieth occurrence.

    The second occurrence of a shingle thus differs from its first, so all
    numbers of a text differ. A shorter text is one shingle, an empty one none.
    """
    if not len(numbers):
        return np.empty(0, np.uint64)
    width = min(width, len(numbers))
    count = len(numbers) - width + 1
    found = np.zeros(count, np.uint64)
    for k in range(width):
        found = found * np.uint64(0x9E3779B97F4A7C15) + numbers[k:k + count]
    found = mixed(found)
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if not new.all():
        first = np.maximum.accumulate(np.where(new, np.arange(count), 0))
        found[order] = mixed(ordered + (np.arange(count) - first).astype(np.uint64))
    return found
