"""Hashed character n-grams of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACE = 32
# Bytes of a text that are hashed at a time.
BLOCK = 1 << 20
# ASCII letters and digits and all bytes of other characters; the rest separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else SPACE for b in range(256))


def ngram_buckets(text: bytes | None, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of the words of a text, in several arrays.

    Case and ASCII punctuation don't count.  Words are set between single
    spaces, so that n-grams at their ends differ from others; none reaches over
    a space.
    """
    words = (text or b"").decode("utf-8", "replace").lower().encode("utf-8").translate(WORD_BYTES).split()
    line = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    longest = max(sizes)
    for lo in range(0, len(line) - 1, BLOCK):
        part = line[lo : lo + BLOCK + longest - 1]
        hashes, whole = part.astype(np.uint32), np.ones(len(part), bool)
        for size in range(2, longest + 1):
            if len(part) < size:
                break
            hashes = hashes[:-1] * np.uint32(0x01000193) ^ part[size - 1 :]
            whole = whole[:-1] & (part[size - 2 : -1] != SPACE) if size > 2 else whole[:-1]
            if size in sizes:
                mixed = hashes[:BLOCK][whole[:BLOCK]] * np.uint32(2654435769)
                yield mixed >> np.uint32(32 - bits)
