"""Hashed letter-trigram profiles of whole texts, the input of the text classifiers."""

from __future__ import annotations

import numpy as np

BITS = 11
SIZE = 2**BITS

# ASCII letters count in lower case, other ASCII characters as blanks.
_PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _slots(data: np.ndarray) -> np.ndarray:
    mixed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B)
             + data[2:] * np.uint32(0xC2B2AE35))
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)


_BLANKS = int(_slots(np.full(3, 32, np.uint32))[0])


def profile(text: str | None) -> np.ndarray:
    """Square roots of the trigram counts, scaled to length one; zeros if there are none."""
    data = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace").translate(_PLAIN)
                         + b" ", np.uint8)
    counts = np.zeros(SIZE, np.float32)
    for start in range(0, len(data), 2**20):  # bounds the memory that a very long text takes
        piece = data[start:start + 2**20 + 2]
        if len(piece) > 2:
            counts += np.bincount(_slots(piece.astype(np.uint32)), minlength=SIZE)
    counts[_BLANKS] = 0
    total = counts.sum()
    return np.sqrt(counts / total) if total else counts


def profiles(texts: list[str | None]) -> np.ndarray:
    return np.stack([profile(text) for text in texts]) if texts else np.zeros((0, SIZE), np.float32)
