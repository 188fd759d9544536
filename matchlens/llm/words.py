"""Word hashes of texts, shared by the operators that compare or score texts by their words."""

from __future__ import annotations

from zlib import crc32

import numpy as np

#: ASCII characters that separate words; letters, digits and all bytes of other scripts are kept.
SPACED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The words of the lower-cased text, in order, as UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(SPACED).split()


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit value per word, in order (32 bits of it carry the word)."""
    words = words_of(text)
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any bits of the result can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` words; a shorter text is one run, no words give none."""
    if len(hashes) <= n:
        n = len(hashes)
    if not n:
        return hashes
    runs = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        runs = runs * ODD + hashes[i : len(runs) + i]
    return mixed(runs)
