"""64-bit names of words and of sequences of words."""

from __future__ import annotations

import numpy as np
import xxhash

MAX_KNOWN_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words between white space (blank, tab, line ends); none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit names over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def to_planes(values: np.ndarray) -> bytes:
    """Numbers as all first bytes, then all second bytes and so on.

    Small numbers leave whole stretches of zeros, which any codec removes.
    """
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The numbers of ``to_planes``."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class WordNames:
    """Names of words: hashes, remembered for a bounded number of words."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        new = set(words).difference(self.known)
        self.known.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
