"""Words of a text, and their hashes as numpy arrays without a Python step for each word.

Both kinds of word are told from separators by the bytes of the UTF-8 text: every byte of a non-ASCII character is 128
or more. Only A-Z count as their lower-case forms. A NULL text has no words.
"""

from __future__ import annotations

import numpy as np

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_BYTE_VALUES = mix(_LOWER + np.uint64(1))
SPACED = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])  # bytes of words that end at white space
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])  # of words that end at ASCII punctuation too
TO_ALPHANUMERIC = bytes(int(_LOWER[b]) if ALPHANUMERIC[b] else 32 for b in range(256))


class _Powers:
    """Powers of an odd factor and of its inverse, modulo 2 to the 64th, as far as texts have needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length:
            factors = np.full(max(length, 2 * len(self.up), 1 << 16), _STEP, np.uint64)
            factors[0] = 1
            self.up = np.cumprod(factors, dtype=np.uint64)
            factors[1:] = pow(int(_STEP), -1, 1 << 64)
            self.down = np.cumprod(factors, dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any non-ASCII characters."""
    return text.encode("utf-8").translate(TO_ALPHANUMERIC).split() if text else []


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def word_bounds(data: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the ``kind`` starts and ends in the bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of the bytes: a polynomial, from running sums. A-Z count as lower case."""
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None, kind: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of the ``kind``, in order."""
    data = text_bytes(text)
    starts, ends = word_bounds(data, kind)
    return span_hashes(data, starts, ends) if len(starts) else np.empty(0, np.uint64)


def word_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; none if there are fewer words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    runs = hashes[:count].copy()
    for i in range(1, length):
        runs *= _STEP
        runs += hashes[i : i + count]
    return mix(runs)


def distinct(values: np.ndarray) -> np.ndarray:
    """The values sorted, each once."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
