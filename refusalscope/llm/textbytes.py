"""Texts as byte arrays, and hashes of any stretch of them.

The hash of a stretch is a polynomial over its bytes modulo 2**64. Running sums
give it for every stretch of a block at once, so that Python never loops over
words or positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

#: Bytes that are worked on at once; longer texts are cut, shorter ones joined.
BLOCK_BYTES = 1 << 18

#: Byte to byte: A-Z in lower case, digits and letters kept, everything else 0.
WORD_BYTES = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8
)


#: Whether a byte begins a character from U+3000 to U+9FFF: Japanese and Chinese.
UNSPACED = np.array([0xE3 <= b <= 0xE9 for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A value for every byte, the base's powers and their inverses."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 0x9E3779B97F4A7C15))
    base = int(mixed(np.array([seed + 1], np.uint64))[0]) | 1
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(size, base, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return values, np.multiply.accumulate(up), np.multiply.accumulate(down)


class StretchHashes:
    """Hashes of stretches ``data[start:end]`` of one block."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        size = 1 << max(16, int(len(data)).bit_length())
        values, up, self._down = _powers(size, seed)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` bytes."""
        n = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n])


def joined(parts: Iterable[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of about ``BLOCK_BYTES``: the parts' labels, their offsets and their bytes."""

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = np.concatenate(([0], np.cumsum([len(b) for b in held])))
        return np.array(labels), offsets, np.frombuffer(b"".join(held), np.uint8)

    labels, held, size = [], [], 0
    for label, data in parts:
        if held and size + len(data) > BLOCK_BYTES:
            yield block()
            labels, held, size = [], [], 0
        labels.append(label)
        held.append(data)
        size += len(data)
    if held:
        yield block()


def _cut_at_words(data: bytes, overlap: int) -> Iterator[bytes]:
    """A text in pieces that each begin with the last ``overlap`` words of the one before."""
    at = 0
    while len(data) - at > BLOCK_BYTES:
        end = at + BLOCK_BYTES
        while end < len(data) and WORD_BYTES[data[end]]:
            end += 1
        yield data[at:end]
        for _ in range(overlap):
            while end > at and not WORD_BYTES[data[end - 1]]:
                end -= 1
            while end > at and WORD_BYTES[data[end - 1]]:
                end -= 1
        if end == at:  # nothing but separators or fewer words than the overlap
            end = at + BLOCK_BYTES
        at = end
    yield data[at:]


def word_shingles(texts: Iterable[str | None], words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all shingles of ``words`` words, with the number of the text that each is from.

    Words are runs of letters and digits, and single characters of scripts without
    spaces between words, such as Chinese; case (A-Z) and everything between words
    are ignored. Texts of fewer words have no shingle.
    """
    parts = (
        (i, piece)
        for i, t in enumerate(texts)
        for piece in _cut_at_words((t or "").encode("utf-8", "surrogatepass"), words - 1)
    )
    for labels, offsets, data in joined(parts):
        data = WORD_BYTES[data]
        inside = np.concatenate(([False], data != 0, [False]))
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        # These characters have three bytes, and words end on both of their sides.
        alone = np.flatnonzero(UNSPACED[data])
        alone = alone[alone + 3 <= len(data)]
        sides = np.concatenate((alone, alone + 3))
        sides = sides[inside[sides] & inside[sides + 1]]
        begins[sides] = ends[sides] = True
        # A part's end also ends a word.
        cuts = offsets[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        begins[cuts] = ends[cuts] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        n = len(starts) - words + 1
        if n <= 0:
            continue
        part = np.searchsorted(offsets, starts, "right") - 1
        word = StretchHashes(data)(starts, ends)
        shingle = np.zeros(n, np.uint64)
        for k in range(words):
            shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + word[k : k + n]
        whole = part[:n] == part[words - 1 :]
        yield labels[part[:n][whole]], mixed(shingle[whole])
