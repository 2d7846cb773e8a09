"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

Words are runs of characters other than space and tab to carriage return.
Texts are handled whole, in chunks of bounded size; a text longer than a
chunk gets one of its own.  Equal words have equal hashes; unequal ones
collide with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5
BASE, STEP = np.uint64(0x9E3779B97F4A7C13), np.uint64(0xD1342543DE82EF95)
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 4096)
        for k, base in enumerate((int(BASE), pow(int(BASE), -1, 2**64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with all bits stirred."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Chunk:
    """Texts ``first`` to ``first + n - 1`` of a batch as one byte array."""

    def __init__(self, first: int, texts: list[bytes]):
        self.first, self.n = first, len(texts)
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        self.begins = np.cumsum([1] + [len(t) + 1 for t in texts])  # of each text, and one past the last
        self._sums = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range."""
        up, down = powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(BYTE_CODES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mixed((self._sums[ends] - self._sums[starts]) * down[starts])

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        """Index in the chunk of the text that holds each byte position."""
        return np.searchsorted(self.begins, starts, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end (exclusive) and text index of every word."""
        gap = IS_SPACE[self.data]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, self.text_of(starts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.begins[1:] - 1] - sums[self.begins[:-1]]


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def chunks(texts: Iterable[str | bytes | None], lower: bool) -> Iterator[Chunk]:
    """The texts in order; ``lower`` puts A to Z in lower case.  None counts as empty."""
    held, size, first = [], 0, 0
    for text in texts:
        raw = text if isinstance(text, bytes) else encoded(text)
        held.append(raw.lower() if lower else raw)
        size += len(raw) + 1
        if size >= CHUNK_BYTES:
            yield Chunk(first, held)
            first, held, size = first + len(held), [], 0
    if held:
        yield Chunk(first, held)


def windows(codes: np.ndarray, texts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First word's index and hash of every run of ``size`` words within one text."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * STEP + codes[k : k + n]
    inside = np.flatnonzero(texts[:n] == texts[size - 1 :])
    return inside, mixed(h[inside])


def shingle_sets(chunk: Chunk, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text index and hash, sorted by both.

    A text of fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    starts, ends, texts = chunk.words()
    codes = chunk.hashes(starts, ends)
    at, h = windows(codes, texts, size)
    owner = texts[at]
    counts = np.bincount(texts, minlength=chunk.n)
    firsts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = whole * STEP + codes[firsts[short] + k]
        owner, h = np.concatenate([owner, short]), np.concatenate([h, mixed(whole)])
    order = np.lexsort((h, owner))
    owner, h = owner[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], h[new]
