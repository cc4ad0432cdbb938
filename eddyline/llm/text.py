"""Words and their hashes, as column expressions and as vectorised numpy code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of ASCII characters that are neither letters nor digits; they separate words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    all_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """The lower-cased words of a text in order; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _byte_table(separators: set[int]) -> bytes:
    lowered = bytes(range(256)).lower()
    return bytes(32 if b in separators else lowered[b] for b in range(256))


#: Byte maps for :func:`hashed_words`: what separates words becomes a space, A-Z becomes a-z.
ALNUM_WORDS = _byte_table({b for b in range(128) if not chr(b).isalnum()})
SPACED_WORDS = _byte_table({32, 9, 10, 11, 12, 13})

_PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _PowerTables(dict):
    """Powers of the base and of its inverse by table size, computed once in each process."""

    def __missing__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        up[0] = down[0] = 1
        self[size] = np.cumprod(up), np.cumprod(down)
        return self[size]

    def __reduce__(self):
        return type(self), ()  # workers compute their own


_POWERS = _PowerTables()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _hash_piece(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in a piece whose separators are spaces."""
    b = np.frombuffer(piece, np.uint8)
    edge = np.flatnonzero(np.diff((b != 32).view(np.int8), prepend=0, append=0))
    start, end = edge[::2], edge[1::2]
    up, down = _POWERS[1 << max(20, len(b).bit_length())]
    total = np.zeros(len(b) + 1, np.uint64)
    np.cumsum((b.astype(np.uint64) + np.uint64(1)) * up[: len(b)], out=total[1:])
    return start, mix((total[end] - total[start]) * down[start])


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end between words."""
    at = 0
    while len(text) - at > _PIECE:
        cut = text.rfind(b" ", at, at + _PIECE)
        cut = cut if cut > at else text.find(b" ", at + _PIECE)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def hashed_words(texts: list[bytes | None], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and where each text's words begin and end.

    Equal words have equal hashes in every call. Memory beyond the result is bounded by
    the piece size, unless a single word is longer. Null counts as empty.
    """
    hashes: list[np.ndarray] = []
    counts = np.zeros(len(texts) + 1, np.int64)
    group: list[bytes] = []
    first = size = 0

    def flush(last: int) -> None:
        nonlocal first, size
        if group:
            start, h = _hash_piece(b" ".join(group))
            begins = np.cumsum([0] + [len(t) + 1 for t in group])
            counts[first + 1: last + 1] = np.diff(np.searchsorted(start, begins))
            hashes.append(h)
        group.clear()
        first, size = last, 0

    for i, text in enumerate(texts):
        text = (text or b"").translate(table)
        if size + len(text) > _PIECE:
            flush(i)
        if len(text) > _PIECE:
            parts = [_hash_piece(p)[1] for p in _pieces(text)]
            counts[i + 1] = sum(map(len, parts))
            hashes += parts
            first = i + 1
        else:
            group.append(text)
            size += len(text) + 1
    flush(len(texts))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.cumsum(counts)
