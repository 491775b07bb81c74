"""Hashes of word shingles, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes hashed at once; a longer word is still taken whole.
BYTES_AT_ONCE = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _values() -> np.ndarray:
    """A 64-bit value per byte, one for both cases of a letter."""
    lower = np.arange(256, dtype="uint64")
    lower[ord("A") : ord("Z") + 1] += 32
    return mixed(lower + BASE)


VALUES = _values()
IS_STOP = np.isin(np.arange(256), (ord("."), ord(",")))
IS_LETTER = np.isin(np.arange(256) | 32, range(ord("a"), ord("z") + 1)) & (np.arange(256) < 128)
IS_SPACE = np.isin(np.arange(256), SPACES)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, "uint64")
    factors[:1] = 1
    return np.multiply.accumulate(factors)


KEPT_POWERS = {int(base): _powers(base, BYTES_AT_ONCE + 1) for base in (BASE, INVERSE)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of BASE or INVERSE modulo 2 ** 64."""
    kept = KEPT_POWERS[int(base)]
    return kept[:n] if n <= len(kept) else _powers(base, n)


def word_hashes(data: np.ndarray, stops: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in UTF-8 bytes, A-Z taken as a-z.

    With ``stops``, a full stop or comma that ends a word after a letter a-z is a word of its own.

    A word's hash is its stretch of one running polynomial sum over all bytes, shifted to start at
    the power zero, so that all words are hashed by a few array operations.
    """
    starts, ends, hashes, done = [], [], [], 0
    while done < len(data):
        end = min(done + BYTES_AT_ONCE, len(data))
        spaces = IS_SPACE[data[done:end]]
        if end < len(data) and spaces.any():  # cut at white space
            end = done + len(spaces) - int(np.argmax(spaces[::-1]))
        elif end < len(data):
            following = np.flatnonzero(IS_SPACE[data[end:]])
            end = end + int(following[0]) if len(following) else len(data)
        part, n = data[done:end], end - done
        inverses = powers(INVERSE, n)
        edges = np.flatnonzero(np.diff(~IS_SPACE[part], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        if stops:
            long = last[last - first > 1]
            cuts = long[IS_STOP[part[long - 1]] & IS_LETTER[part[long - 2]]] - 1
            first, last = np.sort(np.concatenate([first, cuts])), np.sort(np.concatenate([last, cuts]))
        running = np.concatenate([np.zeros(1, "uint64"), np.cumsum(VALUES[part] * powers(BASE, n), dtype="uint64")])
        hashes.append(mixed((running[last] - running[first]) * inverses[first]))
        starts.append(first + done)
        ends.append(last + done)
        done = end
    if not starts:
        return np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "uint64")
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``size`` words, as signed integers.

    A text of fewer words has one shingle of all of them; a null text or one without words has none.
    """
    raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    starts, _, words = word_hashes(np.frombuffer(b" ".join(raw), "uint8"))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(r) + 1 for r in raw]))
    order = powers(INVERSE, size + 1)[1:]
    joined = np.zeros(max(0, len(words) - size + 1), "uint64")
    for k in range(size):
        joined += words[k : k + len(joined)] * order[k]
    joined = mixed(joined).view("int64")
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= size:
            yield np.unique(joined[start : end - size + 1])
        elif end > start:
            few = words[start:end]
            yield mixed(np.sum(few * order[: len(few)], keepdims=True, dtype="uint64") + np.uint64(len(few))).view("int64")
        else:
            yield np.empty(0, "int64")
