"""Sets of hashed word shingles and their one-permutation signatures, for whole batches of texts.

A word is a run of characters other than the six ASCII white-space characters;
A-Z count as a-z. A text of at least ``width`` words has the set of its distinct
``width``-word shingles, a shorter one its whole word sequence as the only
shingle, and a text without words the empty set. Shingles are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xA0761D6478BD642F)
# Bytes of text hashed in one go; bounds the work arrays, which take about 60 times as much.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE[32] = 0


# Added to the hash of a sequence of fewer words than a shingle has, by its number of words.
_SHORT = mix(np.arange(1, 65, dtype=np.uint64) * _STEP)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_words(joined: bytes) -> np.ndarray:
    """One hash per word of ``joined``, whose words are separated by single spaces."""
    data = np.frombuffer(joined, dtype=np.uint8)
    starts = np.concatenate(([0], np.flatnonzero(data == 32) + 1))
    sizes = np.diff(np.append(starts, len(data) + 1))
    place = np.arange(len(data)) - np.repeat(starts, sizes)[: len(data)]
    terms = _BYTE[data] * _powers(_BASE, int(sizes.max()))[place]
    return mix(np.add.reduceat(terms, starts) + sizes.astype(np.uint64) * _ODD)


def _chunk_sets(words: list[bytes], counts: list[int], width: int) -> list[np.ndarray]:
    hashes = hash_words(b" ".join(words))
    scale = _powers(_STEP, width)
    padded = np.append(hashes, np.zeros(width - 1, dtype=np.uint64))
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(width):
        rolled += padded[i : i + len(hashes)] * scale[i]
    rolled = mix(rolled)
    out, at = [], 0
    for n in counts:
        if n >= width:
            out.append(np.unique(rolled[at : at + n - width + 1]))
        else:
            out.append(mix((hashes[at : at + n] * scale[:n]).sum(keepdims=True) + _SHORT[n : n + 1]))
        at += n
    return out


def shingle_sets(texts: list[bytes | None], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each UTF-8 text; null and blank texts have none."""
    out: list[np.ndarray] = [np.empty(0, dtype=np.uint64)] * len(texts)
    places: list[int] = []
    chunk: list[bytes] = []
    counts: list[int] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if places:
            for i, s in zip(places, _chunk_sets(chunk, counts, width)):
                out[i] = s
        places.clear(), chunk.clear(), counts.clear()
        size = 0

    for i, text in enumerate(texts):
        words = text.lower().split() if text else []
        if words:
            chunk.append(b" ".join(words))
            places.append(i)
            counts.append(len(words))
            size += len(chunk[-1]) + 1
            if size >= CHUNK_BYTES:
                flush()
    flush()
    return out


def _donors(bins: int, attempts: int) -> np.ndarray:
    """For every attempt, the bin that each empty bin asks for a value."""
    n = np.arange(attempts * bins, dtype=np.uint64)
    return (mix(n + _STEP) % np.uint64(bins)).astype(np.int64).reshape(attempts, bins)


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Bucket keys, one row of ``bands`` keys for each non-empty set.

    One permutation: the hash range is cut into ``bands * rows`` bins and each
    bin keeps its smallest hash. An empty bin copies the value of a randomly
    drawn non-empty one (optimal densification); the draws depend on the bin
    and the attempt alone, so similar sets copy from the same places. Each run
    of ``rows`` bins is hashed into one key.
    """
    bins = bands * rows
    least = np.zeros((len(sets), bins), dtype=np.uint64)
    full = np.zeros((len(sets), bins), dtype=bool)
    span = np.uint64((1 << 64) // bins + 1)
    for i, s in enumerate(sets):
        at = (s // span).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        least[i, at[first]] = s[first]
        full[i, at[first]] = True
    doc, empty = np.nonzero(~full)
    for ask in _donors(bins, 4 * bins):
        if not len(doc):
            break
        got = full[doc, ask[empty]]
        least[doc[got], empty[got]] = least[doc[got], ask[empty[got]]]
        doc, empty = doc[~got], empty[~got]
    for i, b in zip(doc, empty):  # never drawn a full bin: the smallest hash of all
        least[i, b] = sets[i][0]
    keys = (least.reshape(len(sets), bands, rows) * _powers(_STEP, rows)).sum(axis=2, dtype=np.uint64)
    return mix(keys + np.arange(1, bands + 1, dtype=np.uint64) * _ODD).view(np.int64)
