"""Shingle sets of texts and their SuperMinHash signatures."""
from __future__ import annotations

import numpy as np


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> list[bytes]:
    """Eight bytes of hash per word."""
    import xxhash

    return list(map(xxhash.xxh3_64_digest, words))


def shingles(text: str | None, width: int, memo) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words.

    A-Z are lower-cased; words are parted by ASCII white space. A text with
    fewer words is one shingle, one without words has none. ``memo`` gives the
    packed hashes of a list of words (a ``WordMemo`` of ``word_hashes``).
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    h = np.frombuffer(memo.packed(words), np.uint64)
    n = min(width, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - n + 1 + k])
    return np.unique(out)


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signature of each set, ``size`` numbers each; empty sets stay infinite.

    Every element ranks the slots by a random permutation of its own; its
    j-th slot gets the value j plus a random fraction, and slots keep their
    minimum. Once all slots of a set are below j, its later ranks can't change
    anything and the set is done, for large sets after the first few ranks.
    """
    out = np.full((len(sets), size), np.inf)
    element = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None  # of the slots, per element; needed from the second rank on
    flat = out.reshape(-1)
    for j in range(size):
        if not len(element):
            break
        random = mixed(element + np.uint64((j + 1) * 0xD1342543DE82EF95 % 2 ** 64))
        fraction = (random >> np.uint64(32)).astype(np.float64) / 2.0 ** 32
        pick = j + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(size - j) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
            first = pick
        else:
            rows = np.arange(len(element))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, j]
            order[:, j] = slot
        np.minimum.at(flat, owner * size + slot, j + fraction)
        open_sets = out.max(axis=1) > j + 1
        left = open_sets[owner]
        if not left.all() or order is None:
            element, owner = element[left], owner[left]
            if order is None:
                order = np.tile(np.arange(size, dtype=np.uint8), (len(element), 1))
                rows, first = np.arange(len(element)), first[left]
                order[rows, first], order[:, 0] = 0, first
            else:
                order = order[left]
    return out


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash per full band of ``rows`` numbers; texts that agree on a whole band share its hash."""
    signature = np.ascontiguousarray(signature[:, :signature.shape[1] // rows * rows])
    bits = signature.view(np.uint64).reshape(len(signature), signature.shape[1] // rows, rows)
    out = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2])
    for k in range(rows):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    return out.view(np.int64)
