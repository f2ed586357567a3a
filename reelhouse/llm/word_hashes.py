"""Hashes of words and of runs of words, for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
# A random number per byte value; A-Z have those of a-z.
_VALUE = np.random.RandomState(20).randint(1, 1 << 62, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
# The same with A-Z kept apart, for exact matches.
_EXACT_VALUE = np.random.RandomState(21).randint(1, 1 << 62, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(name: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, CHUNK_BYTES), factor, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit over all 64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of bytes follows; see ``stretch_hashes``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * _power("up", _ODD, len(data)), dtype=np.uint64, out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per stretch of bytes; equal stretches have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(sums))[starts])


def exact_sums(data: np.ndarray) -> np.ndarray:
    """``byte_sums`` of text in which A-Z and a-z differ."""
    return byte_sums(_EXACT_VALUE[data])


def hash_words(texts: Sequence[str]) -> list[np.ndarray]:
    """The hashes of each text's words, which white space separates; A-Z count as lower case."""
    coded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" " + b" ".join(coded) + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_GAP[data].view(np.int8)))  # each word begins and ends at an edge
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    hashes = stretch_hashes(byte_sums(_VALUE[data]), starts, ends)
    first_bytes = np.cumsum([1] + [len(c) + 1 for c in coded])
    return np.split(hashes, np.searchsorted(starts, first_bytes[1:-1])) if coded else []


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of runs of ``size`` words, sorted; of all words together if there are fewer."""
    if not len(words):
        return words
    length = min(size, len(words))
    n = len(words) - length + 1
    total = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        total = total * _ODD + words[k:k + n]
    return np.unique(mixed(total))


def chunks(texts: Sequence[str], characters: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of texts with about so many characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
