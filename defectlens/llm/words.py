"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

_BYTE_VALUES = np.random.default_rng(20240314).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), _BASE)]).cumprod(dtype=np.uint64)


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line break, and where each begins."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    begins = np.cumsum([0] + [len(r) + 1 for r in raw])
    return np.frombuffer(b"\n".join(raw) + b"\n" if raw else b"", np.uint8), begins


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and hash of every word of ``data``.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    visible = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(np.diff(visible, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, lengths, np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _BYTE_VALUES[_LOWER[data[visible]]] * _powers(int(lengths.max()))[place]
    return starts, lengths, mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def shingle_sets(texts: list[str], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text of fewer words has its whole word sequence as the only member; a
    text without words has none.
    """
    data, begins = joined(texts)
    starts, _, words = hashed_words(data)
    bounds = np.searchsorted(starts, begins)
    count = len(words) - size + 1
    runs = np.zeros(max(count, 0), np.uint64)
    for k, power in enumerate(_powers(size)):
        if count > 0:
            runs += words[k:k + count] * power
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = (words[a:b] * _powers(size)[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def in_parts(texts: list[str], chars: int = 500_000):
    """Yields ``texts`` about half a megabyte at a time, whole texts only."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size > chars:
            yield part
            part, size = [], 0
    if part:
        yield part
