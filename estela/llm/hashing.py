"""Hashes of words and byte windows for many texts at once, with numpy.

Texts are joined into slices of about a megabyte. A prefix sum of byte values
times powers of an odd number gives the polynomial hash of any stretch as one
subtraction and one multiplication, so the cost per byte is a few operations
whatever the length hashed. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to ``length``."""
    if len(_powers[0]) <= length:
        size = max(length + 1, SLICE_BYTES * 2)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for each pair, equal for equal bytes.

    ``starts`` and ``ends`` must ascend. Long data is hashed in parts, so the
    memory taken besides the result depends on the longest stretch only.
    """
    if len(data) > 2 * SLICE_BYTES and len(starts) > 1:
        firsts = np.searchsorted(starts, np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES)).tolist()
        parts = []
        for first, last in zip(firsts[:-1], firsts[1:], strict=True):
            if first < last:
                low = starts[first]
                parts.append(_stretch_hashes(data[low : ends[last - 1]], starts[first:last] - low, ends[first:last] - low))
        return np.concatenate(parts)
    return _stretch_hashes(data, starts, ends)


def _stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hashes_between(prefix_sums(data), starts, ends)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``hashes_between`` and ``window_hashes`` hash any stretch of ``data``."""
    powers, _ = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What ``stretch_hashes`` gives, for data whose ``prefix_sums`` are known."""
    _, inverse = _power_tables(len(sums) - 1)
    length = (ends - starts).astype(np.uint64)
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + length)


def slices(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about a slice of bytes."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def hashed_words(
    texts: Sequence[bytes], separators: bytes, dropped: bytes = b""
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes slice by slice: ``(first text, bounds, hashes)``.

    The words of text ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    A word is a run of bytes without ``separators`` (which must include the
    newline); ``dropped`` bytes are left out of the words.
    """
    table = bytes.maketrans(separators, b"\n" * len(separators))
    for first, last in slices(texts):
        cleaned = [text.translate(table, dropped) for text in texts[first:last]]
        data = np.frombuffer(b"\n" + b"\n".join(cleaned) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(data != 10)) + 1
        starts, ends = edges[::2], edges[1::2]
        offsets = np.cumsum([1, *[len(text) + 1 for text in cleaned]])
        yield first, np.searchsorted(starts, offsets), stretch_hashes(data, starts, ends)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring values, in order."""
    runs = max(0, len(values) - length + 1)
    hashes = np.zeros(runs, np.uint64)
    for step in range(length):
        hashes = hashes * np.uint64(_BASE) + values[step : step + runs]
    return mixed(hashes)


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` bytes in a row, in order, from the data's ``prefix_sums``.

    Only the high bits are well spread; ``mixed`` spreads them over all.
    """
    _, inverse = _power_tables(len(sums) - 1)
    count = max(0, len(sums) - length)
    return (sums[length:] - sums[:count]) * inverse[:count]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row, in order."""
    least, covered = values, 1
    while covered < width and len(least):
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least
