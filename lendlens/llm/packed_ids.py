"""Patched frame-of-reference coding of token ids.

Ids are coded in blocks of 128. Each block stores its minimum and the
differences to it, packed at the width that a chosen percentile of them needs.
The high bits of the few wider differences go to an exception list. An index
of block starts allows any range of ids to be read without the rest.

Layout of a coded array, little-endian: ``count`` and ``blocks`` (8 bytes
each), then per block its minimum (4), where its packed words start (4), where
its exceptions start (4) and its width (1); then the number of exceptions (8),
their places in the block (1 each) and high bits (4 each), and the packed
8-byte words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
PERCENTILE = 95


def _word_places(width: int) -> list[tuple[int, int]]:
    """The word and the bit where each value of a block starts."""
    return [divmod(i * width, 64) for i in range(BLOCK)]


def encode(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Code unsigned 32-bit ids."""
    count, blocks = len(ids), -(-len(ids) // BLOCK)
    if not count:
        return np.zeros(3, dtype="<i8").tobytes()
    padded = np.full(blocks * BLOCK, ids[-1], dtype=np.uint32)
    padded[:count] = ids
    grid = padded.reshape(blocks, BLOCK)
    low = grid.min(axis=1)
    over = grid - low[:, None]
    place = min(BLOCK - 1, int(np.ceil(BLOCK * percentile / 100)) - 1)
    widths = np.frexp(np.partition(over, place, axis=1)[:, place].astype(np.float64))[1].astype(np.uint8)
    high = over >> np.minimum(widths, 31)[:, None].astype(np.uint32)
    high[widths == 32] = 0
    at_block, at_value = np.nonzero(high)
    word_starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * 2)])
    words = np.zeros(word_starts[-1], dtype="<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        values = (over[chosen].astype(np.uint64) & np.uint64((1 << width) - 1)).T
        packed = np.zeros((2 * width, len(chosen)), dtype=np.uint64)
        for value, (word, bit) in zip(values, _word_places(width)):
            packed[word] |= value << np.uint64(bit)
            if bit + width > 64:
                packed[word + 1] |= value >> np.uint64(64 - bit)
        words[word_starts[chosen][:, None] + np.arange(2 * width)] = packed.T
    exception_starts = np.searchsorted(at_block, np.arange(blocks))
    return b"".join(
        [
            np.array([count, blocks], dtype="<i8").tobytes(),
            low.astype("<u4").tobytes(),
            word_starts[:-1].astype("<u4").tobytes(),
            exception_starts.astype("<u4").tobytes(),
            widths.tobytes(),
            np.array([len(at_block)], dtype="<i8").tobytes(),
            at_value.astype(np.uint8).tobytes(),
            high[at_block, at_value].astype("<u4").tobytes(),
            words.tobytes(),
        ]
    )


def decode(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids number ``first`` up to, but without, ``last`` (all, by default)."""
    count, blocks = np.frombuffer(data, "<i8", 2).tolist()
    last = count if last is None else min(last, count)
    if first >= last:
        return np.zeros(0, dtype="<u4")
    at = 16
    low = np.frombuffer(data, "<u4", blocks, at)
    word_starts = np.frombuffer(data, "<u4", blocks, at + 4 * blocks)
    exception_starts = np.frombuffer(data, "<u4", blocks, at + 8 * blocks)
    widths = np.frombuffer(data, np.uint8, blocks, at + 12 * blocks)
    at += 13 * blocks
    exceptions = int(np.frombuffer(data, "<i8", 1, at)[0])
    places = np.frombuffer(data, np.uint8, exceptions, at + 8)
    high = np.frombuffer(data, "<u4", exceptions, at + 8 + exceptions)
    words = np.frombuffer(data, "<u8", offset=at + 8 + 5 * exceptions)

    begin, end = first // BLOCK, -(-last // BLOCK)
    over = np.zeros((end - begin, BLOCK), dtype=np.uint32)
    wanted = widths[begin:end]
    for width in np.unique(wanted[wanted > 0]).tolist():
        chosen = np.flatnonzero(wanted == width)
        packed = words[word_starts[begin + chosen].astype(np.int64)[:, None] + np.arange(2 * width)].T
        values = np.empty((BLOCK, len(chosen)), dtype=np.uint32)
        for i, (word, bit) in enumerate(_word_places(width)):
            value = packed[word] >> np.uint64(bit)
            if bit + width > 64:
                value = value | packed[word + 1] << np.uint64(64 - bit)
            values[i] = value & np.uint64((1 << width) - 1)
        over[chosen] = values.T
    from_, to = exception_starts[begin], exception_starts[end] if end < blocks else exceptions
    of_block = np.searchsorted(exception_starts, np.arange(from_, to), side="right") - 1
    over[of_block - begin, places[from_:to]] |= high[from_:to] << widths[of_block].astype(np.uint32)
    ids = (over + low[begin:end, None]).reshape(-1)
    return ids[first - begin * BLOCK : last - begin * BLOCK]
