"""Vectorised string operations on flat NumPy byte arrays, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEWLINE, SPACE = ord("\n"), ord(" ")

# Spark regex character class matching the characters that ``word_byte_mask`` flags.
WORD_CHARACTER = r"[A-Za-z0-9\x{C0}-\x{1FFF}\x{2040}-\x{2FFF}\x{3040}-\x{10FFFF}]"

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BLOCK_PAIRS = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_pair_blocks(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row, index) pairs over each row's ``range(start, end)`` in blocks of growing width."""
    rows, offset, width = np.arange(len(starts)), 0, 1
    while len(rows := rows[starts[rows] + offset < ends[rows]]):
        counts = np.minimum(ends[rows] - starts[rows] - offset, width)
        yield np.repeat(rows, counts), concat_ranges(starts[rows] + offset, counts)
        offset += width
        width = min(8 * width, 1 + _BLOCK_PAIRS // len(rows))


def coalesce_blocks(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small blocks (one column per pair) to amortise per-block overhead."""
    buffered, num_pairs = [], 0
    for block in blocks:
        buffered.append(block)
        num_pairs += block.shape[1]
        if 2 * num_pairs >= _BLOCK_PAIRS:
            yield np.concatenate(buffered, axis=1)
            buffered, num_pairs = [], 0
    if num_pairs:
        yield np.concatenate(buffered, axis=1)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def unpack(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must have no NULLs."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``unpack``, but append a newline to each text so no word or line spans two texts."""
    empty, line_break = (pa.scalar(value, texts.type) for value in ("", "\n"))
    return unpack(pc.binary_join_element_wise(texts, empty, line_break))


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag the word bytes in UTF-8 text: all except whitespace, punctuation and common symbols."""
    mask = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    lead_indices = np.flatnonzero(data >= 0xC2)
    # Exclude Latin-1 symbols (U+0080-U+00BF) and punctuation (U+2000-U+203F, U+3000-U+303F).
    symbols = lead_indices[data[lead_indices] == 0xC2]
    punct = lead_indices[
        (data[lead_indices] | 1 == 0xE3) & (data[lead_indices + 1] == 0x80)
    ]
    mask[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = False
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return each 8-byte sliding window as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, extra_chunks)
    chunk_sizes = np.minimum(np.repeat(lengths[long_spans], extra_chunks) - offsets, 8)
    chunks = (
        windows[np.repeat(starts[long_spans], extra_chunks) + offsets]
        & _LOW_BYTE_MASKS[chunk_sizes]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks ^ mix64(offsets)), lengths_to_offsets(extra_chunks)[:-1]
    )
    return hashes
