"""Build the suffix array of many short strings column by column, using sequential file I/O.

Implements the Bauer-Cox-Rosone (BCR) algorithm, extended with longest common prefix (LCP) lengths.
Each pass inserts the next longer suffix of every string into the collection's Burrows-Wheeler
transform (BWT): it reads the previous pass's file in blocks, merges in one symbol per string, and
writes a new file. The same scan computes the insertion positions and LCPs for the next pass.

Strings are left-aligned and processed from the last column to the first. Short strings are
therefore added late, which avoids copying them through passes that have no symbol for them.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from featurekit.llm.arrays import lengths_to_offsets

# Sentinel that precedes the first byte of every string. This byte never occurs in UTF-8.
START_MARKER = 0xFF

_BYTES = np.arange(256, dtype=np.uint8)

# Added to a row's symbol to mark it as inserted in the current pass.
_NEW_ROW_FLAG = 0x100


class Suffixes(NamedTuple):
    """Sorted non-empty suffixes, with ties broken by string id. None crosses a string boundary."""

    starts: np.ndarray
    common_prefixes: np.ndarray


class _Insertions(NamedTuple):
    """The rows to insert, their string ids and the LCP updates for one pass, in row order."""

    rows: np.ndarray
    strings: np.ndarray
    prefix_rows: np.ndarray
    prefixes: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    file_system: fs.FileSystem,
    folder: str,
    block_rows: int = 1 << 18,
) -> Suffixes:
    """Sort the suffixes of the strings delimited by ``offsets``, using temp files in ``folder``.

    Return each suffix's start position in ``data`` and its LCP with the preceding suffix.
    """
    lengths = np.diff(offsets)
    num_strings = len(offsets) - 1
    if not len(data):
        return Suffixes(np.empty(0, np.int64), np.empty(0, np.uint8))
    # Each row is packed into one integer: the symbol in the low half, the LCP in the high half.
    field_dtype = np.min_scalar_type(lengths.max() + 1)
    row_dtype = np.dtype(f"<u{2 * field_dtype.itemsize}")
    base_path = f"{folder}/{uuid.uuid4().hex}"
    num_rows, scan = 0, _ScanState()
    file_system.open_output_stream(f"{base_path}.{lengths.max() + 1}").close()
    for column in range(lengths.max(), -1, -1):
        inserts = scan.next_insertions(
            np.flatnonzero(lengths >= column), lengths == column
        )
        symbols = np.where(
            column, data.take(offsets[inserts.strings] + column - 1), START_MARKER
        )
        num_rows = num_rows + len(symbols)
        scan = _ScanState()
        with (
            file_system.open_input_stream(f"{base_path}.{column + 1}") as source,
            file_system.open_output_stream(f"{base_path}.{column}") as target,
        ):
            for start in range(0, num_rows, block_rows):
                block = np.empty(min(block_rows, num_rows - start), row_dtype)
                inserted, updated = (
                    slice(*np.searchsorted(rows, [start, start + len(block)]))
                    for rows in (inserts.rows, inserts.prefix_rows)
                )
                is_existing, positions = (
                    np.ones(len(block), bool),
                    inserts.rows[inserted] - start,
                )
                is_existing[positions], block[positions] = False, symbols[inserted]
                existing_bytes = source.read(
                    (len(block) - len(positions)) * row_dtype.itemsize
                )
                block[is_existing] = np.frombuffer(existing_bytes, row_dtype)
                block.view(field_dtype)[
                    2 * (inserts.prefix_rows[updated] - start) + 1
                ] = inserts.prefixes[updated]
                target.write(block)
                scan.add(
                    *_unpack_block(block, field_dtype),
                    positions,
                    inserts.strings[inserted],
                )
        file_system.delete_file(f"{base_path}.{column + 1}")
    with file_system.open_input_stream(f"{base_path}.0") as source:
        bwt, lcps = _unpack_block(np.frombuffer(source.read(), row_dtype), field_dtype)
    file_system.delete_file(f"{base_path}.0")
    return Suffixes(
        _recover_suffix_array(bwt, offsets)[num_strings:], lcps[num_strings:]
    )


class _ScanState:
    """State accumulated over one pass's blocks to compute the insertions for the next pass.

    The successor of a new row with symbol ``c`` is inserted among the suffixes starting with ``c``,
    at the rank of that occurrence (LF mapping). The LCP of adjacent suffixes there is one plus the
    minimum LCP between their occurrences of ``c`` in this pass, so only an inserted symbol and its
    next occurrence need a new LCP.
    """

    def __init__(self) -> None:
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1)
        self._found = [tuple(np.empty((4, 0), np.uint8))]

    def add(
        self,
        symbols: np.ndarray,
        lcps: np.ndarray,
        positions: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        # The BWT of text is mostly runs of one symbol, so sort runs instead of individual rows.
        # Each inserted row forms its own run.
        is_boundary = np.ones(len(symbols) + 1, bool)
        flagged_symbols = symbols.astype(np.uint16)
        np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
        is_boundary[positions] = is_boundary[positions + 1] = True
        flagged_symbols[positions] += _NEW_ROW_FLAG
        run_offsets = np.flatnonzero(is_boundary)
        runs = flagged_symbols.take(run_offsets[:-1])
        order = np.argsort(runs.astype(np.uint8), kind="stable")
        runs = runs.take(order)
        rows_before = lengths_to_offsets(
            (run_offsets[1:] - run_offsets[:-1]).take(order)
        )
        bounds = np.append(runs.astype(np.uint8).searchsorted(_BYTES), len(order))
        alphabet = np.flatnonzero(bounds[1:] > bounds[:-1])
        needs_lcp = runs >= _NEW_ROW_FLAG
        needs_lcp[1:] |= runs[:-1] >= _NEW_ROW_FLAG
        # Include each symbol's first run: its predecessor may be a new row in an earlier block.
        needs_lcp[bounds[alphabet]] = True
        run_indices = np.flatnonzero(needs_lcp)
        first_runs = run_indices.searchsorted(bounds[alphabet])
        runs = runs[run_indices]

        # Add a range per symbol, from its last occurrence to the block's end, for later blocks.
        starts = run_offsets[1:][
            order[np.append(run_indices, bounds[alphabet + 1]) - 1]
        ]
        ends = (
            np.append(
                run_offsets[order[run_indices]], np.full(len(alphabet), len(symbols))
            )
            + 1
        )
        starts[first_runs] = 0
        min_lcps, trailing_minima = np.split(
            _range_minima(lcps, starts, ends), [len(run_indices)]
        )
        min_lcps[first_runs] = np.minimum(
            min_lcps[first_runs], self._least_since[alphabet]
        )
        self._least_since = np.minimum(self._least_since, lcps.min())
        self._least_since[alphabet] = trailing_minima

        run_symbols = runs.astype(np.uint8)
        run_string_ids = np.full(len(run_indices), -1, np.int32)
        run_string_ids[np.flatnonzero(runs >= _NEW_ROW_FLAG)] = string_ids[
            np.argsort(symbols[positions], kind="stable")
        ]
        ranks = rows_before[run_indices] + (self._seen - rows_before[bounds[:-1]]).take(
            run_symbols
        )
        self._found.append((run_symbols, ranks, min_lcps + 1, run_string_ids))
        self._seen += np.diff(rows_before[bounds])

    def next_insertions(
        self, active_ids: np.ndarray, is_new_string: np.ndarray
    ) -> _Insertions:
        """Compute the next insertions. The first rows hold the active strings' empty suffixes."""
        symbols, ranks, lcps, string_ids = map(np.concatenate, zip(*self._found))
        rows = (len(active_ids) + np.cumsum(self._seen) - self._seen)[symbols] + ranks
        updated = np.argsort(symbols, kind="stable")[
            : np.count_nonzero(symbols != START_MARKER)
        ]
        inserted = updated[string_ids[updated] >= 0]
        new_string_rows = np.flatnonzero(is_new_string[active_ids])
        return _Insertions(
            np.append(new_string_rows, rows[inserted]),
            np.append(active_ids[new_string_rows], string_ids[inserted]),
            rows[updated],
            lcps[updated],
        )


def _unpack_block(
    block: np.ndarray, field_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return block.astype(np.uint8), (block >> 8 * field_dtype.itemsize).astype(
        field_dtype
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range, treating index ``len(values)`` as the dtype's maximum."""
    padded = np.append(values, np.full(2, np.iinfo(values.dtype).max, values.dtype))
    # Reverse the ranges: reduceat also reduces from each end to the next start if that is later.
    minima = padded[starts]
    long_ranges = np.flatnonzero(ends - starts > 1)[::-1]
    boundaries = np.column_stack([starts[long_ranges], ends[long_ranges]]).ravel()
    minima[long_ranges] = np.minimum.reduceat(padded, boundaries)[::2]
    return minima.astype(np.int64)


def _recover_suffix_array(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover each row's suffix position by following the LF mapping from each string's end."""
    rows = np.arange(len(offsets) - 1)
    positions = offsets[1:]
    lf_mapping, starts = np.empty((2, len(bwt)), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = len(rows) + np.arange(len(bwt))
    while len(rows):
        starts[rows] = positions
        has_previous = bwt[rows] != START_MARKER
        rows = lf_mapping[rows[has_previous]]
        positions = positions[has_previous] - 1
    return starts
