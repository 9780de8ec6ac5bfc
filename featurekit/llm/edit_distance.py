"""Exact edit similarity, optimized for the common case of long, near-duplicate lines."""

from __future__ import annotations

import math

import numpy as np

_ANCHOR, _PIECE = 8, 64
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(_PIECE + 1)], np.uint64)

# Bits per character used in vectorized comparisons; enough to distinguish a to z.
_SYMBOL_BITS = 5

# With fewer pairs or a wider band (in 64-bit words), comparing pairs individually is faster.
_FEWEST_PAIRS = 40
_WIDEST_BAND = 16
_WORDS_AT_ONCE = 1 << 13
_FLAGS_PER_BATCH = 1 << 20


def similar(a: str, b: str, threshold: float) -> bool:
    """Return whether 1 - (Levenshtein distance) / (longer length) is at least ``threshold``."""
    max_edits = _max_edits(a, b, threshold)
    if abs(len(a) - len(b)) > max_edits:
        return False
    return (
        _distance_upper_bound(a, b, max_edits) <= max_edits
        or edit_distance(a, b, max_edits) <= max_edits
    )


def plainly_similar(a: str, b: str, threshold: float) -> bool:
    """Approximate ``similar`` quickly, accepting most near-duplicates with no false positives."""
    max_edits = _max_edits(a, b, threshold)
    return (
        abs(len(a) - len(b)) <= max_edits
        and _distance_upper_bound(a, b, max_edits) <= max_edits
    )


def may_be_similar(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, threshold: float
) -> np.ndarray:
    """Prefilter pairs for ``similar`` in bulk, with no false negatives.

    ``symbols`` has one byte per character; ``starts`` and ``lengths`` have one row for each side of
    the pairs. Distinct characters may collide, which can only underestimate the distance.
    """
    order = np.argsort(lengths, axis=0), np.arange(lengths.shape[1])
    (short_start, long_start), (short_len, long_len) = starts[order], lengths[order]
    max_edits = np.floor((1 - threshold) * long_len + 1e-9).astype(np.int64)
    is_candidate = long_len - short_len <= max_edits
    num_words = 1 - (-max_edits // _PIECE)
    num_words = np.where(num_words > 4, -(-num_words // 4) * 4, num_words)
    pairs = np.stack([short_start, long_start, short_len, long_len, max_edits])
    for width in np.unique(
        num_words[is_candidate & (num_words <= _WIDEST_BAND)]
    ).tolist():
        indices = np.flatnonzero(is_candidate & (num_words == width))
        for batch in np.array_split(
            indices, 1 + len(indices) * width // _WORDS_AT_ONCE
        ):
            is_candidate[batch] = _within_max_edits(symbols, pairs[:, batch], width)
    return is_candidate


def build_char_sketches(
    symbols: np.ndarray, lengths: np.ndarray, num_words: int
) -> np.ndarray:
    """Build sketches of two bits per character, indexed by line, 64-character chunk and bit plane.

    ``symbols`` holds the concatenated lines, one byte per character. Each line must fit in
    ``num_words`` chunks.
    """
    codes = np.zeros((len(lengths), num_words * _PIECE), np.uint8)
    codes[np.arange(num_words * _PIECE) < lengths[:, None]] = symbols ^ symbols >> 5
    return _bit_planes(codes, 2).T.reshape(len(lengths), num_words, 2)


def char_sketches_may_be_similar(
    left: np.ndarray, right: np.ndarray, lengths: np.ndarray, threshold: float
) -> np.ndarray:
    """Prefilter pairs for ``similar`` by ``build_char_sketches`` output, with no false negatives.

    ``lengths`` has one row per side. Equal characters have equal bits, so the longest common
    subsequence (LCS) of two sketches is an upper bound on that of their lines. Every character
    outside the LCS requires an edit.
    """
    order = np.argsort(lengths[1])
    left, right = (side[order].transpose(2, 1, 0).copy() for side in (left, right))
    left_len, right_len = lengths[:, order]
    unmatched = np.full(left.shape[1:], ~np.uint64(0))
    for pos, first_active in enumerate(
        np.searchsorted(right_len, range(right_len.max(initial=0)), "right")
    ):
        word, bit = divmod(pos, _PIECE)
        equal_bits = left[:, :, first_active:] ^ (
            (right[:, word, None, first_active:] >> bit & 1) - 1
        )
        bits = unmatched[:, first_active:]
        matches = bits & equal_bits[0] & equal_bits[1]
        bits[:] = _multiword_add(bits, matches) | (bits ^ matches)
    lcs_len = np.empty(len(order), np.int64)
    lcs_len[order] = _popcount(~unmatched & _low_bit_masks(left_len, len(unmatched)))
    max_len = lengths.max(axis=0)
    return max_len - lcs_len <= np.floor((1 - threshold) * max_len + 1e-9)


def edit_distance(a: str, b: str, limit: int | None = None) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if the distance exceeds it.

    Uses Myers' bit-parallel algorithm, which encodes each DP column as two bit vectors of positive
    and negative vertical deltas (``vp``, ``vn``). They cover only the band of rows reachable within
    the limit, and ``top_dist`` is the distance at the top of that band.
    """
    a, b = sorted(_strip_common_affixes(a, b), key=len, reverse=True)
    limit = len(a) if limit is None else limit
    distance = len(a) - len(b)
    char_masks = _char_position_masks(a)
    len_diff = distance
    margin = (limit - distance) // 2
    vp = vn = top_dist = band_start = band_end = pos = 0
    # Distances never decrease along a diagonal, so exit once the final diagonal exceeds the limit.
    while pos < len(b) and distance <= limit:
        chunk = b[pos : pos + _PIECE]
        dropped_mask = (1 << (shift := max(pos - margin, 0) - band_start)) - 1
        top_dist += (
            len(chunk)
            + (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
        )
        band_start, pos = band_start + shift, pos + len(chunk)
        overlap = band_end - band_start
        band_end = min(pos + len_diff + margin, len(a))
        band_mask = (1 << band_end - band_start) - 1
        vp = vp >> shift | band_mask >> overlap << overlap
        vn = vn >> shift
        band = {
            char: char_masks.get(char, 0) >> band_start & band_mask
            for char in set(chunk)
        }
        for char in chunk:
            matches = band[char] | vn
            d0 = ((matches & vp) + vp ^ vp) | matches
            hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
            hn = (vp & d0) << 1
            vp, vn = hn | (d0 | hp) ^ band_mask, hp & d0
        vp = vp & band_mask
        vn = vn & band_mask
        row_mask = (1 << pos + len_diff - band_start) - 1
        distance = top_dist + (vp & row_mask).bit_count() - (vn & row_mask).bit_count()
    return distance


def _max_edits(a: str, b: str, threshold: float) -> int:
    return math.floor((1 - threshold) * max(len(a), len(b)) + 1e-9)


def _within_max_edits(
    symbols: np.ndarray, pairs: np.ndarray, num_words: int
) -> np.ndarray:
    """Run Myers' algorithm vectorized across pairs, banded by each pair's edit limit.

    Distances never decrease along a diagonal, so a pair is rejected as soon as its final diagonal
    exceeds the limit.
    """

    def load_chunk(
        start: np.ndarray, length: np.ndarray, offset: np.ndarray | int
    ) -> np.ndarray:
        """Return a chunk's bit planes. Padding both sides identically preserves the distance."""
        codes = symbols.take((start + offset)[:, None] + np.arange(_PIECE), mode="clip")
        return _bit_planes(
            codes * (np.arange(_PIECE) < (length - offset)[:, None]), _SYMBOL_BITS
        )

    _, long_start, short_len, long_len, max_edits = pairs
    is_candidate, active = np.ones(len(max_edits), bool), np.arange(len(max_edits))
    # The band starts ``margin`` rows above the DP matrix; ``top_dist`` is the distance at its top.
    margin = top_dist = (max_edits - long_len + short_len) // 2
    vn = _low_bit_masks(margin, num_words)
    vp = ~vn
    band = np.stack(
        [
            load_chunk(long_start, long_len, _PIECE * word - margin)
            for word in range(num_words)
        ],
        axis=1,
    )
    pos = 0
    while len(active) >= _FEWEST_PAIRS:
        short_start, long_start, short_len, long_len, max_edits = pairs
        columns = load_chunk(short_start, short_len, pos)[:, None]
        for bit in range(_PIECE):
            matches = np.bitwise_and.reduce(band ^ ((columns >> bit & 1) - 1)) | vn
            d0 = (_multiword_add(matches & vp, vp) ^ vp) | matches
            hp = _multiword_shift_left(vn | ~(d0 | vp))
            hn = _multiword_shift_left(vp & d0)
            hp[0] |= 1
            vp, vn = hn | ~(d0 | hp), hp & d0
        pos, top_dist = pos + _PIECE, top_dist + _PIECE
        row_mask = _low_bit_masks(_PIECE + long_len - short_len + margin, num_words)
        distance = top_dist + _popcount(vp & row_mask) - _popcount(vn & row_mask)
        is_candidate[active] = distance <= max_edits
        top_dist = top_dist + _popcount(vp[:1]) - _popcount(vn[:1])
        vp, vn, band = (np.roll(arr, -1, axis=-2) for arr in (vp, vn, band))
        vp[-1], vn[-1] = _LOW_BIT_MASKS[-1], 0
        band[:, -1] = load_chunk(
            long_start, long_len, pos + _PIECE * (num_words - 1) - margin
        )
        is_undecided = (distance <= max_edits) & (
            distance + short_len - pos > max_edits
        )
        pairs, active, margin, top_dist, vp, vn, band = (
            arr.compress(is_undecided, -1)
            for arr in (pairs, active, margin, top_dist, vp, vn, band)
        )
    return is_candidate


def _bit_planes(codes: np.ndarray, num_bits: int) -> np.ndarray:
    """Pack each of the lowest ``num_bits`` bits into its own plane, 64 codes per word."""
    planes = (
        np.packbits(codes & 1 << bit, bitorder="little") for bit in range(num_bits)
    )
    return np.stack([plane.view("<u8") for plane in planes])


def _multiword_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add multiword integers, stored one per column with the least significant word first.

    The helpers below use the same layout.
    """
    total = a + b
    carries = total < a
    for word in range(1, len(total)):
        total[word] += carries[word - 1]
        if word + 1 < len(total):
            carries[word] |= carries[word - 1] & (total[word] == 0)
    return total


def _multiword_shift_left(values: np.ndarray) -> np.ndarray:
    shifted = values << 1
    shifted[1:] |= values[:-1] >> _PIECE - 1
    return shifted


def _low_bit_masks(counts: np.ndarray, num_words: int) -> np.ndarray:
    return _LOW_BIT_MASKS[
        np.clip(counts - _PIECE * np.arange(num_words)[:, None], 0, _PIECE)
    ]


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values).sum(axis=0, dtype=np.int64)


def _distance_upper_bound(a: str, b: str, max_edits: int) -> int:
    """Return an upper bound on the edit distance by splitting at common substrings.

    Stops early once the alignment cost exceeds ``max_edits``, or is guaranteed to stay within it
    even with the worst-case ``remaining`` cost.
    """
    cost = 0
    remaining = max(len(a), len(b))
    segments = [(a, b)]
    for a, b in segments:
        if not cost <= max_edits < cost + remaining:
            break
        remaining -= max(len(a), len(b))
        a, b = _strip_common_affixes(a, b)
        len_a, len_b = len(a), len(b)
        margin = abs(len_a - len_b) + math.isqrt(len_a) + _ANCHOR
        for pos_a in (len_a // 2, len_a // 4, 3 * len_a // 4):
            end = pos_a + _ANCHOR
            if (
                end <= len_a
                and (
                    pos_b := b.find(a[pos_a:end], max(pos_a - margin, 0), end + margin)
                )
                >= 0
            ):
                segments += (a[:pos_a], b[:pos_b]), (a[end:], b[pos_b + _ANCHOR :])
                remaining += (
                    max(pos_a, pos_b) + max(len_a - pos_a, len_b - pos_b) - _ANCHOR
                )
                break
        else:
            cost += max(len_a, len_b)
    return cost + remaining


def _char_position_masks(text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    distinct = np.unique(codes)
    batch_size = 1 + _FLAGS_PER_BATCH // (1 + len(text))
    masks = {}
    for start in range(0, len(distinct), batch_size):
        batch = distinct[start : start + batch_size]
        for code, bits in zip(
            batch.tolist(), np.packbits(codes == batch[:, None], 1, "little")
        ):
            masks[chr(code)] = int.from_bytes(bits, "little")
    return masks


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    """Return both strings with their common prefix and suffix removed."""
    prefix_len = 0
    high = min(len(a), len(b)) if a[:1] == b[:1] else 0
    while prefix_len < high:
        mid = (prefix_len + high + 1) // 2
        prefix_len, high = (
            (mid, high) if a.startswith(b[:mid]) else (prefix_len, mid - 1)
        )
    suffix_len = 0
    high = min(len(a), len(b)) - prefix_len if a[-1:] == b[-1:] else 0
    while suffix_len < high:
        mid = (suffix_len + high + 1) // 2
        suffix_len, high = (
            (mid, high) if a.endswith(b[-mid:]) else (suffix_len, mid - 1)
        )
    return a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]
