"""Detect benchmark contamination: exact, near-duplicate and partial matches in documents.

Each item-sized sliding window of a document is fingerprinted with SimHash and looked up in a
multi-index of benchmark fingerprints. Candidates are then verified against the actual words. The
corpus is scanned without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm import arrays
from featurekit.llm.frames import (
    Columns,
    map_batches,
    map_texts,
    salted_join,
    store,
    iter_text_blocks,
    prepare_documents,
    sanitize_text,
)

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16

# SimHash vote counts must fit in a single byte.
_MAX_WINDOW_WORDS = 224

_WINDOWS_PER_STEP = 8192
_MATCH_SCHEMA = """
    doc_id long, item_id long, similarity double, first_word long, passage string, is_whole boolean
"""


@dataclass(frozen=True)
class ItemMatchConfig:
    """Benchmark matching settings. ``index_bytes`` limits the item text per broadcast."""

    radius: int = 7
    shingle_words: int = 5
    similarity: float = 0.8
    excerpt_words: int | None = 10
    index_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            self.excerpt_words
            and not self.shingle_words <= self.excerpt_words <= _MAX_WINDOW_WORDS
        ):
            raise ValueError(
                f"excerpt_words must be from shingle_words to {_MAX_WINDOW_WORDS}"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: ItemMatchConfig = ItemMatchConfig()
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the best ``passage``.

    Texts are compared as lowercase words, ignoring punctuation. ``similarity`` is the weighted
    Jaccard similarity between the word shingles of the item and of the equal-length passage at
    ``first_word``; ties go to the earliest passage. A shingle shared by n items has weight 1 / n,
    so a common instruction cannot match on its own. Items with no id or no complete shingle never
    match, nor do NULL or empty documents. Duplicate items are counted once.

    Windows are at least roughly an eighth shorter than their item, so items of similar length
    share a window size and truncated items still match. Every window of an item is indexed.
    Documents that contain only ``excerpt_words`` consecutive words of an item, for example after
    line deduplication removed its inner lines, are reported with ``is_whole`` false. An excerpt is
    matched like a short item, provided its mean shingle weight is at least 0.5.

    A benchmark larger than ``index_bytes`` is split into shards, with one corpus scan per shard.
    Sharding does not affect the result.
    """
    texts = prepare_documents(docs)
    items = _build_weighted_items(benchmark, matching.shingle_words)
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "words")))).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / matching.index_bytes)
    shard_id = F.pmod(F.xxhash64("item_id"), F.lit(num_shards))
    matches = (
        _find_matches(texts, items.where(shard_id == i), matching)
        for i in range(num_shards)
    )
    return reduce(DataFrame.unionByName, matches)


def window_size(item_words: int) -> int:
    """Return 7/8 of the item's word count, capped and rounded down to three significant bits."""
    size = min(math.ceil(item_words * 7 / 8), _MAX_WINDOW_WORDS)
    return size - size % (1 << max(size.bit_length() - 3, 0))


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHash of every sliding window over the word hashes, one array per size."""
    # Each uint64 packs eight counters. Carries between them cancel when prefix sums are subtracted.
    prefix_sums = np.zeros((len(hashes) + 1, 8), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8))
    np.cumsum(bits.view(np.uint64).reshape(-1, 8), axis=0, out=prefix_sums[1:])
    for size in sizes:
        votes = (prefix_sums[size:] - prefix_sums[:-size]).view(np.uint8)
        yield np.packbits(votes > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hash for finding all fingerprints within a Hamming radius of a query.

    A matching pair differs by at most ``radius // 4`` bits in at least one of its four 16-bit
    blocks. Each block has a table that lists a fingerprint under every value within that distance.
    For a radius below 3, one of the first ``radius + 1`` blocks must match exactly, so only those
    are indexed.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T[: radius + 1]:
            values = (block[:, None] ^ flip_masks.astype(np.uint16)).ravel()
            counts = np.bincount(values, minlength=_BLOCK_VALUES)
            entries = (np.argsort(values, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    counts > 0,
                    arrays.lengths_to_offsets(counts).astype(np.int32),
                    entries,
                )
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return the (query index, fingerprint index) pairs within the radius."""
        matches: set[tuple[int, int]] = set()
        blocks = (
            col.astype(np.intp)
            for col in queries.view(np.uint16).reshape(-1, _BLOCKS).T
        )
        for (occupied, offsets, entries), block in zip(self._tables, blocks):
            hits = np.flatnonzero(occupied.take(block))
            starts = offsets.take(block[hits])
            counts = offsets.take(block[hits] + 1) - starts
            query_idx = np.repeat(hits, counts)
            entry_idx = entries.take(arrays.concat_ranges(starts, counts))
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints.take(entry_idx)
            )
            in_radius = distances <= self._radius
            matches.update(
                zip(query_idx[in_radius].tolist(), entry_idx[in_radius].tolist())
            )
        return matches


class _TokenizedTexts:
    """A text column split into lowercase words; ``offsets`` holds text boundaries in words."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, offsets = arrays.unpack_lines(pc.utf8_lower(texts))
        self._starts, self._ends = arrays.find_runs(arrays.word_byte_mask(self._data))
        self._bytes = self._data.tobytes()
        self.offsets = np.searchsorted(self._starts, offsets)

    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self._data, self._starts, self._ends)

    def between(self, first_word: int, end_word: int) -> list[str]:
        spans = zip(
            self._starts[first_word:end_word].tolist(),
            self._ends[first_word:end_word].tolist(),
        )
        return [self._bytes[start:stop].decode() for start, stop in spans]


class _BenchmarkItem(NamedTuple):
    """A tokenized benchmark item. ``weights`` covers only shingles shared with other items."""

    item_id: int
    words: list[str]
    weights: dict[str, float]


class _BenchmarkMatcher:
    """Matches documents against a benchmark shard indexed by window and excerpt fingerprints."""

    def __init__(self, rows: Sequence[tuple], matching: ItemMatchConfig) -> None:
        self._items = [
            _BenchmarkItem(item_id, words, weights or {})
            for item_id, words, weights in rows
        ]
        self._matching = matching
        # Keyed by (window size, whether the window represents a whole item).
        self._origins: dict[tuple[int, bool], list[tuple[int, int]]] = defaultdict(list)
        fingerprints = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            data, offsets = arrays.unpack(pa.array(item.words))
            hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:])
            for key, starts in self._windows(item).items():
                # Repetitive items produce duplicate fingerprints; index only the first of each.
                windows = next(window_fingerprints(hashes, key[:1]))[starts]
                distinct, first_idx = np.unique(windows, return_index=True)
                fingerprints[key].append(distinct)
                self._origins[key] += [
                    (item_idx, start) for start in starts[first_idx].tolist()
                ]
        self._indexes = {
            (size, is_whole): HammingIndex(
                np.concatenate(chunks), matching.radius * is_whole
            )
            for (size, is_whole), chunks in fingerprints.items()
        }

    def match(self, block: pa.RecordBatch) -> Columns:
        words = _TokenizedTexts(block["text"])
        doc_ids = block["doc_id"].to_pylist()
        matches = []
        for (text_idx, item_idx), (alignments, excerpts) in self._candidates(
            words
        ).items():
            item = self._items[item_idx]
            candidates = [(item, sorted(alignments))] if alignments else []
            for pos, item_offset in sorted(excerpts):
                excerpt = item.words[
                    item_offset : item_offset + self._matching.excerpt_words
                ]
                candidates.append((item._replace(words=excerpt), [pos]))
            for target, starts in candidates:
                score, first_word, passage = self._verify(
                    words, text_idx, target, starts
                )
                if score >= self._matching.similarity:
                    matches.append(
                        (
                            doc_ids[text_idx],
                            item.item_id,
                            score,
                            first_word,
                            passage,
                            target is item,
                        )
                    )
                    break
        # Deduplicate by (doc_id, item_id): sort the best match last so the dict keeps it.
        matches.sort(key=lambda row: (row[5], row[2], -row[3], row[4]))
        return list(zip(*{row[:2]: row for row in matches}.values()))

    def _windows(self, item: _BenchmarkItem) -> dict[tuple[int, bool], np.ndarray]:
        """Return the start offsets of the item's windows, keyed by (size, is_whole)."""
        size = window_size(len(item.words))
        excerpt_size = self._matching.excerpt_words
        windows = {(size, True): np.arange(len(item.words) - size + 1)}
        if excerpt_size and excerpt_size < len(item.words):
            shingles = _shingles(item.words, self._matching.shingle_words)
            weights = [item.weights.get(shingle, 1.0) for shingle in shingles]
            num_shingles = excerpt_size - self._matching.shingle_words + 1
            mean_weights = (
                np.convolve(weights, np.ones(num_shingles), "valid") / num_shingles
            )
            windows[excerpt_size, False] = np.flatnonzero(mean_weights >= 0.5)
        return windows

    def _candidates(
        self, words: _TokenizedTexts
    ) -> dict[tuple[int, int], tuple[set, set]]:
        """Return candidate item starts and excerpt matches, keyed by (text index, item index)."""
        hashes = words.hashes()
        word_to_text = arrays.segment_ids(words.offsets)
        sizes = [size for size, _ in self._indexes]
        candidates = defaultdict(lambda: (set(), set()))
        for chunk_start in range(0, len(hashes), _WINDOWS_PER_STEP):
            chunk = hashes[
                chunk_start : chunk_start + _WINDOWS_PER_STEP + max(sizes, default=0)
            ]
            for (size, is_whole), windows in zip(
                self._indexes, window_fingerprints(chunk, sizes)
            ):
                for pos, entry in self._indexes[size, is_whole].search(
                    windows[:_WINDOWS_PER_STEP]
                ):
                    pos, (item_idx, item_offset) = (
                        chunk_start + pos,
                        self._origins[size, is_whole][entry],
                    )
                    if word_to_text[pos] != word_to_text[pos + size - 1]:
                        continue
                    alignments, excerpts = candidates[int(word_to_text[pos]), item_idx]
                    if is_whole:
                        alignments.add(pos - item_offset)
                    else:
                        excerpts.add((pos, item_offset))
        return candidates

    def _verify(
        self,
        words: _TokenizedTexts,
        text_idx: int,
        item: _BenchmarkItem,
        starts: Sequence[int],
    ) -> tuple[float, int, str]:
        """Return (score, word offset, passage) for the best match at or near a candidate start."""
        (text_start, text_end), matching = (
            words.offsets[text_idx : text_idx + 2].tolist(),
            self._matching,
        )

        def score_passage(start: int) -> tuple[float, int, list[str]]:
            bounds = (
                min(max(pos, text_start), text_end)
                for pos in (start, start + len(item.words))
            )
            passage = words.between(*bounds)
            score = weighted_jaccard(
                item.words, passage, item.weights, matching.shingle_words
            )
            return score, -start, passage

        best = score_passage(starts[0])
        for start in starts[1:]:
            best = max(best, score_passage(start)) if best[0] < 1 else best
        if matching.similarity / 2 <= best[0] < 1:
            max_shift = min(len(item.words) // 4, _MAX_WINDOW_WORDS)
            best = max(
                map(
                    score_passage, range(-best[1] - max_shift, -best[1] + max_shift + 1)
                )
            )
        return best[0], max(-best[1] - text_start, 0), " ".join(best[2])


def weighted_jaccard(
    item: Sequence[str],
    passage: Sequence[str],
    weights: dict[str, float],
    shingle_words: int,
) -> float:
    """Return the weighted Jaccard similarity of the shingle multisets. Weights default to 1."""

    def total_weight(shingles: Counter) -> float:
        return math.fsum(
            count * weights.get(shingle, 1.0) for shingle, count in shingles.items()
        )

    item_counts, passage_counts = (
        Counter(_shingles(words, shingle_words)) for words in (item, passage)
    )
    if item_counts.keys().isdisjoint(passage_counts):
        return 0.0
    return total_weight(item_counts & passage_counts) / total_weight(
        item_counts | passage_counts
    )


def _shingles(words: Sequence[str], size: int) -> list[str]:
    return list(map(" ".join, zip(*(words[offset:] for offset in range(size)))))


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    def tokenize(block: pa.RecordBatch) -> Columns:
        words = _TokenizedTexts(block["text"])
        word_lists = list(map(words.between, words.offsets[:-1], words.offsets[1:]))
        return (
            block["item_id"],
            word_lists,
            [_shingles(item_words, shingle_words) for item_words in word_lists],
        )

    rows = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text")
    ).dropna()
    items = map_texts(
        rows, tokenize, "item_id long, words array<string>, shingles array<string>"
    )
    items = store(
        items.where(F.size("shingles") > 0).withColumn("wording", F.xxhash64("words"))
    )
    distinct_items = items.dropDuplicates(["wording"])
    shingles = distinct_items.select(
        "wording", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    shingles = store(shingles.withColumn("key", F.xxhash64("shingle")))
    shared_counts = shingles.groupBy("key").count().where(F.col("count") > 1)
    entries = F.collect_list(F.struct("shingle", 1 / F.col("count")))
    weights = (
        salted_join(shingles, shared_counts, "key")
        .groupBy("wording")
        .agg(F.map_from_entries(entries).alias("weights"))
    )
    return store(
        items.join(weights, "wording", "left").select("item_id", "words", "weights")
    )


def _find_matches(
    texts: DataFrame, items: DataFrame, matching: ItemMatchConfig
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in items.collect()]
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            _BenchmarkMatcher(broadcast_items.value, matching).match,
            iter_text_blocks(batches),
        )

    try:
        return store(map_batches(texts, match_partition, _MATCH_SCHEMA))
    finally:
        broadcast_items.destroy()
