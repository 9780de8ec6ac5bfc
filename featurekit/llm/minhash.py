"""Find candidate near-duplicate lines using banded MinHash LSH over byte n-grams.

Lines share a bucket if all four MinHash values in any band agree. Before any text is fetched, false
positives are filtered out using a sketch that holds two more bits of each MinHash value. Short
lines have so few n-grams that many still pass this filter, increasingly so as the corpus grows.
They also carry a character sketch, which rules out provably dissimilar pairs within each bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekit.llm import arrays
from featurekit.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_components,
    to_star_edges,
)
from featurekit.llm.edit_distance import (
    build_char_sketches,
    char_sketches_may_be_similar,
)
from featurekit.llm.frames import (
    Columns,
    map_batches,
    map_groups,
    store,
    stored_briefly,
    iter_text_blocks,
)

_BANDS, _MINIMA, _SKETCH_WORDS = 32, 128, 4
_SIGNATURE_DTYPE = np.dtype(
    [("gram", "u1"), ("bands", "<u4", _BANDS), ("sketch", "<u8", _SKETCH_WORDS)]
)

# N-gram size in bytes by maximum line length. Short n-grams tolerate more edits, but are common to
# all long lines.
_LENGTHS = np.array([24, 64, 192, 768, 3072])
_GRAM_BYTES = np.array([2, 3, 4, 5, 6, 8])

# Character sketch width for each n-gram size, in words that cover 64 characters each.
_CHAR_SKETCH_WORDS = np.array([1, 1, 3, 0, 0, 0])
_WIDEST, _LONGEST_OUTLINED = 3, 192

# Sized so that a batch of n-gram hashes fits in the CPU cache.
_NGRAMS_PER_BATCH = 1 << 14

_EMPTY_BIN = np.uint32(2**32 - 1)
_PROBE_ORDER = np.argsort(
    arrays.mix64(np.arange(_MINIMA**2)).reshape(_MINIMA, -1), axis=0
)

# These limit task size and peak shuffle disk usage. They do not affect results.
_SHARD_ROWS = 1 << 16
_LINES_PER_PASS = 1 << 18
_MOST_PASSES = 8
_SAMPLED_OF_CROWD = 16
_CROWDS_PER_TASK, _SHARDS_PER_TASK = 16, 9

# Many lines are packed into one row, with a binary column per field. Spark copies and compresses
# this layout much faster than one row per line, or values that interleave hashes and small numbers.
_MEMBER_FIELDS = ("node", "sketch", "outline", "length")
_BAND_COLUMNS = [f"band_{band}" for band in range(_BANDS)]

# Pairs within this fraction of the radius are almost never false positives.
CLOSE_MATCH_RATIO = 2 / 3


def compute_signatures(
    data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, similarity: float
) -> pa.Array:
    """Compute each line's MinHash signatures, one per applicable n-gram size.

    The sizes cover every length from the line's own to that of its longest possible match, so two
    lines that can reach ``similarity`` both have a signature for the longer line's n-gram size.
    Lines end in a space, which is excluded from their character counts in ``lengths``.
    """
    first_tier = np.searchsorted(_LENGTHS, lengths)
    last_tier = np.searchsorted(_LENGTHS * similarity, lengths)
    record_offsets = arrays.lengths_to_offsets(last_tier - first_tier + 1)
    records = np.zeros(record_offsets[-1], _SIGNATURE_DTYPE)
    for tier, ngram_size in enumerate(_GRAM_BYTES.tolist()):
        lines = np.flatnonzero((first_tier <= tier) & (tier <= last_tier))
        if len(lines):
            minhashes = _compute_minhashes(
                *arrays.unpack(arrays.pack(data, offsets).take(lines)), ngram_size
            )
            minhashes *= np.uint32(0x9E3779B1)
            bits = (
                (minhashes >> 16)
                .astype(np.uint8)
                .view("<u8")
                .reshape(-1, 4, _SKETCH_WORDS)
            )
            bits &= np.uint64(0x0303030303030303)
            idx = record_offsets[lines] + tier - first_tier[lines]
            records["gram"][idx] = ngram_size
            records["bands"][idx] = (minhashes >> 24).astype(np.uint8).view("<u4")
            records["sketch"][idx] = (
                bits[:, 0] | bits[:, 1] << 2 | bits[:, 2] << 4 | bits[:, 3] << 6
            )
    return arrays.pack(records, record_offsets)


def short_line_char_sketches(
    data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return each line's character sketch, which is empty for long lines.

    Lines use the same input format as ``compute_signatures``.
    """
    is_short = lengths <= _LONGEST_OUTLINED
    short_data, short_offsets = arrays.unpack(
        arrays.pack(data, offsets).filter(is_short)
    )
    # Represent each character by its last UTF-8 byte.
    is_symbol = np.roll(short_data, -1) & 0xC0 != 0x80
    is_symbol[short_offsets[1:] - 1] = False
    sketches = build_char_sketches(short_data[is_symbol], lengths[is_short], _WIDEST)
    return arrays.pack(
        sketches.ravel(), arrays.lengths_to_offsets(2 * _WIDEST * is_short)
    )


class Signatures:
    """Wraps the output of ``compute_signatures`` to compare lines by row index."""

    def __init__(self, column: pa.Array) -> None:
        data, offsets = arrays.unpack(column)
        self.records = data.view(_SIGNATURE_DTYPE)
        self.places = offsets // _SIGNATURE_DTYPE.itemsize
        self._steps = np.searchsorted(
            _GRAM_BYTES, self.records["gram"][self.places[:-1]]
        )
        self._sketches = self.records["sketch"].T.copy()

    def distances(self, left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
        """Return each pair's sketch Hamming distance, or more than ``radius`` if no band matches."""
        tier_diff = self._steps[right] - self._steps[left]
        left_idx = self.places[left] + np.maximum(tier_diff, 0)
        right_idx = self.places[right] - np.minimum(tier_diff, 0)
        comparable = (left_idx < self.places[left + 1]) & (
            right_idx < self.places[right + 1]
        )
        distances = np.full(len(left), radius + 1)
        bands = self.records["bands"]
        distances[comparable] = _hamming_distances(
            self._sketches, left_idx[comparable], right_idx[comparable]
        )
        matches = np.flatnonzero(distances <= radius)
        distances[
            matches[(bands[left_idx[matches]] != bands[right_idx[matches]]).all(axis=1)]
        ] = (radius + 1)
        return distances


def find_candidate_clusters(
    lines: DataFrame,
    radius: int,
    similarity: float,
    crowd: int,
    release_lines: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Return ``node`` and ``cluster`` rows such that every candidate pair shares a cluster.

    ``lines`` is a materialised table of ``node``, ``length`` and ``fingerprint`` (from
    ``compute_signatures``). Two lines are candidates if they share a band, their sketches are within
    ``radius`` and their lengths can reach ``similarity``. Close matches form a connected component,
    which is a single cluster across all buckets. Loose matches are mostly false positives and would
    chain a large corpus into one cluster. They form bucket-local clusters instead, so a node may
    belong to several clusters. If the table also has an ``outline`` column (from
    ``short_line_char_sketches``), loose matches that it proves dissimilar are dropped.

    A skewed bucket, estimated by sampling to hold many times ``crowd`` lines, is merged into a
    component as a whole and is never collected in a single task.

    ``lines`` is read once and packed into blocks, from which each pass reads only its own bands.
    ``release_lines`` is then called so that the caller can free disk space for the passes.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_lines = lines.count()
    sample_fraction = _SAMPLED_OF_CROWD / (_CROWDS_PER_TASK * crowd)
    flagged = lines.withColumn(
        "is_sampled", F.xxhash64("node") / 2.0**64 + 0.5 <= sample_fraction
    )
    packed_schema = _binary_schema([*_MEMBER_FIELDS, "gram", *_BAND_COLUMNS])
    blocks = map_batches(
        flagged,
        _pack_signature_blocks,
        f"words long, size long, sampled array<long>, {packed_schema}",
    )
    pass_edges = []
    num_passes = min(1 + num_lines // _LINES_PER_PASS, _MOST_PASSES)
    with stored_briefly(blocks, of_hashes=True) as blocks:
        release_lines()
        sizes = dict(blocks.groupBy("words").sum("size").collect())
        sample_counts = (
            blocks.select(F.explode("sampled").alias("bucket"))
            .groupBy("bucket")
            .count()
        )
        skewed_buckets = (
            sample_counts.where(F.col("count") > _SAMPLED_OF_CROWD)
            .toArrow()["bucket"]
            .to_numpy()
        )
        build_edges = partial(
            _build_candidate_edges,
            spread=skewed_buckets,
            radius=radius,
            similarity=similarity,
            crowd=crowd,
        )
        for bands in np.array_split(np.arange(_BANDS), num_passes):
            shard_counts = {
                words: 1 + size * len(bands) // _SHARD_ROWS
                for words, size in sizes.items()
            }
            num_tasks = max(
                math.ceil(sum(shard_counts.values()) / _SHARDS_PER_TASK), parallelism
            )
            pass_blocks = blocks.select(
                "words",
                *_MEMBER_FIELDS,
                "gram",
                *(_BAND_COLUMNS[band] for band in bands),
            )
            sharded = map_batches(
                pass_blocks.coalesce(num_tasks),
                partial(
                    _shard_bucket_members,
                    bands=bands,
                    shards=shard_counts,
                    spread=skewed_buckets,
                ),
                f"words long, shard long, {_binary_schema(['bucket', *_MEMBER_FIELDS])}",
            )
            edges = map_groups(
                sharded,
                ["words", "shard"],
                build_edges,
                f"{EDGE_SCHEMA}, is_close boolean",
                num_tasks,
            )
            pass_edges.append(store(edges))
    all_edges = reduce(DataFrame.union, pass_edges)
    components = connected_components(all_edges.where("is_close").distinct()).where(
        F.col("node") >= 0
    )
    component = F.coalesce("component", "node")
    local_clusters = (
        all_edges.where(~F.col("is_close"))
        .select(F.col("a").alias("node"), F.col("b").alias("cluster"))
        .join(components, "node", "left")
        .groupBy("cluster")
        .agg(
            F.collect_set("node").alias("nodes"),
            (F.min(component) < F.max(component)).alias("mixed"),
        )
        .where("mixed")
    )
    return local_clusters.select(F.explode("nodes").alias("node"), "cluster").union(
        components
    )


def _binary_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{name} binary" for name in names)


def _member_dtype(words: int) -> np.dtype:
    """Return the dtype of a bucket member whose character sketch is ``words`` wide."""
    sketch_fields = [("sketch", "<u8", _SKETCH_WORDS), ("outline", "<u8", (words, 2))]
    return np.dtype(
        [("bucket", "<i8"), ("node", "<i8"), *sketch_fields, ("length", "<i4")]
    )


def _hamming_distances(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return Hamming distances between 256-bit sketches; about 128 for unrelated lines."""
    distances = np.zeros(len(left), np.int16)
    for words in sketches:
        distances += np.bitwise_count(words.take(left) ^ words.take(right))
    return distances


def _compute_minhashes(
    data: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Compute one-permutation MinHashes, densifying empty bins from the first non-empty probe."""
    # N-grams start at the space before a line and are truncated at the end of the line.
    ngrams = arrays.sliding_uint64(np.append(np.uint8(arrays.SPACE), data))[: len(data)]
    ngrams = ngrams.copy()
    ngrams &= np.uint64((1 << 8 * ngram_size) - 1)
    for remaining in range(2, ngram_size):
        start = offsets[1:] + 1 - remaining
        ngrams[start[start >= offsets[:-1]]] &= np.uint64((1 << 8 * remaining) - 1)
    minhashes = np.full((len(offsets) - 1) * _MINIMA, _EMPTY_BIN)
    bin_offsets = np.arange(0, len(minhashes), _MINIMA)
    for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
        hashes = arrays.mix64(ngrams[start : start + _NGRAMS_PER_BATCH])
        clipped_offsets = np.minimum(np.maximum(offsets, start), start + len(hashes))
        bin_idx = bin_offsets.repeat(clipped_offsets[1:] - clipped_offsets[:-1])
        bin_idx += hashes.view(np.int64) & (_MINIMA - 1)
        hashes >>= np.uint64(33)
        np.minimum.at(minhashes, bin_idx, hashes.astype(np.uint32))
    densified = minhashes.copy()
    empty = np.flatnonzero(minhashes == _EMPTY_BIN)
    for probe_offsets in _PROBE_ORDER - np.arange(_MINIMA):
        if not len(empty):
            break
        densified[empty] = probed = minhashes.take(
            empty + probe_offsets.take(empty & (_MINIMA - 1))
        )
        empty = empty.compress(probed == _EMPTY_BIN)
    return densified.reshape(-1, _MINIMA)


def _lsh_buckets(
    ngram_sizes: np.ndarray, bands: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Hash each signature's band ``values`` to one bucket ID per band in ``bands``."""
    band_keys = ngram_sizes.astype(np.int64)[:, None] * _BANDS + bands
    return (arrays.mix64(band_keys << 32 | values) >> 1).ravel().view(np.int64)


def _pack_signature_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Pack each batch's signatures into one row per character sketch width."""
    for batch in batches:
        data, offsets = arrays.unpack(batch["fingerprint"])
        signatures = data.view(_SIGNATURE_DTYPE)
        lines = arrays.segment_ids(offsets // _SIGNATURE_DTYPE.itemsize)
        widths = _CHAR_SKETCH_WORDS[np.searchsorted(_GRAM_BYTES, signatures["gram"])]
        for words in np.unique(widths).tolist():
            idx = np.flatnonzero(widths == words)
            records = signatures.take(idx)
            rows = batch.drop_columns("fingerprint").take(lines[idx])
            char_sketches = np.zeros((len(idx), words, 2), np.uint64)
            if words and "outline" in rows.column_names:
                sketch_bytes, _ = arrays.unpack(rows["outline"])
                char_sketches = sketch_bytes.view("<u8").reshape(len(idx), _WIDEST, 2)[
                    :, :words
                ]
            node = np.asarray(rows["node"], "<i8")
            length = np.asarray(rows["length"], "<i4")
            fields = (
                node,
                records["sketch"],
                char_sketches,
                length,
                records["gram"],
                *records["bands"].T,
            )
            sample = records[rows["is_sampled"].to_numpy(False)]
            sampled_buckets = _lsh_buckets(
                sample["gram"], np.arange(_BANDS), sample["bands"]
            )
            yield [words], [len(idx)], [sampled_buckets], *(
                [field.tobytes()] for field in fields
            )


def _unpack_field(rows: pa.RecordBatch, name: str, dtype: str = "u1") -> np.ndarray:
    return arrays.unpack(rows[name])[0].view(dtype)


def _shard_bucket_members(
    batches: Iterable[pa.RecordBatch],
    bands: np.ndarray,
    shards: Mapping[int, int],
    spread: np.ndarray,
) -> Iterator[Columns]:
    """Hash-partition the bucket members of ``bands``, yielding one packed row per shard.

    The skewed buckets in ``spread`` are salted to distribute their members across shards.
    """
    for blocks in iter_text_blocks(batches, "node"):
        widths = blocks["words"].to_numpy()
        for words in np.unique(widths).tolist():
            rows, num_shards = blocks.filter(widths == words), shards[words]
            values = np.stack(
                [_unpack_field(rows, _BAND_COLUMNS[band], "<u4") for band in bands],
                axis=1,
            )
            shard_key = bucket = _lsh_buckets(
                _unpack_field(rows, "gram"), bands, values
            )
            if len(spread):
                salts = np.repeat(
                    arrays.mix64(_unpack_field(rows, "node", "<i8")) >> 1, len(bands)
                )
                shard_key = bucket ^ salts.view(np.int64) * np.isin(bucket, spread)
            shard = shard_key % num_shards
            order = np.argsort(
                shard.astype(np.min_scalar_type(num_shards)), kind="stable"
            )
            offsets = _run_offsets(shard[order])
            member_idx = order // len(bands)
            columns = [arrays.pack(bucket[order], offsets)]
            for name in _MEMBER_FIELDS:
                field = (
                    _unpack_field(rows, name)
                    .reshape(len(values), -1)
                    .take(member_idx, axis=0)
                )
                columns.append(arrays.pack(field.ravel(), offsets * field.shape[1]))
            yield np.full(len(offsets) - 1, words), shard[order[offsets[:-1]]], *columns


def _drop_singleton_buckets(shard: pa.RecordBatch, spread: np.ndarray) -> np.ndarray:
    """Return a shard's members sorted by bucket, dropping singleton buckets unless they are salted."""
    bucket = _unpack_field(shard, "bucket", "<i8")
    order = np.argsort(bucket)
    sizes = np.diff(_run_offsets(sorted_buckets := bucket[order]))
    order = order[np.repeat(sizes > 1, sizes) | np.isin(sorted_buckets, spread)]
    members = np.empty(len(order), _member_dtype(shard["words"][0].as_py()))
    for name in members.dtype.names:
        field = members[name]
        values = _unpack_field(shard, name, field.dtype.str).reshape(
            len(bucket), *field.shape[1:]
        )
        field[:] = values.take(order, axis=0)
    return members


def _build_candidate_edges(
    batch: pa.RecordBatch, offsets: np.ndarray, spread: np.ndarray, **options
) -> Columns:
    """Return close-match edges, followed by edges from nodes to their negative local cluster IDs."""
    shards = (
        _drop_singleton_buckets(batch[a:b], spread)
        for a, b in zip(offsets, offsets[1:])
    )
    results = (
        _cluster_bucket_members(members, spread, **options) for members in shards
    )
    src, dst, members, cluster_ids = map(np.concatenate, zip(*results))
    src, dst = to_star_edges(src, dst)
    is_close = np.arange(len(src) + len(members)) < len(src)
    return np.append(src, members), np.append(dst, cluster_ids), is_close


def _cluster_bucket_members(
    members: np.ndarray, spread: np.ndarray, radius: int, similarity: float, crowd: int
) -> tuple[np.ndarray, ...]:
    """Return both endpoints of close-match edges, then nodes and their bucket-local cluster IDs."""
    is_salted = np.isin(members["bucket"], spread)
    salted_members = members.compress(is_salted)
    members = members.compress(~is_salted)
    offsets, rows = _run_offsets(members["bucket"]), np.arange(len(members))
    sizes = np.diff(offsets)
    ends = np.repeat(offsets[1:], sizes)

    # Comparing a few neighbours per member connects most of a component, so the remaining pairs
    # within it can be skipped.
    component = rows
    max_distances = np.repeat(
        np.where(sizes > crowd, radius, CLOSE_MATCH_RATIO * radius), sizes
    )
    window_ends = np.minimum(ends, rows + 5)
    for left, right, _ in _candidates(
        members, rows + 1, window_ends, radius, similarity, max_distances
    ):
        component = merge_components(component, left, right)
    members, offsets = members.take(np.argsort(component)), _run_offsets(
        np.sort(component)
    )
    component, starts = (
        np.repeat(bounds, np.diff(offsets)) for bounds in (offsets[:-1], offsets[1:])
    )
    local_cluster = rows
    for left, right, distances in _candidates(
        members, starts, ends, radius, similarity
    ):
        component = merge_components(
            component,
            left[distances <= CLOSE_MATCH_RATIO * radius],
            right[distances <= CLOSE_MATCH_RATIO * radius],
        )
        is_loose = component[left] != component[right]
        local_cluster = merge_components(local_cluster, left[is_loose], right[is_loose])

    # Derive each local cluster's ID from its members to deduplicate clusters found by several bands.
    node = members["node"]
    cluster_hashes = np.zeros(len(rows), np.uint64)
    np.add.at(cluster_hashes, local_cluster, arrays.mix64(node))
    is_clustered = np.bincount(local_cluster)[local_cluster] > 1
    # Connect the shards of a salted bucket through a virtual node, whose negative ID no line uses.
    return (
        np.append(node[component != rows], salted_members["node"]),
        np.append(node[component[component != rows]], ~salted_members["bucket"]),
        node[is_clustered],
        ~(cluster_hashes[local_cluster[is_clustered]] >> 1).view(np.int64),
    )


def _candidates(
    members: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
    similarity: float,
    reach: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Yield blocks of candidate pairs and their distances.

    Each member is compared with the rows in its range from ``starts`` to ``ends``. ``reach``
    optionally sets a tighter radius per member.
    """
    sketches = members["sketch"].T.copy()
    lengths = members["length"].copy()

    def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distances = _hamming_distances(sketches, left, right)
        idx = np.flatnonzero(distances <= (radius if reach is None else reach[left]))
        left_len = lengths[left[idx]]
        right_len = lengths[right[idx]]
        idx = idx[
            np.minimum(left_len, right_len) + 1e-6
            >= similarity * np.maximum(left_len, right_len)
        ]
        return np.stack([left[idx], right[idx], distances[idx]])

    for block in arrays.coalesce_blocks(
        filter_pairs(*pairs) for pairs in arrays.iter_pair_blocks(starts, ends)
    ):
        loose_idx = np.flatnonzero(block[2] > CLOSE_MATCH_RATIO * radius)
        if len(loose_idx) and members["outline"].size:
            loose_pairs = block[:2, loose_idx]
            may_match = char_sketches_may_be_similar(
                *members["outline"][loose_pairs], lengths[loose_pairs], similarity
            )
            block = np.delete(block, loose_idx[~may_match], axis=1)
        yield block


def _run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values. Values must be non-negative."""
    return np.append(
        np.flatnonzero(np.diff(sorted_values, prepend=-1)), len(sorted_values)
    )
