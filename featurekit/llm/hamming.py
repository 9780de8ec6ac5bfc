"""Cluster 64-bit fingerprints by Hamming distance, with no false negatives."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.arrays import concat_ranges
from featurekit.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from featurekit.llm.frames import Columns, map_groups, salted_join, store

_LANES = 64
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)


def cluster_fingerprints(
    nodes: DataFrame, radius: int, bucket_rows: int = 4096
) -> DataFrame:
    """Cluster nodes whose fingerprints differ in at most ``radius`` bits.

    ``nodes`` has long columns ``node`` and ``fingerprint``. Returns each ``fingerprint`` that has a
    duplicate or a neighbour, with the smallest node in its connected component as ``component``.
    Fingerprints are deduplicated first, and pairwise comparison is limited to buckets of at most
    ``bucket_rows`` fingerprints.
    """
    if radius < 0 or bucket_rows < 2 ** (radius + 1):
        raise ValueError(
            "radius must not be negative, nor bucket_rows below 2 ** (radius + 1)"
        )
    distinct_df = store(
        nodes.groupBy("fingerprint").agg(
            F.min("node").alias("node"), F.count("*").alias("copies")
        )
    )
    buckets = _pigeonhole_buckets(distinct_df.drop("copies"), radius, bucket_rows)
    edges = map_groups(
        buckets, ["bucket"], partial(_link_buckets, radius=radius), EDGE_SCHEMA
    )
    return (
        distinct_df.join(connected_components(edges), "node", "left")
        .where(F.isnotnull("component") | (F.col("copies") > 1))
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, bits: Sequence[int], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs ``i < j < ends[i]`` within Hamming distance ``radius`` over ``bits``.

    Fingerprints are bit-sliced: word ``b`` of plane ``p`` holds bit ``p`` of a block of 64 rows.
    Each row is compared with a block one plane at a time, accumulating all 64 distances in
    bit-sliced counters. The counters are initialized to overflow when the distance exceeds the
    radius, and a block is pruned once all of its lanes have overflowed.
    """
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % _LANES, np.int64)]
    )
    planes = np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, 1, "little")
    ).view(np.uint64)
    starts = np.arange(1, len(fingerprints) + 1)
    blocks_per_row = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    row, block = np.repeat(starts - 1, blocks_per_row), concat_ranges(
        starts // _LANES, blocks_per_row
    )

    def lane_mask_before(limit: np.ndarray) -> np.ndarray:
        return _LOW_LANE_MASKS[np.clip(limit - _LANES * block, 0, _LANES)]

    def compare_plane(bit: int | None) -> np.ndarray:
        if bit is None:
            return np.zeros_like(active)
        return planes[bit][block] ^ (-(fingerprints[row] >> bit & 1)).view(np.uint64)

    active = lane_mask_before(ends[row]) & ~lane_mask_before(row + 1)
    counter_bits = range(max(radius.bit_length(), 1))
    counters = [
        np.full_like(active, 0 if radius >> i & 1 else _LOW_LANE_MASKS[-1])
        for i in counter_bits
    ]
    for bit_a, bit_b in zip_longest(bits[::2], bits[1::2]):
        # A carry-save adder adds two planes to the lowest counter bit and propagates one carry.
        diff_a = compare_plane(bit_a)
        diff_b = compare_plane(bit_b)
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        active &= ~carry
        if not active.all():
            active_idx = np.flatnonzero(active)
            row, block, active, *counters = (
                arr[active_idx] for arr in (row, block, active, *counters)
            )
    match_idx, lane = np.nonzero(_unpack_bits(active))
    return row[match_idx], _LANES * block[match_idx] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _pigeonhole_buckets(
    distinct_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Bucket fingerprints by ``mask`` bits so every pair within the radius shares a ``bucket``.

    By the pigeonhole principle, such a pair matches exactly in at least one of ``radius + 1``
    disjoint bit blocks. The same holds for a bucket's unmasked bits, so oversized buckets are
    repeatedly split on those bits until none exceeds ``bucket_rows``.
    """
    pending, masks, results = (
        distinct_df.withColumn("parent", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        # The masks depend on the radius and split depth, not on the data volume.
        child_mask_map = F.map_from_arrays(
            F.lit(masks), F.lit([_refine_mask(m, radius) for m in masks])
        )
        child_masks = child_mask_map.cast("map<long, array<long>>")[F.col("parent")]
        members = pending.select(
            "node", "fingerprint", F.explode(child_masks).alias("mask")
        )
        # Deduplicate, since different parents can produce the same mask.
        members = members.distinct() if results else members
        masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
        members = members.withColumn("bucket", F.xxhash64("mask", masked_bits))
        oversized = store(
            members.groupBy("bucket").count().where(F.col("count") > bucket_rows)
        )
        if oversized.isEmpty():
            results.append(members)
            break
        with_counts = store(salted_join(members, oversized, "bucket", "left"))
        results.append(with_counts.where(F.isnull("count")).drop("count"))
        pending = with_counts.where(F.isnotnull("count")).withColumnRenamed(
            "mask", "parent"
        )
        masks = [row.parent for row in pending.select("parent").distinct().collect()]
    return reduce(DataFrame.unionByName, results)


def _unmasked_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _refine_mask(mask: int, radius: int) -> list[int]:
    blocks = np.array_split(np.array(_unmasked_bits(mask), np.int64), radius + 1)
    return [mask | int(np.bitwise_or.reduce(1 << block)) for block in blocks]


def _link_buckets(batch: pa.RecordBatch, _: np.ndarray, radius: int) -> Columns:
    """Return edges connecting the nodes in each bucket that are within ``radius`` bits.

    XXH64 is injective on longs, so rows with the same bucket and mask differ only in unmasked bits.
    """
    masks, pairs = batch["mask"].to_numpy(), []
    for mask in np.unique(masks).tolist():
        rows = batch.filter(masks == mask)
        nodes, fingerprints, buckets = (
            rows[c].to_numpy() for c in ("node", "fingerprint", "bucket")
        )
        ends = np.searchsorted(buckets, buckets, "right")
        pairs.append(
            nodes[
                np.stack(
                    find_close_pairs(fingerprints, ends, _unmasked_bits(mask), radius)
                )
            ]
        )
    return to_star_edges(*np.concatenate(pairs, axis=1))
