"""Deduplicate long substrings using suffix arrays and longest common prefixes (LCP).

Column-wise suffix array construction suits many short strings, and no single task can sort a whole
corpus. Documents are therefore split into short, overlapping segments, which are partitioned so
that identical substrings are co-located:

1. The anchor (minimizer) of a window of ``min_bytes`` is the minimum hash of its substrings of a
   third that length. It depends only on the window, so identical windows have the same anchor.
2. Consecutive windows with the same anchor form a segment. If the anchor occurs nowhere else, they
   cannot be duplicates, and their text is not needed.
3. Among identical segments only the earliest can contain a first occurrence, so segments are
   deduplicated before the shuffle. Those whose anchor is still skewed are split again using
   longer substrings.
4. Each task sorts the suffixes of its segments. In a run with an LCP of at least ``min_bytes``,
   the earliest suffix is a first occurrence and the others are duplicates.

Hashes are only used for partitioning. All matching is done on bytes, so the result is exact.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.llm import arrays
from featurekit.llm.bwt import sort_suffixes
from featurekit.llm.frames import (
    Columns,
    bind,
    map_groups,
    map_texts,
    open_uri,
    qualify_path,
    salted_join,
    store,
    stored_briefly,
    prepare_documents,
)
from featurekit.sources.scratch import create_scratch_dir

_SHORTEST_ANCHOR, _WINDOWS_PER_STEP = 8, 1 << 15
_SEGMENT_SCHEMA = "anchor long, recurs boolean, doc_id long, start int, windows int"


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, crowd: int = 2000
) -> DataFrame:
    """Return the UTF-8 size ``n_bytes``, removed ``spans`` and ``kept`` bytes of each ``doc_id``.

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier: in a
    smaller ``doc_id``, or at a lower offset in the same document, overlaps included. Matches never
    cross document boundaries. Spans are maximal, have a ``start`` and an exclusive ``end``, and may
    split a multi-byte character. Nothing is removed from NULL, empty or short texts. ``crowd`` is
    the skew threshold: it limits how many segments of one anchor are sorted together, and does not
    affect the result.
    """
    if min_bytes < _SHORTEST_ANCHOR:
        raise ValueError(f"min_bytes must be at least {_SHORTEST_ANCHOR}")
    texts = prepare_documents(docs).withColumn("text", F.col("text").cast("binary"))
    with stored_briefly(
        _segment_by_anchors(texts.withColumn("start", F.lit(0)), min_bytes, 1)
    ) as segments:
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("uses")
        )
        candidates = store(
            salted_join(
                segments,
                store(anchor_counts.where(F.col("uses") > 1)),
                "anchor",
                "left_semi",
            )
            .groupBy("doc_id")
            .agg(
                F.collect_list(F.struct("anchor", "recurs", "start", "windows")).alias(
                    "suspect"
                )
            )
        )
    first_occurrences = store(
        _find_first_occurrences(
            _attach_text(candidates, texts, min_bytes), min_bytes, crowd
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows")).alias("fresh"))
    )
    annotated = texts.join(candidates, "doc_id", "left").join(
        first_occurrences, "doc_id", "left"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_texts(
        annotated, partial(_remove_duplicate_spans, min_bytes=min_bytes), schema
    )


def _attach_text(candidates: DataFrame, texts: DataFrame, min_bytes: int) -> DataFrame:
    def add_text_field(segment: Column, text: Column) -> Column:
        segment_text = F.substring(
            text, segment["start"] + 1, segment["windows"] + min_bytes - 1
        )
        return segment.withField("text", segment_text)

    segments = bind(
        F.col("text"),
        lambda text: F.transform(
            "suspect", lambda segment: add_text_field(segment, text)
        ),
    )
    return texts.join(candidates, "doc_id").select("doc_id", F.inline(segments))


def _find_first_occurrences(
    segments: DataFrame, min_bytes: int, crowd: int
) -> DataFrame:
    """Return the runs of windows with no earlier occurrence, as ``(doc_id, start, windows)``."""
    spark, segment_dfs = segments.sparkSession, []
    for anchor_thirds in (1, 2, 3):
        # Materialise first, so the full-text shuffle is released before the segment shuffle starts.
        with stored_briefly(segments) as stored_segments:
            distinct = store(
                stored_segments.groupBy("anchor", "recurs", "text")
                .agg(F.min(F.struct("doc_id", "start")).alias("first"))
                .select("anchor", "recurs", "text", "first.*")
            )
        skewed_anchors = store(
            distinct.groupBy("anchor").count().where(F.col("count") > crowd)
        )
        # An anchor as long as the window identifies a single string, so it cannot be skewed.
        if anchor_thirds == 3 or skewed_anchors.isEmpty():
            segment_dfs.append(distinct)
            break
        with_counts = salted_join(distinct, skewed_anchors, "anchor", "left")
        segment_dfs.append(with_counts.where(F.isnull("count")).drop("count"))
        segments = _segment_by_anchors(
            with_counts.where(F.isnotnull("count")), min_bytes, anchor_thirds + 1
        )
    folder = qualify_path(spark, create_scratch_dir(spark, "suffixes"))
    find_first_seen = partial(_first_seen_windows, min_bytes=min_bytes, folder=folder)
    schema = "doc_id long, start int, windows int"
    return map_groups(
        reduce(DataFrame.unionByName, segment_dfs), ["anchor"], find_first_seen, schema
    )


def _segment_by_anchors(
    texts: DataFrame, min_bytes: int, anchor_thirds: int
) -> DataFrame:
    """Split texts into segments, using anchors that span ``anchor_thirds / 3`` of a window.

    The first pass (``anchor_thirds == 1``) omits the segment text.
    """
    anchor_bytes = max(min_bytes * anchor_thirds // 3, _SHORTEST_ANCHOR)
    include_text = anchor_thirds > 1

    def segment_block(block: pa.RecordBatch) -> Columns:
        data, offsets = arrays.unpack(block["text"])
        chunk_starts = range(0, len(data) - min_bytes + 1, _WINDOWS_PER_STEP)
        segments = [
            _find_segments(data, offsets, chunk_start, min_bytes, anchor_bytes)
            for chunk_start in chunk_starts
        ]
        if not segments:
            return []
        anchor, recurs, text_idx, start, windows = map(np.concatenate, zip(*segments))
        start_in_doc = block["start"].to_numpy()[text_idx] + start - offsets[text_idx]
        columns = [
            anchor,
            recurs,
            block["doc_id"].to_numpy()[text_idx],
            start_in_doc,
            windows,
        ]
        if include_text:
            sizes = windows + min_bytes - 1
            columns.append(
                arrays.pack(
                    data[arrays.concat_ranges(start, sizes)],
                    arrays.lengths_to_offsets(sizes),
                )
            )
        return columns

    return map_texts(
        texts, segment_block, _SEGMENT_SCHEMA + ", text binary" * include_text
    )


def _find_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    min_bytes: int,
    anchor_bytes: int,
) -> tuple[np.ndarray, ...]:
    """Segment one chunk of windows. ``recurs`` flags segments that contain their anchor twice."""
    chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + min_bytes - 1]
    hashes_per_window = min_bytes - anchor_bytes + 1
    hashes = arrays.sliding_uint64(chunk)[: len(chunk) - 7]
    hashes = arrays.mix64(
        _sliding_reduce(hashes, 8, anchor_bytes, lambda a, b: arrays.mix64(a) + b)
    )
    anchors = _sliding_reduce(hashes, 1, hashes_per_window, np.minimum)

    start_limits = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[
        np.clip(np.append(offsets, start_limits) - chunk_start, 0, len(anchors))
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    # Periodic text keeps the same anchor indefinitely, so split it to bound the segment length.
    extra_splits = (np.diff(boundaries) - 1) // hashes_per_window
    is_boundary[
        np.repeat(boundaries[:-1], extra_splits)
        + hashes_per_window * arrays.concat_ranges(1, extra_splits)
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    recurring_positions = np.flatnonzero(
        (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
    )
    recurs = np.diff(np.searchsorted(recurring_positions, boundaries)) > 0
    start = chunk_start + boundaries[:-1]
    text_idx = np.searchsorted(offsets, start, "right") - 1
    columns = (
        anchors[boundaries[:-1]].view(np.int64),
        recurs,
        text_idx,
        start,
        np.diff(boundaries),
    )
    return tuple(column[start < start_limits[text_idx]] for column in columns)


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine: np.ufunc
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _first_seen_windows(
    batch: pa.RecordBatch, groups: np.ndarray, min_bytes: int, folder: str
) -> Columns:
    data, offsets = arrays.unpack(batch["text"])
    sizes = np.diff(offsets)
    doc_ids = batch["doc_id"].to_numpy()
    starts = batch["start"].to_numpy()

    def to_doc_offsets(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_idx = np.searchsorted(offsets, positions, "right") - 1
        return (
            doc_ids[segment_idx],
            starts[segment_idx] + positions - offsets[segment_idx],
        )

    # As in step 2, skip anchors that have only a single occurrence left after deduplication.
    is_candidate = np.repeat(np.diff(groups) > 1, np.diff(groups)) | batch[
        "recurs"
    ].to_numpy(False)
    source_positions = arrays.concat_ranges(
        offsets[:-1][is_candidate], sizes[is_candidate]
    )
    suffixes = sort_suffixes(
        data[source_positions],
        arrays.lengths_to_offsets(sizes[is_candidate]),
        *open_uri(folder),
    )
    lcp_run_starts, run_ends = arrays.find_runs(suffixes.common_prefixes >= min_bytes)
    positions = source_positions[
        suffixes.starts[
            arrays.concat_ranges(lcp_run_starts - 1, run_ends - lcp_run_starts + 1)
        ]
    ]
    run_offsets = arrays.lengths_to_offsets(run_ends - lcp_run_starts + 1)
    sorted_positions = positions[
        np.lexsort([*to_doc_offsets(positions)[::-1], arrays.segment_ids(run_offsets)])
    ]

    is_first_seen = np.zeros(len(data), bool)
    is_first_seen[arrays.concat_ranges(offsets[:-1], sizes - min_bytes + 1)] = True
    is_first_seen[np.delete(sorted_positions, run_offsets[:-1])] = False
    run_starts, run_ends = arrays.find_runs(is_first_seen)
    return *to_doc_offsets(run_starts), run_ends - run_starts


def _remove_duplicate_spans(block: pa.RecordBatch, min_bytes: int) -> Columns:
    data, offsets = arrays.unpack(block["text"])
    is_duplicate = np.zeros(len(data), bool)
    for name, flag in (("suspect", True), ("fresh", False)):
        window_runs = block[name].flatten()
        text_idx = block[name].value_parent_indices().to_numpy()
        starts = offsets[text_idx] + window_runs.field("start").to_numpy()
        is_duplicate[
            arrays.concat_ranges(starts, window_runs.field("windows").to_numpy())
        ] = flag
    starts, ends = arrays.find_runs(is_duplicate)
    ends = ends + min_bytes - 1
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    merge_idx = np.flatnonzero(
        (starts[1:] <= ends[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    starts = np.delete(starts, merge_idx + 1)
    ends = np.delete(ends, merge_idx)
    doc_starts = offsets[np.delete(text_idx, merge_idx)]

    keep_mask = np.ones(len(data), bool)
    keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
    span_offsets = np.searchsorted(starts, offsets)
    deduplicated = arrays.pack(
        data[keep_mask],
        offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    )
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return (
        block["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(span_offsets, spans),
        deduplicated,
    )
