"""Remove exact and near-duplicate lines across a corpus.

Each line is normalised to its lower-case words. Two lines match if their normalised forms are
equal, or if they are MinHash candidates and their edit similarity meets the threshold. Only the
first occurrence in each connected component is kept. Every match is verified exactly, but candidate
generation can miss a pair, especially one with many edits spread across the whole line.

Lines are shuffled as hashes and positions. Exact duplicates are merged first, and text is fetched
only for lines that have a candidate match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.llm import arrays, minhash
from featurekit.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_components,
)
from featurekit.llm.edit_distance import may_be_similar, plainly_similar, similar
from featurekit.llm.frames import (
    Columns,
    bind,
    map_groups,
    map_texts,
    salted_join,
    store,
    stored_briefly,
    prepare_documents,
)

# When sizing tiles, a line counts as one extra line for each multiple of this many bytes.
_BYTES_PER_LOAD = 8192

# Shuffle overhead per line (excluding its text), and the minimum byte budget of a pass.
_ROW_BYTES, _SMALLEST_PASS = 32, 1 << 26


@dataclass(frozen=True)
class LineMatchConfig:
    """Line matching thresholds and the verification tile size, which does not affect results.

    ``radius`` is the maximum Hamming distance between 256-bit sketches; 92 requires lines to share
    a little over a quarter of their n-grams.
    """

    radius: int = 92
    similarity: float = 0.8
    tile_lines: int = 2048


def deduplicate_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each ``doc_id``.

    Lines are split on line feeds. The first occurrence is chosen by ``doc_id``, then line number.
    Lines without words are neither counted nor removed, and retained lines are unchanged. A NULL or
    empty text yields an empty string, as does a document that only repeats earlier lines. Columns
    in ``carry`` are passed through in the ``carried`` struct, which avoids joining the texts again.
    """
    passthrough = (
        [F.struct(*(f"`{name}`" for name in carry)).alias("carried")] if carry else []
    )
    documents = prepare_documents(docs, *passthrough)
    texts = documents.select("doc_id", "text")
    # Fingerprints are nearly as large as the texts, so release them as early as possible.
    with ExitStack() as stack:
        fingerprints = fingerprint_lines(texts, matching.similarity)
        distinct = stack.enter_context(
            stored_briefly(_distinct_lines(fingerprints), of_hashes=True)
        )
        lines = store(distinct.select("node", "first", "length"))
        signatures = distinct.select("node", "length", "fingerprint", "outline")
        memberships = minhash.find_candidate_clusters(
            signatures,
            matching.radius,
            matching.similarity,
            matching.tile_lines,
            stack.close,
        )
    node_clusters = memberships.groupBy("node").agg(
        F.collect_list("cluster").alias("clusters")
    )
    pass_bytes = max(_sum_column(lines, "length") // 2, _SMALLEST_PASS)
    with stored_briefly(
        _attach_text(lines.join(node_clusters, "node"), texts)
    ) as candidates:
        components = _verify_clusters(candidates, matching, pass_bytes)
    retained_lines = (
        lines.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(F.min("first").alias("first"))
        .groupBy("first.doc_id")
        .agg(F.collect_list("first.line_no").alias("kept"))
    )
    result_columns = F.inline(F.array(bind(F.split("text", "\n"), _build_dedup_result)))
    return documents.join(retained_lines, "doc_id", "left").select(
        "doc_id", result_columns, *documents.columns[2:]
    )


def fingerprint_lines(
    texts: DataFrame, similarity: float = LineMatchConfig.similarity
) -> DataFrame:
    """Compute the ``digest``, ``length`` and ``fingerprint`` of each line that contains words.

    Rows are keyed by ``doc_id`` and ``line_no``. The fingerprint holds the MinHash signatures used
    to find candidates at the given ``similarity``. Short lines also get a character sketch
    (``outline``) for filtering out false positives.
    """
    schema = "doc_id long, line_no int, digest long, length int, fingerprint binary, outline binary"
    return map_texts(texts, partial(_fingerprint_block, similarity=similarity), schema)


def _distinct_lines(fingerprints: DataFrame) -> DataFrame:
    """Assign each distinct line a ``node`` ID and record the position of its ``first`` occurrence."""
    return (
        fingerprints.groupBy("digest", "length", "fingerprint", "outline")
        .agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
        .drop("digest")
    )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.zeroifnull(F.sum(column))).first()[0]


def _build_dedup_result(parts: Column) -> Column:
    """Build a document's result struct, removing lines that have words and are not in ``kept``."""

    def build_result(word_lines: Column, removed: Column) -> Column:
        text = F.when(F.size(removed) > 0, _remove_lines(parts, removed)).otherwise(
            F.col("text")
        )
        n_lines, n_removed = (
            F.size(lines).cast("long") for lines in (word_lines, removed)
        )
        return F.struct(
            text.alias("text"), n_lines.alias("n_lines"), n_removed.alias("n_removed")
        )

    def remove_duplicates(word_lines: Column) -> Column:
        retained = F.coalesce("kept", F.array().cast("array<int>"))
        return bind(
            F.array_except(word_lines, retained), partial(build_result, word_lines)
        )

    line_numbers = F.sequence(F.lit(0), F.size(parts) - 1)
    return bind(
        F.filter(line_numbers, lambda i: _has_words(parts[i])), remove_duplicates
    )


def _has_words(line: Column) -> Column:
    """Check whether a line has words. Most start with a letter, which needs no decoding to detect."""
    return (
        line.between("a", "z")
        | line.between("A", "Z")
        | line.rlike(arrays.WORD_CHARACTER)
    )


def _remove_lines(parts: Column, removed: Column) -> Column:
    retained = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), removed)
    return F.concat_ws("\n", F.transform(retained, lambda i: parts[i]))


def _attach_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    candidates_by_doc = candidates.groupBy("first.doc_id").agg(
        F.collect_list(F.struct("node", "clusters", "first.line_no")).alias("wanted")
    )
    lines_with_text = bind(
        F.split("text", "\n"),
        lambda parts: F.transform(
            "wanted", lambda x: x.withField("text", parts[x["line_no"]])
        ),
    )
    candidate_lines = texts.join(candidates_by_doc, "doc_id").select(
        F.inline(lines_with_text)
    )
    return candidate_lines.withColumn(
        "bytes", F.octet_length("text").cast("long") + _ROW_BYTES
    )


def _verify_clusters(
    candidates: DataFrame, matching: LineMatchConfig, pass_bytes: int
) -> DataFrame:
    """Verify pairs within each candidate cluster and return the connected components of matches.

    A small cluster fits in one tile. A large cluster is randomly partitioned into tiles twice,
    which connects nearly all of a set of duplicates in linear time. Only the outliers left outside
    the cluster's largest component are then compared with all its lines, so no match is lost.

    Each text is stored once, regardless of how many tiles need it. Tiles are processed in passes of
    about ``pass_bytes``, and each pass releases its shuffle files before the next starts.
    """

    def count_tiles(name: str) -> Column:
        return F.ceil(F.sum("load") / matching.tile_lines).alias(name)

    def assign_tile(count_col: str, seed: Column | str = F.lit(0)) -> Column:
        return F.pmod(F.xxhash64("node", seed), F.col(count_col))

    def verify(tiled: DataFrame) -> DataFrame:
        keys = ["cluster", "row", "column"]
        num_passes = max(math.ceil(_sum_column(tiled, "bytes") / pass_bytes), 1)
        verify_fn = partial(_verify_tiles, matching=matching)
        pass_edges = []
        for pass_idx in range(num_passes):
            pass_df = tiled.where(
                F.pmod(F.xxhash64(*keys), F.lit(num_passes)) == pass_idx
            )
            if "text" not in pass_df.columns:
                pass_df = pass_df.join(candidates.select("node", "text"), "node")
            rows = pass_df.select(*keys, "group", "is_stray", "meets_twice", "text")
            pass_edges.append(store(map_groups(rows, keys, verify_fn, EDGE_SCHEMA)))
        return reduce(DataFrame.union, pass_edges)

    load = (1 + F.floor(F.col("bytes") / _BYTES_PER_LOAD)).alias("load")
    exploded = candidates.select(
        "node", "text", "bytes", load, F.explode("clusters").alias("cluster")
    )
    is_large = F.col("columns") > 1
    large_clusters = store(
        exploded.groupBy("cluster").agg(count_tiles("columns")).where(is_large)
    )
    has_large = not large_clusters.isEmpty()
    if has_large:
        with_tile_counts = exploded.join(large_clusters, "cluster", "left").fillna(
            {"columns": 1}
        )
    else:
        with_tile_counts = exploded.withColumn("columns", F.lit(1))
    tiled = with_tile_counts.withColumn(
        "row", F.explode(F.sequence(F.lit(0), is_large.cast("int")))
    )
    tile_cols = {
        "column": assign_tile("columns", "row"),
        "group": F.col("node"),
        "is_stray": F.lit(False),
    }
    components = connected_components(
        verify(tiled.withColumns(tile_cols | {"meets_twice": F.lit(False)}))
    )
    if not has_large:
        return components

    members = store(
        with_tile_counts.where(is_large)
        .drop("text")
        .join(components, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
    )
    group_loads = members.groupBy("cluster", "group").agg(F.sum("load").alias("load"))
    num_outlier_tiles = F.ceil((F.sum("load") - F.max("load")) / matching.tile_lines)
    mixed_clusters = group_loads.groupBy("cluster").agg(
        F.max_by("group", "load").alias("largest"), num_outlier_tiles.alias("rows")
    )
    mixed_clusters = store(mixed_clusters.where(F.col("rows") > 0))
    if mixed_clusters.isEmpty():
        return components
    is_outlier = F.col("group") != F.col("largest")
    members = salted_join(members, mixed_clusters, "cluster").withColumn(
        "meets_twice", is_outlier
    )

    def replicate(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        replicas = F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1))
        return df.select(
            "*",
            assign_tile(f"{hash_axis}s").alias(hash_axis),
            replicas.alias(replica_axis),
        )

    outliers = replicate(members.where(is_outlier), "row", "column")
    all_members = replicate(members, "column", "row").withColumn(
        "is_stray", F.lit(False)
    )
    edges = verify(
        outliers.withColumn("is_stray", F.lit(True)).unionByName(all_members)
    )
    return connected_components(edges.union(components))


def _normalise_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lower-case, space-terminated words, line byte offsets and per-text line offsets."""
    data, offsets = arrays.unpack_lines(pc.utf8_lower(texts))
    is_word = arrays.word_byte_mask(data)
    keep_mask = is_word.copy()
    keep_mask[1:] |= is_word[:-1]
    words = ((data - arrays.SPACE) * is_word + arrays.SPACE)[keep_mask]
    line_starts = np.concatenate([[0], np.flatnonzero(data == arrays.NEWLINE) + 1])
    line_offsets = line_starts - np.searchsorted(
        np.flatnonzero(~keep_mask), line_starts
    )
    return words, line_offsets, np.searchsorted(line_starts, offsets)


def _line_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the characters in each normalised line, excluding the trailing space."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return np.diff(offsets - np.searchsorted(continuations, offsets)) - 1


def _fingerprint_block(block: pa.RecordBatch, similarity: float) -> Columns:
    data, line_offsets, text_offsets = _normalise_lines(block["text"])
    nonempty_idx = np.flatnonzero(np.diff(line_offsets))
    offsets = np.append(line_offsets[nonempty_idx], len(data))
    lengths = _line_lengths(data, offsets)
    doc_idx = arrays.segment_ids(text_offsets)[nonempty_idx]
    return (
        block["doc_id"].to_numpy()[doc_idx],
        nonempty_idx - text_offsets[doc_idx],
        arrays.hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64),
        lengths,
        minhash.compute_signatures(data, offsets, lengths, similarity),
        minhash.short_line_char_sketches(data, offsets, lengths),
    )


def _verify_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, matching: LineMatchConfig
) -> Columns:
    """Return verified edges between groups.

    A tile with outliers (``is_stray``) only compares those against its other lines.
    """
    data, line_offsets, _ = _normalise_lines(batch["text"])
    lengths = _line_lengths(data, line_offsets)
    lines = arrays.pack(data, line_offsets)
    packed_signatures = minhash.compute_signatures(
        data, line_offsets, lengths, matching.similarity
    )
    signatures = minhash.Signatures(packed_signatures)
    # Represent each character by its last UTF-8 byte.
    symbols = data[np.roll(data, -1) & 0xC0 != 0x80]
    symbol_offsets = arrays.lengths_to_offsets(lengths + 1)
    group_ids, group_idx = np.unique(batch["group"].to_numpy(), return_inverse=True)
    roots, is_paired_twice = np.arange(len(group_ids)), batch["meets_twice"].to_numpy(
        False
    )

    def merge_matches(
        pairs: np.ndarray, predicate: Callable[[str, str, float], bool]
    ) -> np.ndarray:
        def is_similar(left: int, right: int) -> bool:
            a, b = (lines[row].as_py()[:-1].decode() for row in (left, right))
            return predicate(a, b, matching.similarity)

        return merge_components(
            roots, *_spanning_edges(pairs, roots[group_idx[pairs]], is_similar)
        )

    def drop_connected(pairs: np.ndarray) -> np.ndarray:
        return pairs[:, np.not_equal(*roots[group_idx[pairs]])]

    def filter_candidates(pairs: np.ndarray) -> np.ndarray:
        pairs = drop_connected(pairs)
        # A pair of outliers appears in both orders but only needs to be compared once.
        pairs = pairs[:, ~is_paired_twice[pairs[1]] | np.less(*group_idx[pairs])]
        distances = signatures.distances(*pairs, matching.radius)
        return np.vstack([pairs, distances])[:, distances <= matching.radius]

    # The first block has one pair per line and connects most duplicates before more are generated.
    blocks = map(
        filter_candidates, _tile_pairs(batch["is_stray"].to_numpy(False), offsets)
    )
    for block in chain(islice(blocks, 1), arrays.coalesce_blocks(blocks)):
        roots = merge_matches(
            block[:2, block[2] <= minhash.CLOSE_MATCH_RATIO * matching.radius],
            plainly_similar,
        )
        pairs = drop_connected(block[:2])
        may_match = may_be_similar(
            symbols, symbol_offsets[pairs], lengths[pairs], matching.similarity
        )
        roots = merge_matches(pairs[:, may_match], similar)
    is_merged = group_ids != group_ids[roots]
    return group_ids[is_merged], group_ids[roots[is_merged]]


def _tile_pairs(is_stray: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    tile_ids = arrays.segment_ids(offsets)
    order = np.lexsort([~is_stray, tile_ids])
    ends = offsets[tile_ids + 1]
    outlier_counts = np.bincount(tile_ids[is_stray], minlength=len(offsets))[tile_ids]
    starts = np.where(is_stray[order], offsets[tile_ids] + outlier_counts, ends)
    starts = np.where(outlier_counts > 0, starts, np.arange(len(tile_ids)) + 1)
    return (order[np.stack(pairs)] for pairs in arrays.iter_pair_blocks(starts, ends))


def _spanning_edges(
    pairs: np.ndarray, groups: np.ndarray, is_similar: Callable[[int, int], bool]
) -> np.ndarray:
    """Build a spanning forest of the matches using union-find.

    Pairs that are already connected are skipped, so each duplicate costs one comparison.
    """
    parent: dict[int, int] = {}

    def find_root(group: int) -> int:
        while (parent_group := parent.get(group, group)) != group:
            parent[group] = parent.get(parent_group, parent_group)
            group = parent_group
        return group

    for left, right, *pair_groups in zip(*pairs.tolist(), *groups.tolist()):
        left_root, right_root = map(find_root, pair_groups)
        if left_root != right_root and is_similar(left, right):
            parent[right_root] = left_root
    return np.array([list(parent), list(parent.values())], np.int64)
