"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so sequences are planned from a histogram of chunk
lengths. The histogram has at most ``capacity`` rows regardless of corpus size, any chunk can be
combined with any other, and the plan does not depend on how the corpus is partitioned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.arrays import lengths_to_offsets, pack, concat_ranges
from featurekit.llm.frames import Columns, map_texts, store, prepare_documents
from featurekit.llm.tokens import ID_TYPE, TextEncoder
from featurekit.operators.ordering import with_row_numbers
from featurekit.sources.literals import create_literal_df

SEQUENCE_CAPACITY = 2048

_SLOT_SCHEMA = "slot_length long, first long, last long, per_sequence long, sequence long, place long"


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns one row per ``doc_id`` and ``piece`` (the zero-based chunk index), with the chunk's token
    offset in the document as ``start``, its ``length``, and its ``ids`` as little-endian 32-bit
    integers. Every chunk after a document's first is full. A NULL or empty text yields a single
    chunk containing ``eos_id``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def chunk_block(block: pa.RecordBatch) -> Columns:
        encoded = [encoder.encode(text) for text in block["text"].to_pylist()]
        sizes = np.array([len(ids) for ids in encoded])
        ids = np.insert(
            np.concatenate(encoded, dtype=ID_TYPE), np.cumsum(sizes), eos_id
        )
        counts = sizes // capacity + 1
        chunk_idx = concat_ranges(0, counts)
        first_length = np.repeat(sizes % capacity + 1, counts)
        start = np.where(chunk_idx, first_length + (chunk_idx - 1) * capacity, 0)
        length = np.where(chunk_idx, capacity, first_length)
        doc_ids = np.repeat(block["doc_id"].to_numpy(), counts)
        return doc_ids, chunk_idx, start, length, pack(ids, lengths_to_offsets(length))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(prepare_documents(docs), chunk_block, schema)


def assign_sequences(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row from ``chunk_documents`` a zero-based ``sequence_id`` and ``offset``.

    Other columns are passed through, so drop ``ids`` first if only the assignment is needed. Chunks
    of equal length fill their slots in ``doc_id`` and ``piece`` order.
    """
    chunks = chunks.drop("sequence_id", "offset")
    rows = store(chunks.select("length", "doc_id", "piece", F.struct("*").alias("row")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    # Safe to broadcast: the plan has only a few patterns per length, regardless of the chunk count.
    slots = F.broadcast(
        create_literal_df(
            chunks.sparkSession, _plan_slots(counts, capacity), _SLOT_SCHEMA
        )
    )
    join_condition = (F.col("length") == F.col("slot_length")) & F.col(
        "position"
    ).between(F.col("first"), F.col("last"))
    slot_idx = F.col("position") - F.col("first")
    per_sequence = F.col("per_sequence")
    return (
        with_row_numbers(rows, ["length"], ["doc_id", "piece"])
        .join(slots, join_condition)
        .select(
            "row.*",
            (F.col("sequence") + F.call_function("div", slot_idx, per_sequence)).alias(
                "sequence_id"
            ),
            (F.col("place") + slot_idx % per_sequence * F.col("length")).alias(
                "offset"
            ),
        )
    )


def build_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the chunk ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Greedily fill each bin as fully as possible, given chunk ``counts`` by length.

    Yields a packing pattern (chunk counts by length) and the number of bins that use it. An optimal
    pattern stays optimal until its chunks run out.
    """
    available = Counter(dict(sorted(counts.items())))
    while available:
        pattern = solve_subset_sum(available, capacity)
        num_bins = min(
            available[length] // per_bin for length, per_bin in pattern.items()
        )
        available -= {length: per_bin * num_bins for length, per_bin in pattern.items()}
        yield pattern, num_bins


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Select the chunks with the largest total length up to ``capacity``; ties favour longer chunks.

    Bit ``n`` of the ``sums`` bitset is set if a subset of the chunks considered so far sums to ``n``.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(available):
        history.append((length, sums))
        for _ in range(min(available[length], capacity // length)):
            previous_sums = sums
            sums = (sums | sums << length) & capacity_mask
            if sums == previous_sums:
                break
    selected, remaining = Counter(), sums.bit_length() - 1
    for length, shorter_sums in reversed(history):
        if length <= remaining:
            counts = range(min(available[length], remaining // length), -1, -1)
            selected[length] = next(
                n for n in counts if shorter_sums >> (remaining - n * length) & 1
            )
            remaining -= selected[length] * length
    return +selected


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield slots that map each length's chunk positions (``first`` to ``last``) to sequences."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, num_bins in plan_bins(counts, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            first = assigned_counts[length] + 1
            assigned_counts[length] += per_bin * num_bins
            yield length, first, assigned_counts[length], per_bin, sequence_id, offset
            offset += per_bin * length
        sequence_id += num_bins
