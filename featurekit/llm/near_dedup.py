"""Find near-duplicate documents using SimHash over word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.frames import (
    Columns,
    map_texts,
    salted_join,
    store,
    prepare_documents,
)
from featurekit.llm.hamming import cluster_fingerprints

# Matches Spark's xxhash64 seed so that fingerprints can be reproduced in SQL.
_SEED = 42

# Shingles per batch, limited so that the per-bit counts fit in 16 bits.
_VOTES_PER_STEP = 1 << 15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the ``fingerprint`` (a long) and near-duplicate ``component_id`` for each ``doc_id``.

    Documents match if their fingerprints differ in at most ``radius`` bits, and no match is missed.
    ``component_id`` is the smallest ID in the document's connected component, including its own.
    NULL and empty texts have fingerprint zero and are matched like any other text.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_fn = partial(_fingerprint_block, shingle_words=shingle_words)
    nodes = store(
        map_texts(
            prepare_documents(docs), fingerprint_fn, "node long, fingerprint long"
        )
    )
    return salted_join(
        nodes, cluster_fingerprints(nodes, radius), "fingerprint", "left"
    ).select(
        F.col("node").alias("doc_id"),
        "fingerprint",
        F.coalesce("component", "node").alias("component_id"),
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lower-cased. Repeated shingles count each time, and a text
    with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _fingerprint_block(block: pa.RecordBatch, shingle_words: int) -> Columns:
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    return block["doc_id"], [simhash(text, shingle_words) for text in texts]
