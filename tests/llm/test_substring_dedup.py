import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from featurekit.llm import arrays, queries
from featurekit.llm.bwt import sort_suffixes
from featurekit.llm.substring_dedup import deduplicate_substrings
from tests.compare import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_text,
)


def reference_substring_dedup(texts, size):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - size + 1):
            if data[pos : pos + size] in seen:
                duplicate_mask[pos : pos + size] = b"\1" * size
            seen.add(data[pos : pos + size])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], retained_bytes


def assert_matches_reference(spark, rows, size=100, **options):
    actual = sorted(
        deduplicate_substrings(
            create_documents_df(spark, rows), size, **options
        ).collect()
    )
    assert actual == list(reference_substring_dedup(get_texts_by_id(rows), size))


def assert_sorted(strings, folder, block_rows):
    data, offsets = arrays.unpack(pa.array(strings, pa.binary()))
    suffix_array = sort_suffixes(
        data, offsets, fs.LocalFileSystem(), str(folder), block_rows
    )
    suffixes = sorted(
        (s[pos:], start + pos)
        for s, start in zip(strings, offsets)
        for pos in range(len(s))
    )
    texts = [text for text, _ in suffixes]
    assert suffix_array.starts.tolist() == [start for _, start in suffixes]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    assert suffix_array.common_prefixes.tolist() == lcp_lengths
    assert not list(folder.iterdir())


@given(
    st.lists(st.text("ab\0é", max_size=9).map(str.encode), max_size=7),
    st.integers(1, 40),
)
@settings(deadline=None, database=None)
def test_column_wise_construction_sorts_all_suffixes(
    tmp_path_factory, strings, block_rows
):
    assert_sorted(strings, tmp_path_factory.mktemp("passes"), block_rows)


def test_common_prefix_lengths_can_exceed_255(tmp_path):
    assert_sorted([b"ab" * 150, b"b" + b"ab" * 140], tmp_path, 200)


def test_sample_matches_sliding_window_reference(spark, sample_dir):
    texts = get_texts_by_id(
        queries.load(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_dedup(texts, 100)
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
def test_edge_case_inputs_match_reference(spark, rows):
    assert_matches_reference(spark, rows)


def test_duplicate_span_boundaries_match_reference(spark):
    passage = generate_text(1, 90).encode("ascii", "ignore").decode()
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"<{passage[:100]}>",
        passage[200:300] + passage[50:150],
        passage[:60],
        passage[60:120],
        f"ä{passage[:150]}",
        f"Ĥ{passage[:150]}",
        "ab" * 51,
        "c" * 101,
    ]
    assert_matches_reference(spark, list(enumerate(texts)))


def test_splitting_skewed_anchors_preserves_matches(spark, cluster_plans):
    rng = random.Random(0)
    phrases = [generate_text(n, n) for n in range(1, 8)]
    rows = [
        (n, " ".join(rng.choices(phrases, k=rng.randint(1, 6)))) for n in range(200)
    ]
    assert_matches_reference(spark, rows, size=45, crowd=3)
