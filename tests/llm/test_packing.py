import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featurekit.llm import packing, queries
from featurekit.llm.tokens import TextEncoder
from featurekit.sources.literals import create_literal_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.default_tokenizer())


def check_manifest(rows, texts, tokenizer):
    """Assert that chunks match the documents' token IDs and are packed without gaps.

    Return the number of sequences.
    """
    expected = set()
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        ends = sorted(range(len(token_ids), 0, -2048))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            crc = zlib.crc32(struct.pack(f"<{end - start}I", *token_ids[start:end]))
            expected.add((doc_id, chunk_index, start, end - start, crc))
    assert sorted(tuple(row)[:5] for row in rows) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= 2048 for length in sequence_lengths.values())
    return len(sequence_lengths)


def test_sample_packs_into_near_minimal_sequence_count(spark, sample_dir, tokenizer):
    rows = queries.packed_documents(spark, sample_dir).collect()
    texts = get_texts_by_id(
        queries.load(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert (
        check_manifest(rows, texts, tokenizer)
        <= sum(row.length for row in rows) // 2048 + 2
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
def test_packs_edge_case_inputs_without_losing_tokens(spark, tokenizer, rows):
    manifest_df = queries.packing_manifest(create_documents_df(spark, rows))
    check_manifest(manifest_df.collect(), get_texts_by_id(rows), tokenizer)


def test_sequences_contain_token_ids_of_their_chunks(spark):
    docs_df = create_documents_df(
        spark, {n: generate_text(n % 7, n % 7 * 4) for n in range(60)}
    )
    chunks_df = packing.chunk_documents(
        docs_df, queries.default_tokenizer(), capacity=32
    )
    assigned_df = packing.assign_sequences(chunks_df, capacity=32)
    sequences = {
        row.sequence_id: row for row in packing.build_sequences(assigned_df).collect()
    }
    for row in assigned_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = create_literal_df(
        spark, [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.assign_sequences(chunks_df, capacity=10)


def test_uses_fewer_bins_than_best_fit_decreasing():
    # Best fit puts 5 and 4 together and then needs a third bin.
    assert (
        sum(num_bins for _, num_bins in packing.plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10))
        == 2
    )


@given(st.lists(st.integers(1, 20), max_size=9))
@settings(deadline=None, database=None)
def test_each_bin_is_maximally_filled_from_remaining_chunks(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in packing.plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            subset_sums = {
                sum(c) for n in range(10) for c in combinations(remaining.elements(), n)
            }
            assert pattern <= remaining
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            remaining -= pattern
    assert not remaining


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_unicode_and_edge_cases(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    characters = map(chr, [*range(0x3100), *range(0xE000, 0x20000, 37)])
    texts = [f"a{c}'s 1{c}1 .{c}.\n\n{c}  {c}" for c in characters]
    for text in [*texts, "", "a  <|endoftext|> b", " " * 100_000 + "x"]:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
