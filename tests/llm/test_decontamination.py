import numpy as np
import pytest

from featurekit.llm import queries
from featurekit.llm.decontamination import (
    HammingIndex,
    ItemMatchConfig,
    find_contamination,
    weighted_jaccard,
    window_fingerprints,
)
from featurekit.sources.literals import create_literal_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    replace_word,
)


def collect_matches(spark, rows, items, **matching):
    benchmark = create_literal_df(spark, items, "item_id long, text string")
    matches_df = find_contamination(
        create_documents_df(spark, rows), benchmark, ItemMatchConfig(**matching)
    )
    matches_by_pair = {(row.doc_id, row.item_id): row for row in matches_df.collect()}
    assert len(matches_by_pair) == matches_df.count()
    return matches_by_pair


@pytest.mark.parametrize("size", [5, 12, 224, 400])
def test_window_fingerprints_match_bitwise_majority(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    hashes[:260] |= np.uint64(0xFF00)
    windows = (hashes[start : start + size].tolist() for start in range(301 - size))
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in window) > size
        )
        for window in windows
    ]
    assert next(window_fingerprints(hashes, [size])).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 50, np.uint64).repeat(2)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    probes = rng.choice(indexed, 3000) ^ noise
    expected = set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )
    assert expected and HammingIndex(indexed, radius).search(probes) == expected


@pytest.mark.parametrize("index_bytes", [1 << 20, 10_000])
def test_find_contamination_matches_brute_force_search(spark, index_bytes):
    items = {
        n: generate_text(n, size)
        for n, size in enumerate([5, 9, *range(14, 130, 5), 300])
    }
    rows = {}
    for n, item in items.items():
        words = item.split()
        variants = (
            item.upper().replace(" ", ",\n"),
            replace_word(item, len(words) // 2),
            " ".join(words[len(words) // 14 :]),
            " ".join(words[: len(words) // 2]),
            " ".join(words[::-1]),
        )
        for variant_id, variant in enumerate(variants):
            prefix = generate_text(1000 + n, n % 3 * 9)
            suffix = generate_text(2000 + n, n % 2 * 9)
            rows[10 * n + variant_id] = f"{prefix} {variant} {suffix}"
    expected = {}
    for doc_id, text in rows.items():
        item, words = items[doc_id // 10].split(), text.lower().replace(",", "").split()
        starts = range(1 - len(item), len(words))
        windows = (words[max(start, 0) : start + len(item)] for start in starts)
        if (
            best_score := max(
                weighted_jaccard(item, window, {}, 5) for window in windows
            )
        ) >= 0.8:
            expected[doc_id, doc_id // 10] = best_score
    matches = collect_matches(spark, rows, items.items(), index_bytes=index_bytes)
    assert {doc_id % 10 for doc_id, _ in expected} == {0, 1, 2}
    full_matches = {
        pair: row.similarity for pair, row in matches.items() if row.is_whole
    }
    assert full_matches == pytest.approx(expected)
    assert matches[10, 1][3:] == (9, items[1], True)

    def get_10grams(text):
        words = text.lower().replace(",", "").split()
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    excerpt_matches = {
        (n, n // 10) for n in rows if get_10grams(rows[n]) & get_10grams(items[n // 10])
    }
    assert matches.keys() == excerpt_matches | full_matches.keys() > full_matches.keys()


def test_item_missing_middle_lines_matches_only_with_excerpts_enabled(spark):
    lines = [generate_text(1, 4), generate_text(2, 25), generate_text(3, 11)]
    rows = {1: f"{generate_text(4, 7)} {lines[0]}\n{lines[2]}"}
    items = [(1, "\n".join(lines))]
    assert collect_matches(spark, rows, items)[1, 1][2:] == (
        1.0,
        11,
        generate_text(3, 10),
        False,
    )
    assert not collect_matches(spark, rows, items, excerpt_words=None)


def test_shared_instruction_alone_does_not_match(spark):
    instruction = generate_text(0, 100)
    items = [(n, f"{instruction} {generate_text(n, 8)}") for n in range(1, 30)]
    rows = {1: f"{instruction} {generate_text(99, 8)}", 2: items[4][1]}
    assert collect_matches(spark, rows, items).keys() == {(2, 5)}
    assert collect_matches(spark, rows, items[:1]).keys() == {(1, 1), (2, 1)}


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(generate_text(8, 100_000).split()[-30:])
    items = [
        (1, generate_text(5, 40)),
        (1, generate_text(5, 40)),
        (2, suffix),
        (3, None),
        (4, "one"),
        (None, suffix),
    ]
    matches = collect_matches(spark, EDGE_CASE_ROWS, items)
    offsets = {pair: row.first_word for pair, row in matches.items()}
    assert offsets == {(5, 1): 0, (7, 1): 0, (8, 2): 99_970}
    assert not collect_matches(spark, [], items)
    assert not collect_matches(spark, EDGE_CASE_ROWS, [])


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    docs, items = (
        queries.load(spark, sample_dir, t).collect() for t in ("documents", "benchmark")
    )
    expected = {
        (d.doc_id, i.item_id)
        for d in docs
        for i in items
        if i.text.lower() in d.text.lower()
    }
    matches = queries.contaminated_documents(spark, sample_dir).collect()
    assert expected and {row[:2] for row in matches} == expected
