import random
import re
from collections import Counter, defaultdict
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurekit.llm import arrays, frames, line_dedup, minhash
from featurekit.llm.edit_distance import (
    edit_distance,
    may_be_similar,
    char_sketches_may_be_similar,
    similar,
)
from featurekit.llm.frames import store, prepare_documents
from featurekit.llm.line_dedup import (
    LineMatchConfig,
    deduplicate_lines,
    fingerprint_lines,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_text,
    reference_connected_components,
    replace_word,
)


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def collect_deduplicated_texts(spark, rows, **matching):
    result = deduplicate_lines(
        create_documents_df(spark, rows), LineMatchConfig(**matching)
    )
    return {row.doc_id: row.text for row in result.collect()}


@given(
    st.text("abé", max_size=60),
    st.text("abé", max_size=20),
    st.integers(0, 60),
    st.data(),
)
@settings(deadline=None, database=None, max_examples=300)
def test_edit_similarity_is_exact(a, insertion, pos, data):
    b = (
        insertion[:2]
        + a[:pos]
        + insertion
        + a[pos + data.draw(st.integers(0, 30)) :]
        + insertion[-1:]
    )
    distance = reference_edit_distance(a, b)
    assert edit_distance(a, b) == distance
    assert similar(a, b, 0.75) == (4 * distance <= max(len(a), len(b)))


def test_bounded_edit_distance_is_exact_up_to_limit():
    rng = random.Random(0)
    for seed in range(150):
        line = edited = generate_text(seed, rng.choice([1, 12, 30, 60]))
        for _ in range(rng.choice([1, 3, 20])):
            pos, num_inserted, num_deleted = (
                rng.randint(0, upper) for upper in (len(edited), 9, 9)
            )
            edited = edited[:pos] + "é" * num_inserted + edited[pos + num_deleted :]
        distance = reference_edit_distance(line, edited)
        for limit in (0, distance // 2, distance - 1, distance, distance + 1, 1000):
            assert min(edit_distance(line, edited, limit), limit + 1) == min(
                distance, limit + 1
            )


def test_lsh_band_passes_do_not_rescan_lines(spark, monkeypatch):
    original_map_batches = minhash.map_batches
    reads_fingerprints = []

    def spy_map_batches(df, work, schema):
        reads_fingerprints.append("fingerprint" in df.columns)
        return original_map_batches(df, work, schema)

    monkeypatch.setattr(minhash, "map_batches", spy_map_batches)
    monkeypatch.setattr(minhash, "_LINES_PER_PASS", 15)
    originals = {n: generate_text(n, 5 + 3 * n) for n in range(20)}
    edited = {100 + n: f"{line}x" for n, line in originals.items()}
    assert collect_deduplicated_texts(
        spark, originals | edited
    ) == originals | dict.fromkeys(edited, "")
    assert reads_fingerprints == [True, False, False, False]


def test_similarity_prefilter_has_no_false_negatives():
    rng, pairs = random.Random(0), []
    for seed in range(1500):
        line = edited = generate_text(seed, rng.choice([1, 4, 10, 20, 60, 200]))
        for _ in range(num_edits := rng.choice([1, 2, 8])):
            pos = rng.randint(0, len(edited))
            size = rng.randint(0, len(line) // 3 // num_edits)
            num_inserted, num_deleted = rng.choice([(size, 0), (0, size), (size, size)])
            edited = edited[:pos] + "x" * num_inserted + edited[pos + num_deleted :]
        pairs.append((line, edited))
    lengths = np.array([[len(text) for text in pair] for pair in pairs])
    starts = lengths.cumsum().reshape(-1, 2) - lengths
    symbols = np.frombuffer("".join(map("".join, pairs)).encode("latin-1"), np.uint8)
    is_candidate = may_be_similar(symbols, starts.T, lengths.T, 0.8)
    is_similar = np.array([similar(*pair, 0.8) for pair in pairs])
    assert is_candidate[is_similar].all() and is_candidate[~is_similar].mean() < 0.6


def test_similarity_prefilter_rejects_long_unrelated_lines():
    lines = [generate_text(seed, 400)[:1000] for seed in range(400)]
    symbols = np.frombuffer("".join(lines).encode("latin-1"), np.uint8)
    starts = 1000 * np.arange(400).reshape(2, -1)
    assert not may_be_similar(symbols, starts, np.full_like(starts, 1000), 0.8).any()


def test_char_sketches_keep_pairs_with_max_allowed_edits():
    rng, lines = random.Random(0), []
    for length in [*range(5, 193)] * 3:
        line = edited = generate_text(len(lines), 80)[:length]
        for _ in range(length // 5):
            pos = rng.randrange(len(edited))
            edited = edited[:pos] + rng.choice(["", "x", "é"]) + edited[pos + 1 :]
        lines += rng.sample([line, edited], 2)
    data, offsets = arrays.unpack(pa.array([f"{line} " for line in lines]))
    lengths = np.array([len(line) for line in lines])
    packed, _ = arrays.unpack(minhash.short_line_char_sketches(data, offsets, lengths))
    left_sketches, right_sketches = (
        packed.view("<u8").reshape(-1, 2, 3, 2).swapaxes(0, 1)
    )
    assert char_sketches_may_be_similar(
        left_sketches, right_sketches, lengths.reshape(-1, 2).T, 0.8
    ).all()


def test_text_is_not_fetched_for_short_false_positive_candidates(spark, monkeypatch):
    original_write_parquet = frames.write_parquet
    fetched_counts = []

    def spy_write_parquet(df, path):
        written_df = original_write_parquet(df, path)
        if "text" in df.columns:
            fetched_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(frames, "write_parquet", spy_write_parquet)
    rng = random.Random(0)
    words = generate_text(0, 60).split()
    rows = {n: " ".join(rng.sample(words, 8)) for n in range(3000)}
    duplicates = {3000 + n: f"{rows[n]}x" for n in range(20)}
    assert collect_deduplicated_texts(spark, rows | duplicates) == rows | dict.fromkeys(
        duplicates, ""
    )
    assert 40 <= sum(fetched_counts) < 1000


def test_false_positive_candidates_do_not_merge_corpus_into_one_cluster(spark):
    rng = random.Random(0)
    words = generate_text(0, 60).split()
    rows = {n: " ".join(rng.sample(words, 8)) for n in range(3000)}
    fingerprints_df = fingerprint_lines(
        prepare_documents(create_documents_df(spark, rows))
    )
    lines_df = store(
        fingerprints_df.selectExpr("doc_id AS node", "length", "fingerprint")
    )
    clusters_by_node = defaultdict(set)
    for node, cluster in minhash.find_candidate_clusters(
        lines_df, 92, 0.8, 2048
    ).collect():
        clusters_by_node[node].add(cluster)
    assert (
        len(clusters_by_node) > 2500
        and max(Counter(chain(*clusters_by_node.values())).values()) < 500
    )

    table = lines_df.orderBy("node").toArrow()
    signatures = minhash.Signatures(table["fingerprint"].combine_chunks())
    pairs = np.stack(np.triu_indices(len(rows), 1))
    lengths = table["length"].to_numpy()[pairs]
    pairs = pairs[:, 5 * lengths.min(axis=0) >= 4 * lengths.max(axis=0)]
    candidates = pairs[:, signatures.distances(*pairs, 92) <= 92].T.tolist()
    assert candidates and all(
        clusters_by_node[a] & clusters_by_node[b] for a, b in candidates
    )


def test_fingerprints_and_texts_are_written_once_across_verification_passes(
    spark, monkeypatch
):
    original_write_parquet = frames.write_parquet
    writes_by_column = Counter()

    def spy_write_parquet(df, path):
        writes_by_column.update(df.columns)
        return original_write_parquet(df, path)

    monkeypatch.setattr(frames, "write_parquet", spy_write_parquet)
    monkeypatch.setattr(line_dedup, "_SMALLEST_PASS", 1, raising=False)
    originals = {n: generate_text(n, 40) for n in range(20)}
    edited = {100 + n: f"{line}x" for n, line in originals.items()}
    assert collect_deduplicated_texts(
        spark, originals | edited
    ) == originals | dict.fromkeys(edited, "")
    assert writes_by_column["fingerprint"] == writes_by_column["text"] == 1


def test_spark_and_python_agree_on_word_characters(spark):
    code_points = np.setdiff1d(
        np.arange(0x110000), [arrays.NEWLINE, *range(0xD800, 0xE000)]
    )
    texts = pa.array(map(chr, code_points), pa.string())
    _, offsets, _ = line_dedup._normalise_lines(texts)
    df = spark.createDataFrame(pa.table({"code": code_points, "text": texts}))
    non_word_code_points = df.where(~line_dedup._has_words(df.text)).toArrow()["code"]
    assert (
        sorted(non_word_code_points.to_pylist())
        == code_points[np.diff(offsets) == 0].tolist()
    )


def test_keeps_first_occurrence_unchanged(spark):
    rows = {
        7: "all rights  RESERVED\n\n---\nSomething else.\nsomething else",
        3: "Welcome!\r\nAll rights reserved.\n\n---",
        9: "“Welcome”",
    }
    assert sorted(deduplicate_lines(create_documents_df(spark, rows)).collect()) == [
        (3, rows[3], 2, 0),
        (7, "\n---\nSomething else.", 3, 2),
        (9, "", 1, 1),
    ]


@pytest.mark.parametrize("tile_lines", [2048, 6])
def test_matches_brute_force_regardless_of_tile_size(spark, cluster_plans, tile_lines):
    rng = random.Random(0)
    lines = [generate_text(seed, 30) for seed in range(4)]
    while len(lines) < 120:
        words = rng.choice(lines).split(" ")
        if rng.random() < 0.15:
            rng.shuffle(words)
        lines.append(
            replace_word(
                " ".join(words), rng.randrange(30), generate_text(len(lines), 1)
            )
        )
    rows = {n: "\n".join(rng.choices(lines, k=5)) for n in range(40)}
    fingerprint_rows = fingerprint_lines(
        prepare_documents(create_documents_df(spark, rows))
    ).collect()
    line_texts = {
        (row.doc_id, row.line_no): rows[row.doc_id].split("\n")[row.line_no]
        for row in fingerprint_rows
    }
    pairs = list(combinations(line_texts, 2))
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * edit_distance(line_texts[a], line_texts[b])
        <= max(len(line_texts[a]), len(line_texts[b]))
    ]
    retained_keys = sorted(
        set(reference_connected_components(line_texts, edges).values())
    )
    assert (
        len(line_texts) == 200
        and len(edges) < len(pairs)
        and len(retained_keys) < len(set(line_texts.values())) / 2
    )
    expected = {
        n: "\n".join(line_texts[key] for key in retained_keys if key[0] == n)
        for n in rows
    }
    assert collect_deduplicated_texts(spark, rows, tile_lines=tile_lines) == expected


def test_removes_most_single_word_edits_and_keeps_reordered_lines(spark):
    originals = {n: generate_text(n, 40) for n in range(200)}
    edited = {1000 + n: replace_word(line, n % 40) for n, line in originals.items()}
    reordered = {
        2000 + n: " ".join(line.split()[::-1]) for n, line in originals.items()
    }
    retained_ids = {
        n
        for n, text in collect_deduplicated_texts(
            spark, originals | edited | reordered
        ).items()
        if text
    }
    assert retained_ids >= {*originals, *reordered}
    assert len(retained_ids & edited.keys()) <= 30


def test_removes_most_short_duplicates_with_one_typo(spark):
    originals = {n: generate_text(n, 12) for n in range(200)}
    mistyped = {1000 + n: f"{line[:30]}x{line[31:]}" for n, line in originals.items()}
    retained_ids = {
        n
        for n, text in collect_deduplicated_texts(spark, originals | mistyped).items()
        if text
    }
    assert (
        retained_ids >= originals.keys() and len(retained_ids & mistyped.keys()) < 100
    )


def test_recall_is_at_least_90_percent_across_word_counts(spark):
    rows, duplicates_by_word_count = {}, {}
    for word_count in (4, 6, 10, 15, 25):
        for n in range(1000 * word_count, 1000 * word_count + 600, 2):
            line = generate_text(n, word_count)
            edited = replace_word(line, n // 2 % word_count, generate_text(n + 1, 1))
            rows |= {n: line, n + 1: edited}
            if 5 * edit_distance(line, edited) <= max(len(line), len(edited)):
                duplicates_by_word_count.setdefault(word_count, set()).add(n + 1)
    removed_ids = {
        n for n, text in collect_deduplicated_texts(spark, rows).items() if not text
    }
    assert len(duplicates_by_word_count) == 5 and removed_ids <= set().union(
        *duplicates_by_word_count.values()
    )
    for expected in duplicates_by_word_count.values():
        assert len(removed_ids & expected) >= 0.9 * len(expected)


def test_detects_single_character_insertion_across_line_lengths(spark):
    lengths = [*range(10, 260), 767, 768, 769, 3071, 3072, 3073]
    originals = {
        n: re.sub("[äé]", "y", generate_text(n, n))[: n - 1] + "z" for n in lengths
    }
    edited = {10_000 + n: f"{line[:5]}x{line[5:]}" for n, line in originals.items()}
    assert collect_deduplicated_texts(
        spark, originals | edited
    ) == originals | dict.fromkeys(edited, "")


def test_removes_only_duplicates_from_edge_case_inputs(spark):
    assert collect_deduplicated_texts(spark, EDGE_CASE_ROWS) == get_texts_by_id(
        EDGE_CASE_ROWS
    ) | {7: ""}
    assert collect_deduplicated_texts(spark, {1: None, 2: "\n"}) == {1: "", 2: "\n"}
    assert collect_deduplicated_texts(spark, []) == {}


def test_deduplicated_sample_has_no_duplicate_lines(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")

    def collect_normalised_lines(df):
        lines = (line for row in df.collect() for line in row.text.lower().split("\n"))
        return [
            tuple(words) for line in lines if (words := re.findall(r"[^\W_]+", line))
        ]

    before = set(collect_normalised_lines(docs_df))
    after = collect_normalised_lines(deduplicate_lines(docs_df))
    assert len(after) == len(set(after)) > 0.95 * len(before)
    assert set(after) < before
