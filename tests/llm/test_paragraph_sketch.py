import pytest
import xxhash
from pyspark.sql import functions as F

from featurekit.llm.paragraph_sketch import (
    SKETCH_WIDTH,
    compare_fingerprints,
    compare_versions,
)
from featurekit.sources.literals import create_literal_df
from tests.llm.made_up import EDGE_CASE_ROWS


def make_numbered_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def hash_paragraphs(text):
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), "big", signed=True)
        for line in lines
    }


def compare_text_pairs(spark, pairs):
    versions_df = create_literal_df(spark, pairs, "old string, new string")
    return compare_versions(
        versions_df.withColumn("new_changes", F.lit("clash")), "old", ["new"]
    )


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    edge_case_texts = [text for _, text in EDGE_CASE_ROWS]
    pairs = [*zip(edge_case_texts, edge_case_texts[1:]), ("a\n\nb\na", " b\r\na")]
    pairs += [
        (
            make_numbered_paragraphs(range(n)),
            make_numbered_paragraphs(range(n // 3, n + n % 7)),
        )
        for n in range(150)
    ]
    rows = compare_text_pairs(spark, pairs).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old = hash_paragraphs(row.old)
        new = hash_paragraphs(row.new)
        assert row.new_changes[:2] == (sorted(old - new), sorted(new - old))
        jaccard_similarity = len(old & new) / len(old | new) if old | new else 1
        assert row.new_changes.likeness == pytest.approx(jaccard_similarity)
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_sketch_width_scales_with_diff_size_not_text_length(spark):
    long_text = make_numbered_paragraphs(range(20_000))
    pairs = [
        (long_text, make_numbered_paragraphs(range(3, 20_002))),
        (long_text, make_numbered_paragraphs(range(10_000, 30_000))),
    ]
    fingerprint_diff = compare_fingerprints(
        F.col("old_fingerprint"), F.col("new_fingerprint")
    )
    small_diff, large_diff = (
        compare_text_pairs(spark, pairs)
        .withColumn("stored", fingerprint_diff)
        .collect()
    )
    assert (
        small_diff.new_changes.width == SKETCH_WIDTH
        and len(small_diff.old_fingerprint) < 3000
    )
    assert small_diff.stored == small_diff.new_changes
    assert (
        large_diff.new_changes.width > SKETCH_WIDTH
        and len(large_diff.new_changes.added) == 10_000
    )
    assert large_diff.stored is None


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    assert compare_text_pairs(spark, []).collect() == []
    compare_text_pairs(spark, [("a", "b")]).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
