import random

from pyspark.sql import functions as F

from featurekit.llm import queries
from featurekit.llm.quality import CoTrainingConfig, score_quality
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_holdout_labels(spark, sample_dir):
    docs_df, labels_df = (
        queries.load(spark, sample_dir, table) for table in ("documents", "labels")
    )
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    scores_df = score_quality(docs_df, labels_df.where(~is_holdout))
    scores_by_id = {row.doc_id: row for row in scores_df.collect()}
    holdout_labels = labels_df.where(is_holdout).collect()

    def compute_accuracy(is_correct):
        return sum(
            is_correct(scores_by_id[label.doc_id], label) for label in holdout_labels
        ) / len(holdout_labels)

    assert len(scores_by_id) == docs_df.count()
    assert (
        compute_accuracy(lambda score, label: (score.quality >= 0.5) == label.quality)
        >= 0.95
    )
    assert (
        compute_accuracy(
            lambda score, label: score.keep == (label.quality > label.toxic)
        )
        >= 0.9
    )
    assert_rows_equal(
        score_quality(docs_df.repartition(5), labels_df.where(~is_holdout)),
        scores_by_id.values(),
    )


def test_content_view_learns_unlabelled_vocabulary_from_metadata_view(spark):
    # Each quality class has one source site and two vocabularies. Only one vocabulary is labelled.
    rng, rows = random.Random(0), []
    for n in range(600):
        words = generate_text(n % 4, 30).split()
        rows.append((n, " ".join(rng.choices(words, k=40)), f"site{n % 2}"))
    docs_df = create_literal_df(spark, rows, "doc_id long, text string, source string")
    labels_df = create_literal_df(
        spark, [(n, n % 2) for n in range(400) if n % 4 < 2], LABEL_SCHEMA
    )

    def compute_confident_correct_rate(exchanges):
        scores_df = score_quality(
            docs_df, labels_df, CoTrainingConfig(exchanges=exchanges, pseudo_labels=60)
        )
        unlabelled_rows = [row for row in scores_df.collect() if row.doc_id % 4 >= 2]
        return sum(
            abs(row.content_quality - row.doc_id % 2) < 0.25 for row in unlabelled_rows
        ) / len(unlabelled_rows)

    assert compute_confident_correct_rate(0) < 0.1
    assert compute_confident_correct_rate(2) > 0.95


def test_scores_every_document_with_edge_case_texts_and_labels(spark):
    labels = [
        (2, 1),
        (2, 1),
        (3, 0),
        (5, 1),
        (5, 0),
        (7, 1),
        (9, 0),
        (6, None),
        (None, 1),
        (77, 0),
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", F.lit(None).cast("string")
    )
    rows = score_quality(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(get_texts_by_id(EDGE_CASE_ROWS))
    assert all(
        0 <= row.quality <= 1 and row.keep == (row.quality >= 0.5) for row in rows
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    labels_df = create_literal_df(spark, [], LABEL_SCHEMA)
    scores_df = score_quality(
        create_documents_df(spark, {1: None, 2: "some words"}), labels_df
    )
    assert_rows_equal(
        scores_df, [(doc_id, 0.5, 0.5, 0.5, 0.5, True) for doc_id in (1, 2)]
    )
    assert score_quality(create_documents_df(spark, []), labels_df).collect() == []
