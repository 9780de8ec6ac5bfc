"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurekit.llm import pii, queries
from featurekit.llm.pii_examples import generate_synthetic_examples
from featurekit.llm.skip_chain import propagate_beliefs
from tests.llm.made_up import EDGE_CASE_ROWS, get_texts_by_id, create_documents_df

FILLER = "We met in the morning and the talk went on. " * 30


@pytest.fixture(scope="module")
def tagger():
    return pii.train_tagger(generate_synthetic_examples())


def reference_rule_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.sub(r"\D", "", value)]

    def is_valid_card_number(value):
        luhn_digits = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_tagged_spans(spark, tagger, text):
    (row,) = pii.detect_pii(create_documents_df(spark, {1: text}), tagger).collect()
    return [(span.kind, text[span.start : span.end]) for span in row.spans]


TEXT_FRAGMENTS = [
    *"a@._+- (é1",
    "b.c",
    "0255",
    "256",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+49 30 1234",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_rules_match_reference_regexes(text):
    for sample in (text, f"a@b.c{text}@b.c 4111 1111-1111 1111{text}"):
        assert [
            span[:3] for span in pii.find_rule_spans(sample)
        ] == reference_rule_spans(sample)


@pytest.mark.parametrize(("skips", "error"), [([[], []], 0.01), ([[0], [4]], 0.05)])
def test_beliefs_match_brute_force_marginals(skips, error):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    potentials = rng.normal(size=(2, 3, 3))
    edges = np.array([[0, 1, 2, 3], [1, 2, 3, 4]]), np.array(skips, int)
    expected = np.zeros_like(scores)
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = sum(
            potentials[kind][tuple(labels[endpoints])].sum()
            for kind, endpoints in enumerate(edges)
        )
        expected[labels, range(5)] += np.exp(
            scores[labels, range(5)].sum() + pairwise_score
        )
    beliefs = np.exp(propagate_beliefs(scores, edges, potentials)[0])
    assert beliefs / beliefs.sum(axis=0) == pytest.approx(
        expected / expected.sum(axis=0), abs=error
    )


def test_evidence_propagates_along_long_skip_chain():
    scores = np.zeros((2, 400))
    scores[1, 0] = 8
    skip_edges = np.stack([np.arange(399), np.arange(1, 400)])
    beliefs, _ = propagate_beliefs(scores, (skip_edges,), 10 * np.eye(2)[None])
    expected_log_odds = 2 * np.arctanh(np.tanh(4) * np.tanh(5) ** np.arange(400))
    assert beliefs[1] - beliefs[0] == pytest.approx(expected_log_odds, abs=0.05)


def test_belief_propagation_terminates_on_cycles_with_conflicting_potentials():
    nodes = np.arange(7)
    edges = tuple(np.stack([nodes, np.roll(nodes, step)]) for step in (1, 2))
    scores = np.random.default_rng(0).normal(size=(2, 7))
    beliefs, _ = propagate_beliefs(scores, edges, np.stack([-4 * np.eye(2)] * 2))
    assert np.isfinite(beliefs).all()


def test_skip_edges_propagate_name_label_to_distant_mentions(spark, tagger):
    text_without_title = (
        f"{FILLER} and then Ökwist left. {FILLER} so ÖKWIST said no to Tarvale again."
    )
    text_with_title = (
        f"\U0001f600 They asked Dr. Ökwist about Tarvale. {text_without_title}"
    )
    names = [("name", "Ökwist"), ("name", "Ökwist"), ("name", "ÖKWIST")]
    assert collect_tagged_spans(spark, tagger, text_with_title) == names
    assert collect_tagged_spans(spark, tagger, text_without_title) == []
    linear_chain_tagger = replace(
        tagger, potentials=tagger.potentials * np.float32([1, 1, 0, 0])[:, None, None]
    )
    assert (
        collect_tagged_spans(spark, linear_chain_tagger, text_with_title) == names[:1]
    )


def test_crf_adds_spans_without_duplicating_rule_matches(spark, tagger):
    text = "Dear Ilva Brandt, call (030) 555-0142 or +1 (030) 555-0199 or go to 12 Alder Street now"
    assert collect_tagged_spans(spark, tagger, text) == [
        ("phone", "+1 (030) 555-0199"),
        ("name", "Ilva Brandt"),
        ("address", "12 Alder Street"),
        ("local_phone", "(030) 555-0142"),
    ]


def test_precision_and_recall_on_holdout_examples(spark, tagger):
    examples = generate_synthetic_examples(count=200, seed=1)
    docs_df = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(examples)]
    )
    rows = pii.detect_pii(docs_df, tagger).collect()
    predicted = {
        (row.doc_id, *span[:3]) for row in rows for span in row.spans if span.score
    }
    expected = {
        (n, *span[:3]) for n, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) >= max(0.97 * len(predicted), 0.9 * len(expected))


def test_sample_keeps_rule_spans_and_rarely_flags_plain_prose(spark, sample_dir):
    texts = get_texts_by_id(
        queries.load(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, sample_dir).collect()
    for row in rows:
        expected = reference_rule_spans(texts[row.doc_id])
        assert row.spans.startswith(
            ",".join(":".join(map(str, span)) for span in expected)
        )
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in expected) for kind in pii.RULE_KINDS
        )
    digit_free_rows = [row for row in rows if not re.search("[0-9]", texts[row.doc_id])]
    assert (
        len(rows) == len(texts)
        and sum(bool(row.spans) for row in digit_free_rows)
        <= len(digit_free_rows) / 200
    )


def test_handles_edge_case_inputs(spark, tagger):
    rows = [
        *EDGE_CASE_ROWS,
        (30, "7" * 200_000 + "@ " + "x" * 200_000 + " a@b.example"),
    ]
    spans_by_id = dict(
        pii.detect_pii(create_documents_df(spark, rows), tagger).collect()
    )
    assert spans_by_id == dict.fromkeys(get_texts_by_id(rows), []) | {
        30: [("email", 400_003, 400_014, None)]
    }
    assert pii.detect_pii(create_documents_df(spark, []), tagger).collect() == []
    assert (
        collect_tagged_spans(
            spark, pii.train_corpus_tagger(create_documents_df(spark, [])), None
        )
        == []
    )
