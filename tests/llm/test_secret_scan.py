"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string

import pytest

from featurekit.llm import queries
from featurekit.llm.automata import infer_automaton
from featurekit.llm.secret_scan import RULE_KINDS, find_secrets, public_format_examples
from tests.llm.made_up import EDGE_CASE_ROWS, get_texts_by_id, create_documents_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def generate_random_strings(prefix, alphabet, length, count, seed=0):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def reference_report(doc_id, text):
    matches_by_rule = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 8
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32],
    ]
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_rule)
        for m in matches
    )
    formatted_spans = ",".join(
        f"{RULE_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    return (
        doc_id,
        *map(len, matches_by_rule),
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        formatted_spans,
    )


def test_automaton_models_fixed_prefix_as_path_and_random_suffix_as_loop():
    automaton = infer_automaton(generate_random_strings("key_", "01234567", 20, 500))
    assert [list(state) for state in automaton.states[:4]] == [
        ["k"],
        ["e"],
        ["y"],
        ["_"],
    ]
    assert len(automaton.states) <= 7
    for state in automaton.states:
        assert sum(2**log_prob for _, log_prob in state.values()) == pytest.approx(1)
    for holdout_token in generate_random_strings("key_", "01234567", 20, 20, seed=1):
        assert automaton.log_likelihood(holdout_token) == pytest.approx(
            -20 * 3 - 6, abs=2
        )
    assert (
        automaton.log_likelihood("key_8")
        == automaton.log_likelihood("yek_0")
        == -math.inf
    )


def test_states_with_different_suffix_distributions_are_not_merged():
    automaton = infer_automaton(
        generate_random_strings("a-", "01", 9, 200)
        + generate_random_strings("b-", "xy", 9, 200)
    )
    assert (
        automaton.log_likelihood("b-xyxy")
        > automaton.log_likelihood("a-xyxy")
        == -math.inf
    )


def test_detects_unlabelled_tokens_using_learned_formats(spark):
    internal_tokens = generate_random_strings(
        "acme-", string.ascii_uppercase + string.digits, 24, 240
    )
    unlabelled_tokens = [("assign_like", token) for token in internal_tokens[200:]]
    unlabelled_tokens += [
        (kind, token)
        for kind, tokens in public_format_examples(10, seed=1).items()
        for token in tokens
    ]
    non_secrets = [
        "internationalisation",
        "4000123412341234",
        "docs/getting-started/index.html",
    ]
    non_secrets += generate_random_strings(
        "", string.ascii_letters + string.digits, 30, 200, seed=2
    )
    texts = [f"é use {token}." for _, token in unlabelled_tokens] + [
        " ".join(non_secrets)
    ]
    texts += [f"api_key: {token}" for token in internal_tokens[:200]]
    spans_by_id = dict(
        find_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    for doc_id, (kind, token) in enumerate(unlabelled_tokens):
        expected = ("access" if kind == "aws_key" else kind, 6, 6 + len(token))
        assert [span[:3] for span in spans_by_id[doc_id]] == [expected]
    assert spans_by_id[len(unlabelled_tokens)] == []


@pytest.mark.parametrize("length", [8, 15])
def test_learns_format_from_short_credentials(spark, length):
    tokens = generate_random_strings("zq_K", string.digits, length - 4, 320)
    texts = [f"é use {token}." for token in tokens[300:]] + [
        "ordinary sentences 20240131"
    ]
    texts += [f"password={token}" for token in tokens[:300]]
    spans_by_id = dict(
        find_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    for doc_id in range(20):
        assert [span[:3] for span in spans_by_id[doc_id]] == [
            ("assign_like", 6, 6 + length)
        ]
    assert spans_by_id[20] == []


def test_sample_matches_reference_regexes(spark, sample_dir):
    texts = get_texts_by_id(
        queries.load(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = [reference_report(*document) for document in texts.items()]
    assert sorted(queries.secrets(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("is_empty", [False, True])
def test_edge_case_inputs_and_rule_boundaries_match_reference(spark, is_empty):
    boundary_texts = [
        f"\U0001f600 \"ApiKey\" : '{'0f' * 16}' PASSWD=1234567 secret=12345678",
        "token=token=1234567 toKen=12345678 secret=token: 12345678",
        f"AKIA{'Z' * 11} AKIA{'Z' * 12} AKIA{'1' * 32}",
    ]
    rows = [] if is_empty else [*EDGE_CASE_ROWS, *enumerate(boundary_texts, start=20)]
    report_df = queries.span_report(
        find_secrets(create_documents_df(spark, rows)), RULE_KINDS
    )
    assert sorted(report_df.collect()) == [
        reference_report(*item) for item in get_texts_by_id(rows).items()
    ]
