"""Detect credentials with regex rules and with grammars inferred from labelled credentials.

Every run of eight or more token characters is a candidate. A candidate is reported if it is far
more likely under an inferred grammar than under both baseline models: corpus words and random
characters.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm import arrays
from featurekit.llm.automata import Automaton, infer_automaton
from featurekit.llm.frames import (
    Columns,
    bounded_sample,
    map_batches,
    map_texts,
    store,
    stored_briefly,
    iter_text_blocks,
    prepare_documents,
)
from featurekit.llm.spans import SPANS_TYPE, Span, non_overlapping_spans

# Maps each kind to (pattern, minimum credential length). The last group captures the credential.
_RULES = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
RULE_KINDS = tuple(_RULES)

# The minimum candidate length matches the shortest credential that any rule accepts.
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{6,}[A-Za-z0-9+/_-]")
_LONGEST_EXAMPLE, _FEWEST_EXAMPLES = 256, 10

# Most candidates are common words, so each task keeps an LRU cache of classification results.
_CACHE_SIZE = 1 << 18

# Token formats published by their issuers, as (prefix, suffix alphabet, suffix length).
_BASE62 = string.ascii_letters + string.digits
PUBLIC_FORMATS = {
    "aws_key": ("AKIA", string.ascii_uppercase + string.digits, 16),
    "github_token": ("ghp_", _BASE62, 36),
    "gitlab_token": ("glpat-", _BASE62 + "_-", 20),
    "google_key": ("AIza", _BASE62 + "_-", 35),
    "slack_token": ("xoxb-", _BASE62 + "-", 50),
    "stripe_key": ("sk_live_", _BASE62, 24),
    "web_token": ("eyJ", _BASE62 + "_-.", 100),
}

# The random baseline samples uniformly from the character classes present in the candidate, and
# stops after each character with probability _STOP_PROBABILITY.
_CHAR_CLASSES = [
    set(chars)
    for chars in (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        *"+/_.-",
    )
]
_STOP_PROBABILITY = 1 / 32


@dataclass(frozen=True)
class FormatScorer:
    """Scores candidates against named grammars.

    ``word_model`` holds the log2 byte transition probabilities of ordinary candidates.
    """

    grammars: Mapping[str, Automaton]
    word_model: np.ndarray

    def best_format(self, candidate: str) -> tuple[str, float]:
        """Return the best grammar's name and its log2 likelihood ratio over the best baseline."""
        scores = (
            (grammar.log_likelihood(candidate), name)
            for name, grammar in self.grammars.items()
        )
        log_likelihood, name = max(scores, default=(-math.inf, ""))
        if log_likelihood == -math.inf:
            return name, log_likelihood
        codes = np.frombuffer(f"\n{candidate}\n".encode(), np.uint8)
        alphabet_size = sum(
            len(chars) for chars in _CHAR_CLASSES if not chars.isdisjoint(candidate)
        )
        random_score = len(candidate) * math.log2(
            (1 - _STOP_PROBABILITY) / alphabet_size
        ) + math.log2(_STOP_PROBABILITY)
        word_score = float(self.word_model[codes[:-1], codes[1:]].sum())
        return name, log_likelihood - max(word_score, random_score)


def find_secrets(
    docs: DataFrame,
    examples: Mapping[str, Sequence[str]] | None = None,
    min_bits: float = 14.0,
    max_examples: int = 1000,
) -> DataFrame:
    """Return the credential ``spans`` of each ``doc_id``, ordered by start and kind.

    NULL or empty text has no spans. Matches of ``RULE_KINDS`` are always reported. For each rule,
    a ``<kind>_like`` grammar is inferred from at most ``max_examples`` distinct credentials that
    it finds in the corpus. A grammar is also inferred from each list in ``examples`` (by default,
    synthetic tokens in the ``PUBLIC_FORMATS``). Every candidate outside the rule matches is scored,
    and reported if its ``score`` is at least ``min_bits``. The false positive rate per grammar is
    at most one in ``2 ** min_bits`` ordinary candidates.
    """
    texts = prepare_documents(docs)
    schema = "kind string, text string, pair long, n long"
    # This table contains plaintext credentials, so release it as soon as possible.
    with stored_briefly(map_texts(texts, _training_rows, schema)) as training_df:
        labelled, word_model = _collect_labelled_credentials(
            training_df, max_examples
        ), _fit_word_model(training_df)
    labelled |= public_format_examples() if examples is None else examples
    grammars = {name: infer_automaton(values) for name, values in labelled.items()}
    find_spans = partial(
        _find_spans, scorer=FormatScorer(grammars, word_model), min_bits=min_bits
    )
    # Candidates make up much of the text, so rescanning it is cheaper than materialising them.
    return store(map_batches(texts, find_spans, f"doc_id long, spans {SPANS_TYPE}"))


def public_format_examples(count: int = 300, seed: int = 0) -> dict[str, list[str]]:
    """Generate random tokens in each of the ``PUBLIC_FORMATS``; none is a real credential."""
    rng = random.Random(seed)
    return {
        name: [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]
        for name, (prefix, alphabet, length) in PUBLIC_FORMATS.items()
    }


def _find_spans(
    batches: Iterator[pa.RecordBatch], scorer: FormatScorer, min_bits: float
) -> Iterator[Columns]:
    @lru_cache(_CACHE_SIZE)
    def classify(candidate: str) -> tuple[str, float] | None:
        kind, bits = scorer.best_format(candidate)
        return (kind, bits) if bits >= min_bits else None

    def extract_spans(text: str) -> list[Span]:
        rule_spans = [Span(kind, *match.span()) for kind, match in _rule_matches(text)]
        grammar_spans = []
        for match in _CANDIDATE_PATTERN.finditer(text):
            if prediction := classify(match[0]):
                grammar_spans.append(Span(prediction[0], *match.span(), prediction[1]))
        return sorted(
            [*rule_spans, *non_overlapping_spans(rule_spans, grammar_spans)],
            key=lambda span: span.start,
        )

    for block in iter_text_blocks(batches):
        yield block["doc_id"], list(map(extract_spans, block["text"].to_pylist()))


def _rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in _RULES.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def _scan_text(text: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Return (kind, candidate) pairs from rule-matched credentials, and the unmatched candidates."""
    rule_spans, labelled = [], []
    for kind, match in _rule_matches(text):
        rule_spans.append(Span(kind, *match.span()))
        labelled += [
            (kind, value) for value in _CANDIDATE_PATTERN.findall(text, *match.span(1))
        ]
    if not rule_spans:
        return [], _CANDIDATE_PATTERN.findall(text)
    unmatched_spans = non_overlapping_spans(
        rule_spans,
        (Span("", *match.span()) for match in _CANDIDATE_PATTERN.finditer(text)),
    )
    return labelled, [text[span.start : span.end] for span in unmatched_spans]


def _training_rows(block: pa.RecordBatch) -> Columns:
    """Build one row per labelled credential and one count row per byte bigram seen in words."""
    rows, candidates = [], []
    for labelled, unlabelled in map(_scan_text, block["text"].to_pylist()):
        rows += [(*credential, None, None) for credential in labelled]
        candidates += unlabelled
    words = pa.array(candidates, pa.large_string())
    data, _ = arrays.unpack_lines(
        words.filter(pc.invert(pc.match_substring_regex(words, "[0-9]")))
    )
    counts = np.bincount(np.roll(data, 1).astype(np.int64) * 128 + data)
    rows += [(None, None, bigram, counts[bigram]) for bigram in np.flatnonzero(counts)]
    return list(zip(*rows))


def _collect_labelled_credentials(
    training_df: DataFrame, limit: int
) -> dict[str, list[str]]:
    credentials = training_df.where(F.length("text") <= _LONGEST_EXAMPLE)
    credentials = store(credentials.select("kind", "text").distinct())
    samples = {}
    for kind in RULE_KINDS:
        rows = bounded_sample(
            credentials.where(F.col("kind") == kind), "text", limit
        ).collect()
        if len(rows) >= _FEWEST_EXAMPLES:
            samples[f"{kind}_like"] = [row.text for row in rows]
    return samples


def _fit_word_model(training_df: DataFrame) -> np.ndarray:
    """Fit a byte-level Markov chain on candidates without digits; a newline ends each word."""
    counts = np.full((128, 128), 0.5)
    for bigram, total in (
        training_df.where(F.isnotnull("pair")).groupBy("pair").sum("n").collect()
    ):
        counts.flat[bigram] += total
    return np.log2(counts / counts.sum(axis=1, keepdims=True))
