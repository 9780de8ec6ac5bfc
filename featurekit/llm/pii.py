"""Detect PII: fixed formats with rules, the rest with a skip-chain conditional random field (CRF).

The CRF labels every word that is capitalised or contains a digit; other words only provide context.
Chain edges link adjacent words. Skip edges link each word to its next mention in the same document,
so a name that is clear from context in one sentence is also detected where it has no cue.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm import arrays
from featurekit.llm.frames import Columns, bounded_sample, map_texts, prepare_documents
from featurekit.llm.pii_examples import CUES, Example, generate_synthetic_examples
from featurekit.llm.skip_chain import TokenGraph, SkipChainCRF
from featurekit.llm.spans import SPANS_TYPE, RunPattern, Span, non_overlapping_spans

RULE_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = tuple(CUES)

_EMAIL_PATTERN = RunPattern(r"[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = RunPattern(r"[0-9]", r"\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Feature templates combine words (w), shapes (s) and gaps after words (g) at offsets from a token.
_TEMPLATES = [
    [(part[0], int(part[1:])) for part in template.split()]
    for template in (
        "w0",
        "s0",
        "w1",
        "g-1",
        "g0 s1",
        "w-1 g-1",
        "w-2 w-1",
        "w-3 w-2 w-1",
        "w-2 g-2 s-1 g-1",
        "s0 s1 w2",
        "s-1 g-1 s0",
        "s0 g0 s1",
        "s-2 g-2 s-1 g-1 s0",
        "s-1 g-1 s0 g0 s1",
        "s0 g0 s1 g1 s2",
    )
]
_CONTEXT, _LONGEST_NUMBER = 3, 24

# Prefix length at which words count as similar, and minimum word length for a skip edge, in bytes.
_STEM_BYTES, _SHORTEST_MENTION = 5, 3

_UPPER, _LOWER, _DIGIT, _CAPITALISED = 1, 2, 4, 8
_BYTE_CLASS = bytes(
    _UPPER * char.isupper() + _LOWER * char.islower() + _DIGIT * char.isdigit()
    for char in (bytes([byte]) for byte in range(256))
)

# Lowercase lookup table for two-byte UTF-8 characters whose lowercase form is also two bytes.
_TWO_BYTE_LOWER = np.array(
    [
        (
            ord(lower)
            if len((lower := chr(code_point).lower()).encode()) == 2
            else code_point
        )
        for code_point in range(0x800)
    ]
)


def detect_pii(
    docs: DataFrame, tagger: SkipChainCRF, min_confidence: float = 0.6
) -> DataFrame:
    """Return the PII ``spans`` for each ``doc_id``, sorted by kind and start offset.

    Spans of ``RULE_KINDS`` come from ``find_rule_spans`` and are always kept. The ``tagger`` adds
    spans of ``MODEL_KINDS`` that do not overlap them: runs of words that share a label, each with
    probability at least ``min_confidence``. Their ``score`` is the lowest such probability. NULL
    and empty texts have no spans. No shuffle is required.
    """
    kind_order = {kind: rank for rank, kind in enumerate(RULE_KINDS + MODEL_KINDS)}

    def detect_batch(batch: pa.RecordBatch) -> Columns:
        model_spans = _tag_texts(batch["text"], tagger, min_confidence)
        results = []
        for row, text in enumerate(batch["text"].to_pylist()):
            rule_spans = list(find_rule_spans(text))
            spans = [*rule_spans, *non_overlapping_spans(rule_spans, model_spans[row])]
            results.append(
                sorted(spans, key=lambda span: (kind_order[span.kind], span.start))
            )
        return batch["doc_id"], results

    return map_texts(
        prepare_documents(docs), detect_batch, f"doc_id long, spans {SPANS_TYPE}"
    )


def find_rule_spans(text: str) -> Iterator[Span]:
    """Find email and IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is
    discarded entirely, and its substrings are not retried.
    """
    for match in _EMAIL_PATTERN.finditer(text) if "@" in text else ():
        yield Span("email", *match.span())
    if not any(digit in text for digit in "0123456789"):
        return
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def train_tagger(examples: Sequence[Example], min_examples: int = 8) -> SkipChainCRF:
    """Fit the CRF to texts annotated with spans of ``MODEL_KINDS``.

    A feature must occur in at least ``min_examples`` texts, so that the model learns contexts
    instead of memorising the individuals in the training data.
    """
    tokens = _Tokens(pa.array([text for text, _ in examples], pa.string()))
    labels = np.zeros(len(tokens.text), int)
    offsets = np.searchsorted(tokens.text, range(len(examples) + 1))
    for (_, spans), start, end in zip(examples, offsets, offsets[1:]):
        for span in spans:
            span_slice = slice(
                *np.searchsorted(tokens.start[start:end], [span.start, span.end])
            )
            labels[start:end][span_slice] = 1 + MODEL_KINDS.index(span.kind)
    by_example = [
        np.unique(part) for part in np.split(tokens.graph.features, offsets, axis=1)
    ]
    features, counts = np.unique(np.concatenate(by_example), return_counts=True)
    return SkipChainCRF.fit(
        tokens.graph, labels, 1 + len(MODEL_KINDS), features[counts >= min_examples]
    )


def train_corpus_tagger(docs: DataFrame, max_lines: int = 1000) -> SkipChainCRF:
    """Train a tagger on synthetic PII inserted into at most ``max_lines`` lines of the corpus.

    The lines provide in-domain background text. They are sampled deterministically from documents
    that contain no PII cues, digits or ``@`` signs.
    """
    hint_regex = "[0-9@]|" + "|".join(
        rf"\b\Q{cue}\E" for cues in CUES.values() for cue in cues
    )
    lines = (
        bounded_sample(prepare_documents(docs), "doc_id", max_lines)
        .where(~F.col("text").rlike(hint_regex))
        .select(F.explode(F.split("text", "\n")).alias("line"))
        .where(F.length("line").between(20, 2000))
        .orderBy(F.xxhash64("line"))
        .limit(max_lines)
    )
    return train_tagger(
        generate_synthetic_examples([row.line for row in lines.collect()])
    )


class _Tokens:
    """Candidate PII tokens in a batch: their ``text`` index, code point offsets and ``graph``."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = arrays.unpack_lines(texts)
        starts, ends = arrays.find_runs(arrays.word_byte_mask(data))
        text_ids = arrays.segment_ids(np.searchsorted(starts, offsets))
        folded = _fold_case(data)
        gap_ends = np.minimum(np.append(starts[1:], len(data)), offsets[text_ids + 1])
        classes = np.bitwise_or.reduceat(
            np.frombuffer(bytes(data).translate(_BYTE_CLASS), "u1"), starts
        )
        is_capital = (folded[starts] != data[starts]) | (
            folded[starts + 1] != data[starts + 1]
        )
        has_digit = classes & _DIGIT > 0
        number_lengths = has_digit * np.minimum(ends - starts, _LONGEST_NUMBER)
        shapes = classes + _CAPITALISED * (is_capital + 2 * number_lengths)
        candidates = np.flatnonzero(is_capital | has_digit)

        # Pad between texts so that context windows do not cross document boundaries.
        positions = np.arange(len(starts)) + _CONTEXT * (text_ids + 1)
        columns = {}
        words = arrays.hash_spans(folded, starts, ends)
        gaps = arrays.hash_spans(data, ends, gap_ends)
        for name, values in (("w", words), ("g", gaps), ("s", shapes + 1)):
            columns[name] = np.zeros(len(starts) + _CONTEXT * len(offsets), np.uint64)
            columns[name][positions] = values
        features = np.zeros((len(_TEMPLATES), len(candidates)), np.uint64)
        positions = positions[candidates]
        for i, template in enumerate(_TEMPLATES):
            features[i] = i
            for name, offset in template:
                features[i] = (
                    arrays.mix64(features[i]) + columns[name][positions + offset]
                )

        self.text, starts, ends, words = (
            text_ids[candidates],
            starts[candidates],
            ends[candidates],
            words[candidates],
        )
        stems = arrays.hash_spans(
            folded, starts, np.minimum(ends, starts + _STEM_BYTES)
        )
        mention_keys = np.where(has_digit[candidates], words, stems) + arrays.mix64(
            self.text
        )
        linkable = np.flatnonzero(ends - starts >= _SHORTEST_MENTION)
        order = linkable[np.argsort(mention_keys[linkable], kind="stable")]
        is_skip = (np.diff(mention_keys[order]) == 0) & (np.diff(positions[order]) > 1)
        skips = np.stack([order[:-1], order[1:]])[:, is_skip]
        is_exact = words[skips[0]] == words[skips[1]]

        self.follows = np.diff(positions, prepend=-_CONTEXT) == 1
        chain = np.flatnonzero(self.follows) + np.array([[-1], [0]])
        gap_starts = ends[chain[0]]
        is_spaced = (starts[chain[1]] - gap_starts == 1) & (
            data[gap_starts] == arrays.SPACE
        )
        edges = (
            chain[:, is_spaced],
            chain[:, ~is_spaced],
            skips[:, is_exact],
            skips[:, ~is_exact],
        )
        self.graph = TokenGraph(features, edges)

        # Include an area code's opening parenthesis in its token.
        starts -= (
            (data[starts - 1] == ord("("))
            & (data[ends] == ord(")"))
            & has_digit[candidates]
        )
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts, self.start, self.end = (
            pos - np.searchsorted(continuations, pos) for pos in (offsets, starts, ends)
        )
        self.start, self.end = (
            self.start - text_starts[self.text],
            self.end - text_starts[self.text],
        )


def _tag_texts(
    texts: pa.Array, tagger: SkipChainCRF, min_confidence: float
) -> dict[int, list[Span]]:
    tokens = _Tokens(texts)
    marginals = tagger.marginals(tokens.graph)
    max_probs = marginals.max(axis=0)
    labels = np.where(max_probs >= min_confidence, marginals.argmax(axis=0), 0)
    spans = defaultdict(list)
    for i in np.flatnonzero(labels):
        text_spans = spans[tokens.text[i]]
        start = int(tokens.start[i])
        score = float(max_probs[i])
        if tokens.follows[i] and labels[i - 1] == labels[i]:
            previous = text_spans.pop()
            start = previous.start
            score = min(previous.score, score)
        text_spans.append(
            Span(MODEL_KINDS[labels[i] - 1], start, int(tokens.end[i]), score)
        )
    return spans


def _fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase the Latin, Greek and Cyrillic letters in UTF-8 text, preserving byte offsets."""
    folded = np.frombuffer(bytearray(data).lower(), np.uint8)
    leads = np.flatnonzero(data & 0xE0 == 0xC0)
    lower = _TWO_BYTE_LOWER[
        (data[leads].astype(int) & 0x1F) << 6 | data[leads + 1] & 0x3F
    ]
    folded[leads], folded[leads + 1] = 0xC0 | lower >> 6, 0x80 | lower & 0x3F
    return folded


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _passes_luhn(digits: Sequence[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0
