"""Score document quality from a small labelled set by co-training two classifiers.

The content view uses a text's words and separators. The metadata view uses only page attributes:
source, language, size, layout and compressibility. Each view's confident predictions on unlabelled
documents become pseudo-labels for the other, and their calibrated scores are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm import arrays
from featurekit.llm.frames import (
    Columns,
    bounded_sample,
    map_texts,
    store,
    stored_briefly,
    prepare_documents,
)
from featurekit.llm.logistic import SparseMatrix, fit_calibration, fit_logistic, sigmoid

_VIEWS = ("content", "metadata")

# Each feature is packed into 32 bits: its hashed column index, then its quantised value in [0, 1].
_COLUMN_BITS, _VALUE_BITS = 20, 12
_VALUE_STEPS = (1 << _VALUE_BITS) - 1

_HOLDOUT_INTERVAL = 4
_L2_PENALTY = {"content": 0.01, "metadata": 1.0}

# Byte classes whose relative frequencies in a page are used as layout features.
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in characters for byte in range(256)]
        for characters in (
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "0123456789",
            " \t",
            "\n",
            ".,;:'\"()-",
            "!#$%&*+/<=>?@[\\]^_`{|}~",
            "".join(map(chr, range(128, 256))),
        )
    ]
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Configuration for co-training.

    The classifiers use at most ``max_labelled`` labelled documents, a quarter of which are held out
    for calibration. In each of ``exchanges`` rounds, both views score all unlabelled documents. Of
    those where a view reaches the ``confidence`` threshold, a uniform sample of ``pseudo_labels``
    is added to the training set. ``metadata`` lists the page metadata columns to use, if present.
    """

    max_labelled: int = 5000
    exchanges: int = 3
    pseudo_labels: int = 500
    confidence: float = 0.9
    metadata: tuple[str, ...] = ("source", "lang")


@dataclass(frozen=True)
class Classifier:
    """A linear model on one view that outputs calibrated log odds."""

    view: str
    weights: np.ndarray
    intercept: float

    def log_odds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the log odds of label 1 for each row of encoded features."""
        return _decode_features(batch[self.view]).times(self.weights) + self.intercept


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return both views' probabilities, the combined ``quality`` and ``keep`` for each ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). If it also has ``toxic``, a content-view
    classifier is trained to predict ``toxicity``. A document is kept unless its quality is below
    0.5 or its toxicity is above 0.5. NULL labels, conflicting labels and labels for unknown
    documents are ignored. With no labels, every probability is 0.5 and all documents are kept. NULL
    and empty texts are still scored, using their metadata.
    """
    meta_hashes = [
        F.xxhash64(F.lit(c), F.col(c)) for c in config.metadata if c in docs.columns
    ]
    pages = prepare_documents(
        docs, F.array(*meta_hashes).cast("array<long>").alias("facts")
    )
    schema = "doc_id long, content binary, metadata binary"
    with stored_briefly(map_texts(pages, _featurise, schema)) as features:
        valid_labels = store(
            _consensus_labels(labels).join(features, "doc_id", "left_semi")
        )
        sample = _collect_sample(valid_labels, features, config.max_labelled)
        training, held_out = _stratified_split(sample, "quality")
        models = co_train(
            features, valid_labels.select("doc_id"), training, held_out, config
        )
        summed_log_odds = sum(model.log_odds(held_out) for model in models.values())
        slope, intercept = fit_calibration(
            summed_log_odds, held_out["label"].to_numpy()
        )
        toxicity_model = _fit_classifier("content", *_stratified_split(sample, "toxic"))

        def score_batch(batch: pa.RecordBatch) -> Columns:
            content, metadata = (models[view].log_odds(batch) for view in _VIEWS)
            combined = slope * (content + metadata) + intercept
            log_odds = content, metadata, combined, toxicity_model.log_odds(batch)
            return batch["doc_id"], *map(sigmoid, log_odds)

        score_cols = ("content_quality", "metadata_quality", "quality", "toxicity")
        schema = "doc_id long, " + ", ".join(f"{name} double" for name in score_cols)
        scores = store(map_texts(features, score_batch, schema, "content"))
    return scores.withColumn(
        "keep", (F.col("quality") >= 0.5) & (F.col("toxicity") <= 0.5)
    )


def co_train(
    features: DataFrame,
    labelled_ids: DataFrame,
    training: pa.RecordBatch,
    held_out: pa.RecordBatch,
    config: CoTrainingConfig,
) -> dict[str, Classifier]:
    """Fit one classifier per view, then refit each with the other's confident pseudo-labels."""
    train_sets = dict.fromkeys(_VIEWS, training)
    models = {view: _fit_classifier(view, training, held_out) for view in _VIEWS}
    for _ in range(config.exchanges):
        pseudo_labels = _confident_pseudo_labels(features, models, config.confidence)
        with stored_briefly(
            pseudo_labels.join(labelled_ids, "doc_id", "left_anti")
        ) as candidates:
            sample = _collect_sample(candidates, features, config.pseudo_labels)
        if not len(sample):
            break
        for teacher, student in (_VIEWS, _VIEWS[::-1]):
            train_sets[student] = pa.concat_batches(
                [train_sets[student], _select_labelled_rows(sample, f"{teacher}_says")]
            )
        models = {
            view: _fit_classifier(view, train_sets[view], held_out) for view in _VIEWS
        }
        sampled_ids = features.sparkSession.createDataFrame(
            pa.table({"doc_id": sample["doc_id"]})
        )
        labelled_ids = labelled_ids.union(sampled_ids)
    return models


def _confident_pseudo_labels(
    features: DataFrame, models: Mapping[str, Classifier], min_confidence: float
) -> DataFrame:
    """Return pseudo-labels where at least one view is confident and all confident views agree."""

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        probs = [sigmoid(models[view].log_odds(batch)) for view in _VIEWS]
        is_uncertain = [np.maximum(p, 1 - p) < min_confidence for p in probs]
        labels = [
            pa.array(np.int32(p > 0.5), mask=mask)
            for p, mask in zip(probs, is_uncertain)
        ]
        return batch["doc_id"], *labels

    label_cols = [f"{view}_says" for view in _VIEWS]
    schema = "doc_id long, " + ", ".join(f"{name} int" for name in label_cols)
    predictions = map_texts(features, predict_batch, schema, "content")
    return predictions.where(F.least(*label_cols) == F.greatest(*label_cols))


def _consensus_labels(labels: DataFrame) -> DataFrame:
    agg_exprs = []
    for name in ("quality", "toxic"):
        label = (
            (F.col(name) if name in labels.columns else F.lit(None))
            .cast("boolean")
            .cast("int")
        )
        agg_exprs.append(F.when(F.min(label) == F.max(label), F.min(label)).alias(name))
    return (
        labels.groupBy("doc_id")
        .agg(*agg_exprs)
        .dropna("all", subset=["quality", "toxic"])
    )


def _collect_sample(
    candidates: DataFrame, features: DataFrame, size: int
) -> pa.RecordBatch:
    """Collect a deterministic sample of at most ``size`` candidates, with their features."""
    sample = bounded_sample(candidates, "doc_id", size).withColumn(
        "order", F.xxhash64("doc_id")
    )
    table = features.join(F.broadcast(sample), "doc_id").toArrow().sort_by("order")
    return pa.record_batch(
        [col.combine_chunks() for col in table.columns], table.column_names
    )


def _select_labelled_rows(batch: pa.RecordBatch, label_col: str) -> pa.RecordBatch:
    return (
        batch.select([*_VIEWS, label_col])
        .rename_columns([*_VIEWS, "label"])
        .drop_null()
    )


def _stratified_split(
    sample: pa.RecordBatch, label_col: str
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split into training and held-out rows, preserving class proportions."""
    rows = _select_labelled_rows(sample, label_col).sort_by("label")
    is_held_out = np.arange(len(rows)) % _HOLDOUT_INTERVAL == 1
    return rows.filter(~is_held_out), rows.filter(is_held_out)


def _fit_classifier(
    view: str, training: pa.RecordBatch, held_out: pa.RecordBatch
) -> Classifier:
    matrix = _decode_features(training[view])
    labels = training["label"].to_numpy()
    # Scale features by their absolute log-count ratio between classes. Discriminative features are
    # then penalised less, so a few informative words can be learned from a few documents.
    class_counts = []
    for label in (0, 1):
        doc_freq = np.bincount(
            matrix.column[labels[matrix.row] == label], minlength=1 << _COLUMN_BITS
        )
        class_counts.append((doc_freq, max(np.sum(labels == label), 1)))
    (neg_freq, n_neg), (pos_freq, n_pos) = class_counts
    smoothing = 1 / min(n_neg, n_pos)
    scale = np.abs(
        np.log((pos_freq / n_pos + smoothing) / (neg_freq / n_neg + smoothing))
    )
    is_used = neg_freq + pos_freq > 1
    entry_mask = is_used[matrix.column]
    column = matrix.column[entry_mask]
    compact = SparseMatrix(
        matrix.height,
        matrix.row[entry_mask],
        (np.cumsum(is_used) - 1)[column],
        matrix.value[entry_mask] * scale[column],
    )
    weights = np.zeros(1 << _COLUMN_BITS, np.float32)
    weights[is_used], bias = fit_logistic(
        compact, int(is_used.sum()), labels, _L2_PENALTY[view]
    )
    raw_model = Classifier(view, weights * np.float32(scale), bias)
    slope, intercept = fit_calibration(
        raw_model.log_odds(held_out), held_out["label"].to_numpy()
    )
    return Classifier(view, slope * raw_model.weights, slope * bias + intercept)


def _decode_features(encoded: pa.Array) -> SparseMatrix:
    data, offsets = arrays.unpack(encoded)
    entries = data.view(np.uint32)
    column = (entries >> _VALUE_BITS).astype(np.intp)
    value = (entries & _VALUE_STEPS) / _VALUE_STEPS
    return SparseMatrix(
        len(encoded), arrays.segment_ids(offsets // entries.itemsize), column, value
    )


def _columns(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COLUMN_BITS)).astype(np.int64)


def _encode_features(
    column: np.ndarray, value: np.ndarray | float, offsets: np.ndarray
) -> pa.Array:
    quantised = np.ceil(value * _VALUE_STEPS).astype(np.int64)
    return arrays.pack((column << _VALUE_BITS | quantised).astype(np.uint32), offsets)


def _featurise(block: pa.RecordBatch) -> Columns:
    return block["doc_id"], _content_features(block["text"]), _metadata_features(block)


def _content_features(texts: pa.Array) -> pa.Array:
    """Encode square-root term frequencies of words, separators and a repeated-word marker."""
    data, offsets = arrays.unpack_lines(pc.utf8_lower(texts))
    starts, ends = arrays.find_runs(arrays.word_byte_mask(data))
    text_ids = arrays.segment_ids(np.searchsorted(starts, offsets))
    words = arrays.hash_spans(data, starts, ends)
    words[1:][(words[1:] == words[:-1]) & (text_ids[1:] == text_ids[:-1])] = 0
    gap_ends = np.minimum(np.append(starts[1:], len(data)), offsets[text_ids + 1])
    gap_indices = np.flatnonzero((gap_ends - ends > 1) | (data[ends] != arrays.SPACE))
    terms = np.concatenate(
        [words, arrays.hash_spans(data, ends[gap_indices], gap_ends[gap_indices])]
    )
    text_ids = np.concatenate([text_ids, text_ids[gap_indices]])
    keys, counts = np.unique(
        text_ids << _COLUMN_BITS | _columns(terms), return_counts=True
    )
    row = keys >> _COLUMN_BITS
    column = keys & (1 << _COLUMN_BITS) - 1
    value = np.sqrt(counts / np.bincount(text_ids, minlength=len(texts))[row])
    return _encode_features(
        column, value, np.searchsorted(row, np.arange(len(texts) + 1))
    )


def _metadata_features(block: pa.RecordBatch) -> pa.Array:
    """Encode one feature per page attribute, log-binning numeric values at two bin widths."""
    data, offsets = arrays.unpack(block["text"])
    pages = np.split(data, offsets[1:-1])
    sizes = np.diff(offsets)[:, None]
    counts = (
        np.array([np.bincount(page, minlength=256) for page in pages]) @ _BYTE_CLASSES.T
    )
    compressed_sizes = [[len(zlib.compress(page, 1))] for page in pages]
    per_thousand = 1000 * np.hstack([counts, compressed_sizes]) / np.maximum(sizes, 1)
    log_stats = np.log2(1 + np.hstack([sizes, per_thousand]))
    meta_hashes = block["facts"].flatten().to_numpy().reshape(len(block), -1)
    attrs = np.hstack(
        [log_stats.astype(np.int64), (3 * log_stats).astype(np.int64), meta_hashes]
    )
    hashes = arrays.mix64(
        arrays.mix64(attrs) + np.arange(attrs.shape[1], dtype=np.uint64)
    )
    return _encode_features(
        _columns(hashes.ravel()), 1.0, np.arange(len(block) + 1) * attrs.shape[1]
    )
