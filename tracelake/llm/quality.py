"""Text quality classifier: a two-layer network over pooled word vectors, calibrated with temperature scaling."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tracelake.llm.batches import split_batches, chunk_texts
from tracelake.llm.optimizer import Weights, minimise
from tracelake.llm.word_vectors import POOLED_DIM, fit_context_vectors, pool

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5
HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_ROWS = 256
WEIGHT_DECAY = 2e-4
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier that uses only the text as input."""

    context_vectors: np.ndarray
    weights: Weights
    temperature: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, using all its words. Null or wordless texts score 0."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in chunk_texts(texts):
                vectors, n_words = pool(texts[chunk], self.context_vectors)
                scores[chunk] = np.where(
                    n_words > 0,
                    _sigmoid(_compute_logits(self.weights, vectors) / self.temperature),
                    0,
                )
            return pa.array(scores)

        return quality_score(text)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose `text` scores at least `threshold`, preserving all columns and duplicate rows."""
        return docs.filter(self.score() >= threshold)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Fit word vectors on all of `docs`, then train the network on `quality` labels (0 or 1) keyed by `doc_id`.

    At most `max_examples` labelled rows are used, sampled by a hash of the id for reproducibility. Null labels, labels
    without a matching document, texts without words and all other columns are ignored. Rows are deduplicated and
    conflicting labels are averaged. With no training examples, every text that has words scores 0.5.
    """
    context_vectors = fit_context_vectors(docs)
    vectors, targets = _sample_training_examples(
        docs, labels, context_vectors, max_examples
    )
    return QualityClassifier(
        context_vectors,
        fit_network(vectors, targets),
        _fit_temperature(vectors, targets),
    )


def fit_network(vectors: np.ndarray, targets: np.ndarray) -> Weights:
    """Fit a network with one ReLU hidden layer and one output by minimising cross-entropy, and return its weights."""
    rng = np.random.default_rng(0)
    initial_weights = {
        "hidden": rng.normal(0, 0.1, (vectors.shape[1], HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_idx = rng.integers(0, len(targets), BATCH_ROWS)
        hidden = np.maximum(
            vectors[batch_idx] @ weights["hidden"] + weights["hidden_bias"], 0
        )
        error = (
            _sigmoid(hidden @ weights["output"] + weights["output_bias"])
            - targets[batch_idx]
        ) / BATCH_ROWS
        hidden_error = np.outer(error, weights["output"]) * (hidden > 0)
        return {
            "hidden": vectors[batch_idx].T @ hidden_error
            + WEIGHT_DECAY * weights["hidden"],
            "hidden_bias": hidden_error.sum(axis=0),
            "output": error @ hidden + WEIGHT_DECAY * weights["output"],
            "output_bias": error.sum(keepdims=True),
        }

    return minimise(
        initial_weights,
        compute_batch_gradients,
        TRAINING_STEPS if len(targets) else 0,
        rate=0.01,
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, context_vectors: np.ndarray, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vectors, n_words = pool(batch["text"], context_vectors)
            packed = pa.array([vector.tobytes() for vector in vectors], pa.binary())
            yield batch.drop_columns(["text"]).append_column("vector", packed).filter(
                n_words > 0
            )

    id_hash = xxhash64("doc_id")
    targets = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sampled_df = (
        targets.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    labelled_df = labelled_df.select(id_hash.alias("lot"), "target", "text")
    examples = labelled_df.mapInArrow(
        embed_batches, "lot bigint, target double, vector binary"
    )
    sample = examples.distinct().orderBy("lot", "vector").limit(max_examples).toArrow()
    vectors = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float32).reshape(
        -1, POOLED_DIM
    )
    return vectors.astype(np.float64), sample["target"].to_numpy()


def _fit_temperature(vectors: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature that minimises the cross-entropy of the out-of-fold logits.

    Targets are smoothed following Platt (1999) to avoid overconfidence on a perfectly classified sample.
    """
    logits = np.zeros(len(targets))
    fold_ids = np.arange(len(targets)) % CALIBRATION_FOLDS
    for held_out in (fold_ids == fold for fold in range(CALIBRATION_FOLDS)):
        logits[held_out] = _compute_logits(
            fit_network(vectors[~held_out], targets[~held_out]), vectors[held_out]
        )
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    smoothed_targets = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )

    def cross_entropy(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature)
            - smoothed_targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=cross_entropy))


def _compute_logits(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Compute logits with einsum, which unlike matmul gives bitwise-identical results regardless of batching."""
    hidden = np.maximum(
        np.einsum("nd,dh->nh", vectors, weights["hidden"]) + weights["hidden_bias"], 0
    )
    return (hidden * weights["output"]).sum(axis=1) + weights["output_bias"]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
