"""Character-level BiLSTM-CRF sequence tagger (Huang, Xu and Yu, 2015).

Windows are batched along the last array axis, so each step of the recurrence is a few large vectorised operations.
Tag 0 is "outside"; tag n is the n-th span kind.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tracelake.llm.batches import lengths_to_offsets, concat_ranges
from tracelake.llm.optimizer import Weights, minimise

EMBEDDING_DIM = 6
HIDDEN_DIM = 12
WINDOW_SIZE = 384
WINDOW_OVERLAP = 48
STRIDE = WINDOW_SIZE - WINDOW_OVERLAP
INFERENCE_BATCH_SIZE = 1024
TRAIN_BATCH_SIZE = 64
VOCAB_SIZE = 192
# Decay the cell state at each step so long windows do not reach states unseen in the short training examples.
DECAY_RATE = 0.92


class Span(NamedTuple):
    """A labelled text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class _LstmStep(NamedTuple):
    """Activations of one time step in both directions, cached for backpropagation."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A trained tagger: its weights and the span kinds it predicts."""

    kinds: Sequence[str]
    weights: Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each full text using overlapping windows. A span may cross any number of windows."""
        n_windows = np.array(
            [max(1, -((WINDOW_OVERLAP - len(text)) // STRIDE)) for text in texts]
        )
        lengths = n_windows * STRIDE + WINDOW_OVERLAP
        window_offsets = lengths_to_offsets(n_windows)
        char_ids = encode(
            "".join(text.ljust(length, "\n") for text, length in zip(texts, lengths))
        )
        starts = np.repeat(
            lengths_to_offsets(lengths)[:-1], n_windows
        ) + STRIDE * concat_ranges(np.zeros_like(n_windows), n_windows)
        windows = np.lib.stride_tricks.sliding_window_view(char_ids, WINDOW_SIZE)
        batches = np.array_split(starts, -(-len(starts) // INFERENCE_BATCH_SIZE))
        paths = np.concatenate([self._decode(windows[batch].T) for batch in batches])
        return [
            self._spans_of(merge_window_tags(paths[a:b])[: len(text)])
            for text, (a, b) in zip(texts, pairwise(window_offsets))
        ]

    def _decode(self, char_ids: np.ndarray) -> np.ndarray:
        char_ids = np.ascontiguousarray(char_ids)
        scores = _compute_emission_scores(
            self.weights, _run_bilstm(self.weights, char_ids), char_ids.shape
        )
        return viterbi_decode(scores, self.weights["transitions"]).T

    def _spans_of(self, tags: np.ndarray) -> list[Span]:
        if not tags.any():
            return []
        boundaries = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
        return [
            Span(self.kinds[tags[start] - 1], start, end)
            for start, end in pairwise(boundaries)
            if tags[start]
        ]


def encode(text: str) -> np.ndarray:
    """Map each code point to an id. Digits share one id, other ASCII is unchanged, and the rest use 64 hash buckets."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_ids = code_points.astype(np.uint8)
    non_ascii_idx = np.flatnonzero(code_points > 127)
    char_ids[non_ascii_idx] = 128 + code_points[non_ascii_idx] % (VOCAB_SIZE - 128)
    return np.frombuffer(
        char_ids.tobytes().translate(bytes.maketrans(b"123456789", b"0" * 9)), np.uint8
    )


def fit_tagger(
    kinds: Sequence[str],
    char_ids: np.ndarray,
    tags: np.ndarray,
    sample_weights: np.ndarray,
    steps: int,
) -> Tagger:
    """Train on windows of `char_ids` and their `tags`, one per row, sampled in proportion to `sample_weights`."""
    rng = np.random.default_rng(0)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_idx = rng.choice(
            len(char_ids), TRAIN_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        gradients = compute_loss_and_gradients(
            weights, char_ids[batch_idx].T, tags[batch_idx].T
        )[1]
        norm = np.sqrt(sum(np.sum(gradient**2) for gradient in gradients.values()))
        return {
            name: gradient / max(1, norm / 5) for name, gradient in gradients.items()
        }

    return Tagger(
        tuple(kinds),
        minimise(
            init_weights(len(kinds) + 1, rng), compute_batch_gradients, steps, rate=0.02
        ),
    )


def init_weights(n_tags: int, rng: np.random.Generator) -> Weights:
    """Initialise weights. Letters of the same case start with the same embedding to generalise from few examples."""
    embeddings = rng.normal(0, 1, (EMBEDDING_DIM, VOCAB_SIZE))
    embeddings[:, encode(string.ascii_uppercase)] = embeddings[:, [ord("A")]]
    embeddings[:, [*encode(string.ascii_lowercase), *range(128, VOCAB_SIZE)]] = (
        embeddings[:, [ord("a")]]
    )
    lstm_weights = rng.normal(
        0, 0.15, (2, 4 * HIDDEN_DIM, HIDDEN_DIM + EMBEDDING_DIM + 1)
    )
    lstm_weights[:, HIDDEN_DIM : 2 * HIDDEN_DIM, -1] = 0.75
    weights = {
        "embeddings": embeddings,
        "cells": lstm_weights,
        "output": np.zeros((2, n_tags, HIDDEN_DIM)),
        "transitions": 2 * np.eye(n_tags),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def compute_loss_and_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean negative log-likelihood of `tags` and its gradients for a batch of windows, one per column."""
    steps = list(_run_bilstm(weights, char_ids))
    scores = _compute_emission_scores(weights, steps, char_ids.shape)
    loss, d_scores, d_transitions = _compute_crf_loss_and_gradients(
        scores, weights["transitions"], tags
    )
    gradients = {name: np.zeros_like(value) for name, value in weights.items()} | {
        "transitions": d_transitions
    }
    d_embedded = np.zeros(
        (len(char_ids), EMBEDDING_DIM, char_ids.shape[1]), d_scores.dtype
    )
    d_hidden = d_cell = 0
    for t, step in reversed(list(enumerate(steps))):
        d_output = d_scores[[t, -1 - t]]
        gradients["output"] += d_output @ step.hidden.swapaxes(1, 2)
        d_hidden = d_hidden + weights["output"].swapaxes(1, 2) @ d_output
        input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
        d_cell = d_cell + d_hidden * output_gate * (1 - step.squashed_cell**2)
        d_forget = d_cell * DECAY_RATE * step.cell_before
        d_candidate = d_cell * input_gate * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_cell * candidate, d_forget, d_hidden * step.squashed_cell, d_candidate],
            axis=1,
        )
        d_gates[:, : 3 * HIDDEN_DIM] *= (
            2 * step.gates[:, : 3 * HIDDEN_DIM] * (1 - step.gates[:, : 3 * HIDDEN_DIM])
        )
        gradients["cells"] += d_gates @ step.inputs.swapaxes(1, 2)
        d_inputs = weights["cells"].swapaxes(1, 2) @ d_gates
        d_embedded[t] += d_inputs[0, HIDDEN_DIM:-1]
        d_embedded[-1 - t] += d_inputs[1, HIDDEN_DIM:-1]
        d_hidden = d_inputs[:, :HIDDEN_DIM]
        d_cell = d_cell * DECAY_RATE * forget_gate
    for dim in range(EMBEDDING_DIM):
        gradients["embeddings"][dim] = np.bincount(
            char_ids.ravel(), d_embedded[:, dim].ravel(), VOCAB_SIZE
        )
    return loss, gradients


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tags, shaped (time, window). Modifies `scores`, shaped (time, tag, window), in place."""
    all_outside = np.ones(scores.shape[2], bool)
    for prev_scores, curr_scores in pairwise(scores):
        best = (prev_scores[:, None] + transitions[:, :, None]).max(axis=0)
        all_outside &= best[0] == prev_scores[0] + transitions[0, 0]
        curr_scores += best - best[0]
    tagged_idx = np.flatnonzero(~all_outside | (scores[-1].argmax(axis=0) > 0))
    scores, paths = scores[:, :, tagged_idx], np.zeros(
        (len(scores), len(all_outside)), np.int8
    )
    transition_scores = 0
    for t in reversed(range(len(scores))):
        paths[t, tagged_idx] = tags = (scores[t] + transition_scores).argmax(axis=0)
        transition_scores = transitions[:, tags]
    return paths


def merge_window_tags(paths: np.ndarray) -> np.ndarray:
    """Merge the tags of overlapping windows, one per row, into a single sequence for the full text.

    Adjacent windows are spliced where their tags agree, as close as possible to the middle of the overlap. The result
    then contains only transitions predicted by some window, and each tag comes from a window with surrounding context.
    """
    tails = paths[:-1, STRIDE:]
    heads = paths[1:, :WINDOW_OVERLAP]
    positions = np.arange(WINDOW_OVERLAP)
    splice_idx = (
        np.abs(positions - WINDOW_OVERLAP // 2) + WINDOW_OVERLAP * (tails != heads)
    ).argmin(axis=1)
    merged = paths[:, :STRIDE].copy()
    merged[1:, :WINDOW_OVERLAP] = np.where(
        positions < splice_idx[:, None], tails, heads
    )
    return np.concatenate([merged.ravel(), paths[-1, STRIDE:]])


def _run_bilstm(weights: Weights, char_ids: np.ndarray) -> Iterator[_LstmStep]:
    """Run both LSTMs; the first axis of each array is the direction. Gates use (1 + tanh) / 2, a steeper sigmoid."""
    lstm_weights = weights["cells"]
    embeddings = np.ascontiguousarray(weights["embeddings"].T)
    hidden = cell = np.zeros((2, HIDDEN_DIM, char_ids.shape[1]), lstm_weights.dtype)
    for step_char_ids in np.stack([char_ids, char_ids[::-1]], axis=1):
        inputs = np.empty(
            (2, lstm_weights.shape[2], char_ids.shape[1]), lstm_weights.dtype
        )
        embedded = embeddings.take(step_char_ids, axis=0).swapaxes(1, 2)
        inputs[:, :HIDDEN_DIM], inputs[:, HIDDEN_DIM:-1], inputs[:, -1] = (
            hidden,
            embedded,
            1,
        )
        gates = lstm_weights @ inputs
        np.tanh(gates, out=gates)
        gates[:, : 3 * HIDDEN_DIM] += 1
        gates[:, : 3 * HIDDEN_DIM] *= 0.5
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        prev_cell = cell
        cell = DECAY_RATE * forget_gate * cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        hidden = output_gate * tanh_cell
        yield _LstmStep(inputs, gates, prev_cell, tanh_cell, hidden)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[:, start : start + HIDDEN_DIM]
        for start in range(0, 4 * HIDDEN_DIM, HIDDEN_DIM)
    ]


def _compute_emission_scores(
    weights: Weights, steps: Iterator[_LstmStep], shape: tuple[int, int]
) -> np.ndarray:
    output_weights = weights["output"]
    scores = np.zeros(
        (shape[0], output_weights.shape[1], shape[1]), output_weights.dtype
    )
    for t, step in enumerate(steps):
        forward_scores, backward_scores = output_weights @ step.hidden
        scores[t] += forward_scores
        scores[-1 - t] += backward_scores
    return scores


def _compute_crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean CRF loss and its gradients w.r.t. scores and transitions (expected minus observed counts)."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    norms = np.empty((len(tags), 1, tags.shape[1]))
    for t in range(len(tags)):
        unscaled_alpha = exp_scores[t] * (exp_trans.T @ alpha[t - 1] if t else 1)
        norms[t] = unscaled_alpha.sum(axis=0)
        alpha[t] = unscaled_alpha / norms[t]
    for t in range(len(tags) - 1, 0, -1):
        beta[t - 1] = exp_trans @ (exp_scores[t] * beta[t]) / norms[t]

    observed = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(np.float64)
    observed_trans = np.einsum("tib,tjb->ij", observed[:-1], observed[1:])
    expected_trans = exp_trans * np.einsum(
        "tib,tjb->ij", alpha[:-1], (exp_scores * beta / norms)[1:]
    )
    loss = (
        np.log(norms).sum()
        - (observed * scores).sum()
        - (observed_trans * transitions).sum()
    )
    n_windows = tags.shape[1]
    d_scores = (alpha * beta - observed) / n_windows
    d_transitions = (expected_trans - observed_trans) / n_windows
    return (
        loss / n_windows,
        d_scores.astype(scores.dtype),
        d_transitions.astype(scores.dtype),
    )
