"""Test the PII patterns and the tagger's numerics and predictions. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tracelake.llm import tagger as network
from tracelake.llm.personal_data import (
    label_by_patterns,
    detect_pii_spans,
    redact_pii,
    train_tagger,
)
from tracelake.llm.personal_patterns import PII_KINDS, find_pattern_spans
from tracelake.llm.queries import personal_data_report

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(digits[-1::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def generate_pii_value(kind: str, rng: Random) -> str:
    return {
        "email": f"{rng.choice(['tari', 'mosu', 'kaleta'])}.{rng.randint(1, 99)}@mail.example.org",
        "ip": ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": str(rng.randrange(10**15, 10**16)),
        "phone": f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
        "secret": f'token = "{rng.getrandbits(160):040x}"',
    }[kind]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(0)
    kinds = enumerate([*PII_KINDS, "secret"] * 50)
    texts = [
        f"{generate_text(i, 20)} {generate_pii_value(kind, rng)} {generate_text(-i, 20)}, page {i}."
        for i, kind in kinds
    ]
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    return train_tagger(label_by_patterns(documents(spark, rows + EDGE_CASE_DOCUMENTS)))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@.-+_( aé7", "a@b.c", "1.2", "255", "256", "0000", "4111 1111"]
        )
    ).map("".join)
)
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    assert (
        find_pattern_spans("@ " + "a" * 500_000 + " " + "9" * 500_000 + ".1.1.1") == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(value, 0.3)
        for name, value in network.init_weights(3, rng).items()
    }
    symbols = rng.integers(0, 5, (7, 4))
    tags = rng.integers(0, 3, (7, 4))
    loss, gradients = network.compute_loss_and_gradients(weights, symbols, tags)
    for name, value in weights.items():
        perturbation = rng.normal(0, 1e-7, value.shape)
        loss_delta = (
            network.compute_loss_and_gradients(
                weights | {name: value + perturbation}, symbols, tags
            )[0]
            - loss
        )
        assert loss_delta == pytest.approx(
            np.sum(gradients[name] * perturbation), rel=1e-3
        )


def test_viterbi_decoding_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3, 40)) + [[1], [0], [0]]
    transitions = rng.normal(size=(3, 3)) + np.eye(3)

    def find_best_path(window):
        def score_path(path):
            return scores[range(5), path, window].sum() + sum(
                transitions[tag_pair] for tag_pair in pairwise(path)
            )

        return list(max(product(range(3), repeat=5), key=score_path))

    assert network.viterbi_decode(scores.copy(), transitions).T.tolist() == [
        find_best_path(window) for window in range(40)
    ]


def test_merges_overlapping_windows_where_tags_agree():
    paths = np.zeros((2, network.WINDOW_SIZE), np.int8)
    midpoint = network.STRIDE + network.WINDOW_OVERLAP // 2
    paths[0, midpoint - 9 : midpoint + 3] = paths[0, -2:] = paths[1, :2] = 1
    assert np.flatnonzero(network.merge_window_tags(paths)).tolist() == list(
        range(midpoint - 9, midpoint + 3)
    )


def test_tags_unseen_pii_exactly_across_window_boundaries(tagger):
    rng, texts, expected = Random(1), [], []
    for start in range(network.STRIDE - 40, network.WINDOW_SIZE + 10):
        kind = PII_KINDS[start % 4]
        value = generate_pii_value(kind, rng)
        texts.append(
            f"{generate_text(start, 80)[: start - 1]} {value} {generate_text(0, 90)}"
        )
        expected.append([(kind, start, start + len(value))])
    assert (
        np.mean(
            [
                predicted == target
                for predicted, target in zip(tagger.spans(texts), expected)
            ]
        )
        >= 0.95
    )


def test_tagger_detects_pii_missed_by_patterns_and_edge_cases_have_no_spans(
    at_scale, tagger
):
    pii_text = "né 😀 tarimo 10.0.0.7 suka (312) 555-0142 kale tari.5[at]mail.example.org lemo 4111.1111.1111.1111 tari"
    pii_text += ' 4111111111111112 mosu "0f3a9c1be47d20aa56c3e19b7d84f2c601ab93de" kata'
    docs = documents(at_scale, [*EDGE_CASE_DOCUMENTS, (1, pii_text, "a")])
    for text, spans, redacted in docs.select(
        "text", detect_pii_spans("text", tagger), redact_pii("text", tagger)
    ).collect():
        if text == pii_text:
            assert [span.by_pattern for span in spans] == [
                True,
                False,
                False,
                False,
                False,
            ]
            assert redacted == (
                'né 😀 tarimo [IP] suka [PHONE] kale [EMAIL] lemo [CARD] tari 4111111111111112 mosu "[SECRET]" kata'
            )
        else:
            assert (spans, redacted) == ([], text)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("text", [None, ("name", 2, None), ("name", 3, 99)])]]
)
def test_tagger_without_training_examples_returns_no_spans(spark, rows):
    labelled = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    assert train_tagger(labelled).spans(["", "a@b.example"]) == [[], []]


def test_sample_report_includes_all_pattern_spans_without_false_positives_in_prose(
    spark, corpus_dir, corpus
):
    report = {
        row.doc_id: row for row in personal_data_report(spark, corpus_dir).collect()
    }
    assert len(report) == len(corpus["documents"])
    for doc in corpus["documents"]:
        row, spans = report[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", doc["text"]) or not row.spans
