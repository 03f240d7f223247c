"""Tests for the quality classifier on held-out labels and edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    documents,
    generate_text,
)
from tracelake.llm.quality import train_quality_classifier
from tracelake.llm.queries import quality_scores
from tracelake.llm.word_vectors import fit_context_vectors


def generate_low_quality_text(seed: int) -> str:
    """Generate text that is deliberately symbol-heavy or repetitive."""
    return (
        generate_text(seed, 60).replace(" ", "$$$ ")
        if seed % 4 == 1
        else f"{generate_text(seed, 1)} " * 60
    )


LABELLED_DOCUMENTS = [
    (i, generate_low_quality_text(i) if i % 2 else generate_text(i, 60), "a")
    for i in range(40)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus_dir, corpus):
    scores = {row.doc_id: row for row in quality_scores(spark, corpus_dir).collect()}
    assert len(scores) == len(corpus["documents"])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    held_out = [
        (scores[label["doc_id"]], label["quality"]) for label in corpus["labels"]
    ]
    held_out = [(row, quality) for row, quality in held_out if row.held_out]
    for expected in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == expected
                    for row, quality in held_out
                    if quality == expected
                ]
            )
            >= 0.9
        )
    assert np.mean([(row.score - quality) ** 2 for row, quality in held_out]) < 0.02


def test_edge_case_scores_are_independent_of_partitioning(spark, at_scale):
    label_rows = [(i, 1 - i % 2) for i in range(30)] + [
        (0, 1),
        (None, 0),
        (999, 0),
        (100, 1),
        (109, None),
        (110, 7),
    ]
    runs = []
    for session, rows in (
        (spark, LABELLED_DOCUMENTS + EDGE_CASE_DOCUMENTS),
        (at_scale, EDGE_CASE_DOCUMENTS + LABELLED_DOCUMENTS[::-1]),
    ):
        docs = documents(session, rows)
        classifier = train_quality_classifier(
            docs, labels(session, label_rows), max_examples=25
        )
        runs.append(dict(docs.select("text", classifier.score()).collect()))
    assert runs[0] == runs[1]
    assert runs[0][None] == runs[0][""] == 0
    assert [runs[0][text] >= 0.5 for _, text, _ in LABELLED_DOCUMENTS[30:]] == [
        True,
        False,
    ] * 5

    filtered_rows = classifier.keep_good(docs).collect()
    assert len(filtered_rows) == sum(runs[0][text] >= 0.5 for _, text, _ in rows)
    assert_extra_columns_kept(filtered_rows)


def test_words_with_same_context_get_same_vector(spark):
    rows = [(1, "the cat sleeps", "a"), (2, "the dog sleeps", "a"), (3, "lonely", "a")]
    vectors = fit_context_vectors(documents(spark, rows))
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert (len(nonzero_vectors), len(np.unique(nonzero_vectors, axis=0))) == (4, 2)


@pytest.mark.parametrize("rows", [LABELLED_DOCUMENTS, []])
def test_classifier_without_labels_accepts_all_documents(spark, rows):
    docs = documents(spark, rows)
    classifier = train_quality_classifier(docs, labels(spark, []))
    assert [
        score for (score,) in docs.select(classifier.score(col("text"))).collect()
    ] == [0.5] * len(rows)
