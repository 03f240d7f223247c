"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

import re

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import EDGE_CASE_DOCUMENTS, assert_extra_columns_kept, documents
from tests.support import assert_same_rows
from tracelake.llm.queries import read
from tracelake.session import materialize


def word_ngrams(text: str) -> set[tuple]:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}


def test_each_stage_takes_effect_and_matches_end_to_end_run(spark, corpus_dir, corpus):
    docs, results = read(spark, corpus_dir, "documents"), []
    for _, stage in STAGES:
        assert docs.columns == list(corpus["documents"][0])
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append({row.doc_id: row for row in docs.collect()})
    filtered, stripped, deduped, decontaminated, mixed = results

    label_matches = [
        (label["doc_id"] in filtered) == label["quality"] for label in corpus["labels"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
    assert stripped.keys() == filtered.keys() and stripped != filtered
    assert all(row.n_chars == len(row.text) for row in stripped.values())
    assert (
        len({row.text for row in deduped.values()})
        == len(deduped)
        < len({row.text for row in stripped.values()})
    )
    benchmark_ngrams = set().union(
        *(word_ngrams(item["text"]) for item in corpus["benchmark"])
    )
    assert (
        deduped
        != decontaminated
        == {
            doc_id: row
            for doc_id, row in deduped.items()
            if not word_ngrams(row.text) & benchmark_ngrams
        }
    )
    assert mixed.keys() < decontaminated.keys() and {
        row.copy for row in docs.collect()
    } == {1, 2, 3}
    assert_same_rows(run(spark, corpus_dir), docs)


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, stage, rows):
    docs = documents(spark, rows)
    result = stage(spark, docs, corpus_dir)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    output_rows = result.collect()
    assert {(row.doc_id, row.text, row.source) for row in output_rows} <= set(rows)
    assert bool(output_rows) == bool(rows)
    assert_extra_columns_kept(output_rows)
