"""Test source mixing: per-source targets, sampling rates and rounding."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows
from tracelake.llm.mixing import assign_round_robin_weights, plan_mix
from tracelake.llm.queries import source_mix

# One source to downsample, with many equal-length documents; one to upsample almost 3x; and several that are too
# small to fill their weighted share.
SKEWED_DOCUMENTS = [
    *(
        (i, generate_text(i, 20 if i % 2 else 1 + i % 37), "a")
        for i in range(1000, 1400)
    ),
    *((i, generate_text(i, 1 + i % 50), "b") for i in range(2000, 2090)),
    *[(i, generate_text(i, 1 + i % 30), "c") for i in range(3000, 3100)] * 2,
    (1, "tiny source", "d"),
    (2, None, "e"),
    (3, "no source at all", None),
]


def expected_targets(rows) -> dict:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * word_counts[source]
        ]
        if not capped:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * word_counts[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sample_corpus_sources_meet_targets(spark, corpus_dir, corpus):
    docs = {
        doc["doc_id"]: (doc["doc_id"], doc["text"], doc["source"])
        for doc in corpus["documents"]
    }
    targets = expected_targets(docs.values())
    sampled_words = Counter()
    rows = source_mix(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        _, text, source = docs[row.doc_id]
        assert (row.size, row.target) == (
            len(split_on_whitespace(text)),
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.01)


def test_rate_tilting_and_rounding_are_independent_of_partitioning(spark, at_scale):
    reports = []
    for session, rows in (
        (spark, SKEWED_DOCUMENTS),
        (at_scale, SKEWED_DOCUMENTS[::-1]),
    ):
        docs = documents(session, rows)
        reports.append(
            plan_mix(docs, assign_round_robin_weights(docs)).report(docs).collect()
        )
    assert_same_rows(*reports)

    rows_by_source = defaultdict(list)
    for row in reports[0]:
        rows_by_source[row.source].append(row)
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
    for source, target in expected_targets(SKEWED_DOCUMENTS).items():
        rows = rows_by_source[source]
        tilt_params = [
            math.log(row.rate) / row.size for row in rows if 0 < row.rate < 3
        ]
        assert tilt_params == pytest.approx(tilt_params[:1] * len(tilt_params))
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-4
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            target, abs=3
        )


def test_edge_case_copy_counts_match_report(session):
    docs = documents(session, EDGE_CASE_DOCUMENTS).withColumnRenamed("lang", "copy")
    mix = plan_mix(docs, assign_round_robin_weights(docs))
    report = mix.report(docs).collect()
    mixed = mix.apply(docs).collect()
    assert len(report) == len(EDGE_CASE_DOCUMENTS)
    assert {row.source: row.target for row in report} == pytest.approx(
        expected_targets(EDGE_CASE_DOCUMENTS)
    )
    expected = [
        (row.doc_id, copy) for row in report for copy in range(1, row.copies + 1)
    ]
    assert_same_rows([(row.doc_id, row.copy) for row in mixed], expected)
    assert_extra_columns_kept(mixed)


def test_excludes_unweighted_source_with_reduced_budget(spark, capsys):
    docs = documents(spark, [(i, "four words in all", "ab"[i % 2]) for i in range(40)])
    weights = spark.createDataFrame(
        [("a", 0.5), ("absent", 9.0)], "source string, weight double"
    )
    mixed = plan_mix(docs, weights, budget=0.25).apply(docs)
    mixed.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert Counter(row.source for row in mixed.collect()) == {"a": 10}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = documents(spark, rows)
    assert plan_mix(docs, assign_round_robin_weights(docs)).apply(docs).collect() == []
