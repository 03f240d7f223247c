"""Test the prefix-filtered join against brute-force passage matching. All benchmark items are synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    run_reference_sql,
    documents,
    lowercase_ascii,
    generate_text,
)
from tests.support import assert_same_rows
from tracelake.llm import passage_join
from tracelake.llm.decontamination import (
    BROADCAST_BYTES,
    Passages,
    PrefixIndex,
    drop_contaminated,
    find_contamination,
)
from tracelake.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination

BENCHMARK_ITEMS = [
    (1, generate_text(1, 25)),
    (1, generate_text(1, 25)),
    (10, generate_text(1, 12)),
    (2, "Two, WORDS!"),
    (3, "one"),
    (4, None),
    (5, "?!"),
    (6, "ha " * 14),
    (None, generate_text(112, 15)),
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (
        1,
        f"Before. {generate_text(1, 25).upper().replace('É', 'é').replace(' ', ' - ')} After.",
        "a",
    ),
    (2, generate_text(1, 9), "a"),
    (3, " ".join(generate_text(1, 25).split()[9:]), "a"),
    (4, "ha " * 500, "a"),
    (5, "ends with two", "a"),
    (6, "words start this", "a"),
]


@pytest.fixture(params=[BROADCAST_BYTES, -1], ids=["in_tasks", "shuffled"])
def join(request):
    return {"broadcast_bytes": request.param}


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def expected_hits(
    rows, items, window_words=10, min_containment=1.0, shingle_words=5
) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    def is_match(passage, candidate):
        size = min(shingle_words, len(passage))
        offsets = range(len(passage) - size + 1)
        return (
            sum(passage[i : i + size] == candidate[i : i + size] for i in offsets)
            / len(offsets)
            >= min_containment
        )

    passages = [
        (item_id, words[start : start + window_words])
        for item_id, words in (
            (item_id, tokenize(text)) for item_id, text in set(items)
        )
        for start in range(max(len(words) - window_words + 1, bool(words)))
    ]
    expected = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text, _ in rows):
        matches = [
            (item_id, range(start, start + len(passage)))
            for item_id, passage in passages
            for start in range(len(words) - len(passage) + 1)
            if is_match(passage, words[start : start + len(passage)])
        ]
        item_ids = {item_id for item_id, _ in matches} - {None}
        hits = {pos for _, span in matches for pos in span}
        expected.append((doc_id, len(words), sorted(item_ids), sorted(hits)))
    return expected


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    rows = benchmark_contamination(spark, corpus_dir).collect()
    assert 0 < sum(row.contaminated for row in rows) < len(rows) / 2
    assert_same_rows(
        rows,
        run_reference_sql(
            BENCHMARK_CONTAMINATION_SQL, corpus_dir, "documents", "benchmark"
        ),
    )


def test_handles_edge_cases_and_high_frequency_passage(session, join, monkeypatch):
    monkeypatch.setattr(passage_join, "PROBES_PER_SLICE", 50)
    actual = find_contamination(
        documents(session, ROWS), benchmark(session, BENCHMARK_ITEMS), **join
    )
    assert_same_rows(actual, expected_hits(ROWS, BENCHMARK_ITEMS))


@pytest.mark.parametrize("min_containment", [1.0, 0.7, 0.4])
def test_prefix_filter_has_no_false_negatives_at_any_threshold(
    spark, join, min_containment
):
    rng = Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 60))), "a")
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(5, 12))))
        for item_id in range(12)
    ]
    match_options = {
        "window_words": 8,
        "min_containment": min_containment,
        "shingle_words": 2,
    }
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), **match_options, **join
    )
    assert_same_rows(actual, expected_hits(rows, items, *match_options.values()))


def test_indexes_passage_by_rarest_shingle_only():
    passages = Passages(
        pa.table({"item_id": [1], "text": ["a b c d"]}),
        window_words=10,
        shingle_words=2,
    )
    frequencies = np.zeros(3, np.int64)
    frequencies[passages.shingles] = [900, 2, 40]
    assert PrefixIndex(passages, frequencies, 1.0).offsets.tolist() == [1]


def test_preserves_uncontaminated_rows(session):
    actual = drop_contaminated(
        documents(session, ROWS), benchmark(session, BENCHMARK_ITEMS)
    ).collect()
    expected = [
        row[:2]
        for row, (*_, hits) in zip(ROWS, expected_hits(ROWS, BENCHMARK_ITEMS))
        if not hits
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert_extra_columns_kept(actual)


@pytest.mark.parametrize("rows, items", [(ROWS, []), ([], BENCHMARK_ITEMS)])
def test_handles_empty_documents_or_benchmark(spark, join, rows, items):
    actual = find_contamination(documents(spark, rows), benchmark(spark, items), **join)
    assert_same_rows(actual, expected_hits(rows, items))
