"""Test the unigram and PPM language models against sequential reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lowercase_ascii,
    split_on_whitespace,
)
from tests.support import assert_same_rows
from tracelake.llm.language_model import score_documents
from tracelake.llm.queries import language_model_scores

END_SYMBOL = "the end"


def train_reference_ppm(training_texts: list[str | None], order: int):
    """Train a PPM model and return functions for a text's code length and a symbol's probability given its context."""

    def count_ngrams(text):
        symbols = ("start",) * order + (*lowercase_ascii(text).encode(), END_SYMBOL)
        return Counter(
            (symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))
        )

    counts_by_context = defaultdict(Counter)
    for text in training_texts:
        for (context, symbol), count in count_ngrams(text).items():
            for start in range(order + 1):
                counts_by_context[context[start:]][symbol] += count

    @cache
    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                other: n
                for other, n in counts_by_context[context[start:]].items()
                if other not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (255 - len(excluded))

    return (
        lambda text: -sum(
            n * math.log2(probability(*ngram))
            for ngram, n in count_ngrams(text).items()
        ),
        probability,
    )


def expected_scores(rows, training_texts: list[str | None], order: int) -> list[tuple]:
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_on_whitespace(text), END_SYMBOL]
    )
    total, (code_length, _) = counts.total(), train_reference_ppm(training_texts, order)
    expected = []
    for doc_id, text, *_ in rows:
        tokens, bits = [*split_on_whitespace(text), END_SYMBOL], code_length(text)
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_in_vocab,
                total,
                unigram_score,
                -bits * math.log10(2),
                bits,
            )
        )
    return expected


def test_sample_corpus_scores_match_reference(spark, corpus_dir, corpus):
    rows = [(doc["doc_id"], doc["text"]) for doc in corpus["documents"]]
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    expected = expected_scores(
        rows, [text for doc_id, text in rows if doc_id not in held_out], order=4
    )
    assert_same_rows(
        language_model_scores(spark, corpus_dir),
        [(doc_id, doc_id in held_out, *rest) for doc_id, *rest in expected],
    )


@pytest.mark.parametrize("order, common_units", [(1, 0), (2, 20), (6, 500)])
def test_edge_case_scores_match_reference_across_orders_and_common_units(
    at_scale, order, common_units
):
    scores = score_documents(
        documents(at_scale, EDGE_CASE_DOCUMENTS),
        col("source") == "a",
        order,
        common_units,
    ).collect()
    expected = expected_scores(
        EDGE_CASE_DOCUMENTS,
        [text for _, text, source in EDGE_CASE_DOCUMENTS if source == "a"],
        order,
    )
    assert_same_rows(
        *(sorted(rows, key=lambda row: row[-1]) for rows in (scores, expected))
    )


def test_symbol_probabilities_sum_to_one():
    _, probability = train_reference_ppm(["abracadabra", "cabbage"], order=2)
    for context in (b"ab", b"ra", b"zb", b"zz"):
        assert sum(
            probability(tuple(context), symbol) for symbol in [*range(254), END_SYMBOL]
        ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS[:6], []])
def test_handles_empty_training_set(spark, rows):
    assert_same_rows(
        score_documents(documents(spark, rows), lit(False)),
        expected_scores(rows, [], order=4),
    )
