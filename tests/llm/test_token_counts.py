"""Check histogram-based token statistics against those computed from per-document lengths."""

import math
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows
from tracelake.llm.queries import token_length_histogram
from tracelake.llm.token_counts import (
    Vocabulary,
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_stats,
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            length,
            n,
            length * n,
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length, n in Counter(lengths).items()
    ]


def test_sample_corpus_histogram_matches_huggingface_tokenizer(
    spark, corpus_dir, corpus
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    encoded = tokenizer.encode_batch([doc["text"] for doc in corpus["documents"]])
    assert_same_rows(
        token_length_histogram(spark, corpus_dir),
        expected_histogram(list(map(len, encoded))),
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_each_vocabulary_format_handles_edge_cases(at_scale, name):
    vocabulary = Vocabulary.read(get_tokenizer_path(name))
    rows = [*EDGE_CASE_DOCUMENTS, (1, "<|endoftext|> </s>", "a")]
    count_tokens = vocabulary.counter()
    lengths = sorted(count_tokens(text or "") for _, text, _ in rows)
    assert count_tokens("") == 0 and count_tokens("<|endoftext|>") > 1

    histogram = compute_length_histogram(documents(at_scale, rows), vocabulary)
    limits = [0, 2, 99, 10**9]
    probabilities = [0.1, 0.5, 1]
    assert_same_rows(histogram, expected_histogram(lengths))
    retained = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(lengths) - retained[limit],
            retained[limit],
        )
        for limit in limits
    ]
    assert_same_rows(compute_truncation_stats(histogram, limits), expected)
    quantiles = {p: lengths[math.ceil(p * len(lengths)) - 1] for p in probabilities}
    assert (
        dict(compute_length_quantiles(histogram, probabilities).collect()) == quantiles
    )


def test_token_count_is_exact_for_long_whitespace_run():
    text = "a" + " \n" * 600_000 + "b  c"
    assert Vocabulary.read().counter()(text) == Vocabulary.read(
        get_tokenizer_path("byte_bpe_50k.json")
    ).counter()(text)


def test_empty_input_returns_empty_histogram(spark):
    histogram = compute_length_histogram(documents(spark, []), Vocabulary.read())
    assert histogram.collect() == []
    assert_same_rows(compute_truncation_stats(histogram, [5]), [(5, 0, 0, 0)])
    assert_same_rows(compute_length_quantiles(histogram, [0.5]), [(0.5, None)])
