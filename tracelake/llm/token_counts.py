"""Exact token statistics computed from a histogram of tokenized document lengths.

Each text is tokenized once and only its length is kept. A corpus of n tokens has fewer than sqrt(2n) + 1 distinct
lengths, and totals, quantiles and truncation statistics can all be derived from cumulative sums over the histogram.
"""

import base64
import math
import os
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tracelake.llm.batches import as_strings, split_batches
from tracelake.plans.measures import key_total, running_sum
from tracelake.plans.slices import Slices
from tracelake.session import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
# Pre-tokenization pattern for byte-level BPE. Trailing whitespace has its own branch to avoid backtracking.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# SPLIT_PATTERN always splits before a run's last whitespace. Chunking long texts there keeps the regex stack small.
_BEFORE_LAST_WHITESPACE_PATTERN = (
    r"(?<=\p{White_Space})(?=\p{White_Space}\P{White_Space})"
)
_LONG_TEXT_THRESHOLD = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: BPE ranks (`.tiktoken`), a tokenizers definition (`.json`) or a SentencePiece `.model`.

    The content is serialized with the tasks, so executors do not need a copy of the file.
    """

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read the file at `path`, defaulting to the byte-level BPE ranks in the TOKENIZER_DIR directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if (
            file.suffix not in (".tiktoken", ".json", ".model")
            or file.stat().st_size > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"{file} is no .tiktoken, .json or .model file of at most {MAX_VOCABULARY_BYTES} bytes"
            )
        return cls(file.suffix, file.read_bytes())

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function that adds no special tokens and treats any in the input as plain text."""
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        if self.suffix == ".json":
            tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def count_tokens(text: str) -> int:
            chunks = (
                regex.split(_BEFORE_LAST_WHITESPACE_PATTERN, text)
                if len(text) > _LONG_TEXT_THRESHOLD
                else [text]
            )
            return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)

        return count_tokens


def compute_length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct token `length` of `text`. Nulls have length 0, and duplicate rows are counted.

    `documents` and `tokens` cover that exact length, `documents_from` and `tokens_from` that length or longer, and
    `total_documents` and `total_tokens` the whole corpus. `share_up_to` is the fraction of documents of at most that
    length, and `truncated_tokens` is the number of tokens left after truncating every document to it. Other columns
    are ignored, and empty input produces empty output.
    """

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = vocabulary.counter()
        length_counts = Counter()
        for batch in split_batches(batches):
            length_counts.update(map(count_tokens, as_strings(batch["text"])))
        if length_counts:
            yield pa.record_batch(
                {
                    "length": list(length_counts),
                    "documents": list(length_counts.values()),
                }
            )

    partial_counts = docs.select("text").mapInArrow(
        count_lengths, "length bigint, documents bigint"
    )
    counts = partial_counts.groupBy("length").agg(F.sum("documents").alias("documents"))
    counts = materialize(
        counts.withColumns({"tokens": expr("length * documents"), "corpus": lit(0)})
    )
    measures = {
        "documents_from": running_sum(col("documents")),
        "tokens_from": running_sum(col("tokens")),
        "total_documents": key_total(col("documents")),
        "total_tokens": key_total(col("tokens")),
    }
    cumulative_counts = Slices.sample(counts, ["corpus"], [-col("length")]).scan(
        counts, **measures
    )
    return cumulative_counts.selectExpr(
        "length",
        "documents",
        "tokens",
        *measures,
        "(total_documents - documents_from + documents) / total_documents AS share_up_to",
        "total_tokens - tokens_from + length * documents_from AS truncated_tokens",
    )


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_lost` and `tokens_kept` for truncation at each `context_limit`."""
    stats = []
    for limit in limits:
        exceeds_limit = col("length") > limit
        truncated_docs = zeroifnull(F.max(when(exceeds_limit, col("documents_from"))))
        tokens_lost = (
            zeroifnull(F.max(when(exceeds_limit, col("tokens_from"))))
            - truncated_docs * limit
        )
        tokens_kept = zeroifnull(F.max("total_tokens")) - tokens_lost
        stats.append(
            struct(lit(limit).cast("long"), truncated_docs, tokens_lost, tokens_kept)
        )
    stats_df = histogram.agg(array(*stats).alias("answers")).select(inline("answers"))
    return stats_df.toDF("context_limit", "documents_cut", "tokens_lost", "tokens_kept")


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the nearest-rank `length` quantile for each probability (`share`), or null if there are no documents."""
    total_docs = histogram.agg(zeroifnull(F.max("total_documents"))).first()[0]
    cumulative_docs = expr("total_documents - documents_from + documents")
    quantiles = (
        struct(
            lit(float(p)),
            F.min(
                when(
                    cumulative_docs >= math.ceil(Fraction(str(p)) * total_docs),
                    col("length"),
                )
            ),
        )
        for p in probabilities
    )
    return (
        histogram.agg(array(*quantiles).alias("answers"))
        .select(inline("answers"))
        .toDF("share", "length")
    )
