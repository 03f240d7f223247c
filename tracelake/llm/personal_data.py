"""Detect and redact PII using validated regex matches, supplemented by a trained character-level tagger."""

import re
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, shiftrightunsigned, xxhash64

from tracelake.llm.batches import as_strings, split_batches, chunk_texts
from tracelake.llm.personal_patterns import (
    is_plausible,
    find_pattern_spans,
    generate_format_variant,
    find_training_spans,
)
from tracelake.llm.tagger import Span, Tagger, encode, fit_tagger
from tracelake.session import materialize, materialized

SAMPLE_DOCUMENTS = 10_000
EXAMPLES_PER_STRATUM = 1_000
EXAMPLE_LENGTH = 64
EXAMPLES_PER_SPAN = 4
TRAINING_STEPS = 500
_SPANS_DDL = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_EXAMPLES_SCHEMA = pa.schema(
    {"stratum": pa.string(), "text": pa.string(), "kinds": pa.list_(pa.string())}
)
# Strata for negative examples, anchored outside labelled spans on a digit, a symbol or any character.
_UNLABELLED_PATTERNS = {
    "(digits)": re.compile(r"[0-9]"),
    "(signs)": re.compile(r"[^\w\s.,]"),
    "(plain)": re.compile(r"(?s)."),
}


def detect_pii_spans(text: Column | str, tagger: Tagger) -> Column:
    """Return a text's PII spans, sorted by start: `kind`, `start` and `end` in code points, and a `by_pattern` flag.

    All spans from `find_pattern_spans` are kept, and plausible tagger spans are added if they overlap none of them.
    Null and empty texts have no spans. The result depends only on the text, so duplicate rows get the same spans.
    """

    @arrow_udf(_SPANS_DDL)
    def find_personal_data(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _iter_detected_spans(texts, tagger)],
            _SPANS_ARROW_TYPE,
        )

    return find_personal_data(text)


def redact_pii(text: Column | str, tagger: Tagger) -> Column:
    """Replace each span from `detect_pii_spans` with a placeholder for its kind, e.g. `[EMAIL]`. Nulls are preserved.

    Overlapping spans are merged and take the kind of the first.
    """

    def mask_spans(original: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            parts += (
                [original[cursor:start], f"[{kind.upper()}]"] if start >= cursor else []
            )
            cursor = max(cursor, end)
        return "".join([*parts, original[cursor:]])

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [mask_spans(*result) for result in _iter_detected_spans(texts, tagger)],
            pa.string(),
            mask=is_null,
        )

    return redact(text)


def label_by_patterns(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Build weakly labelled training data (`text`, `spans`) from a hash-based sample of about `sample_documents` texts.

    Keys and passwords are also labelled, as 'secret', and each text with spans is augmented with a copy that uses
    format variants of them. This lets the tagger generalise beyond the patterns.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            labelled = [
                (text, find_training_spans(text)) for text in as_strings(batch["text"])
            ]
            labelled += [
                _augment_spans(text, spans) for text, spans in labelled if spans
            ]
            spans = pa.array(
                [[(*span, True) for span in spans] for _, spans in labelled],
                _SPANS_ARROW_TYPE,
            )
            yield pa.record_batch(
                {"text": [text for text, _ in labelled], "spans": spans}
            )

    fraction = sample_documents / max(docs.count(), 1)
    sample = (
        docs.select("text").filter(_hash_to_unit_interval("text") < fraction).distinct()
    )
    return materialize(
        sample.mapInArrow(label_batches, f"text string, spans {_SPANS_DDL}")
    )


def train_tagger(
    labelled: DataFrame,
    examples_per_stratum: int = EXAMPLES_PER_STRATUM,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Train a tagger on `text` labelled with `spans` (`kind`, `start`, `end`), inferring the kinds from the data.

    Executors extract short examples around spans and unlabelled positions. Training uses a deterministic, hash-based
    sample of up to about `examples_per_stratum` for each kind and each of the three negative strata. Null texts, null
    span lists and incomplete spans are ignored, and duplicate rows count once. Without spans, the tagger tags nothing.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = zip(as_strings(batch["text"]), batch["spans"].to_pylist())
            yield pa.RecordBatch.from_pylist(
                [
                    example
                    for row in rows
                    for example in _extract_training_examples(*row)
                ],
                _EXAMPLES_SCHEMA,
            )

    examples = labelled.select("text", "spans").mapInArrow(
        extract_examples, "stratum string, text string, kinds array<string>"
    )
    with materialized(
        examples.distinct().withColumn("lot", _hash_to_unit_interval("text", "kinds"))
    ) as deduplicated:
        is_sampled = lit(False)
        for stratum, size in deduplicated.groupBy("stratum").count().collect():
            is_sampled |= (col("stratum") == stratum) & (
                col("lot") < examples_per_stratum / size
            )
        sample = (
            deduplicated.filter(is_sampled)
            .toArrow()
            .sort_by([("stratum", "ascending"), ("lot", "ascending")])
            .to_pydict()
        )

    kinds = sorted(
        {kind for example_kinds in sample["kinds"] for kind in example_kinds} - {""}
    )
    kind_to_tag = {kind: tag for tag, kind in enumerate(["", *kinds])}
    tags = np.array(
        [
            [kind_to_tag[kind] for kind in example_kinds]
            for example_kinds in sample["kinds"]
        ]
    )
    _, strata, stratum_sizes = np.unique(
        sample["stratum"], return_inverse=True, return_counts=True
    )
    symbols = encode("".join(sample["text"])).reshape(-1, EXAMPLE_LENGTH)
    return fit_tagger(
        kinds, symbols, tags, stratum_sizes[strata] ** -0.75, steps if kinds else 0
    )


def _hash_to_unit_interval(*columns: str) -> Column:
    """Hash the column values to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def _iter_detected_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[str, list[tuple]]]:
    for chunk in chunk_texts(texts):
        strings = as_strings(texts[chunk])
        for text, predicted_spans in zip(strings, tagger.spans(strings)):
            matched_spans, is_covered = find_pattern_spans(text), np.zeros(
                len(text), bool
            )
            for span in matched_spans:
                is_covered[span.start : span.end] = True
            extra_spans = [
                (kind, start, end, False)
                for kind, start, end in predicted_spans
                if not is_covered[start:end].any()
                and is_plausible(kind, text[start:end])
            ]
            yield text, sorted(
                [(*span, True) for span in matched_spans] + extra_spans,
                key=lambda span: span[1],
            )


def _augment_spans(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    rng = Random(text)
    parts = []
    shifted_spans = []
    cursor = 0
    shift = 0
    for kind, start, end in spans:
        if start >= cursor:
            variant = generate_format_variant(kind, text[start:end], rng)
            parts += [text[cursor:start], variant]
            shifted_spans.append(
                Span(kind, start + shift, start + shift + len(variant))
            )
            cursor, shift = end, shifted_spans[-1].end - end
    return "".join([*parts, text[cursor:]]), shifted_spans


def _extract_training_examples(text: str, labels: list[dict] | None) -> Iterator[dict]:
    """Yield fixed-length text windows with each character's kind, or an empty string if it is outside all spans."""
    spans = [
        Span(label["kind"], label["start"], label["end"])
        for label in labels or []
        if label
    ]
    spans = [
        span
        for span in spans
        if None not in span and 0 <= span.start < span.end <= len(text)
    ]
    rng = Random(text)
    padded = text + "\n" * EXAMPLE_LENGTH
    kinds = [""] * len(padded)
    for kind, start, end in reversed(spans):
        kinds[start:end] = [kind] * (end - start)
    anchors = [
        (kind, rng.randrange(start, end))
        for kind, start, end in spans
        for _ in range(EXAMPLES_PER_SPAN)
    ]
    for stratum, pattern in _UNLABELLED_PATTERNS.items():
        for _ in range(2):
            match = pattern.search(text, rng.randint(0, len(text)))
            if match and not kinds[match.start()]:
                anchors.append((stratum, match.start()))
    for stratum, anchor in anchors:
        start = max(
            0, anchor - rng.randrange(EXAMPLE_LENGTH // 4, 3 * EXAMPLE_LENGTH // 4)
        )
        window = slice(start, start + EXAMPLE_LENGTH)
        yield {"stratum": stratum, "text": padded[window], "kinds": kinds[window]}
