"""Score documents with a language model trained on the corpus, alongside a unigram baseline."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from tracelake.llm.batches import split_words
from tracelake.llm.ppm import ORDER, train_ppm
from tracelake.llm.unit_tables import (
    MAX_COMMON_UNITS,
    UnitTable,
    count_units,
    sum_unit_values,
)
from tracelake.session import materialize

SMOOTHING = 0.1


def score_documents(
    docs: DataFrame,
    learn: Column,
    order: int = ORDER,
    max_common_units: int = MAX_COMMON_UNITS,
) -> DataFrame:
    """Train on the rows where `learn` is true, then score every row. The output columns are:

    - `doc_id`; `bits`, the text's code length under prediction by partial matching (PPM) with contexts of up to
      `order` bytes; and `score`, the equivalent log10 probability.
    - `base_score`, the log10 probability under an additively smoothed unigram model of the words plus an end-of-text
      token; `n_tokens`; `n_known`, the number of in-vocabulary tokens; and `train_tokens`, the training set size.

    A-Z are lowercased, and a null text is treated as empty, so only its end marker is encoded. Rows with null or
    duplicate ids are trained on and scored normally, and other columns are ignored. Without training rows, all bytes
    are equally likely. `max_common_units` limits the data broadcast to every task and does not affect the result.
    """
    counts = materialize(count_units(docs, _split_tokens, "string", learn))
    train_words, vocab_size = counts.agg(
        zeroifnull(F.sum("seen")), count_if(col("seen") > 0)
    ).first()
    n_end_tokens = docs.filter(learn).count()
    train_tokens = train_words + n_end_tokens
    distinct_tokens = vocab_size + bool(n_end_tokens)
    log_total = math.log10(train_tokens + SMOOTHING * (distinct_tokens + 1))

    value_cols = {
        "words": lit(1.0),
        "known": (col("seen") > 0).cast("double"),
        "base": log10(col("seen") + SMOOTHING) - log_total,
    }
    tables = [
        UnitTable(_split_tokens, counts.withColumns(value_cols), list(value_cols)),
        train_ppm(docs, learn, order),
    ]
    return sum_unit_values(docs, tables, max_common_units).select(
        "doc_id",
        (col("words").cast("long") + 1).alias("n_tokens"),
        (col("known").cast("long") + min(n_end_tokens, 1)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("base") + (math.log10(n_end_tokens + SMOOTHING) - log_total)).alias(
            "base_score"
        ),
        (col("bits") * -math.log10(2)).alias("score"),
        "bits",
    )


def _split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = split_words(texts)
    return words.cast(pa.string()), offsets
