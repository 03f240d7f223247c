"""Build a training mix from raw documents: filter by quality, strip boilerplate, deduplicate, decontaminate and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Every stage preserves extra columns regardless of their names, accepts nulls in any column and
texts of any length, and returns an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tracelake.llm.batches import limit_arrow_batch_size
from tracelake.llm.boilerplate import drop_boilerplate
from tracelake.llm.decontamination import drop_contaminated
from tracelake.llm.mixing import assign_round_robin_weights, plan_mix
from tracelake.llm.quality import train_quality_classifier
from tracelake.llm.queries import read
from tracelake.llm.simhash import drop_near_duplicates
from tracelake.session import materialize, materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows accepted by a classifier trained on `labels`, including duplicates. Texts without words are dropped."""
    return train_quality_classifier(docs, read(spark, sf_dir, "labels")).keep_good(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across a site's documents, using `source` as the site, and recompute `n_chars`.

    All rows are kept, even if their text is null or becomes empty. Duplicate texts count once towards line frequency.
    """
    return drop_boilerplate(docs, "source").withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the smallest id. Texts without words form one group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a `benchmark` item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources using round-robin weights of 1, 2 and 3, with the null source ordered last.

    Each row gets up to three copies, numbered in `copy`, and duplicate rows get the same number of copies.
    Texts without words are dropped.
    """
    limit_arrow_batch_size(spark)
    return plan_mix(docs, assign_round_robin_weights(docs)).apply(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in cleaning_stages:
            docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
