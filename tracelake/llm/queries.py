"""Predefined `(spark, data_dir)` queries. Each applies one corpus operator to a full table and returns a report."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tracelake.llm.batches import limit_arrow_batch_size
from tracelake.llm.boilerplate import drop_boilerplate
from tracelake.llm.decontamination import find_contamination
from tracelake.llm.language_model import score_documents
from tracelake.llm.mixing import assign_round_robin_weights, plan_mix
from tracelake.llm.neighbours import build_index
from tracelake.llm.personal_data import (
    label_by_patterns,
    detect_pii_spans,
    train_tagger,
)
from tracelake.llm.personal_patterns import PII_KINDS
from tracelake.llm.quality import THRESHOLD, train_quality_classifier
from tracelake.llm.simhash import find_near_duplicate_groups
from tracelake.llm.token_counts import Vocabulary, compute_length_histogram
from tracelake.llm.url_filter import ALLOW, BLOCK, classify_urls
from tracelake.llm.web import extract_url_host, extract_visible_text
from tracelake.sources.tables import Source

# Rules applied by `url_verdicts`, as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus Parquet table, limiting the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return Source(data_dir).read_as_found(spark, table)


def assign_fold(n_folds: int) -> Column:
    """Assign each document a zero-based fold using the CRC-32 of its id cast to a string."""
    return crc32(col("doc_id").cast("string")) % n_folds


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it matches."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM (SELECT DISTINCT * FROM placed)
), windows AS (
    SELECT is_item, id, place, size, array_to_string(next[:size], ' ') AS passage
    FROM ahead JOIN sizes ON size <= len(next) WHERE NOT is_item OR size = least(n_words, 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM windows doc JOIN windows item USING (passage) WHERE item.is_item AND NOT doc.is_item
), summed AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, summed.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN summed USING (id) WHERE NOT is_item
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = assign_fold(3) == 1
    classifier = train_quality_classifier(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document with round-robin source weights of 1, 2 and 3, preserving corpus size."""
    docs = read(spark, data_dir, "documents")
    report = plan_mix(docs, assign_round_robin_weights(docs)).report(docs)
    return report.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word-count and PPM models trained on 90% of the documents."""
    held_out = assign_fold(10) == 0
    scores = score_documents(read(spark, data_dir, "documents"), learn=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, drop lines that recur across its host, and count the dropped lines."""
    pages = read(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        extract_url_host("url").alias("host"),
        extract_visible_text("html").alias("text"),
    )
    return drop_boilerplate(texts, "host", count_as="lines_dropped")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of document lengths in byte-level BPE tokens, with totals, quantiles and per-limit impact."""
    return compute_length_histogram(
        read(spark, data_dir, "documents"), Vocabulary.read()
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is a multiple of 50."""
    embeddings = read(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 50 = 0"), k=5)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all detected spans."""

    def format_spans(spans: str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("matched", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read(spark, data_dir, "documents")
    pii_df = docs.select(
        "doc_id",
        detect_pii_spans("text", train_tagger(label_by_patterns(docs))).alias("found"),
    )
    return pii_df.withColumn(
        "matched", F.filter("found", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        sha2(format_spans("matched"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["host", "path", "verdict"])
    )
    return classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
