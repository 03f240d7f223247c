"""Classify URLs against any number of allow and block rules, using equi-joins on hashed expressions.

Each URL is expanded into every *expression* (a host suffix plus a path prefix) that a rule could match. Rules are
keyed by a prefix of their SHA-256 digest to keep the join key short, and candidate matches are then verified against
the full digest. Only host depths and path lengths that occur in the rules are expanded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    isnull,
    length,
    lit,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from tracelake.functions.text import ascii_lower
from tracelake.llm.rows import attach, restore_columns
from tracelake.llm.web import extract_url_host, extract_url_path
from tracelake.plans.barriers import with_optimizer_barrier
from tracelake.plans.joins import skew_aware_join

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of `url`, the matching `rule` and the `verdict` to every row of `pages`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the URL's. The
    longest match wins, and block rules win ties. If no rule matches, as for a null URL or one without `://`, `rule` is
    null and the verdict is `default`. Rules without a host or a known verdict are ignored, and a null path matches all
    paths. Duplicate rows are preserved; input columns named like the four added columns are replaced.
    """
    rules = _normalize_rules(rules)
    depths, lengths = rules.agg(
        collect_set(size(_host_labels())), collect_set(length("path"))
    ).first()
    pages = pages.drop("host", "path", "rule", "verdict")
    pages = pages.withColumns(
        {"host": extract_url_host("url"), "path": extract_url_path("url")}
    )

    # URLs that agree up to the rules' maximum host depth and path length share a verdict, so classify them once.
    url_key = struct(
        substring_index("host", ".", -max(depths, default=1)).alias("host"),
        substring("path", 1, max(lengths, default=0)).alias("path"),
    )
    distinct_keys = pages.select(url_key.alias("key")).distinct().select("key", "key.*")
    postings = collect_set(
        struct(_hash_host_path().alias("digest"), _rule_precedence().alias("ruling"))
    )
    rules_by_prefix = rules.groupBy(
        _hash_prefix(_hash_host_path(), prefix_bytes).alias("prefix")
    ).agg(postings.alias("posted"))

    expressions = with_optimizer_barrier(
        _expand_url_expressions(distinct_keys, depths, lengths),
        "digest",
        _hash_host_path(),
    )
    probes = expressions.select(
        "key", "digest", _hash_prefix(col("digest"), prefix_bytes).alias("prefix")
    )
    candidates = skew_aware_join(
        probes, rules_by_prefix, ["prefix"], ["key"], "inner"
    ).withColumn("posted", explode("posted"))
    best_matches = (
        candidates.filter("posted.digest = digest")
        .groupBy("key")
        .agg(F.max("posted.ruling").alias("ruling"))
    )

    verdict = (
        when(isnull("ruling"), default)
        .when(col("ruling.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    joined = attach(pages, url_key, best_matches, xxhash64("url"))
    return joined.select(
        *restore_columns(pages), "ruling.rule", verdict.alias("verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select(
        ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )


def _expand_url_expressions(
    url_keys: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Return one row per combination of `host` suffix (label count in `depths`) and `path` prefix (in `lengths`)."""

    def explode_up_to(values: list[int], max_value: Column) -> Column:
        return explode(
            F.filter(lit(values).cast("array<int>"), lambda value: value <= max_value)
        )

    expanded = url_keys.withColumn("depth", explode_up_to(depths, size(_host_labels())))
    expanded = expanded.withColumn("length", explode_up_to(lengths, length("path")))
    return expanded.selectExpr(
        "key",
        "substring_index(host, '.', -depth) AS host",
        "left(path, length) AS path",
    )


def _host_labels() -> Column:
    return split("host", r"\.")


def _hash_host_path() -> Column:
    """Hash `host` and `path` with SHA-256. `#` is a safe separator because no URL host or path contains it."""
    return sha2(concat_ws("#", "host", "path"), 256)


def _hash_prefix(digest: Column, n_bytes: int) -> Column:
    return unhex(substring(digest, 1, 2 * n_bytes))


def _rule_precedence() -> Column:
    rule = concat("host", "path")
    return struct(
        length(rule).alias("length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
    )
