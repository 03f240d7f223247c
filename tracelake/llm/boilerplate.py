"""Remove boilerplate lines repeated across a site's pages, such as menus and footers. Uses built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    named_struct,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tracelake.llm.rows import attach, restore_columns
from tracelake.plans.barriers import with_optimizer_barrier
from tracelake.plans.joins import skew_aware_join
from tracelake.session import materialize

MAX_RATIO = 0.02
MIN_PAGES = 5
MIN_MAJORITY = 3


def drop_boilerplate(
    pages: DataFrame,
    site: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove each site's boilerplate (see `find_boilerplate_lines`) from `text`, keeping all rows and other columns.

    Null texts and blank lines are preserved, and a page containing only boilerplate becomes empty. If `count_as` is
    set, the number of removed lines is written to that column.
    """
    by_site = find_boilerplate_lines(pages, site, max_ratio, min_pages).groupBy(
        struct("site").alias("key")
    )
    site_boilerplate = by_site.agg(collect_list("line").alias("of_site"))
    joined = attach(
        pages,
        _site_key(site),
        site_boilerplate,
        xxhash64("text"),
        lines=split("text", "\n"),
    )
    joined = with_optimizer_barrier(joined, "hashes", transform("lines", _hash_line))
    matched_hashes = array_intersect(coalesce("of_site", array()), "hashes")
    content_lines = F.filter(
        "lines", lambda _, i: ~array_contains("found", get("hashes", i))
    )
    joined = with_optimizer_barrier(joined, "found", matched_hashes).withColumn(
        "kept", content_lines
    )

    updates = {"text": array_join("kept", "\n")}
    if count_as:
        updates[count_as] = zeroifnull(array_size("lines") - array_size("kept")).cast(
            "long"
        )
    new_cols = (
        value.alias(name)
        for name, value in updates.items()
        if name not in pages.columns
    )
    return joined.select(*restore_columns(pages, **updates), *new_cols)


def find_boilerplate_lines(
    pages: DataFrame,
    site: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return `site`, `line` (a hash), `pages` and `site_pages` for lines on more than `max_ratio` of a site's pages.

    On a small site every line exceeds that ratio, so a line must also appear on at least `min_pages` pages, or on a
    majority of the site's pages and at least three. Text is split on line feeds and lines are trimmed before
    comparison. Lines are deduplicated per page, and pages with identical lines per site, so duplicate pages are not
    mistaken for boilerplate. Null and blank pages are ignored. A null site forms its own group. A site has at most
    1 / `max_ratio` times as many boilerplate lines as its average page has lines.
    """
    line_hashes = array_distinct(
        array_remove(transform(split("text", "\n"), _hash_line), _hash_line(lit("")))
    )
    hashed_pages = with_optimizer_barrier(
        pages.select(_site_key(site).alias("key"), "text"), "lines", line_hashes
    )
    distinct_pages = (
        hashed_pages.select("key", "lines").filter(array_size("lines") > 0).distinct()
    )

    # Append a null sentinel line to each page so that the same aggregation yields the site's total page count.
    occurrences = distinct_pages.selectExpr(
        "key", "explode(concat(lines, array(NULL))) AS line"
    )
    counts = occurrences.groupBy("key", "line").agg(count("*").alias("pages"))
    counts = materialize(counts.filter(col("pages") >= min(min_pages, MIN_MAJORITY)))
    site_totals = counts.filter("line IS NULL").select(
        "key", col("pages").alias("site_pages")
    )
    line_stats = skew_aware_join(
        counts.filter("line IS NOT NULL"), site_totals, ["key"], ["line"], "inner"
    )
    ratio = col("pages") / col("site_pages")
    is_boilerplate = (ratio > max_ratio) & ((col("pages") >= min_pages) | (ratio > 0.5))
    return line_stats.filter(is_boilerplate).select(
        "key.site", "line", "pages", "site_pages"
    )


def _site_key(site: Column | str) -> Column:
    return named_struct(lit("site"), site)


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))
