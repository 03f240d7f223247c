"""Check URL classification against brute-force rule matching. All URLs are synthetic."""

from itertools import product

import pytest

from tests.llm.support import run_reference_sql
from tests.support import assert_same_rows
from tracelake.llm.__main__ import main
from tracelake.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from tracelake.llm.url_filter import classify_urls


def apply_url_rules(spark, urls, rules, **options):
    pages = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, key int, host int"
    )
    return classify_urls(
        pages,
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        **options,
    )


def test_sample_page_verdicts_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        url_verdicts(spark, corpus_dir),
        run_reference_sql(URL_VERDICTS_SQL, corpus_dir, "pages"),
    )


def test_handles_edge_case_urls_and_rules(session):
    expected = [
        (
            "HTTP://A.Example.ORG/en/12?q=/es/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1#x", "example.org", "/EN/1", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?x=://com/de/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("a\n://.com/de/\n", ".com", "/de/\n", "com/de/", "block"),
        (
            f"://{'a.' * 9000}com/de/{'x' * 9000}",
            f"{'a.' * 9000}com",
            f"/de/{'x' * 9000}",
            "com/de/",
            "block",
        ),
        ("ftp://any.test", "any.test", "", "test", "block"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    rules = [
        *URL_RULES,
        *URL_RULES,
        ("TEST", None, "block"),
        (None, "/", "block"),
        ("org", "/EN/", "maybe"),
    ]
    result = apply_url_rules(session, [row[0] for row in expected], rules)
    assert result.columns == ["url", "key", "host", "path", "rule", "verdict"]
    assert_same_rows(result.drop("key"), expected)


def test_handles_hash_prefix_collisions_and_tied_rules(spark):
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product("abc", repeat=depth)
    ]
    paths = [
        "/" + "".join(letters)
        for length in range(4)
        for letters in product("xy", repeat=length)
    ]
    host_paths = list(product(hosts, paths))
    rules = [
        (*pair, ("allow", "block")[i % 2]) for i, pair in enumerate(host_paths[::7])
    ]

    def find_best_match(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        return max(
            ((len(a + b), verdict, a + b) for a, b, verdict in matches),
            default=(0, "block", None),
        )[1:]

    result = apply_url_rules(
        spark,
        [f"s://{host}{path}" for host, path in host_paths],
        rules,
        default="block",
        prefix_bytes=1,
    )
    assert_same_rows(
        result.select("host", "path", "verdict", "rule"),
        [(*pair, *find_best_match(*pair)) for pair in host_paths],
    )


@pytest.mark.parametrize("urls, rules", [([], URL_RULES), (["http://a.org/"], [])])
def test_handles_empty_urls_or_rules(spark, urls, rules):
    assert [
        row.verdict for row in apply_url_rules(spark, urls, list(rules)).collect()
    ] == ["allow"] * len(urls)


def test_cli_writes_parquet_output(spark, corpus_dir, corpus, tmp_path):
    main(["url_verdicts", corpus_dir, f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(corpus["pages"])
