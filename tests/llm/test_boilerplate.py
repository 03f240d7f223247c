"""Test per-site boilerplate removal against a plain Python reference. All pages are synthetic."""

from collections import Counter
from html import unescape

from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_DOCUMENTS, assert_extra_columns_kept, documents
from tests.support import assert_same_rows
from tracelake.llm.boilerplate import drop_boilerplate
from tracelake.llm.queries import pages_without_boilerplate, read
from tracelake.llm.web import extract_url_host, extract_visible_text


def expected_texts(rows, max_ratio: float, min_pages: int) -> list[tuple]:
    def get_distinct_lines(text):
        return tuple(
            dict.fromkeys(
                filter(None, (line.strip(" \t\r") for line in (text or "").split("\n")))
            )
        )

    pages = {
        (site, get_distinct_lines(text))
        for _, text, site in rows
        if get_distinct_lines(text)
    }
    page_counts = Counter(site for site, _ in pages)
    line_counts = Counter(
        (site, line) for site, page_lines in pages for line in page_lines
    )
    frequent_lines = {
        key: n for key, n in line_counts.items() if n / page_counts[key[0]] > max_ratio
    }
    boilerplate = {
        key
        for key, n in frequent_lines.items()
        if n >= min_pages or n > max(2, page_counts[key[0]] / 2)
    }
    expected = []
    for doc_id, text, site in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (site, line.strip(" \t\r")) not in boilerplate
        ]
        expected.append(
            (doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines))
        )
    return expected


def test_removes_line_only_from_sites_where_it_is_frequent(session):
    rows = [
        (i, f"Menu\r\n\nbody {i}\n Menu" + "\nhalf" * (i < 3), None) for i in range(6)
    ]
    rows += [
        (10, "Menu\nown\nown\nown", "other"),
        (11, "Menu", None),
        (12, "half", None),
    ]
    rows += [(i, "a copied\npage", "mirror") for i in range(20, 30)]
    cleaned = drop_boilerplate(
        documents(session, rows + EDGE_CASE_DOCUMENTS),
        "source",
        0.4,
        3,
        count_as="n_chars",
    ).collect()
    texts = {row.doc_id: row.text for row in cleaned}
    assert [texts[i] for i in (0, 10, 11, 20)] == [
        "\nbody 0\nhalf",
        "Menu\nown\nown\nown",
        "",
        "a copied\npage",
    ]
    expected = expected_texts(rows + EDGE_CASE_DOCUMENTS, 0.4, 3)
    assert_same_rows([(row.doc_id, row.text, row.n_chars) for row in cleaned], expected)
    assert_extra_columns_kept(cleaned)


def test_removal_below_min_pages_requires_majority_of_site(spark):
    rows = [
        (i, "Menu\n" * (i < 3) + f"body {i}", str(n_pages))
        for n_pages in (2, 4, 6)
        for i in range(n_pages)
    ]
    cleaned = drop_boilerplate(documents(spark, rows), "source").collect()
    assert {row.source for row in cleaned if "Menu" in row.text} == {"2", "6"}


def test_cleans_sample_pages_without_python_udfs(spark, corpus_dir, capsys):
    cleaned = pages_without_boilerplate(spark, corpus_dir)
    cleaned.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
    pages = (
        read(spark, corpus_dir, "pages")
        .select("page_id", extract_visible_text("html"), extract_url_host("url"))
        .collect()
    )
    expected = expected_texts(pages, 0.02, 5)
    assert any(n_dropped for *_, n_dropped in expected)
    assert_same_rows(cleaned.drop("host"), expected)


def test_extracts_only_visible_text(spark):
    html = '<title>T</title><script>a="</p>"</script><!--x--><P>1 < 2 <b>&amp;lt;</b><br/> &copy; <i>me</i></p><style>'
    texts = (
        spark.range(1)
        .select(
            extract_visible_text(lit(html)),
            extract_visible_text(lit(None).cast("string")),
        )
        .first()
    )
    assert tuple(texts) == ("T\n1 < 2 &lt;\n© me", None)


def test_decodes_named_and_numeric_html_entities_once(spark):
    valid = [
        "caf&eacute;&mdash;&thetasym;",
        "&#39;&#8217;&#x1F600;&#X0e01;x",
        "&amp;amp;&amp;#39;",
        "&&lt;&",
        "",
        "&",
    ]
    invalid = [
        "&nosuch; a&b;c",
        "&amp &#;",
        "&#0;&#xD800;&#x110000;&#9999999;&#99999999999;",
        "&#12a;&#xg;&;",
    ]
    pages = spark.createDataFrame([(html,) for html in valid + invalid], "html string")
    expected = {html: unescape(html) for html in valid} | {
        html: html for html in invalid
    }
    assert (
        dict(pages.select("html", extract_visible_text("html")).collect()) == expected
    )


def test_collapses_long_tag_sequence_to_one_newline(spark):
    assert (
        spark.range(1)
        .select(extract_visible_text(lit("a" + "<p> " * 50_000 + "b")))
        .first()[0]
        == "a\nb"
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(documents(spark, []), "source").collect() == []
