"""Test helpers and small corpora covering edge cases. All texts are synthetic."""

import re
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spread",
    "size",
    "lot",
    "lines",
    "score",
    "fingerprint",
    "input_0",
    "count",
    "_place",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lines of up to twelve words from a vocabulary of a few hundred."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(["ta", "ri", "mo", "né", "su", "ka", "le"], k=3))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


EDGE_CASE_DOCUMENTS = [
    (100, None, "a"),
    (101, "", None),
    (102, " \t\r\n\v\f", "a"),
    (103, "One", "b"),
    (104, "oNE", "b"),
    (105, "two words", "É"),
    (106, "ÀB àb\u00a0c\u2003d\x1fe \x00 😀 ไทย", None),
    (107, generate_text(107, 30_000), "a"),
    (108, "x" * 50_000, "b"),
    (109, generate_text(109, 40), "a"),
    (109, generate_text(109, 40), "a"),
    (110, generate_text(110, 40), "b"),
    (110, generate_text(111, 40), "b"),
    (None, generate_text(112, 40), "a"),
    (None, generate_text(113, 40), None),
    (-5, generate_text(113, 40), "b"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text, source) rows, adding the other corpus columns and `CONFLICTING_COLUMNS`."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    base_columns = "doc_id", "text", lit(None).cast("string").alias("lang"), "source"
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select(
        *base_columns, length("text").cast("long").alias("n_chars"), *extra_columns
    )


def assert_extra_columns_kept(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def run_reference_sql(statement: str, data_dir: str, *tables: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in tables:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(statement).fetchall()
