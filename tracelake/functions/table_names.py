"""Regex-based extraction of the tables a SQL query reads. Intended for reporting, not for access control."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_remove,
    concat,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from tracelake.functions.text import ascii_lower

_IDENTIFIER_CHAR = r"[\p{L}\p{M}\p{N}_#@$]"
_QUOTED_IDENTIFIER = r'\[[^\]]*+\]|"[^"]*+"|`[^`]*+`'
_IDENTIFIER = rf"(?:{_QUOTED_IDENTIFIER}|{_IDENTIFIER_CHAR}++)"
# Keywords that end a FROM clause.
_CLAUSE_END_KEYWORDS = "where|group|having|order|limit|offset|window|option|union|intersect|except|select|set"
# Matches balanced parentheses up to a fixed depth. Tables listed after a more deeply nested subquery are missed.
_PAREN_GROUP = r"\([^()]*+\)"
for _ in range(12):
    _PAREN_GROUP = rf"\((?:{_QUOTED_IDENTIFIER}|[^()]|{_PAREN_GROUP})*+\)"

# Each pattern ends with alternatives that consume whole identifiers, so keywords never match inside an identifier.
_LITERAL_OR_COMMENT = (
    rf"(?s)'[^']*+'?|--[^\n]*+|/\*.*?(?:\*/|\z)|({_QUOTED_IDENTIFIER})"
)
_NON_TABLE_FROM = rf"\b(?:trim|extract|substring)\s*+(\((?:{_QUOTED_IDENTIFIER}|{_PAREN_GROUP}|(?!\bfrom\b)[^()])*+)from|\bdistinct\s++from\b"
_FROM_CLAUSE = rf"from\b(?=((?:{_PAREN_GROUP}|(?!(?:{_CLAUSE_END_KEYWORDS})\b)(?:{_IDENTIFIER}|[^();]))*+))|{_IDENTIFIER}"
_TABLE_REFERENCE = rf"[\s(]*+(?!(?:select|with|values|lateral)\b)(?:{_IDENTIFIER}\s*+\.[\s.]*+)*+({_IDENTIFIER})(?!\()"
_FROM_LIST_TABLE = rf"(?:^ |,)(?={_TABLE_REFERENCE})|{_PAREN_GROUP}|{_IDENTIFIER}"
_JOIN_TABLE = rf"join\b(?={_TABLE_REFERENCE})|{_IDENTIFIER}"
_CTE_NAME = rf"(?:with\b(?:\s++recursive\b)?|,)\s*+({_IDENTIFIER})\s*+(?:\([^()]*+\)\s*+)?as\s*+\(|{_IDENTIFIER}"


def extract_table_names(query: Column) -> Column:
    """Return the distinct table names in FROM clauses (including comma-separated lists) and JOINs, excluding CTEs.

    Schema qualifiers, brackets and quotes are removed, and ASCII letters are lowercased. String literals and comments
    are ignored, as is the FROM keyword in TRIM, EXTRACT, SUBSTRING and IS DISTINCT FROM.
    """

    def extract_identifiers(text: Column, pattern: str) -> Column:
        names = array_remove(regexp_extract_all(text, lit(pattern), 1), "")
        return transform(
            names, lambda name: regexp_replace(name, r'(?s)\A[\["`](.*).\z', "$1")
        )

    normalized_sql = regexp_replace(
        regexp_replace(ascii_lower(query), _LITERAL_OR_COMMENT, " $1"),
        _NON_TABLE_FROM,
        "$1 ",
    )
    from_clauses = array_remove(
        regexp_extract_all(normalized_sql, lit(_FROM_CLAUSE), 1), ""
    )
    from_tables = flatten(
        transform(
            from_clauses,
            lambda clause: extract_identifiers(
                concat(lit(" "), clause), _FROM_LIST_TABLE
            ),
        )
    )
    return array_except(
        concat(from_tables, extract_identifiers(normalized_sql, _JOIN_TABLE)),
        extract_identifiers(normalized_sql, _CTE_NAME),
    )
