"""DuckDB expression builders that let the reference SQL parse JSON as strictly as the library does.

By default, DuckDB accepts trailing commas, NaN and Infinity, and uses the first value of a duplicate key.
"""


def strict_json(json_expr: str) -> str:
    """Build SQL that returns the input if it is a single strictly valid JSON value, otherwise null."""
    without_strings = (
        rf"""regexp_replace({json_expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    )
    return rf"if(json_valid({json_expr}) AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'), {json_expr}, NULL)"


def strict_object(json_expr: str) -> str:
    """Build SQL that returns the input if it is a single strictly valid JSON object, otherwise null."""
    return f"if(json_type({strict_json(json_expr)}) = 'OBJECT', {json_expr}, NULL)"


def json_field_by_expr(json_expr: str, key_expr: str) -> str:
    """Build SQL that extracts the field named by the expression `key_expr`, using the last value of a duplicate key."""
    return f"list_reverse(json_extract({json_expr}, '$.*'))[list_position(list_reverse(json_keys({json_expr})), {key_expr})]"


def json_field(json_expr: str, key: str) -> str:
    """Build SQL that extracts the field `key`, using the last value of a duplicate key."""
    return json_field_by_expr(json_expr, f"'{key}'")


def get_string_field(json_expr: str, key: str) -> str:
    """Build SQL that returns the field `key` if it is a string, otherwise null."""
    return f"if(json_type({json_field(json_expr, key)}) = 'VARCHAR', json_extract_string({json_field(json_expr, key)}, '$'), NULL)"


def entries(json_expr: str, key: str) -> str:
    """Build SQL that returns the elements of the field `key` if it is an array, otherwise null."""
    return f"if(json_type({json_field(json_expr, key)}) = 'ARRAY', json_extract({json_field(json_expr, key)}, '$[*]'), NULL)"
