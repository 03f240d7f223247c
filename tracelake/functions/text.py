"""Locale-independent string expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collect_list,
    lit,
    sort_array,
    struct,
    translate,
    when,
)

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_filled(text: Column) -> Column:
    """Return whether `text` is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def collect_in_order(value: Column, *order: Column | str) -> Column:
    """Aggregate the non-null values of a group into an array sorted by `order`."""
    entry = when(
        value.isNotNull(), struct(struct(*order).alias("place"), value.alias("value"))
    )
    return sort_array(collect_list(entry))["value"]
