"""Column expressions for parsing URLs and extracting visible text from HTML."""

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from tracelake.functions.text import ascii_lower

# The HTML elements that start a new line.
BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption footer form h[1-6] header hr li main nav ol p pre "
    "section table td th title tr ul"
).split()
# Code points of the HTML 4 and XML named entities. `&nbsp;` is decoded as a regular space.
ENTITIES = name2codepoint | {"apos": ord("'"), "nbsp": ord(" ")}
_MAX_ENTITY_LENGTH = len("#x10FFFF;")
# Matches an eight-digit hex code point, excluding zero, surrogates and values outside the Unicode range.
_VALID_CODE_POINT_PATTERN = "^(?!0{8}|0000D[89A-F])00(?:0.|10).{4}"
_HIDDEN_CONTENT_PATTERN = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
_INLINE_TAG_PATTERN = rf"(?!/?(?:{'|'.join(BLOCK_TAGS)})\b)[a-z/!?][^<>]*+>"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_url_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`, or an empty string if absent."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_url_path(url: Column | str) -> Column:
    """Return the path, from the end of the host up to `?` or `#`, or an empty string if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_visible_text(html: Column | str) -> Column:
    """Strip comments, scripts, styles and tags from HTML, leaving one line per block element. Nulls are preserved.

    Named and numeric entities are decoded once. Unknown or invalid entities are left unchanged.
    """
    blocks = regexp_replace(
        html, f"(?is)<(?:{_HIDDEN_CONTENT_PATTERN}|{_INLINE_TAG_PATTERN})", ""
    )
    text = btrim(
        regexp_replace(
            blocks, r"<[A-Za-z/][^<>]*+>\s*+(?:<[A-Za-z/][^<>]*+>\s*+)*+", "\n"
        ),
        lit("\n"),
    )
    parts = transform(
        split(text, "&"),
        lambda part, i: when(i == 0, part).otherwise(_decode_entity(part)),
    )
    return array_join(parts, "")


def _decode_entity(part: Column) -> Column:
    """Decode the entity at the start of `part`, the text after an `&`. Restore the `&` if there is no valid entity."""
    name = regexp_extract(substring(part, 1, _MAX_ENTITY_LENGTH), r"^(#?\w+);", 1)
    code_point = coalesce(
        try_element_at(from_json(lit(json.dumps(ENTITIES)), "map<string, int>"), name),
        regexp_substr(name, lit("(?<=#)[0-9]+$")).cast("int"),
        conv(regexp_substr(name, lit(r"(?<=#[xX])\p{XDigit}+$")), 16, 10).cast("int"),
    )
    character = decode(
        unhex(
            regexp_substr(
                lpad(F.hex(code_point), 8, "0"), lit(_VALID_CODE_POINT_PATTERN)
            )
        ),
        "UTF-32",
    )
    return coalesce(
        concat(character, substr(part, length(name) + 2)), concat(lit("&"), part)
    )
