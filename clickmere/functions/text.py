"""Text trimming, splitting and formatting."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CODE_FENCE_PATTERN = r"(?U)\A(?:```json\s*+)?(?:```)?|```\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def strip_code_fences(text: Column) -> Column:
    """Remove the Markdown code fences that LLMs often add around JSON."""
    is_bare_json = text.startswith("{") & text.endswith("}")
    return when(is_bare_json, text).otherwise(
        strip(regexp_replace(strip(text), _CODE_FENCE_PATTERN, ""))
    )


def has_code_fence(text: Column) -> Column:
    """Check whether ``strip_code_fences`` would remove a fence. Never returns null."""
    return text.isNotNull() & strip(text).rlike(r"\A```|```\z")


def words(text: Column) -> Column:
    """Lowercase ``text`` and tokenize it on ASCII whitespace, keeping punctuation."""
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)


def chunk_by_paragraph(text: Column, max_chars: int) -> Column:
    """Greedily pack the paragraphs of ``text`` into an array of chunks.

    A paragraph is appended to the current chunk if their combined length, excluding the blank-line
    separator, is at most ``max_chars``. Oversized paragraphs are not split, and an oversized first
    paragraph is preceded by an empty chunk. Each chunk is therefore the longest run of paragraphs
    within ``max_chars + 2`` characters, or a single paragraph, so one linear scan is enough.
    """
    paragraphs = split(regexp_replace(text, r"\r\n?", "\n"), r"\n\n")
    normalized = array_join(array_remove(transform(paragraphs, strip), ""), "\n\n")
    oversized_first_pattern = rf"(?s)\A(?!.{{0,{max_chars}}}(?:\n\n|\z))"
    chunk_pattern = rf"(?s)(\A|.{{1,{max_chars + 2}}}|.+?)(?:\n\n|(?<=.)\z)"
    return regexp_extract_all(
        regexp_replace(normalized, oversized_first_pattern, "\n\n"),
        lit(chunk_pattern),
        1,
    )


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format ``number`` with exactly ``decimals`` decimal places, rounding half away from zero."""
    return when(number.isNotNull(), format_string(f"%.{decimals}f", number))


def format_labelled_values(
    values: Mapping[str, Column], after_label: str, between: str
) -> Column:
    """Format ``values`` as delimited label-value pairs, rendering nulls as ``None``."""
    entries = (
        concat(lit(label + after_label), coalesce(value.cast("string"), lit("None")))
        for label, value in values.items()
    )
    return concat_ws(between, *entries)


def fill_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with the string column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(col(name))
    return concat(*parts)
