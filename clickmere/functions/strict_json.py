"""Strict JSON parsing: anything other than exactly one well-formed object parses to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_repeat,
    btrim,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    is_variant_null,
    json_object_keys,
    left,
    length,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    sha2,
    size,
    substr,
    transform,
    when,
)

from clickmere.functions.compose import let, named_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_DELIMITER_PATTERN = rf'\G(?:[^"\[\]{{}},:]++|{_STRING_LITERAL_PATTERN})*+.'
_RESERIALIZED_NUMBER_PATTERN = r'"\s*+:\s*+(?:-0|-?\d++[.eE])'
_OBJECT_PATTERN = r"(?s)\A\s*+\{.*\}\s*+\z"


def parse_object(text: Column, field_names: Sequence[str], member_type: str) -> Column:
    """Parse ``text`` into a struct of ``field_names``, or null unless it is one JSON object."""
    fields_ddl = ", ".join(f"{name}: {member_type}" for name in field_names)
    return _parse_with_sentinel(text, f"struct<{fields_ddl}>", field_names[0])


def may_be_reserialized(text: Column, members: Column) -> Column:
    """Check whether any of ``members``, parsed as strings, may differ from its source in ``text``.

    Spark reserializes numbers and nested values, so 12.50 becomes 12.5 and 1e3 becomes 1000.0.
    """
    is_nested = exists(members, lambda member: left(member, lit(1)).isin("{", "["))
    return is_nested | text.rlike(_RESERIALIZED_NUMBER_PATTERN)


def extract_raw_members(text: Column, field_names: Sequence[str]) -> Column:
    """Extract the raw source text of ``field_names`` from a well-formed JSON object as a struct.

    A single pass over the delimiters tracks nesting depth and records the spans of top-level
    values. Duplicate keys use the last value, and missing keys yield an empty string.
    """

    def scan_token(state: Column, token: Column) -> Column:
        end = state["end"] + length(token)
        is_top_level = state["depth"] == 1
        opens = token.endswith("{") | token.endswith("[")
        closes = token.endswith("}") | token.endswith("]")
        ends_key = is_top_level & token.endswith(":")
        ends_value = is_top_level & (closes | token.endswith(","))
        key = get(json_object_keys(concat(lit("{"), token, lit("0}"))), 0)
        span = array(state["start"] + 1, end - state["start"] - 1)
        spans = (
            when(state["key"] == name, span).otherwise(state["spans"][i])
            for i, name in enumerate(field_names)
        )
        return named_struct(
            depth=state["depth"] + opens.cast("int") - closes.cast("int"),
            end=end,
            key=when(ends_key, key).otherwise(state["key"]),
            start=when(ends_key, end).otherwise(state["start"]),
            spans=when(ends_value, array(*spans)).otherwise(state["spans"]),
        )

    def extract_values(state: Column) -> Column:
        spans = {name: state["spans"][i] for i, name in enumerate(field_names)}
        values = {name: substr(text, span[0], span[1]) for name, span in spans.items()}
        return named_struct(
            **{name: btrim(v, lit(" \t\n\r")) for name, v in values.items()}
        )

    zero = lit(0)
    empty_spans = array_repeat(array(zero, zero), len(field_names))
    initial = named_struct(
        depth=zero, end=zero, key=lit(""), start=zero, spans=empty_spans
    )
    return aggregate(
        regexp_extract_all(text, lit(_NEXT_DELIMITER_PATTERN), 0),
        initial,
        scan_token,
        extract_values,
    )


def has_type(member: Column, variant_type: str) -> Column:
    """Check whether a variant has the given type, such as ``STRING``, ``BIGINT`` or ``BOOLEAN``."""
    return schema_of_variant(member) == variant_type


def is_absent(member: Column) -> Column:
    """Check whether a variant member is missing from its object or is a JSON null."""
    return member.isNull() | is_variant_null(member)


def member_types(text: Column) -> Column:
    """Return an array of ``(field_name, json_type)`` for the top-level keys of a JSON object.

    Duplicate keys use the type of the last value. Returns null if ``text`` is not a JSON object.
    """
    # Prefix every string literal to distinguish "1" from 1 after both are parsed as strings.
    prefixed_json = regexp_replace(text, _STRING_LITERAL_PATTERN, '"s$1"')

    def describe_member(member: Column) -> Column:
        first_char = left(member["value"], lit(1))
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return named_struct(
            field_name=substr(member["key"], lit(2)), json_type=json_type
        )

    def deduplicate_by_key(members: Column) -> Column:
        keys = members["key"]
        return when(size(array_distinct(keys)) == size(keys), members).otherwise(
            F.filter(
                members, lambda member, i: array_position(keys, member["key"]) == i + 1
            )
        )

    reversed_members = reverse(
        map_entries(_parse_with_sentinel(prefixed_json, "map<string, string>", "seal"))
    )
    return transform(let(reversed_members, deduplicate_by_key), describe_member)


def _parse_with_sentinel(text: Column, ddl_type: str, sentinel_key: str) -> Column:
    """Parse ``text`` as ``ddl_type``, which must accept a string value for ``sentinel_key``.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the
    input is parsed as an array element between two sentinel objects. The sentinels hold the
    input's digest, which the input itself cannot contain, so input that closes the array or opens
    another one fails the sentinel check. Input without outer braces skips the parser, because a
    failed parse is much more expensive than a successful one.
    """

    def parse(digest: Column) -> Column:
        sentinel = concat(lit(f'{{"{sentinel_key}":"'), digest, lit('"}'))
        envelope = concat(
            lit('{"body":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
        )

        def unwrap(parsed: Column) -> Column:
            body = parsed["body"]
            first_matches, last_matches = (
                get(body, i)[sentinel_key].cast("string") == digest for i in (0, 2)
            )
            return when(
                parsed["corrupt"].isNull() & first_matches & last_matches, get(body, 1)
            )

        schema = f"body array<{ddl_type}>, corrupt string"
        return let(from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)

    return when(text.rlike(_OBJECT_PATTERN), let(sha2(text, 256), parse))
