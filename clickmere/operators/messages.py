"""Parse topic messages into events and assign rejection reasons to invalid messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    get,
    inline,
    length,
    lit,
    split,
    try_validate_utf8,
    when,
)

from clickmere.functions.compose import named_struct
from clickmere.functions.numbers import is_finite, read_double
from clickmere.functions.strict_json import (
    may_be_reserialized,
    extract_raw_members,
    member_types,
    parse_object,
)
from clickmere.functions.times import from_epoch_seconds, read_iso_time
from clickmere.operators.cleansing import has_known_type
from clickmere.operators.columns import with_columns_once
from clickmere.schemas import EVENT_COLUMNS

_INTEGER_PATTERN = r"\A-?\d++\z"

# Nearly all payloads use this simple layout: only the declared keys, in order, with no escapes.
_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"
_SIMPLE_PAYLOAD_PATTERN = (
    rf'\A\{{"event_id": ?{_STRING_PATTERN}, ?"event_type": ?{_STRING_PATTERN}, ?"timestamp": ?{_STRING_PATTERN},'
    rf' ?"value": ?(?:{_STRING_PATTERN}|{_NUMBER_PATTERN})\}}\z'
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding the four event fields and ``is_object``. Supports streaming.

    ``timestamp`` is parsed from an ISO 8601 string or integer epoch seconds; the other fields
    remain strings. An unparseable field is null, and all four are null if the payload is not a
    single JSON object. No messages are dropped.

    As a fast path, payloads in the simple layout are split on quotes, which gives the same fields
    as the JSON parser in a fraction of the time.
    """
    text = col("_text")
    is_simple = col("_is_plain")
    body = col("_body")
    raw_members = col("_sources")
    members = array(*(body[name] for name in EVENT_COLUMNS))
    needs_raw = body["timestamp"].rlike(_INTEGER_PATTERN) | may_be_reserialized(
        text, members
    )
    raw_members_expr = when(
        body.isNotNull() & needs_raw, extract_raw_members(text, EVENT_COLUMNS)
    )
    decoded = (
        messages.withColumn("_text", _payload_text())
        .withColumn("_is_plain", text.isNotNull() & text.rlike(_SIMPLE_PAYLOAD_PATTERN))
        .withColumn(
            "_body", when(~is_simple, parse_object(text, EVENT_COLUMNS, "string"))
        )
        .withColumn("_sources", raw_members_expr)
    )
    simple_fields = _split_simple_payload(when(is_simple, text))
    fields = {
        name: coalesce(
            simple_fields[name], _preserve_source_text(body[name], raw_members[name])
        )
        for name in EVENT_COLUMNS
    }
    raw_timestamp = raw_members["timestamp"]
    epoch_seconds = when(
        raw_timestamp.rlike(_INTEGER_PATTERN), raw_timestamp.try_cast("bigint")
    )
    parsed = with_columns_once(
        decoded.withColumns({f"_{name}": field for name, field in fields.items()}),
        event_id=col("_event_id"),
        event_type=col("_event_type"),
        timestamp=coalesce(
            from_epoch_seconds(epoch_seconds), read_iso_time(col("_timestamp"))
        ),
        value=col("_value"),
        is_object=is_simple | body.isNotNull(),
    )
    return parsed.select(*messages.columns, *EVENT_COLUMNS, "is_object")


def with_rejection_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check a parsed message fails, or null if it is valid."""
    is_numeric = coalesce(is_finite(read_double(col("value"))), lit(False))
    reason = (
        when(col("payload").isNull() | (length("payload") == 0), "no_payload")
        .when(~col("is_object"), "not_an_object")
        .when(col("event_id").isNull(), "missing_id")
        .when(col("timestamp").isNull(), "bad_timestamp")
        .when(~has_known_type(), "wrong_type")
        .when(col("value").isNull(), "missing_value")
        .when(~is_numeric, "non_numeric_value")
    )
    return parsed.withColumn("reason", reason)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report schema drift, with one row per observed top-level key and JSON type.

    Each row has the message count, first and last seen times, and whether the key is declared.
    """
    text = col("text")
    field_types = when(
        text.rlike(_SIMPLE_PAYLOAD_PATTERN), _infer_simple_payload_types(text)
    ).otherwise(member_types(text))
    return (
        messages.withColumn("text", _payload_text())
        .select("broker_ts", inline(field_types))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(*EVENT_COLUMNS))
    )


def _payload_text() -> Column:
    return try_validate_utf8(col("payload").cast("string"))


def _split_simple_payload(text: Column) -> dict[str, Column]:
    """Extract the event fields from a simple payload by splitting on quotes.

    Each string member yields four tokens, the last being its value. An unquoted number ends up
    in the same token as its colon.
    """
    tokens = split(text, '"')
    fields = {
        name: get(tokens, 4 * index + 3) for index, name in enumerate(EVENT_COLUMNS)
    }
    unquoted_number = btrim(get(tokens, 14), lit(": }"))
    return {**fields, "value": coalesce(fields["value"], unquoted_number)}


def _preserve_source_text(member: Column, raw_json: Column) -> Column:
    """Return ``raw_json``, if available, for non-null, non-string values; otherwise ``member``."""
    return when(member.isNotNull() & ~raw_json.startswith('"'), raw_json).otherwise(
        member
    )


def _infer_simple_payload_types(text: Column) -> Column:
    types = dict.fromkeys(EVENT_COLUMNS, lit("string"))
    types["value"] = when(text.endswith('"}'), "string").otherwise("number")
    return array(
        *(named_struct(field_name=lit(key), json_type=types[key]) for key in types)
    )
