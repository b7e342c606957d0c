"""Factories for small test inputs. All messages and model answers are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOW = datetime(2025, 4, 8, tzinfo=UTC)

# JSON injection suffixes: appended to an object, they close the enclosing array or open a new one.
ENVELOPE_ENDINGS = (
    ",null]} any prose }",
    ',null],"x":[{}',
    '],"x":[{}',
    '],"body":[{},{}',
)


def timestamp_at(**offset):
    """Return ``NOW`` shifted by the given ``timedelta`` keyword arguments."""
    return NOW + timedelta(**offset)


def make_table(ddl, rows):
    """Build an Arrow table from tuples or dicts; columns missing from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_frame(spark, ddl, rows):
    """Build a DataFrame from the same inputs as ``make_table``."""
    return spark.createDataFrame(make_table(ddl, rows), ddl)


def collect_dicts(df):
    """Collect rows as dicts, with timezone-aware UTC timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples in ascending order, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in collect_dicts(selected_df.coalesce(1).orderBy(*selected_df.columns))
    ]


def payload(event_id="e", event_type="click", timestamp=NOW, value="1"):
    event = {"event_id": event_id, "event_type": event_type, "value": value}
    return json.dumps({**event, "timestamp": timestamp.isoformat()}).encode()


def message(offset, body, arrival_time=NOW, partition=0, sender=None):
    """Build a ``topic_messages`` row."""
    return (offset, partition, sender, body, arrival_time)


def answer(**overrides):
    """Build a JSON answer from defaults valid for both tasks, with ``overrides`` applied."""
    defaults = {
        "event_summary": "summary",
        "user_intent": "intent",
        "risk_level": "high",
        "risk_explanation": "why",
        "confidence": 0.5,
        "related_incident": "incident",
        "recommended_action": "act",
        "source_document": "guide.md",
    }
    return json.dumps(defaults | overrides)


def verdict(**overrides):
    """Build a JSON verdict from valid defaults, with ``overrides`` applied."""
    defaults = {
        "relevance_score": 4,
        "groundedness_score": 4,
        "completeness_score": 5,
        "hallucination_risk": "low",
        "hallucination_detected": False,
        "evaluation_summary": "fine",
        "recommended_improvement": "none",
    }
    return json.dumps(defaults | overrides)


def response(response_id, text, event_id="e", task="rag", time=NOW, context=None):
    """Build an ``insight_responses`` row."""
    return (response_id, event_id, task, "model", "prompt", context, text, time)


def judgement(judge_id, response_id, text, time=NOW):
    """Build a ``judge_responses`` row."""
    return (judge_id, response_id, "model", "prompt", text, time)


def prediction(
    event_id, score=-0.1, run=0, label=None, event_type="click", time=NOW, value=1.0
):
    """Build a ``scored_events`` row; a higher ``run`` gives a later scoring timestamp."""
    anomaly_flag = -1 if score < 0 else 1
    return (
        event_id,
        event_type,
        time,
        value,
        score,
        anomaly_flag,
        label,
        timestamp_at(days=run),
        f"run-{run}",
    )


def chunk(source_doc, index, text, doc_type="incident"):
    """Build a ``knowledge_chunks`` row."""
    return (
        f"{source_doc.removesuffix('.md')}_{index}",
        source_doc,
        doc_type,
        index,
        text,
        NOW,
    )
