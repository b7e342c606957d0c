"""Build LLM prompts as DataFrame columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from clickmere.functions.text import (
    fill_template,
    format_fixed_point,
    format_labelled_values,
)
from clickmere.functions.times import utc_text
from clickmere.operators.answers import (
    INSIGHT_SCHEMA,
    RAG_SCHEMA,
    VERDICT_SCHEMA,
    format_instructions,
)

# Stored with every response. Bump the version whenever the corresponding prompt text changes.
PROMPT_VERSIONS = {"insight": "insight-1", "rag": "rag-1", "judge": "judge-1"}

# Search keyword used to retrieve context for RAG prompts.
CONTEXT_KEYWORD = "click"

_PROMPT_PREAMBLE = (
    "An anomaly detector watches the clickstream of an online service, and you explain its "
    "findings to the operations team. An anomaly_flag of -1 means anomalous and 1 means normal; "
    "the lower the anomaly_score, the more unusual the event."
)

INSIGHT_SYSTEM_PROMPT = f"{_PROMPT_PREAMBLE}\n\n{format_instructions(INSIGHT_SCHEMA)}"
INSIGHT_TEMPLATE = (
    "Say what happened in this event and how risky it is.\n\n{event_block}"
)

RAG_TEMPLATE = f"""{_PROMPT_PREAMBLE}

The event:
{{event_block}}

Excerpts from incident reports and playbooks:
{{rag_context}}

Base your advice on the excerpts. Name the one that fits best as related_incident, and copy its \
name from the Source line into source_document.

{format_instructions(RAG_SCHEMA)}"""

JUDGE_TEMPLATE = f"""Another model explained a clickstream anomaly with the help of retrieved \
documents. Grade its answer for relevance, groundedness in those documents and completeness, each \
from 1 to 5. Give 5 if an analyst could act on it as it stands, 4 if only a detail is amiss, 3 if \
it must be checked before use, 2 if most of it fails, and 1 if it would mislead. Count any claim \
that the documents do not support as a hallucination.

{{answer_block}}

{format_instructions(VERDICT_SCHEMA)}"""

OPS_PAGE_TEMPLATE = """These reviewed anomalies are one page of the business-impact report:
{ops_context}
An operator asks: {question}

Answer briefly and from this page alone. Quote the event IDs that you rely on, each with its \
revenue at risk and its recommended escalation."""

OPS_MERGE_TEMPLATE = """An operator asks: {question}

Each of these notes answers that for a different part of the business-impact report:

{notes}

Merge them into one brief answer, most urgent matters first. Keep event IDs and figures as they \
are, and add none."""

# Maps each section heading in the judge prompt to its source column.
_ANSWER_SECTIONS = {
    "Event summary": "event_summary",
    "Risk explanation": "risk_explanation",
    "Related incident": "related_incident",
    "Recommended action": "recommended_action",
    "Source document": "source_document",
    "Retrieved RAG context": "rag_context",
    "Raw model response": "raw_response",
}


def build_insight_prompts(anomalies: DataFrame) -> DataFrame:
    """Build the system and user prompts that request an explanation of each anomaly."""
    return anomalies.select("event_id", _event_block()).withColumns(
        {
            "system_prompt": lit(INSIGHT_SYSTEM_PROMPT),
            "user_prompt": fill_template(INSIGHT_TEMPLATE),
        }
    )


def build_rag_prompts(anomalies: DataFrame, context: Column) -> DataFrame:
    """Build a prompt to explain each anomaly using the retrieved ``context``."""
    prompt_inputs = anomalies.select(
        "event_id", _event_block(), context.alias("rag_context")
    )
    return prompt_inputs.withColumn("prompt", fill_template(RAG_TEMPLATE))


def build_judge_prompts(rag_insights: DataFrame) -> DataFrame:
    """Build a prompt for the LLM judge to grade each RAG answer."""
    sections = {label: col(name) for label, name in _ANSWER_SECTIONS.items()}
    answer_block = format_labelled_values(
        sections, after_label=":\n", between="\n\n"
    ).alias("answer_block")
    prompt_inputs = rag_insights.select("response_id", "event_id", answer_block)
    return prompt_inputs.withColumn("prompt", fill_template(JUDGE_TEMPLATE))


def build_operator_prompts(
    pages: DataFrame, question: str, template: str = OPS_PAGE_TEMPLATE
) -> DataFrame:
    """Add the operator's ``question`` and the rendered ``prompt`` to each report page."""
    prompt_inputs = pages.withColumn("question", lit(question))
    return prompt_inputs.withColumn("prompt", fill_template(template))


def _event_block() -> Column:
    fields = {
        "event_id": col("event_id"),
        "event_type": col("event_type"),
        "timestamp": utc_text(col("timestamp")),
        "value": format_fixed_point(col("value"), 6),
        "anomaly_score": format_fixed_point(col("anomaly_score"), 6),
        "anomaly_flag": col("anomaly_flag"),
    }
    return format_labelled_values(fields, after_label=": ", between="\n").alias(
        "event_block"
    )
