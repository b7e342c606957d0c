"""Sessionization and funnel queries."""

from pyspark.sql import DataFrame, SparkSession

from clickmere.operators.forest import load_scorer, get_latest_version
from clickmere.operators.sessions import (
    hourly_funnel,
    sender_actions,
    session_summaries,
)
from clickmere.plans import views


def sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actions and anomalies per sender session, using a 30-minute inactivity timeout."""
    registry = views.table(spark, data_dir, "forest_nodes")
    scorer = load_scorer(registry, get_latest_version(registry))
    return session_summaries(
        sender_actions(views.parsed_messages(spark, data_dir)), scorer
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly view-click-purchase funnel, with the previous 24 hours as a baseline."""
    return hourly_funnel(sender_actions(views.parsed_messages(spark, data_dir)))
