"""Definitions of the tables maintained by the jobs, all under one root directory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from clickmere.operators.cleansing import latest_versions
from clickmere.operators.lateness import combine_traffic
from clickmere.session import get_setting, get_shared_dir
from clickmere.sources.files import FileStore
from clickmere.sources.tables import (
    DatePartitionedTable,
    StringPartitionedTable,
    KeyedTable,
    Table,
)


class Lakehouse:
    """Catalog of all tables and their storage layouts. Instantiating it performs no I/O."""

    def __init__(self, spark: SparkSession, root: str | PathLike):
        self.spark = spark
        self.root = str(root).rstrip("/")

        def table(name: str, table_cls: type[Table] = Table, **layout) -> Table:
            return table_cls(spark, f"{self.root}/{name}", **layout)

        def daily_table(name: str, time_column: str) -> Table:
            return table(name, DatePartitionedTable, time_column=time_column)

        self.bronze = table("bronze_events")
        self.value_feed = table("value_feed")
        self.accepted_messages = table("accepted_messages")
        self.quarantined_messages = table("quarantined_messages")
        self.first_deliveries = daily_table("first_deliveries", "timestamp")
        self.late_messages = table("late_messages")
        self.traffic = table(
            "traffic_windows",
            KeyedTable,
            keys=["window_start", "event_type"],
            combine=combine_traffic,
        )
        self.silver = table(
            "silver_events",
            KeyedTable,
            keys=["event_id"],
            partition_by=["event_type"],
            sort_by=["timestamp"],
            combine=latest_versions,
        )

        self.forests = table("forest_nodes")
        self.type_forests = table("event_type_forest_nodes")
        self.harm_models = table("harm_models")
        self.predictions = table("gold_anomaly_predictions")
        self.recent_labels = table("gold_events_scored", partition_by=["event_type"])
        self.scored = table(
            "scored_events", StringPartitionedTable, partition_by=["event_type"]
        )

        self.chunks = table("knowledge_chunks")
        self.chunk_changes = table("knowledge_chunk_changes")
        self.chunk_vectors = table("knowledge_chunks_vectorized")
        self.embedding_responses = table("embedding_responses")
        self.embeddings = table("knowledge_chunk_embeddings")
        self.unembedded_chunks = table("knowledge_chunks_unembedded")
        self.questions = table("search_questions")
        self.search_results = table("semantic_search_embedding_results")
        self.vector_index = table(
            "vector_index", partition_by=["level"], sort_by=["cell"]
        )

        self.insight_responses = table("insight_responses")
        self.judge_responses = table("judge_responses")
        self.insights = table("gold_events_enriched")
        self.rag_insights = table("gold_events_enriched_rag")
        self.quarantined_answers = daily_table("quarantined_answers", "enrichment_ts")
        self.quality = table("ai_quality_eval_metrics")
        self.quarantined_verdicts = table("quarantined_verdicts")

        self.queue = daily_table("review_queue", "enrichment_ts")
        self.quarantined_decisions = table("quarantined_decisions")
        self.impact = table("business_impact_metrics")
        self.ops_prompts = table("ops_assistant_prompts")

        self.anomaly_alerts = table("anomaly_alerts")
        self.hallucination_alerts = table("hallucination_alerts")
        self.seen_answers = daily_table(
            "hallucination_alerts_seen_answers", "enrichment_ts"
        )
        self.seen_verdicts = daily_table(
            "hallucination_alerts_seen_verdicts", "evaluation_ts"
        )

        self.benchmark_log = table("benchmark_logs")
        self.monitor_log = table("monitor_logs")
        self.cluster_log = table("cluster_logs")
        self.evaluation_log = table("ai_enrichment_eval_metrics")
        self.run_log = table("run_logs")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared directory for the application's lifetime."""
        return cls(
            spark,
            FileStore(spark, get_shared_dir(spark)).make_temporary_folder("lakehouse"),
        )

    @classmethod
    def for_queries(cls, spark: SparkSession) -> Lakehouse:
        """Return the lakehouse for named queries: ``query.lakehouse`` if set, otherwise scratch."""
        root = get_setting(spark, "query.lakehouse")
        return cls(spark, root) if root else cls.scratch(spark)

    def tables(self) -> dict[str, Table]:
        """Return all tables keyed by directory name, including those not yet written."""
        tables = (value for value in vars(self).values() if isinstance(value, Table))
        return {table.path.rpartition("/")[2]: table for table in tables}

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/stream_checkpoints/{name}"

    def row(self, **values: object) -> DataFrame:
        """Build a single-row DataFrame of literals for a log table."""
        columns = (lit(value).alias(name) for name, value in values.items())
        return self.spark.range(1, numPartitions=1).select(*columns)

    def log_run(
        self,
        run_id: str,
        run_time: datetime,
        parameters: Mapping[str, object],
        metrics: Mapping[str, float | None],
    ) -> None:
        """Log a run's parameters and metrics, once per run ID."""
        entry = self.row(
            run_id=run_id,
            run_time=run_time,
            parameters=constant_map(
                {key: str(v) for key, v in parameters.items()}, "string"
            ),
            metrics=constant_map(metrics, "double"),
        )
        self.run_log.append(entry, batch=run_id)

    def log_usage(self, task: str, start_time: datetime, notes: str) -> None:
        """Log cluster usage for ``task`` from ``start_time`` until now."""
        entry = self.row(
            task_name=task,
            cluster_name=self.spark.sparkContext.master,
            start_time=start_time,
            end_time=datetime.now(UTC),
            notes=notes,
        )
        self.cluster_log.append(entry)

    def artifact_path(self, run_id: str, name: str) -> str:
        """Return the file path of a run artifact."""
        return f"{self.root}/artifacts/{run_id}/{name}.json"

    def save_artifact(self, run_id: str, name: str, records: Sequence[Mapping]) -> None:
        """Save a small set of records as JSON Lines under the run ID."""
        directory, _, filename = self.artifact_path(run_id, name).rpartition("/")
        lines = (
            json.dumps(record, default=datetime.isoformat) + "\n" for record in records
        )
        FileStore(self.spark, directory).write(filename, "".join(lines))


def make_run_id(job: str, run_time: datetime) -> str:
    """Build a deterministic run ID, which tables use to detect reruns."""
    return f"{job}-{run_time.astimezone(UTC):%Y%m%dT%H%M%SZ}"


def constant_map(values: Mapping[str, object], value_type: str) -> Column:
    """Convert ``values`` to a literal map column with string keys."""
    entries = [lit(item).cast("string") for entry in values.items() for item in entry]
    return create_map(*entries).cast(f"map<string, {value_type}>")
