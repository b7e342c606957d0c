"""Jobs that register analyst-facing tables in the catalog and verify they can be queried."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from clickmere.lakehouse import Lakehouse

SILVER = "silver_events"
SCORED = "gold_events_scored"
QUEUE = "human_review_queue"


def register_analyst_tables(lake: Lakehouse, database: str) -> None:
    """Register Silver, the score history and the review queue as tables in ``database``."""
    for name, table in (
        (SILVER, lake.silver),
        (SCORED, lake.scored),
        (QUEUE, lake.queue),
    ):
        table.publish(f"{database}.{name}")


def summarize_published_tables(spark: SparkSession, database: str) -> DataFrame:
    """Summarize the tables registered in the catalog by event type or review status."""

    def summarize_table(name: str, group_col: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        labelled_count = (
            count("true_label") if "true_label" in df.columns else lit(None)
        )
        return df.groupBy(
            lit(name).alias("table_name"), col(group_col).alias("group_value")
        ).agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_count"),
            F.max("timestamp").alias("newest_ts"),
            labelled_count.cast("bigint").alias("labelled_rows"),
        )

    event_summary = summarize_table(SILVER, "event_type").union(
        summarize_table(SCORED, "event_type")
    )
    return event_summary.union(summarize_table(QUEUE, "review_status"))
