"""Jobs that maintain and monitor the Silver table."""

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, desc, when

from clickmere.lakehouse import Lakehouse, make_run_id
from clickmere.operators.cleansing import cleanse, get_effective_changes
from clickmere.operators.lateness import staleness_summary, staleness_history
from clickmere.operators.messages import parse_messages, with_rejection_reason
from clickmere.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from clickmere.session import checkpoint

log = logging.getLogger(__name__)


def rebuild_silver(lake: Lakehouse, bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Overwrite Silver with cleansed ``bronze`` rows, log the elapsed time, and return Silver."""
    start_time = time.perf_counter()
    observation = Observation()
    silver = lake.silver.replace(
        cleanse(bronze).observe(observation, count("*").alias("rows"))
    )
    timing = lake.row(
        task="silver_write",
        elapsed_seconds=time.perf_counter() - start_time,
        run_time=run_time,
    )
    lake.benchmark_log.append(timing)
    log.info(
        "Cleansed %d Bronze rows into %d Silver rows.",
        bronze.count(),
        observation.get["rows"],
    )
    return silver


def merge_into_silver(lake: Lakehouse, raw_events: DataFrame) -> DataFrame:
    """Cleanse and upsert raw events into Silver, and return the inserted or updated rows."""
    changes = checkpoint(get_effective_changes(lake.silver.read(), cleanse(raw_events)))
    if not changes.isEmpty():
        lake.silver.upsert(changes.drop("action"))
    return changes


def monitor_silver(lake: Lakehouse, silver: DataFrame, run_time: datetime) -> DataFrame:
    """Append staleness metrics to the monitor log, log the health status and return the entry."""
    run_id = make_run_id("monitor", run_time)
    lake.monitor_log.append(
        staleness_summary(silver, run_time), batch=run_id, new_columns=True
    )
    entry = lake.monitor_log.read_batch(run_id)
    metrics = entry.first()
    if metrics.healthy:
        log.info("Silver is healthy: no event is late.")
    else:
        log.warning(
            "%d of %d Silver events are late.", metrics.late_events, metrics.silver_rows
        )
    return entry


def read_monitor_history(lake: Lakehouse) -> DataFrame:
    """Return the monitor log, latest run first."""
    return lake.monitor_log.read().orderBy(desc("run_time"))


def backfill_monitor_log(
    lake: Lakehouse, messages: DataFrame, first_run: datetime, num_runs: int
) -> None:
    """Backfill missing monitor log entries for ``num_runs`` hourly runs from ``first_run``."""
    history = staleness_history(parse_messages(messages), first_run, num_runs)
    entries = history.withColumn("healthy", col("late_events") == 0)
    lake.monitor_log.append_missing(entries, ["run_time"], new_columns=True)


def route_messages(lake: Lakehouse, messages: DataFrame) -> None:
    """Store valid messages as events; quarantine the rest with their reason and raw payload."""
    is_rejected = col("reason").isNotNull()
    validated = with_rejection_reason(parse_messages(messages))
    validated = checkpoint(
        validated.withColumn("payload", when(is_rejected, col("payload")))
    )
    metadata_cols = [*POSITION_COLUMNS, "msg_key", "broker_ts"]
    for table, df in (
        (
            lake.quarantined_messages,
            validated.filter(is_rejected).select(*metadata_cols, "reason", "payload"),
        ),
        (
            lake.accepted_messages,
            validated.filter(~is_rejected).select(*metadata_cols, *EVENT_COLUMNS),
        ),
    ):
        table.append_missing(df, POSITION_COLUMNS)
