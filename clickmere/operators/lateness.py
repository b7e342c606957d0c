"""Event lateness metrics: staleness at run time and arrival delay at the broker."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from clickmere.functions.numbers import is_finite, integer_divide, read_double
from clickmere.functions.times import floor_time, to_micros, micros_between
from clickmere.operators.cleansing import has_known_type, filter_valid_events
from clickmere.operators.ordering import exact_quantiles

LATENESS_LIMIT = timedelta(minutes=5)
TRAFFIC_WINDOW = timedelta(minutes=5)


def delay_micros() -> Column:
    """Return a parsed message's delay from event time to broker arrival, in microseconds."""
    return micros_between(col("timestamp"), col("broker_ts"))


def arrived_late(limit: timedelta = LATENESS_LIMIT) -> Column:
    """Check whether a parsed message reached the broker more than ``limit`` after event time."""
    return delay_micros() > to_micros(limit)


def is_stale(run_time: datetime, limit: timedelta = LATENESS_LIMIT) -> Column:
    """Check whether an event is older than ``limit`` at ``run_time``."""
    return col("timestamp") < run_time - limit


def staleness_summary(silver: DataFrame, run_time: datetime) -> DataFrame:
    """Return a one-row summary of the Silver table, which is ``healthy`` if no event is stale."""
    stale_count = count_if(is_stale(run_time))
    return silver.agg(
        lit(run_time).alias("run_time"),
        stale_count.alias("late_events"),
        count("*").alias("silver_rows"),
        (stale_count == 0).alias("healthy"),
    )


def hourly_delays(parsed: DataFrame) -> DataFrame:
    """Compute late and early message counts and exact delay percentiles per arrival hour."""
    delays = parsed.filter(col("timestamp").isNotNull()).select(
        floor_time(col("broker_ts"), timedelta(hours=1)).alias("hour_start"),
        delay_micros().alias("delay"),
    )
    hourly_stats = exact_quantiles(
        delays,
        ["hour_start"],
        "delay",
        [0.5, 0.95, 1],
        late_messages=col("delay") > to_micros(LATENESS_LIMIT),
        early_messages=col("delay") < 0,
    )
    return hourly_stats.selectExpr(
        "hour_start",
        "row_count AS messages",
        "late_messages",
        "early_messages",
        "quantiles[0] AS p50_delay_us",
        "quantiles[1] AS p95_delay_us",
        "quantiles[2] AS max_delay_us",
    )


def staleness_history(
    parsed: DataFrame,
    first_run: datetime,
    num_runs: int,
    interval: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Backfill the staleness monitor's metrics for ``num_runs`` evenly spaced run times.

    To avoid rebuilding Silver for every run, each event version emits deltas for the runs at
    which it changes a count. A running sum over the runs then accumulates those deltas.
    """
    run = col("run")
    interval_us = to_micros(interval)

    def first_run_at_or_after(timestamp: Column, offset_us: int = 0) -> Column:
        elapsed_us = micros_between(lit(first_run), timestamp) + offset_us
        return greatest(
            integer_divide(elapsed_us + (interval_us - 1), interval_us), lit(0)
        )

    event_window = Window.partitionBy("event_id").orderBy("run")
    versions = (
        filter_valid_events(parsed)
        .groupBy("event_id", first_run_at_or_after(col("broker_ts")).alias("run"))
        .agg(F.max("timestamp").alias("timestamp"))
        .filter(run < num_runs)
        .select(
            "run",
            F.max("timestamp").over(event_window).alias("timestamp"),
            lag("run").over(event_window).isNull().cast("int").alias("is_new"),
            lead("run", default=num_runs).over(event_window).alias("next_run"),
        )
    )
    first_stale_run = first_run_at_or_after(
        col("timestamp"), offset_us=to_micros(LATENESS_LIMIT) + 1
    )
    deltas = versions.withColumn(
        "stale_run", least(greatest(run, first_stale_run), "next_run")
    ).selectExpr(
        """stack(3, run, is_new, 0, timestamp, stale_run, 0, 1, NULL, next_run, 0, -1, NULL)
           AS (run, added, stale, newest)"""
    )
    run_deltas = deltas.groupBy("run").agg(
        F.sum("added").alias("added"),
        F.sum("stale").alias("stale"),
        F.max("newest").alias("newest"),
    )
    all_runs = parsed.sparkSession.range(num_runs, numPartitions=1).toDF("run")
    cumulative_window = Window.orderBy("run")
    return all_runs.join(run_deltas, "run", "left").select(
        timestamp_micros(unix_micros(lit(first_run)) + run * interval_us).alias(
            "run_time"
        ),
        coalesce(F.sum("added").over(cumulative_window), lit(0)).alias("silver_rows"),
        coalesce(F.sum("stale").over(cumulative_window), lit(0)).alias("late_events"),
        F.max("newest").over(cumulative_window).alias("newest_event_ts"),
    )


def traffic_windows(parsed: DataFrame) -> DataFrame:
    """Aggregate message count, late count and max value per event type and event-time window."""
    value = read_double(col("value"))
    return combine_traffic(
        parsed.filter(col("timestamp").isNotNull() & has_known_type()).select(
            floor_time(col("timestamp"), TRAFFIC_WINDOW).alias("window_start"),
            "event_type",
            lit(1).alias("messages"),
            arrived_late().cast("int").alias("late_messages"),
            when(is_finite(value), value).alias("max_value"),
        )
    )


def combine_traffic(windows: DataFrame) -> DataFrame:
    """Merge partial aggregates for the same window and event type."""
    return windows.groupBy("window_start", "event_type").agg(
        F.sum("messages").alias("messages"),
        F.sum("late_messages").alias("late_messages"),
        F.max("max_value").alias("max_value"),
    )
