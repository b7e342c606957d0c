"""Validation and deduplication rules that turn raw Bronze rows into curated Silver events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from clickmere.functions.numbers import is_finite, read_double
from clickmere.functions.times import floor_time
from clickmere.operators.ranking import first_per_key
from clickmere.schemas import EVENT_COLUMNS
from clickmere.session import checkpoint

# The event types that Silver accepts, in alphabetical order.
EVENT_TYPES = ("click", "purchase", "view")

RECENT_PERIOD = timedelta(days=1)
FALLBACK_ROWS = 10_000


def has_known_type() -> Column:
    """Return whether ``event_type`` exactly matches an accepted type; never null."""
    return col("event_type").isNotNull() & col("event_type").isin(*EVENT_TYPES)


def filter_valid_events(raw: DataFrame) -> DataFrame:
    """Keep rows with all required fields and a known type, and parse ``value`` as a double.

    Unparseable values become null, but their rows are kept because the event still occurred.
    """
    is_complete = "event_id IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL"
    valid_events = raw.filter(is_complete).filter(has_known_type())
    return valid_events.withColumn("value", read_double(col("value")))


def deduplicate_by_key(events: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the latest row per key, breaking ties by type ascending, then value descending."""
    return first_per_key(
        events, keys, *(column.desc() for column in _precedence_columns())
    )


def latest_versions(events: DataFrame) -> DataFrame:
    """Return the latest version of each event id, as chosen by ``deduplicate_by_key``."""
    return deduplicate_by_key(events.select(*EVENT_COLUMNS), ["event_id"])


def cleanse(raw: DataFrame) -> DataFrame:
    """Build Silver from the latest valid version of each event, regardless of row order."""
    return latest_versions(filter_valid_events(raw))


def get_effective_changes(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the cleansed ``changes`` that alter Silver, with ``action`` inserted or updated."""
    existing = silver.select("event_id", _precedence_key().alias("stored"))
    action = when(col("stored").isNull(), "inserted").when(
        _precedence_key() > col("stored"), "updated"
    )
    joined = changes.join(existing, "event_id", "left")
    return joined.select(*EVENT_COLUMNS, action.alias("action")).filter(
        "action IS NOT NULL"
    )


def build_version_history(raw: DataFrame) -> DataFrame:
    """Return every valid event version with its number of ``copies`` and its ``replaced_ts``."""
    preferred = max_by(struct("event_type", "value"), _precedence_key()).alias("best")
    versions = (
        filter_valid_events(raw)
        .groupBy("event_id", "timestamp")
        .agg(preferred, count("*").alias("copies"))
        .select("event_id", "best.event_type", "timestamp", "best.value", "copies")
    )
    return _with_replaced_time(versions)


def get_recent_or_latest_events(
    silver: DataFrame,
    run_time: datetime,
    lookback: timedelta = RECENT_PERIOD,
    fallback_rows: int = FALLBACK_ROWS,
) -> DataFrame:
    """Return events within ``lookback``, or the latest ``fallback_rows`` if there are none.

    ``used_fallback`` flags the latter case. The result is checkpointed, so it can be reused
    without rescanning Silver.
    """
    recent = checkpoint(silver.filter(col("timestamp") >= run_time - lookback))
    if not recent.isEmpty():
        return recent.withColumn("used_fallback", lit(False))
    latest = silver.orderBy(desc("timestamp"), "event_id").limit(fallback_rows)
    return checkpoint(latest).withColumn("used_fallback", lit(True))


def summarize_cleansing(raw: DataFrame) -> DataFrame:
    """Return a single-row reconciliation of Bronze to Silver, with counts per drop reason."""
    rules = {
        "missing_id": col("event_id").isNull(),
        "missing_timestamp": col("timestamp").isNull(),
        "wrong_type": ~has_known_type(),
        "missing_value": col("value").isNull(),
    }
    return reconcile_row_counts(raw, [], rules).select(
        col("all_rows").alias("bronze_rows"),
        *rules,
        "redelivered",
        "superseded",
        col("distinct_events").alias("silver_rows"),
    )


def reconcile_row_counts(
    raw: DataFrame, keys: list[str], rules: dict[str, Column]
) -> DataFrame:
    """Break down each group's ``all_rows`` count into rows rejected by ``rules`` and valid rows.

    Rejected rows count under the first rule they violate. Valid rows are ``redelivered`` (duplicate
    id and timestamp), ``superseded`` by a later version, or one of the ``distinct_events``.
    """
    failed_rule = coalesce(*(when(rule, name) for name, rule in rules.items()))
    is_valid = col("broken").isNull()
    versions = (
        raw.withColumn("broken", failed_rule)
        .withColumns(
            {name: when(is_valid, col(name)) for name in ("event_id", "timestamp")}
        )
        .groupBy(*keys, "broken", "event_id", "timestamp")
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    event_count = count_distinct("event_id")
    return versions.groupBy(*keys).agg(
        count_rows_where(lit(True)).alias("all_rows"),
        *(count_rows_where(col("broken") == name).alias(name) for name in rules),
        (count_rows_where(is_valid) - count_if(is_valid)).alias("redelivered"),
        (count_if(is_valid) - event_count).alias("superseded"),
        event_count.alias("distinct_events"),
    )


def feature_counts() -> list[Column]:
    """Return aggregates that count total rows, null values, null timestamps and usable rows."""
    value = col("value")
    timestamp = col("timestamp")
    return [
        count("*").alias("total_rows"),
        count_if(value.isNull()).alias("null_value"),
        count_if(timestamp.isNull()).alias("null_timestamp"),
        count_if(timestamp.isNotNull() & is_finite(value)).alias("usable_rows"),
    ]


def count_missing_features(events: DataFrame) -> DataFrame:
    """Aggregate the events into a single row of ``feature_counts``."""
    return events.agg(*feature_counts())


def _precedence_columns() -> list[Column]:
    """Return sort keys for event versions in priority order. Higher values take precedence."""
    type_rank = -array_position(lit(list(EVENT_TYPES)), col("event_type"))
    return [col("timestamp"), type_rank, col("value")]


def _precedence_key() -> Column:
    return struct(*_precedence_columns())


def _with_replaced_time(versions: DataFrame) -> DataFrame:
    """Add the timestamp of each event's next version, without sorting a hot key in one task.

    The first window finds successors within each id and minute. The second compares only the first
    and last version of each minute across minutes; interior rows stay partitioned by minute.
    """
    minute = floor_time(col("timestamp"), timedelta(minutes=1))
    by_minute = Window.partitionBy("event_id", minute).orderBy("timestamp")
    with_neighbours = versions.withColumns(
        {
            "before": lag("timestamp").over(by_minute),
            "after": lead("timestamp").over(by_minute),
        }
    )
    is_interior = col("before").isNotNull() & col("after").isNotNull()
    cross_minute = Window.partitionBy("event_id", when(is_interior, minute)).orderBy(
        "timestamp"
    )
    replaced_ts = coalesce("after", lead("timestamp").over(cross_minute))
    return with_neighbours.withColumn("replaced_ts", replaced_ts).drop(
        "before", "after"
    )
