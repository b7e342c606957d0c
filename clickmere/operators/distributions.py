"""Distribution statistics for scores and values: histograms, density, percentiles and drift."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    percentile_approx,
    sequence,
    transform,
    when,
    zip_with,
)

from clickmere.functions.numbers import is_finite
from clickmere.functions.times import utc_date
from clickmere.operators.joins import small_lookup_join
from clickmere.operators.ordering import exact_quantiles
from clickmere.session import checkpoint

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_RADIUS = 39

_DRIFT_BINS = 10


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count the finite values in equal-width bins; the last bin includes the maximum."""
    values = _finite_values(df, column)
    low, high = values.agg(F.min("x"), F.max("x")).first()
    if low is None:
        schema = "bin_no int, bin_low double, bin_high double, event_count bigint"
        return df.sparkSession.createDataFrame([], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_index = least(floor((col("x") - low) / (high - low) * bins), lit(bins - 1))
    counts = values.groupBy(bin_index.alias("id")).count()
    bin_no = col("id")
    return _fill_gaps(counts, bins).select(
        bin_no.cast("int").alias("bin_no"),
        (low + bin_no * (high - low) / bins).alias("bin_low"),
        (low + (bin_no + 1) * (high - low) / bins).alias("bin_high"),
        col("count").alias("event_count"),
    )


def density(df: DataFrame, column: str, grid_size: int = 200) -> DataFrame:
    """Compute the exact Gaussian kernel density of the finite values, with Scott's bandwidth.

    The grid extends three bandwidths beyond the data range. Each value contributes only to grid
    points within its kernel radius, which shrinks as the row count grows.
    """
    values = _finite_values(df, column)
    n, low, high, stddev = values.agg(
        count("x"), F.min("x"), F.max("x"), F.stddev("x")
    ).first()
    if low == high:
        schema = "point_no int, grid_score double, density double, bandwidth double"
        return df.sparkSession.createDataFrame([], schema)
    bandwidth = stddev * n ** (-1 / 5)
    start = low - 3 * bandwidth
    step = (high + 3 * bandwidth - start) / (grid_size - 1)

    grid_index = floor((col("x") - start) / step)
    radius = math.ceil(_KERNEL_RADIUS * bandwidth / step) + 1
    support_indices = sequence(
        greatest(grid_index - radius, lit(0)),
        least(grid_index + radius, lit(grid_size - 1)),
    )
    grid_score = start + col("id") * step
    z = (grid_score - col("x")) / bandwidth
    kernel_sums = (
        values.select("x", explode(support_indices).alias("id"))
        .groupBy("id")
        .agg(F.sum(exp(-z * z / 2)).alias("kernels"))
    )
    return _fill_gaps(kernel_sums, grid_size).select(
        col("id").cast("int").alias("point_no"),
        grid_score.alias("grid_score"),
        (col("kernels") / (n * bandwidth * math.sqrt(2 * math.pi))).alias("density"),
        lit(bandwidth).alias("bandwidth"),
    )


def score_percentiles(scores: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate anomaly score cutoffs at the given ``percentiles`` per event type.

    The rank error of each cutoff is at most 1/10,000 of the type's event count.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        scores.filter(is_finite(col("anomaly_score")))
        .groupBy("event_type")
        .agg(
            count("*").alias("event_count"),
            lit(list(percentiles)).alias("contamination_pct"),
            percentile_approx("anomaly_score", fractions, 10_000).alias("cutoff_score"),
        )
        .select(
            "event_type",
            "event_count",
            inline(arrays_zip("contamination_pct", "cutoff_score")),
        )
        .select("event_type", "contamination_pct", "event_count", "cutoff_score")
    )


def daily_drift(events: DataFrame, baseline_end: datetime) -> DataFrame:
    """Compute the daily population stability index (PSI) against values before ``baseline_end``.

    Values are binned at the exact deciles of their event type's baseline. A pseudocount of 0.5 is
    added to every bin, so that empty bins do not make the index infinite.
    """
    timestamp = col("timestamp")
    is_baseline = col("event_date").isNull()
    event_date = when(timestamp >= baseline_end, utc_date(timestamp)).alias(
        "event_date"
    )
    finite_events = events.filter(is_finite(col("value")))
    values = checkpoint(finite_events.select("event_type", event_date, "value"))

    deciles = [k / _DRIFT_BINS for k in range(1, _DRIFT_BINS)]
    bin_edges = exact_quantiles(
        values.filter(is_baseline), ["event_type"], "value", deciles
    )
    bin_no = F.size(F.filter("quantiles", lambda edge: edge < col("value")))
    bin_counts = array(*(count_if(col("bin_no") == k) for k in range(_DRIFT_BINS)))
    daily_counts = (
        small_lookup_join(
            values, bin_edges.select("event_type", "quantiles"), ["event_type"]
        )
        .withColumn("bin_no", bin_no)
        .groupBy("event_date", "event_type")
        .agg(count("*").alias("event_count"), bin_counts.alias("rows"))
    )

    def to_smoothed_fraction(bin_count: Column) -> Column:
        return (bin_count + 0.5) / (col("event_count") + _DRIFT_BINS / 2)

    # Window partitions stay small: one row per day.
    baseline = F.max(when(is_baseline, col("shares"))).over(
        Window.partitionBy("event_type")
    )
    terms = zip_with(
        "shares", "baseline", lambda day, base: (day - base) * ln(day / base)
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return (
        daily_counts.withColumn("shares", transform("rows", to_smoothed_fraction))
        .withColumn("baseline", baseline)
        .filter(~is_baseline)
        .select("event_date", "event_type", "event_count", psi.alias("psi"))
    )


def _finite_values(df: DataFrame, column: str) -> DataFrame:
    """Select finite values as ``x``, checkpointed for reuse by the range and count passes."""
    return checkpoint(df.select(col(column).alias("x")).filter(is_finite(col("x"))))


def _fill_gaps(totals: DataFrame, size: int) -> DataFrame:
    """Return one row per ``id`` below ``size``, zero-filling ids missing from ``totals``."""
    ids = totals.sparkSession.range(size, numPartitions=1)
    return ids.join(totals, "id", "left").fillna(0).orderBy("id")
