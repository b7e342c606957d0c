"""Spark session setup, library settings and the shared checkpoint directory."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickmere.errors import MissingSettingError

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default INT96 timestamps have no statistics, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("clickmere")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_setting(spark: SparkSession, name: str, required: bool = False) -> str | None:
    """Read ``spark.clickmere.<name>``, falling back to the ``CLICKMERE_<NAME>`` env variable."""
    key = f"spark.clickmere.{name}"
    env_var = "CLICKMERE_" + name.upper().replace(".", "_")
    value = spark.conf.get(key, None) or os.environ.get(env_var)
    if required and not value:
        raise MissingSettingError(f"Set {key} or the environment variable {env_var}.")
    return value


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data that must survive executor loss.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local mode, where
    everything runs on one machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise MissingSettingError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickmere-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return it with truncated lineage."""
    shared_dir = get_shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()
