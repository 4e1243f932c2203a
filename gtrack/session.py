"""A SparkSession configured the way the jobs expect.

Adaptive execution re-plans joins at run time (broadcasting a side only after
its real size is measured), coalesces small shuffle partitions and splits
skewed ones. Streaming state (one flag per request id for retry
suppression) lives in the RocksDB state store, on executor disk rather than
in the JVM heap. Checkpoints nobody refers to any more are removed. Timestamps are UTC. The web UI is off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gtrack", **conf: str) -> SparkSession:
    """Create or reuse a session with the job defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
