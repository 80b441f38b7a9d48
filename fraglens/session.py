"""Spark session setup for the CLI. Library functions accept any session."""

import os
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

from fraglens.workspace import SHUFFLE_PARTITIONS_SETTING, get_core_count, is_local

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # In local mode all tasks share the driver heap. Has no effect under spark-submit, where the JVM is already running.
    "spark.driver.memory": f"{1024 + 512 * (os.cpu_count() or 1)}m",
    # Recording the Python call site of every column expression makes building query plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_PARTITION_DISCOVERY_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)


def start_session(
    app_name: str = "fraglens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Set the master, memory and shuffle partitions via spark-submit or `settings`.

    In local mode, shuffle partitions default to the core count and directories are listed without a Spark job.
    """
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    local_defaults = {
        SHUFFLE_PARTITIONS_SETTING: get_core_count(spark),
        _PARTITION_DISCOVERY_THRESHOLD_KEY: 100_000,
    }
    for key, value in local_defaults.items():
        if is_local(spark) and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
