"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A screening cycle generates more classes than the default cache size of 100, so each cycle would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, used as the cluster's target parallelism."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's estimate of the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.stats().sizeInBytes()
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | bool) -> Iterator[None]:
    """Override a Spark config for actions run inside the block, and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)


def build_session(
    name: str = "tokensieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Jobs produce the same results on any other session."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SPARK_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
