"""SparkSession setup with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "platewise", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Master, memory and partition counts are left to the caller."""
    conf = RECOMMENDED_CONF | (overrides or {})
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
