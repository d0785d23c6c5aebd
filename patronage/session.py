"""SparkSession builders for the jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Jobs checkpoint, build many columns and run many small plans, so enable checkpoint cleanup, disable
# call site capture and enlarge the codegen cache.
_JOB_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. Master, memory and `spark.checkpoint.dir` come from `spark-submit`."""
    return (
        SparkSession.builder.appName("patronage")
        .config(map={**_JOB_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
    }
    return get_spark_session({**local_settings, **(settings or {})})
