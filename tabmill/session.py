"""SparkSession builders with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen emits for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression triples planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tabmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with minimal logging, for tests and experiments."""
    spark = build_session(
        settings={
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
