"""Session settings that control when an operator switches from a direct plan to a distributed one."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tabmill.broadcastBytes"
TASK_ROWS = "spark.tabmill.taskRows"
CONCURRENT_JOBS = "spark.tabmill.concurrentJobs"
TRAINING_ROWS = "spark.tabmill.trainingRows"
BOOSTING_ROWS = "spark.tabmill.boostingRows"
TRAINING_BYTES = "spark.tabmill.trainingBytes"
MAX_CLASSES = "spark.tabmill.maxClasses"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum group size that a single task may sort. Larger groups are range-partitioned."""
    return int(spark.conf.get(TASK_ROWS, "200000"))


def concurrent_jobs(spark: SparkSession) -> int:
    """Return the number of independent model fits or writes to submit concurrently."""
    return int(spark.conf.get(CONCURRENT_JOBS, "8"))


def training_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per training task. Does not apply to boosting."""
    return int(spark.conf.get(TRAINING_ROWS, "50000"))


def boosting_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per boosting task."""
    return int(spark.conf.get(BOOSTING_ROWS, "500000"))


def training_bytes(spark: SparkSession) -> int:
    """Return the cache budget, in bytes, for concurrent model fits. Defaults to two thirds of storage memory."""
    if configured_bytes := spark.conf.get(TRAINING_BYTES, None):
        return int(configured_bytes)
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors) * 2 // 3


def max_classes(spark: SparkSession) -> int:
    """Return the maximum number of distinct labels to collect to the driver.

    Higher cardinality suggests that an ID column was mistaken for the label.
    """
    return int(spark.conf.get(MAX_CLASSES, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
