"""Materialize intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir``. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tabmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid as a folder or SQL database name."""
    return f"{prefix}_{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, preserving its rows, partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str = "table") -> DataFrame:
    """Materialize ``df`` to a new Parquet folder that is deleted when the application exits.

    Unlike a checkpoint, this preserves neither partitioning nor order, but storage is compressed and columnar.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, prefix)
    df.write.parquet(folder)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder)
