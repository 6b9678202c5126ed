"""The shared directory where jobs store intermediate tables and, by default, their output."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.files import FileSystemClient

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the checkpoint directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table gives
    downstream joins accurate size statistics. It is deleted when the application ends.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    FileSystemClient(spark).make_scratch_folder(scratch_dir)
    df.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
