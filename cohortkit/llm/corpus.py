"""Helpers for reading corpus tables, building document keys and checkpointing results."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import session_settings
from cohortkit.sources.workspace import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``; false for null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def document_key(docs: DataFrame) -> Column:
    """Build a document join key that works even when ids are null or shared by different texts."""
    # Keep the hash nullable so its type matches a key read from storage and joins need no cast.
    text_hash = F.when(docs["text"].isNotNull(), F.xxhash64(docs["text"]))
    return F.struct(docs["doc_id"].alias("doc_id"), text_hash.alias("text_hash"))


def optimized_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after writes and zstd compression for Parquet."""
    return session_settings(
        spark,
        {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.parquet.compression.codec": "zstd",
        },
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and read it back."""
    with optimized_write_conf(df.sparkSession):
        return materialize(df)
