"""Read column names from the footers of many Parquet files without scanning their rows."""

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.files import FileSystemClient
from cohortkit.sources.first_lines import ARROW_SCHEMES, FILES_PER_TASK, READER_THREADS
from cohortkit.sources.literals import create_literal_df

_PARTITION_COLUMN_PATTERN = re.compile(r"/(\w+)=")


def read_column_sets(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """Return each distinct column set among the files, keyed by the first path that has it.

    A file's column set is its lowercased footer columns plus the partition columns in its path.
    Large file lists are read on the executors if Arrow supports their file system.
    """

    def add_partition_columns(path: str, columns: Iterable[str]) -> list[str]:
        return sorted({*columns, *_PARTITION_COLUMN_PATTERN.findall(path)})

    def read_columns(path: str) -> list[str]:
        scheme, location = path.split(":", 1)
        fs, fs_path = FileSystem.from_uri(
            f"{ARROW_SCHEMES[scheme]}:{quote(location, '/:@')}"
        )
        return add_partition_columns(
            path, map(str.lower, pq.read_schema(fs_path, filesystem=fs).names)
        )

    def read_columns_batch(path_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(read_columns, path_batch.to_pylist()), pa.list_(pa.string())
        )

    if len(paths) > FILES_PER_TASK and urlsplit(paths[0]).scheme in ARROW_SCHEMES:
        column_sets_df = (
            create_literal_df(spark, zip(paths), "path string")
            .repartition(1 + len(paths) // FILES_PER_TASK)
            .groupBy(F.arrow_udf(read_columns_batch, "array<string>")("path"))
            .agg(F.min("path"))
        )
        return dict(
            sorted((path, columns) for columns, path in column_sets_df.collect())
        )
    first_path_by_columns = {}
    with ThreadPoolExecutor(READER_THREADS) as pool:
        for path, columns in zip(
            paths, pool.map(FileSystemClient(spark).parquet_columns, paths)
        ):
            first_path_by_columns.setdefault(
                tuple(add_partition_columns(path, columns)), path
            )
    return {path: list(columns) for columns, path in first_path_by_columns.items()}
