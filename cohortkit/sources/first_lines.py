"""Read the first line of many text files without scanning their full contents."""

import io
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.files import FileSystemClient
from cohortkit.sources.literals import create_literal_df

# Up to this many files, reading on the driver is faster than launching a Spark job.
FILES_PER_TASK = 256
READER_THREADS = 32
# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems Arrow supports.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def _group_files_on_executors(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[str]]:
    def read_first_line(path: str) -> str | None:
        scheme, location = path.split(":", 1)
        fs, fs_path = FileSystem.from_uri(
            f"{ARROW_SCHEMES[scheme]}:{quote(location, '/:@')}"
        )
        with io.TextIOWrapper(
            fs.open_input_stream(fs_path), "utf-8-sig", "replace"
        ) as lines:
            return next(
                (line.removesuffix("\n") for line in lines if line.strip()), None
            )

    @F.arrow_udf("string")
    def read_first_line_udf(path_batch: pa.Array) -> pa.Array:
        return pa.array(map(read_first_line, path_batch.to_pylist()), pa.string())

    paths_df = create_literal_df(spark, zip(paths), "path string")
    grouped_df = (
        paths_df.repartition(1 + len(paths) // FILES_PER_TASK)
        .groupBy(read_first_line_udf("path"))
        .agg(F.sort_array(F.collect_list("path")))
    )
    return dict(grouped_df.collect())


def group_files_by_first_line(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[str]]:
    """Group UTF-8 files by their first non-blank line. Files without one are omitted.

    Large file lists are read on the executors if Arrow supports their file system.
    """
    if len(paths) > FILES_PER_TASK and urlsplit(paths[0]).scheme in ARROW_SCHEMES:
        paths_by_line = _group_files_on_executors(spark, paths)
    else:
        paths_by_line = defaultdict(list)
        with ThreadPoolExecutor(READER_THREADS) as pool:
            for path, line in zip(
                paths, pool.map(FileSystemClient(spark).first_line, paths)
            ):
                paths_by_line[line].append(path)
    return {line: files for line, files in paths_by_line.items() if line is not None}
