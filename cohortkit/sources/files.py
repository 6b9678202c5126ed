"""File metadata access via the Hadoop FileSystem API, which supports any path Spark can read."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    # Py4J transfers one string much faster than a long list. URIs never contain spaces.
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    joined_uris = string_utils.join(" ", df._jdf.inputFiles())
    return sorted(unquote(uri) for uri in joined_uris.split(" ") if uri)


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]


class FileSystemClient:
    """Hadoop FileSystem wrapper for listing files, creating markers and reading file headers."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI, as Spark resolves it."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self._resolve(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def parquet_columns(self, path: str) -> set[str]:
        """Return the lowercase column names from a Parquet file's footer."""
        input_file_class = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        options = getattr(self._jvm, "org.apache.parquet.HadoopReadOptions").builder(
            self._conf
        )
        reader = reader_class.open(
            input_file_class.fromPath(self._path_class(path), self._conf),
            options.build(),
        )
        try:
            schema = reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()
        return set(re.findall(r"^  \w+ \S+ (\w+)", schema.lower(), re.MULTILINE))

    def make_folder(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)

    def create_marker(self, path: str) -> None:
        """Create an empty marker file. Fails if the file already exists."""
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path, False).close()

    def make_scratch_folder(self, directory: str) -> None:
        """Create a temporary directory that is deleted when Spark exits. Fails if it exists."""
        fs, hadoop_path = self._resolve(directory)
        if fs.exists(hadoop_path):
            raise FileExistsError(directory)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def first_line(self, path: str) -> str | None:
        """Return the first non-blank line of a UTF-8 text file, which may be compressed."""
        fs, hadoop_path = self._resolve(path)
        codec_factory_class = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory_class(self._conf).getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            decoder = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            reader = getattr(self._jvm, "java.io.BufferedReader")(decoder)
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip()), None)
        finally:
            stream.close()
