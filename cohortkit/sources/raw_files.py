"""Read and write raw deliveries: CSV tables with headers, and code lists with one code per line.

A delivery directory stores each table under ``raw/<table>/`` and each code list as
``lookup/<list>.txt``.
"""

import csv
import datetime
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.files import FileSystemClient, get_input_paths, escape_glob_paths
from cohortkit.sources.first_lines import group_files_by_first_line
from cohortkit.sources.layouts import DRUG_LISTS, EVENT_TABLES, TableSchema
from cohortkit.sources.literals import create_empty_df
from cohortkit.sources.tables import Tables

# Quotes are escaped by doubling, backslash and NUL are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The name Spark gives the partition directory for an empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class HeaderError(ValueError):
    """Raised when a required column is missing or duplicated in a raw file's header."""


def get_table_path(delivery_dir: str, table_schema: TableSchema) -> str:
    """Return the path of a table within a delivery directory."""
    return (
        f"{delivery_dir}/lookup"
        if table_schema is DRUG_LISTS
        else f"{delivery_dir}/raw/{table_schema.name}"
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the non-empty files under ``path`` by their lowercased column names."""
    if not FileSystemClient(spark).exists(path):
        raise FileNotFoundError(f"There are no raw files at {path}")
    paths = get_input_paths(spark.read.text(path, recursiveFileLookup=True))
    files_by_header = defaultdict(list)
    for header_line, files in group_files_by_first_line(spark, paths).items():
        files_by_header[tuple(next(csv.reader([header_line.lower()])))] += files
    return files_by_header


def _missing_column_expr(name: str, data_type: str) -> str:
    """Return the SQL for a missing column: the row position for ``row_seq``, otherwise null."""
    position = (
        "_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()"
    )
    return f"struct({position})" if name == "row_seq" else f"CAST(NULL AS {data_type})"


def read_raw_table(
    spark: SparkSession,
    path: str,
    table_schema: TableSchema,
    needed: Sequence[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file, or all files under a directory, into the columns of ``table_schema``.

    Values are read as strings to preserve leading zeros. Empty fields and fields missing from a
    short line are null. Spark would apply the first file's column order to every file, so headers
    are inspected first and files with identical headers are read together. Column names are
    case-insensitive, and extra columns are dropped.

    Raises :class:`HeaderError` if a ``needed`` column (by default, every string column) is missing
    or duplicated in a file; other missing or duplicated columns are null. Set ``multiline`` if
    values may contain line breaks. Such files are not splittable, so deliver them in parts.
    """
    column_types = table_schema.types
    needed = table_schema.text_columns if needed is None else needed
    dfs = []
    for header, paths in _group_files_by_header(spark, path).items():
        if missing := [name for name in needed if name not in header]:
            raise HeaderError(f"{paths[0]} lacks {', '.join(missing).upper()}")
        if duplicates := [name for name in needed if header.count(name) > 1]:
            raise HeaderError(f"{paths[0]} repeats {', '.join(duplicates).upper()}")
        matched = {name for name in column_types if header.count(name) == 1}
        fields = [
            name if name in matched else f"_extra_{i}" for i, name in enumerate(header)
        ]
        raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=multiline).csv(
            escape_glob_paths(paths),
            schema=", ".join(f"{name} string" for name in fields),
        )
        column_exprs = {
            name: (
                f"CAST({name} AS {data_type})"
                if name in matched
                else _missing_column_expr(name, data_type)
            )
            for name, data_type in column_types.items()
        }
        dfs.append(
            raw_df.selectExpr(
                *(f"{expr} AS {name}" for name, expr in column_exprs.items())
            )
        )
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else create_empty_df(spark, table_schema.schema)
    )


def write_raw_table(df: DataFrame, path: str, table_schema: TableSchema) -> None:
    """Export a table as CSV files that round-trip through :func:`read_raw_table`."""
    columns = (
        f"{name} AS {name.upper()}"
        for name in table_schema.types
        if name != "load_date"
    )
    df.selectExpr(*columns).write.options(**_CSV_OPTIONS).csv(path)


def has_line_breaks(df: DataFrame, table_schema: TableSchema) -> bool:
    """Return whether any value has a line break, so an export must be read as ``multiline``."""
    row_text = F.expr(f"concat_ws('', {', '.join(table_schema.text_columns)})")
    return df.where(row_text.contains("\n") | row_text.contains("\r")).count() > 0


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def read_code_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the code files under ``path``, untrimmed, as ``list_name`` and ``code``.

    The list name comes from a ``list_name=<name>`` partition directory if there is one, and from
    the file name otherwise.
    """
    file_path = _percent_decode(F.col("_metadata.file_path"))
    partition_value = F.regexp_extract(file_path, "/list_name=([^/]+)/[^/]+$", 1)
    file_stem = F.regexp_extract(file_path, r"([^/]+?)(\.[^./]*)?$", 1)
    list_name = F.when(
        partition_value != "", _percent_decode(partition_value)
    ).otherwise(file_stem)
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    code_lists_df = lines_df.select(
        list_name.alias("list_name"), F.col("value").alias("code")
    )
    return code_lists_df.replace(_HIVE_DEFAULT_PARTITION, "", "list_name")


def write_code_lists(code_lists_df: DataFrame, path: str) -> None:
    """Export code lists as text files with one code per line, partitioned by list name."""
    code_lists_df.select("list_name", "code").write.partitionBy("list_name").text(path)


def raw_tables(
    spark: SparkSession,
    delivery_dir: str,
    needed: Callable[[TableSchema], Sequence[str]] | None = None,
    multiline: bool | Collection[TableSchema] = False,
    load_date: datetime.date | None = None,
) -> Tables:
    """Return the tables in a delivery directory, for use as input to any job.

    ``needed`` returns the required columns for a table. ``load_date`` is added to claims and
    fills, since the raw files do not include it. ``multiline`` may list only the tables whose
    values contain line breaks, so that the other tables' files remain splittable.
    """

    def load_table(table_schema: TableSchema) -> DataFrame:
        path = get_table_path(delivery_dir, table_schema)
        if table_schema is DRUG_LISTS:
            return read_code_lists(spark, path)
        is_multiline = (
            multiline if isinstance(multiline, bool) else table_schema in multiline
        )
        df = read_raw_table(
            spark, path, table_schema, needed and needed(table_schema), is_multiline
        )
        if table_schema in EVENT_TABLES and load_date is not None:
            return df.withColumn("load_date", F.lit(load_date))
        return df

    return Tables(spark, load_table)
