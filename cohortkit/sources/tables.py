"""Load the input tables used by every job."""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.files import get_input_paths
from cohortkit.sources.footers import read_column_sets
from cohortkit.sources.layouts import (
    ALL_TABLES,
    CLAIM_TABLES,
    EVENT_TABLES,
    TableSchema,
)
from cohortkit.sources.literals import create_empty_df


class MissingColumnError(ValueError):
    """Raised when a Parquet table is missing a column required by its schema."""


def read_parquet_table(
    spark: SparkSession, path: str, table_schema: TableSchema, **options
) -> DataFrame:
    """Read the Parquet files under ``path`` and validate their columns against ``table_schema``.

    Spark would read a missing column as null, silently producing an empty cohort, so every file's
    footer is checked for every column.
    """
    df = spark.read.schema(table_schema.schema).options(**options).parquet(path)
    for file_path, file_columns in read_column_sets(spark, get_input_paths(df)).items():
        if missing := [name for name in table_schema.types if name not in file_columns]:
            raise MissingColumnError(
                f"Table {table_schema.name} lacks {', '.join(missing)} in {file_path}"
            )
    return df


class Tables:
    """Lazily loaded input tables, indexed by table schema, as in ``tables[CARRIER]``."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[TableSchema], DataFrame]
    ):
        self.spark = spark
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table_schema: TableSchema) -> DataFrame:
        if table_schema.name not in self._opened:
            self._opened[table_schema.name] = self._open_table(table_schema)
        return self._opened[table_schema.name]

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str | os.PathLike) -> Tables:
        """Load the tables stored as ``<data_dir>/<name>.parquet``."""

        def load_table(table_schema: TableSchema) -> DataFrame:
            return read_parquet_table(
                spark, f"{data_dir}/{table_schema.name}.parquet", table_schema
            )

        return cls(spark, load_table)

    @classmethod
    def from_frames(cls, spark: SparkSession, **dfs: DataFrame) -> Tables:
        """Create tables from DataFrames keyed by table name. Omitted tables are empty."""
        return cls(
            spark, lambda table_schema: create_empty_df(spark, table_schema.schema)
        ).replace(**dfs)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        unknown_names = overrides.keys() - {
            table_schema.name for table_schema in ALL_TABLES
        }
        if unknown_names:
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_names))}")

        def load_table(table_schema: TableSchema) -> DataFrame:
            return (
                overrides[table_schema.name]
                if table_schema.name in overrides
                else self[table_schema]
            )

        return Tables(self.spark, load_table)

    def with_optional_claims(self) -> Tables:
        """Return a copy that falls back to an empty DataFrame for any missing claim table."""

        def load_table(table_schema: TableSchema) -> DataFrame:
            try:
                return self[table_schema]
            except (FileNotFoundError, AnalysisException) as error:
                is_missing = (
                    isinstance(error, OSError)
                    or error.getCondition() == "PATH_NOT_FOUND"
                )
                if is_missing and table_schema in CLAIM_TABLES:
                    return create_empty_df(self.spark, table_schema.schema)
                raise

        return Tables(self.spark, load_table)

    def delivered(
        self, after: datetime.date | None = None, through: datetime.date | None = None
    ) -> Tables:
        """Return a copy with claims and fills filtered to ``after < load_date <= through``."""

        def load_table(table_schema: TableSchema) -> DataFrame:
            df = self[table_schema]
            if table_schema in EVENT_TABLES and after is not None:
                df = df.where(F.col("load_date") > after)
            if table_schema in EVENT_TABLES and through is not None:
                df = df.where(F.col("load_date") <= through)
            return df

        return Tables(self.spark, load_table)


DataSource = Tables | str | os.PathLike
"""A job's input: a directory of Parquet tables, or an existing :class:`Tables` instance."""


def load_tables(spark: SparkSession, data: DataSource) -> Tables:
    """Resolve a job's ``data`` argument to a :class:`Tables` instance."""
    return data if isinstance(data, Tables) else Tables.from_parquet(spark, data)
