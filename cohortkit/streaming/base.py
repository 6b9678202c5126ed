"""Streaming sources for the input tables, and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortkit.session import session_settings
from cohortkit.sources.files import FileSystemClient
from cohortkit.sources.layouts import EVENT_TABLES, TableSchema
from cohortkit.sources.tables import DataSource, Tables, load_tables, read_parquet_table

# State can exceed the heap, so use RocksDB with changelog checkpointing to persist only each
# micro-batch's changes. Values set on the session override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_streams(
    spark: SparkSession,
    landing: str,
    static_source: DataSource,
    files_per_batch: int | None = None,
) -> Tables:
    """Return tables that stream claims and fills from Parquet files under ``<landing>/<table>/``.

    ``landing`` must exist; missing table subdirectories are created. Beneficiaries and code lists
    are read from ``static_source``. Loading a table fails if any of its existing files is missing
    a column.
    """
    static_tables = load_tables(spark, static_source)
    fs = FileSystemClient(spark)
    if not fs.exists(landing):
        raise FileNotFoundError(f"There is no landing folder {landing}")

    def load_table(table_schema: TableSchema) -> DataFrame:
        if table_schema not in EVENT_TABLES:
            return static_tables[table_schema]
        fs.make_folder(f"{landing}/{table_schema.name}")
        read_parquet_table(
            spark,
            f"{landing}/{table_schema.name}",
            table_schema,
            recursiveFileLookup=True,
        )
        reader = spark.readStream.schema(table_schema.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{landing}/{table_schema.name}")

    return Tables(spark, load_table)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under one shared ``folder``.

    A job restarted with the same ``folder`` resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def _writer(self, tables: Tables) -> DataStreamWriter:
        """Build the streaming query and its sink. Micro-batch writes must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, tables: Tables, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query in the background, with a trigger such as ``processingTime="1 hour"``.

        ``state_partitions`` cannot change after the first start, and every micro-batch commits
        each partition. It defaults to the cluster's core count at that time, so set it explicitly
        on an autoscaling cluster.
        """
        writer = self._writer(tables).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        conf = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_STORE_DEFAULTS.items()
        }
        num_partitions = state_partitions or self.spark.sparkContext.defaultParallelism
        # A streaming query copies the session configuration when it starts.
        with session_settings(
            self.spark, {**conf, "spark.sql.shuffle.partitions": num_partitions}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, tables: Tables, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(tables, state_partitions, availableNow=True).awaitTermination()
