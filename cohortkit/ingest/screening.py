"""Storage for an ingested table and its quarantined rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.store import SnapshotTable


class ValidatedTable:
    """Accepted rows and quarantined rows, published together.

    They are the two partitions of a single write, so the input is parsed once and both always
    come from the same run. Only quarantined rows retain the original input in ``raw``.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._table = SnapshotTable(
            spark, folder, f"{schema}, raw string, outcome string"
        )

    def write(self, rows: DataFrame, rejected: Column) -> None:
        """Overwrite both partitions with ``rows``, quarantining those where ``rejected`` is true."""
        routed = rows.withColumns(
            {
                "raw": F.when(rejected, F.col("raw")),
                "outcome": F.when(rejected, "quarantine").otherwise("accepted"),
            }
        )
        self._table.write(routed, partition_by=["outcome"])

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self._table.read().where("outcome = 'accepted'").drop("raw", "outcome")

    def quarantine(self) -> DataFrame:
        """Return the rows that failed validation, with their ``raw`` input."""
        return self._table.read().where("outcome = 'quarantine'").drop("outcome")

    def read(self) -> DataFrame:
        """Return both accepted and quarantined rows."""
        return self._table.read().drop("raw", "outcome")
