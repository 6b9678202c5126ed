"""Unpivot diagnoses into a long-format table so that queries need not scan 43 slot columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import any_starts_with
from cohortkit.operators.events import slot_events
from cohortkit.sources.store import SnapshotTable
from cohortkit.sources.tables import DataSource, load_tables
from cohortkit.sources.workspace import new_scratch_path

_SCHEMA = (
    "source string, patient_id string, claim_id string, event_date date, slot string,"
    " code string, service_year int"
)


def diagnosis_events(
    spark: SparkSession, data: DataSource, folder: str | None = None
) -> DataFrame:
    """Write one row per claim row and populated diagnosis slot, and return the written table.

    Files are partitioned by service year for partition pruning and sorted by code for Parquet
    page skipping. Neither requires a shuffle.
    """
    diagnoses = (
        slot_events(load_tables(spark, data))
        .withColumnRenamed("record_id", "claim_id")
        .withColumn("service_year", F.year("event_date"))
        .sortWithinPartitions("service_year", "code")
    )
    table = SnapshotTable(
        spark, folder or new_scratch_path(spark, "diagnoses"), _SCHEMA
    )
    table.write(diagnoses, partition_by=["service_year"])
    return table.read().drop("service_year")


def search_diagnoses(
    spark: SparkSession, folder: str, prefixes: Sequence[str], year: int | None = None
) -> DataFrame:
    """Return stored diagnoses whose code starts with any of ``prefixes``, optionally for one year."""
    matches = (
        SnapshotTable(spark, folder, _SCHEMA)
        .read()
        .where(any_starts_with(["code"], prefixes))
    )
    if year is not None:
        matches = matches.where(F.col("service_year") == year)
    return matches.drop("service_year")
