"""Repair malformed patient ids so that each patient's records can be joined across tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import strip_non_alphanumeric
from cohortkit.operators.events import union_all
from cohortkit.operators.joins import lookup_join
from cohortkit.session import run_concurrently
from cohortkit.sources.layouts import (
    BENEFICIARY,
    PATIENT_ID_COLUMN,
    PATIENT_TABLES,
    TableSchema,
)
from cohortkit.sources.store import VersionStore
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize, new_scratch_path

# A well-formed id is a fixed-length uppercase hex string.
_ID_LENGTH = 16
_HEX_DIGITS = "0123456789ABCDEF"


def _is_well_formed(column: str) -> Column:
    return F.col(column).rlike(rf"^[{_HEX_DIGITS}]{{{_ID_LENGTH}}}\z")


def _single_edit_candidates(column: str) -> Column:
    """Generate the id-length strings reachable by one insertion, substitution or deletion."""
    text = F.col(column)
    length_diff = F.length(text) - _ID_LENGTH

    def insert_or_replace_at(position: Column) -> Column:
        return F.transform(
            F.lit(list(_HEX_DIGITS)),
            lambda digit: F.overlay(text, digit, position, length_diff + 1),
        )

    def delete_at(position: Column) -> Column:
        return F.array(F.overlay(text, F.lit(""), position, F.lit(1)))

    positions = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(_ID_LENGTH)))
    edits = F.transform(
        positions,
        lambda n: F.when(length_diff > 0, delete_at(n)).otherwise(
            insert_or_replace_at(n)
        ),
    )
    return F.when(F.abs(length_diff) <= 1, F.array_distinct(F.flatten(edits)))


def crosswalk(tables: Tables) -> DataFrame:
    """Map each ``raw_id`` in the patient tables to its ``patient_id`` and a match ``status``.

    An id is ``valid`` if already well formed, or ``cleaned`` if uppercasing it and stripping
    non-alphanumeric characters fixes it. Otherwise it is ``near`` if exactly one known, well-formed
    id is one edit away, ``ambiguous`` if several are, and ``unresolved`` if none is. Candidates are
    generated for the few malformed ids and looked up, which avoids pairwise comparison.
    """
    ids = materialize(
        union_all(
            tables[table_schema].selectExpr(
                f"{PATIENT_ID_COLUMN} AS raw_id",
                f"{table_schema is BENEFICIARY} AS enrolled",
            )
            for table_schema in PATIENT_TABLES
        )
        .where("raw_id IS NOT NULL")
        .groupBy("raw_id")
        .agg(F.count("*").alias("row_count"), F.bool_or("enrolled").alias("enrolled"))
        .withColumn("cleaned", F.upper(strip_non_alphanumeric("raw_id")))
    )
    known_ids = ids.where(_is_well_formed("cleaned")).selectExpr("cleaned AS guess")
    fuzzy_matches = (
        ids.where(~_is_well_formed("cleaned"))
        .select("raw_id", F.explode(_single_edit_candidates("cleaned")).alias("guess"))
        .join(known_ids.hint("merge"), "guess", "left_semi")
        .groupBy("raw_id")
        .agg(F.min("guess").alias("guess"), F.count("*").alias("guesses"))
    )
    status = (
        F.when(_is_well_formed("raw_id"), "valid")
        .when(_is_well_formed("cleaned"), "cleaned")
        .when(F.col("guesses") == 1, "near")
        .when(F.col("guesses") > 1, "ambiguous")
        .otherwise("unresolved")
    )
    repaired_id = F.when(_is_well_formed("cleaned"), F.col("cleaned")).when(
        F.col("guesses") == 1, F.col("guess")
    )
    resolved = materialize(
        ids.join(fuzzy_matches, "raw_id", "left")
        .withColumn("status", status)
        .withColumn("patient_id", repaired_id)
    )
    enrolled_ids = (
        resolved.where("enrolled").selectExpr("patient_id AS enrolled_id").distinct()
    )
    # Fall back to raw_id when patient_id is null: it matches nothing and avoids null-key skew.
    is_enrolled = F.expr("coalesce(patient_id, raw_id) = enrolled_id")
    return resolved.join(enrolled_ids.hint("merge"), is_enrolled, "left").selectExpr(
        "raw_id",
        "patient_id",
        "status",
        "row_count",
        "enrolled_id IS NOT NULL AS has_beneficiary",
    )


class RepairedTables:
    """The crosswalk, the five patient tables and their quarantined rows, published as one version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._versions = VersionStore(spark, folder)

    def write(self, tables: Tables) -> None:
        """Repair and publish ``tables``. Only the few ids that change are joined to the rows."""
        with self._versions.publish() as folder:
            crosswalk(tables).write.parquet(f"{folder}/crosswalk")
            changed_ids = self.spark.read.parquet(f"{folder}/crosswalk").where(
                "raw_id != patient_id"
            )
            repairs = materialize(
                changed_ids.selectExpr(f"raw_id AS {PATIENT_ID_COLUMN}", "patient_id")
            )

            def write_table(table_schema: TableSchema) -> None:
                df = tables[table_schema].select(*table_schema.types)
                outcome = F.when(
                    _is_well_formed(PATIENT_ID_COLUMN), "linked"
                ).otherwise("quarantine")
                (
                    lookup_join(
                        df, repairs, PATIENT_ID_COLUMN, "left", spread_by=df.columns[:3]
                    )
                    .withColumn(
                        PATIENT_ID_COLUMN, F.coalesce("patient_id", PATIENT_ID_COLUMN)
                    )
                    .select(*table_schema.types, outcome.alias("outcome"))
                    .write.parquet(
                        f"{folder}/{table_schema.name}", partitionBy="outcome"
                    )
                )

            run_concurrently(self.spark, write_table, PATIENT_TABLES)

    def _part(self, table_schema: TableSchema, outcome: str) -> DataFrame:
        reader = self.spark.read.schema(f"{table_schema.schema}, outcome string")
        df = reader.parquet(f"{self._versions.current()}/{table_schema.name}")
        return df.where(F.col("outcome") == outcome).drop("outcome")

    def crosswalk(self) -> DataFrame:
        """Read the published :func:`crosswalk`."""
        return self.spark.read.parquet(f"{self._versions.current()}/crosswalk")

    def linked(self, table_schema: TableSchema) -> DataFrame:
        """Return a table's rows that are linked to a patient, with repaired ids."""
        return self._part(table_schema, "linked")

    def quarantine(self, table_schema: TableSchema) -> DataFrame:
        """Return a table's rows with a null, ambiguous or unresolved id, unmodified."""
        return self._part(table_schema, "quarantine")


def repair_patient_ids(
    spark: SparkSession, data: DataSource, folder: str | None = None
) -> DataFrame:
    """Write the patient tables as :class:`RepairedTables`, and return the crosswalk."""
    repaired = RepairedTables(spark, folder or new_scratch_path(spark, "repaired-ids"))
    repaired.write(load_tables(spark, data))
    return repaired.crosswalk()
