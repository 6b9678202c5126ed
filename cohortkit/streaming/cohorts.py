"""Streaming jobs that incrementally maintain a study's cohort, exposures and funnel.

Each job aggregates its streams in update mode, so a micro-batch contains only the keys it updated.
The stored rows for those patients are then recomputed, so a late-arriving claim retracts results
derived from the previous index date, and replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.operators.demographics import parse_beneficiaries
from cohortkit.operators.events import filter_valid_events, union_all
from cohortkit.operators.funnel import count_steps
from cohortkit.operators.joins import join_patients, lookup_join
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.key_sets import KeySet
from cohortkit.sources.layouts import BENEFICIARY
from cohortkit.sources.store import UpsertTable, SnapshotTable
from cohortkit.sources.tables import Tables
from cohortkit.sources.workspace import materialize
from cohortkit.streaming.base import StreamJob


class PatientMonitor(StreamJob):
    """Base class for streaming jobs that maintain a table of patient data for one study."""

    columns: str
    """DDL schema of the stored columns that follow ``patient_id``."""

    key: tuple[str, ...] = ("patient_id",)

    def __init__(self, spark: SparkSession, folder: str, study: Study = DIABETES_STUDY):
        super().__init__(spark, study.folder_in(folder))
        self.study = study
        schema = f"patient_id string, {self.columns}"
        self._table = UpsertTable(spark, f"{self.folder}/patients", schema, self.key)


class IndexDateMonitor(PatientMonitor):
    """Maintains each diagnosed patient's index date and earliest qualifying claim load date."""

    columns = "index_date date, known_since date"

    def _writer(self, tables: Tables) -> DataStreamWriter:
        return (
            self.study.qualifying_claims(tables)
            .groupBy("patient_id")
            .agg(
                F.min("event_date").alias("index_date"),
                F.min("load_date").alias("known_since"),
            )
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self._table.upsert(batch_df))
        )

    def read(self) -> DataFrame:
        return self._table.read()


class ExposureMonitor(PatientMonitor):
    """Maintains the distinct fills of the study drug within each patient's follow-up window.

    The streaming state and the table hold one row per patient, fill date and code, plus one row
    with a null date and code for the patient's claims. Row size is constant regardless of how many
    fills a patient ID has.
    """

    columns = "event_date date, code string, index_date date, is_match boolean"
    key = ("patient_id", "event_date", "code")

    def _rematch(self, df: DataFrame) -> DataFrame:
        index_dates = df.groupBy("patient_id").agg(
            F.min("index_date").alias("index_date")
        )
        keys_df = df.select(*self.key).distinct()
        joined = lookup_join(
            keys_df, index_dates, "patient_id", spread_by=self.key, keys_like=df
        )
        return joined.withColumn(
            "is_match", self.study.followup.contains(F.col("event_date"))
        )

    def _writer(self, tables: Tables) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self._table.revise(batch_df, ["patient_id"], self._rematch)

        claims = filter_valid_events(self.study.qualifying_claims(tables))
        fills = filter_valid_events(self.study.reachable_fills(tables)).select(
            *self.key
        )
        return (
            union_all(
                [claims.selectExpr("patient_id", "event_date AS index_date"), fills]
            )
            .groupBy(*self.key)
            .agg(F.min("index_date").alias("index_date"))
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    def read(self) -> DataFrame:
        return self._table.read().where("is_match").drop("is_match")


class FunnelMonitor(PatientMonitor):
    """Maintains each diagnosed patient's funnel step and writes the three step counts per batch.

    Birth dates are aggregated once per query start. Each batch adjusts the counts by the delta
    between its patients' new and stored steps, and records its batch ID so that a replay does not
    apply the delta twice.
    """

    columns = "index_date date, last_step int"

    def _counts(self) -> SnapshotTable:
        schema = "step int, patients bigint, batch_id bigint"
        return SnapshotTable(self.spark, f"{self.folder}/counts", schema)

    def _publish(
        self, birth_dates: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        batch_df = materialize(batch_df)
        updated_keys = KeySet(batch_df.select("patient_id"))
        steps_df = join_patients(batch_df, updated_keys.matching(birth_dates), "left")
        steps_df = steps_df.withColumn("last_step", self.study.last_step())

        # Update the counts first, because they depend on the steps that the upsert overwrites.
        counts = self._counts()
        if counts.read().where(F.col("batch_id") >= batch_id).isEmpty():
            previous_counts = count_steps(self._table.lookup(updated_keys))
            retractions = previous_counts.withColumn("patients", -F.col("patients"))
            combined = union_all([counts.read(), count_steps(steps_df), retractions])
            totals = combined.groupBy("step").agg(F.sum("patients").alias("patients"))
            counts.write(totals.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        self._table.upsert(steps_df)

    def _writer(self, tables: Tables) -> DataStreamWriter:
        birth_dates = materialize(
            self.study.age.birth_dates(parse_beneficiaries(tables[BENEFICIARY]))
        )
        writer = (
            self.study.evidence(tables)
            .where("diagnosed")
            .writeStream.outputMode("update")
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self._publish(birth_dates, batch_df, batch_id)
        )

    def read(self) -> DataFrame:
        return self._counts().read().drop("batch_id")
