"""Streaming detection of refill gaps for the study drug."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.operators.events import filter_valid_events
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.tables import Tables
from cohortkit.streaming.cohorts import PatientMonitor


class RefillGapMonitor(PatientMonitor):
    """Flags each fill that has no refill within its days' supply plus ``grace_days``.

    Only refills due by the end of the data are flagged. A late-arriving fill either clears the
    preceding fill's flag or sets its ``resumed_date``. The streaming state holds one value per
    patient and fill date: the maximum days' supply on that date.
    """

    columns = "fill_date date, due_date date, resumed_date date, is_flagged boolean"
    key = ("patient_id", "fill_date")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        study: Study = DIABETES_STUDY,
        grace_days: int = 30,
    ):
        super().__init__(spark, folder, study)
        self.grace_days = grace_days

    def _reflag(self, fills: DataFrame) -> DataFrame:
        patient_window = Window.partitionBy("patient_id").orderBy("fill_date")
        is_missed = F.expr("coalesce(resumed_date > due_date, true)")
        return (
            fills.groupBy(*self.key)
            .agg(F.max("due_date").alias("due_date"))
            .withColumn("resumed_date", F.lead("fill_date").over(patient_window))
            .withColumn(
                "is_flagged", is_missed & (F.col("due_date") <= self.study.data_end)
            )
        )

    def _writer(self, tables: Tables) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self._table.revise(batch_df, ["patient_id"], self._reflag)

        due_date = F.date_add("fill_date", F.max("supply_days") + self.grace_days)
        return (
            filter_valid_events(self.study.fills(tables))
            .where("supply_days IS NOT NULL")
            .withColumnRenamed("event_date", "fill_date")
            .groupBy(*self.key)
            .agg(due_date.alias("due_date"))
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    def read(self) -> DataFrame:
        return self._table.read().where("is_flagged").drop("is_flagged")
