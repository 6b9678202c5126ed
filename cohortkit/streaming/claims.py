"""Streaming jobs that ingest claims and monitor claim counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortkit.functions.codes import column_values_array
from cohortkit.ingest.loads import raw_values
from cohortkit.operators.events import diagnosis_claims, to_events, union_all
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.quality.audits import LATE_AFTER_DAYS
from cohortkit.session import session_settings, get_shuffle_partitions
from cohortkit.sources.layouts import CARRIER, CLAIM_TABLES, EventTableSchema
from cohortkit.sources.store import AppendOnlyTable, UpsertTable
from cohortkit.sources.tables import Tables
from cohortkit.streaming.base import StreamJob
from cohortkit.streaming.dedupe import deduplicate_stream

# Whole-stage codegen fuses a micro-batch's filter and wide projection into one large, slow method
# in which the filter hashes each row nine times. Above this method size, Spark falls back to
# running the stage's operators individually.
_MICRO_BATCH_CONF = {"spark.sql.codegen.hugeMethodLimit": 4000}


def _case_by_claim_table(build_expr: Callable[[EventTableSchema], Column]) -> Column:
    """Return the ``build_expr`` result for the claim table named in each row's ``table_name``."""
    table_name = F.col("table_name")
    return F.coalesce(
        *(
            F.when(table_name == table_schema.name, build_expr(table_schema))
            for table_schema in CLAIM_TABLES
        )
    )


class ClaimsIngest(StreamJob):
    """Appends each distinct claim row, with its diagnosis codes, to one table exactly once.

    Rows are deduplicated on all their string columns, so a resent row is dropped but a correction
    is kept. Deduplication uses the SHA-256 digest stored with each row, so the job needs no
    streaming state and replaying a micro-batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._claims = AppendOnlyTable(
            spark,
            f"{folder}/claims",
            "source string, patient_id string, claim_id string, event_date date,"
            " paid decimal(18,2), raw_date string, raw_thru_date string, provider string,"
            " codes array<string>, digest binary",
            key=["digest", "source"],
            traits=["patient_id", "claim_id", "raw_date"],
        )

    def _append(self, batch_df: DataFrame) -> None:
        # Claim tables differ only in their code columns, so one schema covers the other columns.
        claims_df = to_events(
            batch_df,
            CARRIER,
            "table_name",
            F.expr("clm_thru_dt AS raw_thru_date"),
            F.expr("prvdr_num AS provider"),
            _case_by_claim_table(
                lambda table_schema: column_values_array(table_schema.slots)
            ).alias("codes"),
            F.unhex(F.sha2(_case_by_claim_table(raw_values), 256)).alias("digest"),
        )
        column_renames = {"table_name": "source", "record_id": "claim_id"}
        with session_settings(batch_df.sparkSession, _MICRO_BATCH_CONF):
            self._claims.upsert(
                claims_df.drop("source").withColumnsRenamed(column_renames)
            )

    def _writer(self, tables: Tables) -> DataStreamWriter:
        # Each pass over a micro-batch recomputes every stream column, so keep the stream raw.
        raw_claims_df = union_all(
            tables[table_schema].select(
                *table_schema.types, F.lit(table_schema.name).alias("table_name")
            )
            for table_schema in CLAIM_TABLES
        )
        return raw_claims_df.writeStream.foreachBatch(
            lambda batch_df, _: self._append(batch_df)
        )

    def start(
        self, tables: Tables, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query in the background.

        The job is stateless, so it defaults to the session's shuffle partition count.
        """
        return super().start(
            tables, state_partitions or get_shuffle_partitions(self.spark), **trigger
        )

    def read(self) -> DataFrame:
        return self._claims.read().drop("digest")


class MonthlyDiagnoses(StreamJob):
    """Counts the claims with a study's diagnosis by source and month of service.

    Late-arriving claims are counted separately. ``patients`` is an exact distinct count: a patient
    is counted only on their first occurrence in a month. No micro-batch rescans earlier rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        study: Study = DIABETES_STUDY,
        late_after_days: int = LATE_AFTER_DAYS,
    ):
        super().__init__(spark, study.folder_in(folder))
        self.study = study
        self.late_after_days = late_after_days
        self._months = UpsertTable(
            spark,
            f"{self.folder}/months",
            "source string, service_month date, timely_claims bigint, late_claims bigint,"
            " patients bigint",
            key=["source", "service_month"],
        )

    def _writer(self, tables: Tables) -> DataStreamWriter:
        claims_df = (
            diagnosis_claims(tables, self.study.diagnosis)
            .where("event_date IS NOT NULL")
            .select(
                "source",
                "patient_id",
                F.trunc("event_date", "month").alias("service_month"),
                (F.datediff("load_date", "event_date") > self.late_after_days).alias(
                    "late"
                ),
            )
        )
        patient_months_df = claims_df.where("patient_id IS NOT NULL").drop("late")
        distinct_patient_months_df = deduplicate_stream(
            patient_months_df, patient_months_df.columns
        )
        counts_df = (
            union_all([claims_df.drop("patient_id"), distinct_patient_months_df])
            .groupBy("source", "service_month")
            .agg(
                F.expr("count_if(NOT late) AS timely_claims"),
                F.expr("count_if(late) AS late_claims"),
                F.expr("count(patient_id) AS patients"),
            )
        )
        writer = counts_df.writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: self._months.upsert(batch_df))

    def read(self) -> DataFrame:
        return self._months.read()
