"""Datasets for analysts: a study's records, and a patient sample for prototyping studies.

Each run publishes a complete new version of its dataset. ``VersionStore(spark, folder).current()``
returns the path of the latest version.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.events import to_events, union_all
from cohortkit.plans.cohorts import cohort_age_eligible
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.session import run_concurrently
from cohortkit.sources.layouts import (
    BENEFICIARY,
    CLAIM_TABLES,
    EVENT_TABLES,
    PATIENT_ID_COLUMN,
    PATIENT_TABLES,
    PRESCRIPTION,
    EventTableSchema,
    TableSchema,
)
from cohortkit.sources.store import VersionStore
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import new_scratch_path

_SAMPLE_BUCKETS = 1_000_000


def cohort_extract(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    days: int = 365,
    folder: str | None = None,
) -> DataFrame:
    """Write the final cohort and its claims and fills within ``days`` of the index date.

    The dataset has a ``cohort`` table and one table per source, with all raw columns plus
    ``index_date`` and ``day_offset``. Returns an index of the records written.
    """
    tables = load_tables(spark, data)

    def write_and_reload(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with VersionStore(
        spark, folder or new_scratch_path(spark, "extract")
    ).publish() as version_path:
        cohort = write_and_reload(
            cohort_age_eligible(spark, tables, study), f"{version_path}/cohort"
        )

        def extract_table(schema: EventTableSchema) -> DataFrame:
            events = to_events(tables[schema], schema, *schema.text_columns)
            records = study.around_index(cohort, events, -days, days).select(
                *schema.text_columns, "load_date", "index_date", "day_offset"
            )
            saved_records = write_and_reload(records, f"{version_path}/{schema.name}")
            return to_events(saved_records, schema, "index_date", "day_offset")

        extracts = run_concurrently(spark, extract_table, EVENT_TABLES)
    return union_all(extracts).select(
        "patient_id", "index_date", "source", "record_id", "event_date", "day_offset"
    )


def is_in_sample(patient_id: Column, fraction: float, seed: int = 0) -> Column:
    """Return whether a patient is sampled, hashing the ID for consistency across tables and runs."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), patient_id), F.lit(_SAMPLE_BUCKETS))
    return patient_id.isNotNull() & (bucket < fraction * _SAMPLE_BUCKETS)


def patient_sample(
    spark: SparkSession,
    data: DataSource,
    fraction: float = 0.05,
    seed: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Write all records for a deterministic sample of patients and return row counts per patient.

    The sample has the same layout as the input, and sampling requires no join or shuffle.
    """
    tables = load_tables(spark, data)
    is_sampled = is_in_sample(F.col(PATIENT_ID_COLUMN), fraction, seed)

    with VersionStore(
        spark, folder or new_scratch_path(spark, "sample")
    ).publish() as version_path:

        def write_sample(schema: TableSchema) -> None:
            tables[schema].where(is_sampled).write.parquet(
                f"{version_path}/{schema.name}.parquet"
            )

        run_concurrently(spark, write_sample, PATIENT_TABLES)

    sample = Tables.from_parquet(spark, version_path)
    schemas_by_kind = {
        "claim": CLAIM_TABLES,
        "fill": [PRESCRIPTION],
        "beneficiary": [BENEFICIARY],
    }
    records = union_all(
        sample[schema].selectExpr(
            f"{PATIENT_ID_COLUMN} AS patient_id", f"'{kind}' AS kind"
        )
        for kind, schemas in schemas_by_kind.items()
        for schema in schemas
    )
    count_aggs = [
        F.expr(f"count_if(kind = '{kind}') AS {kind}_rows") for kind in schemas_by_kind
    ]
    return records.groupBy("patient_id").agg(*count_aggs)
