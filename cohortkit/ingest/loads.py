"""Load raw tables. Pass ``raw_tables(spark, folder)`` as ``data`` to load from CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.codes import column_values_array
from cohortkit.functions.parsing import is_product_code, parse_date, parse_supply
from cohortkit.ingest.screening import ValidatedTable
from cohortkit.operators.demographics import latest_rows, parse_beneficiaries
from cohortkit.operators.events import to_events, union_all
from cohortkit.sources.layouts import (
    CLAIM_TABLES,
    DRUG_LISTS,
    PRESCRIPTION,
    TableSchema,
)
from cohortkit.sources.store import UpsertTable, SnapshotTable
from cohortkit.sources.tables import DataSource, load_tables
from cohortkit.sources.workspace import new_scratch_path


def raw_values(layout: TableSchema) -> Column:
    """Serialize a raw row's non-null string columns to JSON, equal only for equal rows."""
    return F.expr(f"to_json(struct({', '.join(layout.text_columns)}))")


def claims_table(spark: SparkSession, folder: str) -> ValidatedTable:
    """Return the table that :func:`load_claims` writes to ``folder``."""
    return ValidatedTable(
        spark,
        folder,
        "source string, patient_id string, claim_id string, from_date date, thru_date date,"
        " paid decimal(18,2), codes string, status string",
    )


def load_claims(
    spark: SparkSession, data: DataSource, folder: str | None = None
) -> DataFrame:
    """Load the three claim tables into one typed table, and return all written rows.

    Claims are quarantined if they have no patient ID, no valid start date, or an end date before
    the start date. ``codes`` concatenates the non-null diagnosis slots, delimited by ``|``.
    """
    tables = load_tables(spark, data)
    status = F.expr("""CASE WHEN patient_id IS NULL THEN 'no_patient'
                WHEN from_date IS NULL THEN 'bad_date'
                WHEN thru_date < from_date THEN 'ends_before_start'
                ELSE 'ok' END""")
    claims = union_all(
        to_events(
            tables[layout],
            layout,
            parse_date("clm_thru_dt").alias("thru_date"),
            F.array_join(column_values_array(layout.slots), "|").alias("codes"),
            raw_values(layout).alias("raw"),
        )
        for layout in CLAIM_TABLES
    ).withColumnsRenamed({"record_id": "claim_id", "event_date": "from_date"})
    table = claims_table(spark, folder or new_scratch_path(spark, "claims"))
    table.write(claims.withColumn("status", status), rejected=F.expr("status != 'ok'"))
    return table.read()


def fills_table(spark: SparkSession, folder: str) -> ValidatedTable:
    """Return the table that :func:`load_prescriptions` writes to ``folder``."""
    return ValidatedTable(
        spark,
        folder,
        "patient_id string, fill_id string, event_date date, code string, supply_days int,"
        " paid decimal(18,2), status string",
    )


def load_prescriptions(
    spark: SparkSession, data: DataSource, folder: str | None = None
) -> DataFrame:
    """Load prescription fills into a typed table, and return all written rows.

    Fills without a patient ID, a valid date or an eleven-digit product code are quarantined.
    """
    fills = to_events(
        load_tables(spark, data)[PRESCRIPTION],
        PRESCRIPTION,
        F.col("prod_srvc_id").alias("code"),
        parse_supply("days_suply_num").alias("supply_days"),
        raw_values(PRESCRIPTION).alias("raw"),
    ).withColumnRenamed("record_id", "fill_id")
    status = (
        F.when(F.isnull("patient_id"), "no_patient")
        .when(F.isnull("event_date"), "bad_date")
        .when(~is_product_code("code"), "bad_code")
        .otherwise("ok")
    )
    table = fills_table(spark, folder or new_scratch_path(spark, "fills"))
    table.write(fills.withColumn("status", status), rejected=F.expr("status != 'ok'"))
    return table.read()


def load_code_lists(
    spark: SparkSession, data: DataSource, folder: str | None = None
) -> DataFrame:
    """Deduplicate and store each drug list's codes, flagging malformed product codes.

    ``line_count`` is the number of times the code occurs in the list, and ``list_count`` is the
    number of lists that contain it.
    """
    codes = (
        load_tables(spark, data)[DRUG_LISTS]
        .groupBy("list_name", "code")
        .agg(F.count("*").alias("line_count"))
        .withColumn("well_formed", is_product_code("code"))
        .withColumn("list_count", F.count("*").over(Window.partitionBy("code")))
    )
    table = SnapshotTable(
        spark, folder or new_scratch_path(spark, "code-lists"), codes.schema
    )
    table.write(codes)
    return table.read()


class CurrentDemographics:
    """Persisted table with the latest beneficiary record for each non-null patient ID."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark,
            folder,
            "patient_id string, row_seq bigint, birth_date date, death_date date,"
            " sex string, race string, esrd string",
            key=["patient_id"],
        )

    def merge(self, delivery: DataFrame) -> None:
        """Upsert raw beneficiary rows, keeping the highest ``row_seq`` regardless of load order."""
        if dict(delivery.dtypes).get("row_seq") != "bigint":
            raise ValueError(
                "Deliveries can only be merged if their rows are numbered by row_seq"
            )
        self._table.merge(
            parse_beneficiaries(delivery).where("patient_id IS NOT NULL"), latest_rows
        )

    def read(self) -> DataFrame:
        """Return the latest record for each patient."""
        return self._table.read()
