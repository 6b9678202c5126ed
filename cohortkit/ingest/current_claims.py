"""Maintain the latest version of each claim as deliveries resend and correct claims."""

import datetime
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import column_values_array
from cohortkit.functions.ordering import latest_version_agg, hash_prefixed_keys
from cohortkit.ingest.loads import raw_values
from cohortkit.operators.events import to_events, union_all
from cohortkit.session import run_concurrently
from cohortkit.sources.layouts import CLAIM_TABLES
from cohortkit.sources.store import UpsertTable
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import new_scratch_path

_KEY_COLUMNS = ("source", "claim_id")
_SCHEMA = (
    "source string, claim_id string, patient_id string, event_date date, paid decimal(18,2),"
    " load_date date, first_load_date date, raw_date string, raw_thru_date string,"
    " raw_paid string, provider string, codes array<string>"
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = latest_version_agg(
        "raw_date", "raw_thru_date", "raw_paid", "provider", "codes"
    )
    return (
        versions.groupBy(hash_prefixed_keys(*_KEY_COLUMNS))
        .agg(latest.alias("winner"), F.min("first_load_date").alias("first_load_date"))
        .select(*_KEY_COLUMNS, "first_load_date", "winner.*")
    )


class CurrentClaims:
    """Persisted table with one row per source and claim ID, including the claim's raw values.

    Merges are idempotent and do not depend on how deliveries are batched or ordered. Rows
    without a claim ID cannot be matched to a claim, so they are deduplicated and quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._claims = UpsertTable(spark, f"{folder}/claims", _SCHEMA, _KEY_COLUMNS)
        self._quarantine = UpsertTable(
            spark,
            f"{folder}/quarantine",
            "source string, load_date date, raw string",
            key=["source", "load_date", "raw"],
        )

    def _merge_numbered(self, delivery: Tables) -> None:
        versions = union_all(
            to_events(
                delivery[layout].where("clm_id IS NOT NULL"),
                layout,
                F.expr("load_date AS first_load_date"),
                F.expr("clm_thru_dt AS raw_thru_date"),
                F.expr("clm_pmt_amt AS raw_paid"),
                F.expr("prvdr_num AS provider"),
                column_values_array(layout.slots).alias("codes"),
            )
            for layout in CLAIM_TABLES
        )
        self._claims.merge(
            versions.withColumnRenamed("record_id", "claim_id"), _get_latest_versions
        )

    def _set_aside_unnumbered(self, delivery: Tables) -> None:
        events = union_all(
            to_events(delivery[layout], layout, raw_values(layout).alias("raw"))
            for layout in CLAIM_TABLES
        )
        missing_id_df = events.where("record_id IS NULL").select(
            "source", "load_date", "raw"
        )
        self._quarantine.upsert(missing_id_df.distinct())

    def merge(self, delivery: Tables) -> None:
        """Upsert one delivery, writing only the claims it contains. Rerun it if interrupted."""
        steps = (self._merge_numbered, self._set_aside_unnumbered)
        run_concurrently(delivery.spark, lambda step: step(delivery), steps)

    def read(self) -> DataFrame:
        """Return the latest version of each claim."""
        return self._claims.read()

    def quarantine(self) -> DataFrame:
        """Return the distinct rows quarantined for having no claim ID."""
        return self._quarantine.read()


def claims_upsert(
    spark: SparkSession,
    data: DataSource,
    cutoffs: Sequence[datetime.date] = (
        datetime.date(2008, 12, 31),
        datetime.date(2009, 12, 31),
    ),
    folder: str | None = None,
) -> DataFrame:
    """Upsert a claims history into :class:`CurrentClaims`, in batches split at ``cutoffs``."""
    tables = load_tables(spark, data)
    claims = CurrentClaims(spark, folder or new_scratch_path(spark, "current-claims"))
    for previous_cutoff, cutoff in pairwise([None, *sorted(cutoffs), None]):
        claims.merge(tables.delivered(previous_cutoff, cutoff))
    return claims.read().select(
        *_KEY_COLUMNS,
        "patient_id",
        "event_date",
        "paid",
        "load_date",
        "first_load_date",
    )
