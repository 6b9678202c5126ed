"""Persisted cohorts: incremental refresh from late-arriving data, and per-step checkpointing."""

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.cohorts import filter_exposed
from cohortkit.operators.demographics import filter_by_age, parse_beneficiaries
from cohortkit.operators.events import union_all
from cohortkit.operators.funnel import FUNNEL_STEPS
from cohortkit.operators.joins import join_patients
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.fingerprints import (
    compute_content_fingerprint,
    compute_source_fingerprint,
)
from cohortkit.sources.key_sets import KeySet
from cohortkit.sources.layouts import BENEFICIARY, CLAIM_TABLES, PRESCRIPTION
from cohortkit.sources.store import UpsertTable, SnapshotTable
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize, new_scratch_path


class StoredCohort:
    """A persisted study cohort, updated incrementally from new claims and fills.

    The table stores each patient's :meth:`Study.evidence` alongside their step, which is enough to
    recompute the step when a late-arriving claim changes their index date. Patients with fills but
    no diagnosis yet are stored at step 0.
    """

    def __init__(self, spark: SparkSession, folder: str, study: Study = DIABETES_STUDY):
        self.study = study
        self._table = UpsertTable(
            spark,
            study.folder_in(folder),
            "patient_id string, diagnosed boolean, index_date date, fill_days array<date>,"
            " last_step int",
            key=["patient_id"],
        )

    def read(self) -> DataFrame:
        """Return the diagnosed patients with their ``index_date`` and ``last_step``."""
        return (
            self._table.read()
            .where("diagnosed")
            .select("patient_id", "index_date", "last_step")
        )

    def _absorb(self, evidence: DataFrame, beneficiary: DataFrame) -> None:
        demographics = parse_beneficiaries(beneficiary)
        if self._table.exists():
            evidence = materialize(evidence)
            affected_keys = KeySet(evidence.select("patient_id"))
            demographics = affected_keys.matching(demographics)
            # The union has at most two rows per patient: the stored row and the incoming row.
            evidence = union_all([evidence, self._table.lookup(affected_keys)])
            evidence = evidence.groupBy("patient_id").agg(
                F.expr("bool_or(diagnosed) AS diagnosed"),
                F.expr("min(index_date) AS index_date"),
                F.expr(
                    "sort_array(array_distinct(flatten(collect_list(fill_days)))) AS fill_days"
                ),
            )
        step = F.when(F.col("diagnosed"), self.study.last_step()).otherwise(0)
        updates = join_patients(
            evidence, self.study.age.birth_dates(demographics), "left"
        )
        self._table.upsert(updates.withColumn("last_step", step))

    def refresh(self, delivery: Tables) -> None:
        """Merge a delivery's claims and fills. The merge is idempotent and order-independent.

        Only the affected patients are recomputed, using the delivery's beneficiary table.
        """
        self._absorb(self.study.evidence(delivery), delivery[BENEFICIARY])

    def include(self, other: "StoredCohort", beneficiary: DataFrame) -> None:
        """Merge all stored evidence from another cohort of the same study."""
        self._absorb(other._table.read(), beneficiary)


def diff_cohorts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each patient in ``after`` with their previous index date and step.

    ``change_kind`` is ``new``, ``changed`` or ``same``.
    """
    previous = before.selectExpr(
        "patient_id AS old_id", "index_date AS old_index_date", "last_step AS old_step"
    )
    return after.join(
        previous.hint("merge"), F.expr("patient_id <=> old_id"), "left"
    ).selectExpr(
        "patient_id",
        "old_index_date",
        "coalesce(old_step, 0) AS old_step",
        "index_date",
        "last_step",
        """CASE WHEN old_step IS NULL THEN 'new'
                WHEN old_step = last_step AND old_index_date <=> index_date THEN 'same'
                ELSE 'changed' END AS change_kind""",
    )


def cohort_refresh(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    cutoff: datetime.date = datetime.date(2010, 6, 30),
    folder: str | None = None,
) -> DataFrame:
    """Store the cohort as of ``cutoff``, merge all later deliveries, and return the diff.

    The cutoff snapshot is stored separately, so rerunning in the same folder gives the same result.
    """
    tables = load_tables(spark, data)
    folder = folder or new_scratch_path(spark, "cohort")
    snapshot = StoredCohort(spark, f"{folder}/as-of-{cutoff}", study)
    snapshot.refresh(tables.delivered(through=cutoff))
    cohort = StoredCohort(spark, folder, study)
    cohort.include(snapshot, tables[BENEFICIARY])
    cohort.refresh(tables.delivered(after=cutoff))
    return diff_cohorts(snapshot.read(), cohort.read())


class ResumableStudy:
    """A study that checkpoints each step's cohort and resumes from the last completed step.

    Each checkpoint is keyed by a fingerprint of the inputs to that step and all earlier steps, so
    it is invalidated when a table's files or the drug list's codes change.
    """

    def __init__(self, spark: SparkSession, folder: str, study: Study = DIABETES_STUDY):
        self.spark = spark
        self.study = study
        self._root = study.folder_in(folder)

    def cohorts(self, tables: Tables) -> dict[int, SnapshotTable]:
        """Return the checkpoint tables for these inputs, keyed by step number."""
        fingerprints = (
            "/".join(
                compute_source_fingerprint(tables[schema]) for schema in CLAIM_TABLES
            ),
            compute_source_fingerprint(tables[PRESCRIPTION])
            + compute_content_fingerprint(self.study.drug_codes(tables)),
            compute_source_fingerprint(tables[BENEFICIARY]),
        )

        def get_checkpoint(step: int) -> SnapshotTable:
            digest = hashlib.sha256(repr(fingerprints[:step]).encode()).hexdigest()[:16]
            folder = f"{self._root}/{FUNNEL_STEPS[step - 1]}-{digest}"
            return SnapshotTable(
                self.spark, folder, "patient_id string, index_date date"
            )

        return {step: get_checkpoint(step) for step in range(1, len(FUNNEL_STEPS) + 1)}

    def _compute(
        self, step: int, previous_cohort: DataFrame | None, tables: Tables
    ) -> DataFrame:
        study = self.study
        if step == 1:
            return study.diagnosed(tables)
        if step == 2:
            return filter_exposed(
                previous_cohort, study.reachable_fills(tables), study.followup
            )
        return filter_by_age(
            previous_cohort, parse_beneficiaries(tables[BENEFICIARY]), study.age
        )

    def run(self, tables: Tables, through_step: int = len(FUNNEL_STEPS)) -> DataFrame:
        """Compute and checkpoint any incomplete steps, then return the patients at every step.

        ``reused`` is true for steps that were read from an existing checkpoint.
        """
        checkpoints = self.cohorts(tables)
        results = []
        patients = None
        for step in range(1, through_step + 1):
            if not (reused := checkpoints[step].exists()):
                checkpoints[step].write(self._compute(step, patients, tables))
            patients = checkpoints[step].read()
            results.append(
                patients.selectExpr(f"{step} AS step", "*", f"{reused} AS reused")
            )
        return union_all(results)
