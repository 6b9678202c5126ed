"""Tests for streaming jobs, checking results after each micro-batch and across restarts."""

import re
from hashlib import sha256
from itertools import count
from pathlib import Path

import pytest

from cohortkit.ingest.loads import raw_values
from cohortkit.session import session_settings
from cohortkit.sources.layouts import CLAIM_TABLES, EVENT_TABLES
from cohortkit.sources.store import UpsertTable
from cohortkit.sources.tables import MissingColumnError
from cohortkit.streaming.base import STATE_STORE_DEFAULTS, read_streams
from cohortkit.streaming.claims import ClaimsIngest, MonthlyDiagnoses
from cohortkit.streaming.cohorts import ExposureMonitor, FunnelMonitor, IndexDateMonitor
from cohortkit.streaming.refills import RefillGapMonitor
from tests.building import (
    DRUG_CODE,
    LOAD_DATE,
    make_claim,
    day,
    make_drug,
    make_fill,
    person,
    write_table,
    write_tables,
)
from tests.comparing import collect_sorted_rows


class StreamHarness:
    """Manages the landing and job directories for a streaming job that restarts on every run."""

    def __init__(self, spark, root):
        self.spark = spark
        self.landing = root / "landing"
        self.folder = str(root / "job")
        self.static = write_tables(root / "static", [make_drug(), person("A")])
        self._numbers = count()

    def deliver(self, *rows):
        file_name = f"{next(self._numbers)}.parquet"
        for layout in EVENT_TABLES:
            if any(table_name == layout.name for table_name, _ in rows):
                write_table(self.landing / layout.name / file_name, layout, list(rows))

    def streams(self, **options):
        return read_streams(self.spark, str(self.landing), self.static, **options)

    def run(self, job_type, *rows):
        """Write any rows to the landing directory, process pending files, and return the output."""
        if rows:
            self.deliver(*rows)
        job = job_type(self.spark, self.folder)
        job.catch_up(self.streams())
        return collect_sorted_rows(job.read())


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_ingest_deduplicates_resent_claims_and_keeps_corrections(site):
    original_claim = make_claim("A", "20090101", clm_id="1")
    assert (
        len(
            site.run(
                ClaimsIngest,
                original_claim,
                original_claim,
                make_claim(None, None, None),
            )
        )
        == 2
    )
    second_batch = [
        make_claim("A", "20090101", clm_id="1", load_date=day("2031-01-01")),
        make_claim(None, None, None),
        make_claim("A", "20090101", slot="icd9_dgns_cd_2", clm_id="1"),
        make_claim("A", "20090101", source="inpatient", clm_id="1"),
    ]
    stored_rows = site.run(ClaimsIngest, *second_batch)
    assert len(stored_rows) == 4
    assert site.run(ClaimsIngest) == stored_rows


def test_ingest_derives_codes_and_digest_from_each_source_layout(spark, site):
    site.run(
        ClaimsIngest,
        *(make_claim("A", "20090101", source=layout.name) for layout in CLAIM_TABLES),
    )
    stored_df = spark.read.parquet(f"{site.folder}/claims/*")
    for layout in CLAIM_TABLES:
        raw_df = spark.read.parquet(str(site.landing / layout.name))
        ((*codes, serialized_row),) = raw_df.select(
            *layout.slots, raw_values(layout)
        ).collect()
        (row,) = stored_df.where(stored_df.source == layout.name).collect()
        assert (row.codes, row.digest) == (
            codes,
            sha256(serialized_row.encode()).digest(),
        )


def test_late_claim_moves_index_date_earlier(site):
    early_load_date = day("2009-07-03")
    first_result = site.run(
        IndexDateMonitor,
        make_claim("A", "20090601", load_date=early_load_date),
        make_claim(None, "2009"),
    )
    assert first_result == [
        ("A", day("2009-06-01"), early_load_date),
        (None, None, LOAD_DATE),
    ]
    second_result = site.run(
        IndexDateMonitor, make_claim("A", "20090201"), make_claim(None, "20090301")
    )
    assert second_result == [
        ("A", day("2009-02-01"), early_load_date),
        (None, day("2009-03-01"), LOAD_DATE),
    ]


def test_exposure_matches_are_inserted_updated_and_retracted(site):
    assert (
        site.run(
            ExposureMonitor, make_fill("A", "20100601"), make_fill("A", "20100601")
        )
        == []
    )
    match = ("A", day("2010-06-01"), DRUG_CODE)
    assert site.run(ExposureMonitor, make_claim("A", "20091201")) == [
        (*match, day("2009-12-01"))
    ]
    assert site.run(ExposureMonitor, make_claim("A", "20090602")) == [
        (*match, day("2009-06-02"))
    ]
    assert site.run(ExposureMonitor, make_claim("A", "20090601")) == []


def test_funnel_counts_update_after_each_batch_and_can_decrease(site):
    def run_funnel(*rows):
        return [patient_count for _, patient_count in site.run(FunnelMonitor, *rows)]

    assert run_funnel(make_fill("A", "20100601"), make_fill("B", "20100601")) == [
        0,
        0,
        0,
    ]
    assert run_funnel(
        make_claim("A", "20091201"),
        make_claim("B", "20091201"),
        make_claim(None, "2009"),
    ) == [3, 2, 1]
    assert run_funnel(make_claim("A", "20090101"), make_claim(None, "20090101")) == [
        3,
        1,
        0,
    ]


def test_monthly_counts_separate_late_claims_and_deduplicate_patients(site):
    group_key = ("carrier", day("2009-01-01"))
    on_time_claim = make_claim("A", "20090101", load_date=day("2009-04-01"))
    assert site.run(MonthlyDiagnoses, on_time_claim, on_time_claim) == [
        (*group_key, 2, 0, 1)
    ]
    late_claims = [
        make_claim(patient_id, "20090101", load_date=day("2009-04-02"))
        for patient_id in ("A", "B", None)
    ]
    assert site.run(MonthlyDiagnoses, *late_claims) == [(*group_key, 2, 3, 2)]


def test_late_fills_update_then_clear_refill_gap(site):
    gap = ("A", day("2010-09-01"), day("2010-10-31"))
    initial_fills = [
        make_fill("A", "20100901", supply="30"),
        make_fill("A", "20100901", supply="5"),
    ]
    assert site.run(RefillGapMonitor, *initial_fills) == [(*gap, None)]
    assert site.run(RefillGapMonitor, make_fill("A", "20101201")) == [
        (*gap, day("2010-12-01"))
    ]
    assert site.run(RefillGapMonitor, make_fill("A", "20101031")) == []


def test_replay_of_written_but_uncommitted_batch_is_idempotent(site, monkeypatch):
    site.run(MonthlyDiagnoses, make_claim("A", "20090101"))
    original_upsert = UpsertTable.upsert

    def upsert_then_crash(table, df):
        original_upsert(table, df)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        site.run(MonthlyDiagnoses, make_claim("B", "20090101"))
    assert site.run(MonthlyDiagnoses) == [("carrier", day("2009-01-01"), 0, 2, 2)]


def test_job_processes_files_in_micro_batches_and_preserves_session_conf(spark, site):
    for date in ("20090301", "20090101", "20090201"):
        site.deliver(make_claim("A", date))
    original_conf = spark.conf.getAll
    job = IndexDateMonitor(spark, site.folder)
    query = job.start(site.streams(files_per_batch=1))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [progress.batchId for progress in query.recentProgress][:3] == [0, 1, 2]
    assert collect_sorted_rows(job.read()) == [("A", day("2009-01-01"), LOAD_DATE)]
    assert spark.conf.getAll == original_conf


def test_funnel_batch_that_fails_between_writes_is_counted_once(site, monkeypatch):
    def failing_upsert(table, df):
        raise RuntimeError("power cut")

    site.run(FunnelMonitor, make_claim("A", "20090101"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        site.run(FunnelMonitor, make_claim("B", "20090101"), make_fill("A", "20090601"))
    assert site.run(FunnelMonitor, make_claim("A", "20090102")) == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_funnel_batches_do_not_reread_beneficiary_table(spark, site):
    site.deliver(make_claim("A", "20090201"), make_fill("A", "20090601"))
    site.deliver(make_claim("A", "20090101"))
    job = FunnelMonitor(spark, site.folder)
    query = job.start(site.streams(files_per_batch=1))
    try:
        Path(site.static, "beneficiary.parquet").write_bytes(b"no longer a table")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [(1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("job_type", [ExposureMonitor, RefillGapMonitor])
def test_state_value_size_does_not_grow_with_patient_history(spark, site, job_type):
    site.run(
        job_type,
        *(make_fill("A", f"200906{day_of_month:02d}") for day_of_month in range(1, 31)),
    )
    checkpoint_dir = f"{job_type(spark, site.folder).folder}/progress"
    with session_settings(spark, STATE_STORE_DEFAULTS):
        state_df = (
            spark.read.format("statestore").load(checkpoint_dir).select("value.*")
        )
        assert state_df.count() == 30 and {dtype for _, dtype in state_df.dtypes} <= {
            "date",
            "int",
        }


def test_ingest_uses_no_python_workers_or_streaming_state(spark, site, capsys):
    site.deliver(make_claim("A", "20090101"))
    query = ClaimsIngest(spark, site.folder).start(site.streams(), availableNow=True)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not re.search("Python|Arrow|Pandas|Deduplicate", plan)


def test_missing_column_in_landing_file_raises(spark, site):
    spark.range(1).selectExpr("'A' AS desynpuf_id").write.parquet(
        f"{site.landing}/prescription/1"
    )
    with pytest.raises(MissingColumnError, match="prescription lacks .*prod_srvc_id"):
        site.run(RefillGapMonitor)
