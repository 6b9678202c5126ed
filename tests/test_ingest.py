"""Test loads, upserts and quarantine tables. The invalid records are synthetic."""

import json
import re
from decimal import Decimal

import pytest

from cohortkit import DIABETES_STUDY, Tables
from cohortkit.ingest import loads
from cohortkit.ingest.current_claims import CurrentClaims, claims_upsert
from cohortkit.ingest.deliveries import (
    parse_deliveries,
    parse_lines,
    parsed_lines_table,
)
from cohortkit.ingest.diagnoses import diagnosis_events, search_diagnoses
from cohortkit.ingest.patient_ids import RepairedTables, repair_patient_ids
from cohortkit.sources.layouts import BENEFICIARY, CARRIER
from tests.building import (
    DRUG_CODE,
    make_claim,
    day,
    make_delivery_lines,
    make_drug,
    make_fill,
    person,
)
from tests.comparing import fetch_sql_rows, sort_rows, collect_sorted_rows


def test_load_claims_quarantines_by_first_failed_check_and_is_idempotent(
    spark, tables_of, tmp_path
):
    valid_claim = make_claim(
        "A", "20090102", "0420", clm_pmt_amt="-1.5", line_icd9_dgns_cd_12="V1"
    )
    data = tables_of(
        valid_claim,
        valid_claim,
        make_claim(None, "20090230"),
        make_claim("B", "20090230"),
        make_claim("C", "20090102", None, clm_thru_dt="20090101", clm_pmt_amt="N/A"),
    )
    first_run = collect_sorted_rows(
        loads.load_claims(spark, data, f"{tmp_path}/claims")
    )
    assert (
        collect_sorted_rows(loads.load_claims(spark, data, f"{tmp_path}/claims"))
        == first_run
    )

    table = loads.claims_table(spark, f"{tmp_path}/claims")
    expected_row = (
        "carrier",
        "A",
        None,
        day("2009-01-02"),
        None,
        Decimal("-1.50"),
        "0420|V1",
        "ok",
    )
    assert collect_sorted_rows(table.accepted()) == [expected_row, expected_row]
    quarantined = {row["status"]: row for row in table.quarantine().collect()}
    assert quarantined.keys() == {"no_patient", "bad_date", "ends_before_start"}
    assert json.loads(quarantined["bad_date"]["raw"])["clm_from_dt"] == "20090230"
    assert (
        quarantined["ends_before_start"]["codes"],
        quarantined["ends_before_start"]["paid"],
    ) == ("", None)


def test_load_prescriptions_validates_patient_id_date_and_product_code(
    spark, tables_of, tmp_path
):
    data = tables_of(
        make_fill("A", "20090102", supply="030"),
        make_fill(None, "x", "42"),
        make_fill("B", "x", "42"),
        make_fill("C", "20090102", "42"),
        make_fill("D", "20090102", None),
    )
    loads.load_prescriptions(spark, data, f"{tmp_path}/fills")
    table = loads.fills_table(spark, f"{tmp_path}/fills")
    assert collect_sorted_rows(table.accepted()) == [
        ("A", None, day("2009-01-02"), DRUG_CODE, 30, None, "ok")
    ]
    status_by_patient = dict(
        table.quarantine().select("patient_id", "status").collect()
    )
    assert status_by_patient == {
        None: "no_patient",
        "B": "bad_date",
        "C": "bad_code",
        "D": "bad_code",
    }


def test_load_code_lists_counts_and_validates_codes(spark, tables_of):
    data = tables_of(
        make_drug(DRUG_CODE, "a"),
        make_drug(DRUG_CODE, "a"),
        make_drug(DRUG_CODE, "b"),
        make_drug("", "b"),
    )
    expected = [
        ("a", DRUG_CODE, 2, True, 2),
        ("b", "", 1, False, 1),
        ("b", DRUG_CODE, 1, True, 2),
    ]
    assert collect_sorted_rows(loads.load_code_lists(spark, data)) == expected


def test_demographics_merge_keeps_latest_row_regardless_of_delivery_order(
    spark, tables_of, tmp_path
):
    data = tables_of(
        person("A", "19400101"), person("B"), person("A", None), person(None)
    )
    beneficiary_df = Tables.from_parquet(spark, data)[BENEFICIARY]
    demographics = loads.CurrentDemographics(spark, f"{tmp_path}/people")
    for batch_filter in ("row_seq >= 2", "row_seq < 2", "row_seq < 2"):
        demographics.merge(beneficiary_df.where(batch_filter))
    latest_df = demographics.read().select("patient_id", "row_seq", "birth_date")
    assert collect_sorted_rows(latest_df) == [
        ("A", 2, None),
        ("B", 1, day("1940-01-01")),
    ]
    with pytest.raises(ValueError, match="row_seq"):
        demographics.merge(beneficiary_df.drop("row_seq"))


def test_out_of_order_and_replayed_claim_upserts_match_full_load(
    spark, awkward_data, tmp_path
):
    tables = Tables.from_parquet(spark, awkward_data)
    claims_upsert(spark, tables, cutoffs=[], folder=f"{tmp_path}/at-once")
    full_load = CurrentClaims(spark, f"{tmp_path}/at-once")

    incremental_load = CurrentClaims(spark, f"{tmp_path}/piecemeal")
    late_batch = tables.delivered(after=day("2009-06-30"))
    early_batch = tables.delivered(through=day("2010-06-30"))
    for batch in (late_batch, early_batch, late_batch):
        incremental_load.merge(batch)
    assert collect_sorted_rows(incremental_load.read()) == collect_sorted_rows(
        full_load.read()
    )
    assert collect_sorted_rows(incremental_load.quarantine()) == collect_sorted_rows(
        full_load.quarantine()
    )

    null_id_claims = fetch_sql_rows(
        awkward_data, "SELECT DISTINCT * FROM raw_claims WHERE clm_id IS NULL"
    )
    assert full_load.quarantine().count() == len(null_id_claims) > 0


def test_correction_replaces_the_whole_claim(spark, tables_of, tmp_path):
    data = tables_of(
        make_claim(
            "A", "20090101", "111", "inpatient", clm_id="1", load_date=day("2009-01-09")
        ),
        make_claim("A", "20090101", "222", "inpatient", "icd9_dgns_cd_2", clm_id="1"),
    )
    claims_upsert(spark, data, folder=f"{tmp_path}/claims")
    [current_claim] = CurrentClaims(spark, f"{tmp_path}/claims").read().collect()
    assert current_claim["codes"] == [None, None, "222"] + [None] * 8
    assert current_claim["first_load_date"] == day("2009-01-09")


def test_malformed_delivery_lines_are_quarantined_with_raw_text(
    spark, tables_of, tmp_path
):
    header = "clm_from_dt,icd9_dgns_cd_1,desynpuf_id"
    data = tables_of(
        *make_delivery_lines("a", header, '2009,250,"A,""1"""', '"x', "1"),
        *make_delivery_lines("b", "desynpuf_id", "B"),
    )
    parse_deliveries(spark, data, folder=f"{tmp_path}/lines")
    table = parsed_lines_table(spark, f"{tmp_path}/lines")
    assert collect_sorted_rows(table.accepted().drop("file_name", "line_no")) == [
        ("ok", 'A,"1"', "2009", 1, True),
        ("short", None, "1", 0, False),
    ]
    quarantined = collect_sorted_rows(table.quarantine().select("status", "raw"))
    assert quarantined == [("bad_header", "B"), ("bad_quotes", '"x')]


def test_search_diagnoses_filters_by_year_and_prefix(spark, sample_data, tmp_path):
    diagnosis_events(spark, sample_data, str(tmp_path))
    result_df = search_diagnoses(spark, str(tmp_path), ["410", "V45"], year=2009)
    expected = fetch_sql_rows(
        sample_data,
        """SELECT source, patient_id, claim_id, event_date, slot, code FROM slots
        WHERE year(event_date) = 2009 AND left(code, 3) IN ('410', 'V45')""",
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected) != []


def test_shared_header_is_not_broadcast_once_per_file(spark, capsys):
    header_expr = (
        "'DESYNPUF_ID,CLM_FROM_DT' || repeat(',ICD9_DGNS_CD_1', 28) AS line_text"
    )
    lines_df = spark.range(600_000).selectExpr(
        "string(id) AS file_name", "0L AS line_no", header_expr
    )
    parse_lines(lines_df, DIABETES_STUDY).explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        "file_name#" in columns and "header#" in columns for columns in exchange_inputs
    )


def test_id_repair_requires_unique_match_and_preserves_all_rows(
    spark, tables_of, tmp_path
):
    known_id = "0123456789ABCDEF"
    similar_id = "0123456789ABCDEE"
    other_id = "AAAABBBBCCCCDDDD"
    expected = {
        similar_id: (similar_id, "valid"),
        " 0123-4567-89ab-cdef": (known_id, "cleaned"),
        other_id.lower(): (other_id, "cleaned"),
        known_id[1:]: (known_id, "near"),
        other_id[:-1]: (other_id, "near"),
        other_id + "0": (other_id, "near"),
        "O" + known_id[1:]: (known_id, "near"),
        known_id[:-1]: (None, "ambiguous"),
        other_id[:-2]: (None, "unresolved"),
        "": (None, "unresolved"),
    }
    data = tables_of(
        person(known_id),
        *(make_claim(raw_id, "20090101") for raw_id in [*expected, None]),
    )
    output_dir = f"{tmp_path}/repaired"
    crosswalk_df = repair_patient_ids(spark, data, output_dir).where(
        f"raw_id != '{known_id}'"
    )
    assert collect_sorted_rows(crosswalk_df) == sort_rows(
        (raw_id, patient_id, status, 1, patient_id == known_id)
        for raw_id, (patient_id, status) in expected.items()
    )
    repaired_tables = RepairedTables(spark, output_dir)
    linked, quarantined = (
        collect_sorted_rows(read_table(CARRIER))
        for read_table in (repaired_tables.linked, repaired_tables.quarantine)
    )
    assert [row[0] for row in linked] == sorted(
        patient_id for patient_id, _ in expected.values() if patient_id
    )
    assert [row[0] for row in quarantined] == ["", known_id[:-1], other_id[:-2], None]
