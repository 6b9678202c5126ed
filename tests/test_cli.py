"""Tests for the command-line interface."""

import pytest

from cohortkit.catalog import JOBS
from cohortkit.cli import main
from tests.building import make_claim, write_delivery_folder
from tests.comparing import collect_sorted_rows
from tests.test_funnel import EDGE_CASE_ROWS
from tests.test_streaming import StreamHarness


def test_report_builds_study_from_cli_options(spark, tmp_path, capsys):
    input_dir = write_delivery_folder(tmp_path, EDGE_CASE_ROWS)
    main(["report", input_dir, "--all-slots", "--min-age", "64", "--codes", "250,V25"])
    assert capsys.readouterr().out.splitlines()[1:] == [
        "Node 1 (Diabetes):   16",
        "Node 2 (Lovastatin): 10",
        "Node 3 (Age > 64):   8",
    ]


def test_run_writes_job_output(spark, tables_of, tmp_path):
    main(
        [
            "run",
            "attrition_funnel",
            tables_of(*EDGE_CASE_ROWS),
            "--output",
            f"{tmp_path}/result",
        ]
    )
    counts_df = spark.read.parquet(f"{tmp_path}/result").drop("label")
    assert collect_sorted_rows(counts_df) == [(1, 14), (2, 8), (3, 4)]


def test_stream_processes_available_data_and_prints_result(spark, tmp_path, capsys):
    harness = StreamHarness(spark, tmp_path)
    harness.deliver(make_claim("A", "20090102"))
    options = ["--landing", str(harness.landing), "--folder", harness.folder]
    main(["stream", "cohort_indexed", harness.static, *options])
    assert "2009-01-02" in capsys.readouterr().out


def test_unknown_drug_list_is_rejected_instead_of_treated_as_empty(
    spark, tmp_path, capsys
):
    input_dir = write_delivery_folder(tmp_path, EDGE_CASE_ROWS)
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "cohort_exposed",
                input_dir,
                "--raw",
                "--partial",
                "--drug-list",
                "lovastatine",
            ]
        )
    assert "The lists are: lovastatin" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "count_patients", "data", "--period", "2008"], "takes no study"),
        (["run", "attrition_funnel", "data", "--folder", "out"], "takes no folder"),
        (["report", "data", "--period", "soon"], "yyyyMMdd"),
        (["report", "data", "--codes", "250,"], "every diagnosis"),
        (["report", "data", "--rules", "text", "--months", "6"], "one-year window"),
        (["report", "nowhere"], "no raw files"),
        (["run", "count_patients", "nowhere"], "PATH_NOT_FOUND"),
        (
            ["stream", "refill_gaps", "data", "--landing=nowhere", "--folder=out"],
            "no landing",
        ),
    ],
)
def test_rejects_invalid_options(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
