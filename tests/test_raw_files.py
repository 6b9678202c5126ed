"""Tests for reading and writing raw CSV tables and code list files. All data is synthetic."""

import gzip
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit import Tables, raw_tables
from cohortkit.plans.attrition import attrition_funnel
from cohortkit.plans.report import run_report
from cohortkit.session import session_settings
from cohortkit.sources import first_lines
from cohortkit.sources.files import FileSystemClient
from cohortkit.sources.layouts import BENEFICIARY, CARRIER, DRUG_LISTS, PRESCRIPTION
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.raw_files import (
    HeaderError,
    has_line_breaks,
    read_code_lists,
    read_raw_table,
    write_code_lists,
    write_raw_table,
)
from cohortkit.sources.tables import MissingColumnError
from tests.building import day, make_fill, write_delivery_folder
from tests.comparing import sort_rows, collect_sorted_rows
from tests.test_funnel import EDGE_CASE_ROWS

HEADER = "DESYNPUF_ID,PDE_ID,SRVC_DT,PROD_SRVC_ID,DAYS_SUPLY_NUM,TOT_RX_CST_AMT"


def read_fills(spark, path, **options):
    return collect_sorted_rows(
        read_raw_table(spark, str(path), PRESCRIPTION, **options).drop("load_date")
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "layout", [CARRIER, PRESCRIPTION, BENEFICIARY], ids=lambda t: t.name
)
def test_raw_table_round_trip(spark, awkward_data, tmp_path, layout, multiline):
    source_df = Tables.from_parquet(spark, awkward_data)[layout]
    assert not has_line_breaks(source_df, layout)
    write_raw_table(source_df, f"{tmp_path}/files", layout)
    actual_df = read_raw_table(spark, f"{tmp_path}/files", layout, multiline=multiline)
    assert actual_df.dtypes == source_df.dtypes
    assert collect_sorted_rows(actual_df.drop("load_date")) == collect_sorted_rows(
        source_df.drop("load_date").replace("", None)
    )


def test_round_trip_preserves_line_breaks_and_special_characters(
    spark, tables_of, tmp_path
):
    values = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "\t",
        "\\N",
        "null",
    ]
    source_df = Tables.from_parquet(
        spark, tables_of(*(make_fill(v, v, v) for v in values))
    )[PRESCRIPTION]
    assert has_line_breaks(source_df, PRESCRIPTION)
    write_raw_table(source_df, f"{tmp_path}/files", PRESCRIPTION)
    assert read_fills(spark, tmp_path / "files", multiline=True) == collect_sorted_rows(
        source_df.drop("load_date")
    )


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_round_trip_preserves_fuzzed_strings(spark, tmp_path, line_breaks):
    # Synthetic values, deliberately malformed to exercise CSV quoting and escaping.
    rng = random.Random(0)
    characters = (
        "a,\"'\\ #\t\x00\x1a\x85\N{BOM}\N{LINE SEPARATOR}\U0001f600" + line_breaks
    )
    rows = [
        ["".join(rng.choices(characters, k=rng.randrange(5))) or None for _ in range(6)]
        + [None]
        for _ in range(5000)
    ]
    write_raw_table(
        create_literal_df(spark, rows, PRESCRIPTION.schema),
        f"{tmp_path}/f",
        PRESCRIPTION,
    )
    actual = read_fills(spark, tmp_path / "f", multiline=bool(line_breaks))
    assert actual == sort_rows(tuple(row[:6]) for row in rows)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "week 2").mkdir()
    lines = [HEADER, "A,01,20090101,0042,030,1", "B,02", "C,,,,,,x,y"]
    (tmp_path / "plain[1].txt").write_text("\n".join(lines))
    (tmp_path / "week 2" / "turned%20.txt.gz").write_bytes(
        gzip.compress(
            "\N{BOM}srvc_dt,NOTE,NOTE,desynpuf_id,"
            "tot_rx_cst_amt,days_suply_num,prod_srvc_id,pde_id\r\n"
            '20090202,"a, b",c, D ,2,10,0043,03\r\n'.encode()
        )
    )
    (tmp_path / "header_only.txt").write_text(HEADER)
    (tmp_path / "empty.txt").write_text("")
    assert read_fills(spark, tmp_path) == [
        (" D ", "03", "20090202", "0043", "10", "2"),
        ("A", "01", "20090101", "0042", "030", "1"),
        ("B", "02", None, None, None, None),
        ("C", None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (HEADER.replace("SRVC_DT,", ""), "lacks SRVC_DT"),
        (f"{HEADER},pde_id", "repeats PDE_ID"),
    ],
)
def test_invalid_header_raises_with_file_name(spark, tmp_path, header, complaint):
    (tmp_path / "good.txt").write_text(f"{HEADER}\nA,1,20090101,42,30,1\n")
    (tmp_path / "wrong.txt").write_text(f"{header}\nA,1,42,30,1\n")
    with pytest.raises(HeaderError, match=f"wrong.txt {complaint}"):
        read_fills(spark, tmp_path)


def test_allows_missing_optional_columns(spark, tmp_path):
    (tmp_path / "fills.txt").write_text("SRVC_DT,DESYNPUF_ID\n20090101,A\n")
    actual = read_fills(spark, tmp_path / "fills.txt", needed=["srvc_dt"])
    assert actual == [("A", None, "20090101", None, None, None)]


def test_allows_duplicate_optional_columns(spark, tmp_path):
    (tmp_path / "fills.txt").write_text("PDE_ID,SRVC_DT,pde_id\n1,20090101,2\n")
    assert read_fills(spark, tmp_path, needed=["srvc_dt"]) == [
        (None, None, "20090101", *[None] * 3)
    ]


def test_first_line_grouping_matches_on_driver_and_executors(
    spark, tmp_path, monkeypatch
):
    contents = {
        "a b%.txt": "\ufeffX,Y\r\n1",
        "c.txt": "\n \nX,Y",
        "d.txt": "é\n",
        "e.txt": "\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    (tmp_path / "f.txt.gz").write_bytes(gzip.compress(b"X,Y\n2"))
    paths = sorted(map(str, tmp_path.iterdir()))
    expected = {"X,Y": [paths[0], paths[1], paths[4]], "é": [paths[2]]}
    assert first_lines.group_files_by_first_line(spark, paths) == expected
    monkeypatch.setattr(first_lines, "FILES_PER_TASK", 2)
    monkeypatch.delattr(FileSystemClient, "first_line")
    actual = first_lines.group_files_by_first_line(
        spark, [f"file://{path}" for path in paths]
    )
    assert actual == {
        line: [f"file://{path}" for path in group] for line, group in expected.items()
    }


def test_missing_parquet_column_raises_with_table_name(spark, tables_of):
    data_dir = tables_of(*EDGE_CASE_ROWS)
    fills = pq.read_table(f"{data_dir}/prescription.parquet")
    pq.write_table(
        fills.rename_columns({"prod_srvc_id": "ndc"}),
        f"{data_dir}/prescription.parquet",
    )
    with pytest.raises(MissingColumnError, match="prescription lacks prod_srvc_id"):
        attrition_funnel(spark, data_dir)


@pytest.mark.parametrize("files", [40, first_lines.FILES_PER_TASK + 1])
def test_missing_column_in_one_of_many_parquet_files_raises(
    spark, tmp_path, monkeypatch, files
):
    partition_dir = (
        tmp_path / "new data" / "prescription.parquet" / "load_date=2009-01-05"
    )
    partition_dir.mkdir(parents=True)
    fills = pa.table({name: ["1"] for name in HEADER.split(",")})
    for i in range(files):
        pq.write_table(fills, partition_dir / f"{i:03}.parquet")
    if files > first_lines.FILES_PER_TASK:
        monkeypatch.delattr(FileSystemClient, "parquet_columns")
    assert (
        Tables.from_parquet(spark, tmp_path / "new data")[PRESCRIPTION].count() == files
    )
    pq.write_table(
        fills.rename_columns({"PROD_SRVC_ID": "ndc"}), partition_dir / "001.parquet"
    )
    with pytest.raises(
        MissingColumnError, match=r"lacks prod_srvc_id in .*/001\.parquet"
    ):
        Tables.from_parquet(spark, tmp_path / "new data")[PRESCRIPTION]


def test_code_files_are_read_line_by_line_without_trimming(spark, tmp_path):
    (tmp_path / "statins v1.2.txt").write_text("0042\r\n0042 \n\n0042")
    codes = ["", "0042", "0042", "0042 "]
    assert collect_sorted_rows(read_code_lists(spark, str(tmp_path))) == [
        ("statins v1.2", c) for c in codes
    ]


def test_code_lists_round_trip(spark, awkward_data, tmp_path):
    code_lists_df = Tables.from_parquet(spark, awkward_data)[DRUG_LISTS]
    write_code_lists(code_lists_df, f"{tmp_path}/lists")
    assert collect_sorted_rows(
        read_code_lists(spark, f"{tmp_path}/lists")
    ) == collect_sorted_rows(code_lists_df)


@pytest.mark.parametrize(
    ("rules", "counts"), [("dates", (14, 8, 4)), ("text", (14, 10, 6))]
)
def test_report_from_files_with_only_required_columns(
    spark, tmp_path, capsys, rules, counts
):
    report_df = run_report(
        spark, write_delivery_folder(tmp_path, EDGE_CASE_ROWS), rules=rules
    )
    expected = [
        "Section              Count",
        f"Node 1 (Diabetes):   {counts[0]}",
        f"Node 2 (Lovastatin): {counts[1]}",
        f"Node 3 (Age > 65):   {counts[2]}",
    ]
    assert capsys.readouterr().out.splitlines() == expected
    assert collect_sorted_rows(report_df) == list(enumerate(expected))


def test_row_seq_preserves_file_order_across_splits(spark, tmp_path):
    lines = ["DESYNPUF_ID,BENE_BIRTH_DT", *(f"A,{i}" for i in range(3000))]
    (tmp_path / "people.txt").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        beneficiary_df = read_raw_table(spark, str(tmp_path), BENEFICIARY, needed=[])
        assert beneficiary_df.rdd.getNumPartitions() > 5
        birth_dates = [
            row["bene_birth_dt"] for row in beneficiary_df.orderBy("row_seq").collect()
        ]
    assert birth_dates == list(map(str, range(3000)))


def test_raw_tables_sets_load_date(spark, tmp_path):
    delivery_dir = write_delivery_folder(tmp_path, EDGE_CASE_ROWS)
    tables = raw_tables(
        spark, delivery_dir, needed=lambda layout: [], load_date=day("2012-05-04")
    )
    assert collect_sorted_rows(tables[CARRIER].select("load_date").distinct()) == [
        (day("2012-05-04"),)
    ]
