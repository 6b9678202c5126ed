"""Builders for small test input tables. All patients and records are synthetic."""

import csv
import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortkit import DIABETES_STUDY
from cohortkit.sources.layouts import (
    ALL_TABLES,
    CLAIM_TABLES,
    PATIENT_TABLES,
    TableSchema,
)

DRUG_CODE = "00000000042"
LOAD_DATE = datetime.date(2011, 1, 7)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "int": pa.int32(),
}

TableRow = tuple[str, dict]
"""A (table name, column values) pair for one row. Omitted columns are null."""


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_claim(
    patient, date, code="25000", source="carrier", slot="icd9_dgns_cd_1", **more
) -> TableRow:
    values = {
        "desynpuf_id": patient,
        "clm_from_dt": date,
        slot: code,
        "load_date": LOAD_DATE,
    }
    return source, values | more


def make_fill(patient, date, code=DRUG_CODE, supply="30", **more) -> TableRow:
    values = {
        "desynpuf_id": patient,
        "srvc_dt": date,
        "prod_srvc_id": code,
        "load_date": LOAD_DATE,
    }
    return "prescription", values | {"days_suply_num": supply} | more


def person(patient, birth="19400101", death=None, sex="1", **more) -> TableRow:
    values = {"desynpuf_id": patient, "bene_birth_dt": birth, "bene_death_dt": death}
    return (
        "beneficiary",
        values | {"bene_sex_ident_cd": sex, "bene_race_cd": "1"} | more,
    )


def make_drug(code=DRUG_CODE, list_name="lovastatin") -> TableRow:
    return "drug_lists", {"list_name": list_name, "code": code}


def condition(list_name, prefix) -> TableRow:
    return "diagnosis_lists", {"list_name": list_name, "code_prefix": prefix}


def make_delivery_lines(file_name, *lines) -> list[TableRow]:
    return [
        (
            "delivery_lines",
            {"file_name": file_name, "line_no": 3 + 2 * i, "line_text": line},
        )
        for i, line in enumerate(lines)
    ]


def write_table(path: Path, layout: TableSchema, rows: list[TableRow]) -> None:
    """Write one table's rows to Parquet. Beneficiary rows get ``row_seq`` in list order."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in layout.types.items()]
    )
    records = [
        {"row_seq": i} | row
        for i, (table, row) in enumerate(rows)
        if table == layout.name
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, rows: list[TableRow]) -> str:
    """Write every table to ``folder`` as Parquet and return the folder path."""
    for layout in ALL_TABLES:
        write_table(folder / f"{layout.name}.parquet", layout, rows)
    return str(folder)


def write_delivery_folder(folder: Path, rows: list[TableRow]) -> str:
    """Write one raw CSV file per table, with only the columns that an all-slots study reads."""
    for layout in PATIENT_TABLES:
        columns = DIABETES_STUDY.with_all_slots().needed_columns(layout)[::-1]
        (folder / "raw" / layout.name).mkdir(parents=True)
        with open(
            folder / "raw" / layout.name / f"{layout.name}.txt", "w", newline=""
        ) as file:
            writer = csv.writer(file)
            writer.writerow(name.upper() for name in columns)
            writer.writerows(
                map(row.get, columns) for table, row in rows if table == layout.name
            )
    (folder / "lookup").mkdir()
    for table, row in rows:
        if table == "drug_lists":
            with open(folder / "lookup" / f"{row['list_name']}.txt", "a") as file:
                print(row["code"], file=file)
    return str(folder)


# Synthetic test values, deliberately malformed.
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "p1",
    "P1 ",
    "\xe9",
    "e\U00000301",
    "\U0001f600",
    "\U0000ffee",
    "a'b\\c",
]
MALFORMED_DATES = [
    *(
        None,
        "",
        "2009",
        "200911",
        "2009111",
        "20090230",
        "20091301",
        "20090100",
        "2009-03-15",
    ),
    *(
        " 20090315",
        "20090315 0930",
        "20090315000000",
        "03152009",
        "2009031x",
        "２００９０３１５",
    ),
    *(
        "00000101",
        "00010101",
        "15821010",
        "19000229",
        "20900101",
        "2009031 ",
        "+2009031",
    ),
]
BOUNDARY_DATES = [
    *(
        "20071231",
        "20080101",
        "20080229",
        "20080301",
        "20081231",
        "20090101",
        "20090131",
    ),
    *(
        "20090228",
        "20090301",
        "20090302",
        "20090831",
        "20091130",
        "20091231",
        "20100101",
    ),
    *(
        "20100131",
        "20100228",
        "20100301",
        "20100831",
        "20101230",
        "20101231",
        "20110101",
    ),
]
EDGE_CASE_DIAGNOSIS_CODES = [
    *(
        "",
        " ",
        "25",
        "250.00",
        " 25000",
        "2 5.0",
        "V2501",
        "v250",
        "２５０",
        "25000,4019",
        "a|b",
    ),
    *(
        'say "250", or \\ not',
        "再確認 " * 400,
        "\U0001f600\U0001f600\U0001f600x",
        "%",
        "4_1",
    ),
]
EDGE_CASE_PRODUCT_CODES = [
    None,
    "",
    "42",
    "0000-0000-042",
    DRUG_CODE + " ",
    "0" + DRUG_CODE,
    "COMPOUND",
    "-",
    'a,"b"',
]
AMOUNTS = [
    None,
    "12",
    "12.5",
    "-3.25",
    "0.00",
    "999999999.99",
    "1234567890",
    "N/A",
    "$12",
    "12.",
]
DAYS_SUPPLY_VALUES = [
    None,
    "0",
    "000",
    "030",
    "-30",
    "999",
    "1000",
    "30 days",
    "1",
    "10",
    "30",
    "30",
    "90",
]

_CONDITIONS = {
    "diabetes": ["250"],
    "diabetes_complicated": ["2504", "25040"],
    "lipid_disorder": ["272", "272"],
    "infarction": ["410", "412"],
    "stroke": ["434", "412"],
    "heart_failure": ["428"],
    "any_v": ["V"],
    "patterns": ["4_1", "%"],
    "unused": ["X99"],
}
_DRUGS = {
    "lovastatin": [DRUG_CODE, DRUG_CODE, "00000000043", "COMPOUND", ""],
    "other_statin": ["00000000044", "00000000043"],
    "metformin": ["10000000001"],
    "insulin": ["10000000002", ""],
    "a+b %20/c's": ["10000000003"],
    "withdrawn": ["99999999999"],
    "": ["99999999999"],
}
_STUDIES = [
    ("2009", "diabetes", "lovastatin", 12, 65),
    ("2008", "diabetes", "lovastatin", 12, 0),
    ("200901", "diabetes", "metformin", 1, 65),
    ("", "stroke", "other_statin", 18, -1),
    ("20", "patterns", "insulin", 0, 18),
    ("2009", "no_such_list", "lovastatin", 6, 65),
    ("2009", "any_v", "no_such_list", 6, 65),
]
# Synthetic claim files, deliberately malformed.
_DELIVERIES = [
    *make_delivery_lines(
        "plain",
        "DESYNPUF_ID,CLM_FROM_DT,ICD9_DGNS_CD_1,LINE_ICD9_DGNS_CD_12",
        *(
            "a,20090101,250,",
            "a,20090101,,250",
            "a",
            ",,,",
            "",
            " ",
            "a,2009,1,2,250",
            '"",""',
        ),
        *(
            '"a,""b""",2009,"250"',
            'a"b,1,2,3',
            '"a"b,1,2,3',
            '"a,1,2,3',
            'a,1,2,"""',
            '"""",1,2,3',
        ),
        "DESYNPUF_ID,CLM_FROM_DT,ICD9_DGNS_CD_1,LINE_ICD9_DGNS_CD_12",
        'a,2009,"250' + '"",x' * 5000 + '",',
    ),
    *make_delivery_lines(
        "turned", 'x,"admtng_icd9_dgns_cd",,clm_from_dt,Desynpuf_Id', ",250,,2009,b"
    ),
    *make_delivery_lines("no_slots", "CLM_FROM_DT,DESYNPUF_ID", "2009,c"),
    *make_delivery_lines("lacking", "DESYNPUF_ID,ICD9_DGNS_CD_1", "a,250", '"a'),
    *make_delivery_lines("doubled", "DESYNPUF_ID,desynpuf_id,CLM_FROM_DT", "a,a,2009"),
    *make_delivery_lines("unclosed", 'DESYNPUF_ID,CLM_FROM_DT,"X', "a,2009,1"),
    *make_delivery_lines("blank_header", "", "DESYNPUF_ID,CLM_FROM_DT", "a,2009"),
    *make_delivery_lines("header_only", "DESYNPUF_ID,CLM_FROM_DT"),
]


def generate_edge_case_rows(seed: int = 0, patients: int = 150) -> list[TableRow]:
    """Generate a dataset dense in boundary dates, ties, duplicates and malformed values.

    The data is skewed: one catch-all patient ID has a third of the claims and fills.
    """
    rng = random.Random(seed)
    ids = [f"P{i}" for i in range(patients)] + EDGE_CASE_IDS
    codes = [
        "25000",
        "25040",
        "250",
        "2720",
        "4019",
        "4100",
        "4120",
        "4341",
        "4280",
        "V451",
        "780",
    ]
    products = [
        code
        for drug_codes in _DRUGS.values()
        for code in drug_codes
        if code != "99999999999"
    ]

    def random_patient_id():
        return "CATCHALL" if rng.random() < 1 / 3 else rng.choice(ids)

    def random_date(start, num_days):
        return day(start) + datetime.timedelta(rng.randrange(num_days))

    def random_raw_date():
        valid_dates = [f"{random_date('2008-01-01', 1096):%Y%m%d}"]
        return rng.choice(
            rng.choices([valid_dates, BOUNDARY_DATES, MALFORMED_DATES], [5, 4, 1])[0]
        )

    def random_record_id():
        return rng.choice(
            [None, "0", str(rng.randrange(300)), str(rng.randrange(10**6))]
        )

    def random_load_date():
        return rng.choice(
            [day("2009-03-31"), day("2010-06-30"), random_date("2008-01-01", 1600)]
        )

    rows = []
    for layout in rng.choices(CLAIM_TABLES, [1, 2, 3], k=18 * patients):
        values = {
            "desynpuf_id": random_patient_id(),
            "clm_id": random_record_id(),
            "load_date": random_load_date(),
        }
        values |= {"clm_from_dt": random_raw_date(), "clm_pmt_amt": rng.choice(AMOUNTS)}
        values["clm_thru_dt"] = rng.choice(
            [None, "x", (values["clm_from_dt"] or "")[:6] + "28"]
        )
        values["prvdr_num"] = rng.choice([None, "A", "B", "a"])
        for slot in rng.sample(layout.slots, rng.randrange(4)):
            values[slot] = rng.choice(
                codes if rng.random() < 0.85 else EDGE_CASE_DIAGNOSIS_CODES
            )
        rows.append((layout.name, values))
    for _ in range(14 * patients):
        product = rng.choice(
            products if rng.random() < 0.85 else EDGE_CASE_PRODUCT_CODES
        )
        extra = {
            "pde_id": random_record_id(),
            "tot_rx_cst_amt": rng.choice(AMOUNTS),
            "load_date": random_load_date(),
        }
        rows.append(
            make_fill(
                random_patient_id(),
                random_raw_date(),
                product,
                rng.choice(DAYS_SUPPLY_VALUES),
                **extra,
            )
        )
    rows += rng.choices(rows, k=patients)
    rows += [
        (table, row | {"load_date": random_load_date()})
        for table, row in rng.choices(rows, k=patients)
    ]

    birth_dates = [
        "19440101",
        "19440229",
        "19440301",
        "19440302",
        "19441231",
        "19490831",
        "19300615",
    ]
    for patient_id in rng.choices([*ids, "CATCHALL"], k=2 * patients) + [
        "CATCHALL",
        None,
        "",
    ]:
        birth = rng.choice(birth_dates) if rng.random() < 0.85 else random_raw_date()
        death = random_raw_date() if rng.random() < 0.3 else None
        attributes = {
            "bene_race_cd": rng.choice("112"),
            "bene_esrd_ind": rng.choice(["Y", "0", None]),
        }
        sex = rng.choice(["1", "2", "1", "2", "F", "unknown", None])
        rows.append(person(patient_id, birth, death, sex, **attributes))

    rows += [
        condition(name, prefix)
        for name, prefixes in _CONDITIONS.items()
        for prefix in prefixes
    ]
    rows += [
        make_drug(code, name)
        for name, drug_codes in _DRUGS.items()
        for code in drug_codes
    ]
    study_columns = (
        "period_prefix",
        "diagnosis_list",
        "drug_list",
        "window_months",
        "min_age",
    )
    rows += [
        ("studies", dict(zip(study_columns, study), study_id=10 - i))
        for i, study in enumerate(_STUDIES)
    ]
    rows += _DELIVERIES
    rng.shuffle(rows)
    return rows
