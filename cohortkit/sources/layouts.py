"""Input table schemas, with column names from the public Medicare synthetic claim files."""

from collections.abc import Collection
from dataclasses import dataclass

PATIENT_ID_COLUMN = "desynpuf_id"


@dataclass(frozen=True)
class TableSchema:
    """A table name and its schema as a DDL string."""

    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in column order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def text_columns(self) -> list[str]:
        """Names of the raw string columns. All other columns are populated by the loader."""
        return [name for name, data_type in self.types.items() if data_type == "string"]


@dataclass(frozen=True)
class EventTableSchema(TableSchema):
    """Schema of a claim or prescription fill table, whose records have a date, amount and codes.

    ``slots`` lists the code columns, each of which holds a single code.
    """

    record_id: str
    date: str
    amount: str
    slots: tuple[str, ...]

    def slots_except(self, excluded: Collection[str]) -> list[str]:
        """Return the code columns that are not in ``excluded``, in column order."""
        return [column for column in self.slots if column not in excluded]


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


def _numbered_columns(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{number}" for number in range(1, count + 1))


def _build_claim_schema(name: str, code_columns: tuple[str, ...]) -> EventTableSchema:
    base_columns = (
        PATIENT_ID_COLUMN,
        "clm_id",
        "clm_from_dt",
        "clm_thru_dt",
        "prvdr_num",
        "clm_pmt_amt",
    )
    return EventTableSchema(
        name,
        f"{_string_columns_ddl(*base_columns, *code_columns)}, load_date date",
        record_id="clm_id",
        date="clm_from_dt",
        amount="clm_pmt_amt",
        slots=code_columns,
    )


_HOSPITAL_SLOTS = ("admtng_icd9_dgns_cd", *_numbered_columns("icd9_dgns_cd", 10))
_CARRIER_SLOTS = _numbered_columns("icd9_dgns_cd", 8) + _numbered_columns(
    "line_icd9_dgns_cd", 13
)
_FILL_COLUMNS = (
    PATIENT_ID_COLUMN,
    "pde_id",
    "srvc_dt",
    "prod_srvc_id",
    "days_suply_num",
    "tot_rx_cst_amt",
)
DEMOGRAPHIC_COLUMNS = (
    "bene_birth_dt",
    "bene_death_dt",
    "bene_sex_ident_cd",
    "bene_race_cd",
    "bene_esrd_ind",
)

INPATIENT = _build_claim_schema("inpatient", _HOSPITAL_SLOTS)
OUTPATIENT = _build_claim_schema("outpatient", _HOSPITAL_SLOTS)
CARRIER = _build_claim_schema("carrier", _CARRIER_SLOTS)
PRESCRIPTION = EventTableSchema(
    "prescription",
    f"{_string_columns_ddl(*_FILL_COLUMNS)}, load_date date",
    record_id="pde_id",
    date="srvc_dt",
    amount="tot_rx_cst_amt",
    slots=("prod_srvc_id",),
)
BENEFICIARY = TableSchema(
    "beneficiary",
    f"row_seq bigint, {_string_columns_ddl(PATIENT_ID_COLUMN, *DEMOGRAPHIC_COLUMNS)}",
)

DRUG_LISTS = TableSchema("drug_lists", "list_name string, code string")
DIAGNOSIS_LISTS = TableSchema("diagnosis_lists", "list_name string, code_prefix string")
STUDIES = TableSchema(
    "studies",
    "study_id bigint, period_prefix string, diagnosis_list string, drug_list string,"
    " window_months int, min_age int",
)
DELIVERY_LINES = TableSchema(
    "delivery_lines", "file_name string, line_no bigint, line_text string"
)

CLAIM_TABLES = (INPATIENT, OUTPATIENT, CARRIER)
EVENT_TABLES = (*CLAIM_TABLES, PRESCRIPTION)
PATIENT_TABLES = (*EVENT_TABLES, BENEFICIARY)
ALL_TABLES = (*PATIENT_TABLES, DRUG_LISTS, DIAGNOSIS_LISTS, STUDIES, DELIVERY_LINES)
