"""Parse claim files with varying headers and possibly malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import column_names_array
from cohortkit.functions.delimited import has_valid_quoting, split_fields
from cohortkit.ingest.screening import ValidatedTable
from cohortkit.operators.joins import lookup_join
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import DELIVERY_LINES, PATIENT_ID_COLUMN
from cohortkit.sources.tables import DataSource, load_tables
from cohortkit.sources.workspace import materialize, new_scratch_path

_DATE_COLUMN = "clm_from_dt"
_DIAGNOSIS_COLUMN_PREFIX = "icd9_dgns_cd"
_INVALID_STATUSES = ["bad_header", "bad_quotes"]


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` line, with its SHA-256 hash as ``header_id``."""
    headers = lines.groupBy("file_name").agg(
        F.min_by("line_text", "line_no").alias("header")
    )
    return headers.withColumn("header_id", F.unhex(F.sha2("header", 256)))


def parse_header_layouts(
    headers: DataFrame, skipped_slots: tuple[str, ...] = ()
) -> DataFrame:
    """Return the column indices and a ``usable`` flag for each distinct ``header``.

    Indices are zero-based. ``slots_at`` covers all diagnosis columns, and ``read_slots_at``
    excludes those in ``skipped_slots``.
    """
    header = F.col("header")

    def find_indices(predicate) -> Column:
        return F.array_compact(
            F.transform("names", lambda name, i: F.when(predicate(name), i))
        )

    def is_included_slot(name: Column) -> Column:
        return name.contains(_DIAGNOSIS_COLUMN_PREFIX) & ~name.isin(list(skipped_slots))

    return (
        headers.select("header_id", "header")
        .distinct()
        .withColumn(
            "names", F.when(has_valid_quoting(header), split_fields(F.lower(header)))
        )
        .select(
            "header_id",
            "header",
            F.array_size("names").alias("width"),
            find_indices(lambda name: name == PATIENT_ID_COLUMN).alias("patient_at"),
            find_indices(lambda name: name == _DATE_COLUMN).alias("date_at"),
            find_indices(lambda name: name.contains(_DIAGNOSIS_COLUMN_PREFIX)).alias(
                "slots_at"
            ),
            find_indices(is_included_slot).alias("read_slots_at"),
        )
        .withColumn(
            "usable",
            F.expr("array_size(patient_at) <=> 1 AND array_size(date_at) <=> 1"),
        )
    )


def parse_lines(lines: DataFrame, study: Study) -> DataFrame:
    """Parse each data line using its file's header and assign it a ``status``.

    Lines are joined to their file's header hash, which is the join key for the column layout.
    Each layout is computed once for all files that share it, and no file has to be processed by
    a single task, regardless of its size. Empty lines and repeated headers are dropped.
    """
    text = F.col("line_text")
    headers = materialize(extract_file_headers(lines))
    layouts = parse_header_layouts(headers, study.diagnosis.skipped_slots)
    non_empty_df = lines.where(text != "")
    keyed_df = lookup_join(
        non_empty_df, headers.drop("header"), "file_name", spread_by=["line_no"]
    )
    split_df = (
        lookup_join(
            keyed_df, layouts, "header_id", spread_by=["line_no"], keys_like=headers
        )
        .where("line_text != header")
        .withColumn(
            "fields",
            F.when(F.col("usable") & has_valid_quoting(text), split_fields(text)),
        )
    )
    parsed_df = split_df.selectExpr(
        "*",
        """CASE WHEN NOT usable THEN 'bad_header'
                WHEN fields IS NULL THEN 'bad_quotes'
                WHEN size(fields) < width THEN 'short'
                WHEN size(fields) > width THEN 'long'
                ELSE 'ok' END AS status""",
        "nullif(get(fields, get(patient_at, 0)), '') AS patient_id",
        "nullif(get(fields, get(date_at, 0)), '') AS raw_date",
    )

    def has_diagnosis(index: Column) -> Column:
        prefixes = column_names_array(study.diagnosis.prefixes)
        return F.exists(
            prefixes, lambda prefix: F.get("fields", index).startswith(prefix)
        )

    in_period = F.col("raw_date").startswith(study.period)
    qualifies = in_period & F.exists("read_slots_at", has_diagnosis)
    code_count = F.size(
        F.filter("slots_at", lambda index: F.get("fields", index) != "")
    )
    is_parsed = F.isnotnull("fields")
    return parsed_df.select(
        "file_name",
        "line_no",
        "status",
        "patient_id",
        "raw_date",
        F.when(is_parsed, code_count).alias("code_count"),
        F.when(is_parsed, F.coalesce(qualifies, F.lit(False))).alias("qualifies"),
        text.alias("raw"),
    )


def parsed_lines_table(spark: SparkSession, folder: str) -> ValidatedTable:
    """Return the table that :func:`parse_deliveries` writes to ``folder``."""
    return ValidatedTable(
        spark,
        folder,
        "file_name string, line_no bigint, status string, patient_id string, raw_date string,"
        " code_count int, qualifies boolean",
    )


def parse_deliveries(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    folder: str | None = None,
) -> DataFrame:
    """Parse newly delivered claim files and flag the lines that qualify for the study.

    Lines with malformed quoting, and all lines in a file with an invalid header, are quarantined
    with their raw text. Lines with too few or too many fields are parsed on a best-effort basis.
    """
    table = parsed_lines_table(spark, folder or new_scratch_path(spark, "deliveries"))
    parsed_df = parse_lines(load_tables(spark, data)[DELIVERY_LINES], study)
    table.write(parsed_df, rejected=F.col("status").isin(_INVALID_STATUSES))
    return table.read()
