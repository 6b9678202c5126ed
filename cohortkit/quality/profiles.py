"""Exact profiling statistics for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import column_names_array, column_values_array
from cohortkit.operators.events import union_all
from cohortkit.sources.layouts import CLAIM_TABLES, PATIENT_ID_COLUMN, PATIENT_TABLES
from cohortkit.sources.tables import DataSource, load_tables


def count_patients(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count rows and distinct patients per table, and for the ``claims`` and ``all`` rollups.

    Null IDs count as one patient. All seven distinct counts share a single shuffle by patient.
    """
    tables = load_tables(spark, data)
    table_names = [table_schema.name for table_schema in PATIENT_TABLES]
    table_groups = {name: [name] for name in table_names}
    table_groups |= {
        "claims": [table_schema.name for table_schema in CLAIM_TABLES],
        "all": table_names,
    }

    patient_ids_df = union_all(
        tables[table_schema].selectExpr(PATIENT_ID_COLUMN, f"{table_no} AS table_no")
        for table_no, table_schema in enumerate(PATIENT_TABLES)
    )
    per_patient_df = patient_ids_df.groupBy(PATIENT_ID_COLUMN).agg(
        *(
            F.expr(f"count_if(table_no = {table_no}) AS {name}")
            for table_no, name in enumerate(table_names)
        )
    )
    totals_sql = ", ".join(
        f"""struct(
            '{group}' AS source,
            coalesce(sum({" + ".join(members)}), 0) AS row_count,
            count_if({" + ".join(members)} > 0) AS patients)"""
        for group, members in table_groups.items()
    )
    return per_patient_df.selectExpr(f"array({totals_sql}) AS totals").select(
        F.inline("totals")
    )


def column_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the null count, exact distinct count and min/max length of every raw text column.

    Only non-null values are shuffled, each once per input partition. Most slots are null, and the
    null count is derived from the row count, which does not read any columns.
    """
    tables = load_tables(spark, data)
    values_df = union_all(
        tables[table_schema].select(
            F.lit(table_no).alias("table_no"),
            F.posexplode(column_values_array(table_schema.text_columns)).alias(
                "column_no", "value"
            ),
        )
        for table_no, table_schema in enumerate(PATIENT_TABLES)
    )
    non_null_stats_df = (
        values_df.where("value IS NOT NULL")
        .groupBy("table_no", "column_no", "value")
        .count()
        .groupBy("table_no", "column_no")
        .agg(
            F.expr("sum(count) AS filled"),
            F.expr("count(*) AS distinct_values"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
        )
    )
    columns_df = union_all(
        tables[table_schema]
        .selectExpr(
            f"{table_no} AS table_no",
            f"'{table_schema.name}' AS source",
            "count(*) AS row_count",
        )
        .select(
            "*",
            F.posexplode(column_names_array(table_schema.text_columns)).alias(
                "column_no", "column_name"
            ),
        )
        for table_no, table_schema in enumerate(PATIENT_TABLES)
    )
    return columns_df.join(
        non_null_stats_df, ["table_no", "column_no"], "left"
    ).selectExpr(
        "source",
        "column_name",
        "row_count",
        "row_count - coalesce(filled, 0) AS null_count",
        "coalesce(distinct_values, 0) AS distinct_count",
        "min_length",
        "max_length",
    )
