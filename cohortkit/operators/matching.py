"""One-to-one matching of exposed with unexposed patients.

Both exact and caliper matching rank the patients and pair them by rank. Candidate pairs are never
enumerated, so the cost stays linear even if most patients share one stratum or one score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.ranking import add_row_numbers

_MIN_CALIPER = 1e-6


def _pseudorandom_order() -> list[Column | str]:
    """Return deterministic sort keys that are independent of any information encoded in the id."""
    return [F.xxhash64("patient_id"), "patient_id"]


def match_within_strata(patients: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Pair patients pseudorandomly within each stratum until its smaller arm is exhausted.

    Returns the ``strata`` columns, ``pair_no``, ``exposed_id`` and ``control_id``.
    """
    ranked_df = add_row_numbers(patients, [*strata, "exposed"], _pseudorandom_order())
    return (
        ranked_df.groupBy(*strata, F.col("row_no").alias("pair_no"))
        .agg(
            F.expr("max(patient_id) FILTER (WHERE exposed) AS exposed_id"),
            F.expr("max(patient_id) FILTER (WHERE NOT exposed) AS control_id"),
        )
        .where("exposed_id IS NOT NULL AND control_id IS NOT NULL")
    )


def _match_candidate_pairs(
    patients: DataFrame, pair_key_sql: str, caliper: float
) -> DataFrame:
    """Pair unmatched patients from opposite arms who share a key and are within the caliper.

    ``pair_key_sql`` evaluates to a key shared by at most two patients, or to null to exclude a
    patient from this pass.
    """
    keyed_df = patients.withColumn(
        "_seat", F.expr(f"IF(partner_id IS NULL, {pair_key_sql}, NULL)")
    )
    pair_window = Window.partitionBy(
        "_seat", F.expr("IF(_seat IS NULL, patient_id, NULL)")
    )
    exposed_id = F.max(F.expr("IF(exposed, patient_id, NULL)")).over(pair_window)
    control_id = F.max(F.expr("IF(exposed, NULL, patient_id)")).over(pair_window)
    within_caliper = (
        F.max("score").over(pair_window) - F.min("score").over(pair_window) <= caliper
    )
    new_partner_id = F.when(
        within_caliper, F.when(F.col("exposed"), control_id).otherwise(exposed_id)
    )
    return keyed_df.withColumn(
        "partner_id", F.coalesce("partner_id", new_partner_id)
    ).drop("_seat")


def match_within_caliper(patients: DataFrame, caliper: float) -> DataFrame:
    """Add ``partner_id``: a patient of the other arm whose ``score`` is within ``caliper``.

    The matching is maximal: no two unmatched patients could still be paired.

    Scores are binned into cells one caliper wide. Any pair within a cell satisfies the caliper, so
    the entire smaller arm is paired by quantile with evenly spaced members of the larger arm.
    The remaining patients in a cell all belong to one arm and can only match in an adjacent cell.
    At each cell boundary they are paired nearest first, until no pair within the caliper remains.
    Even and odd boundaries run in separate passes, so no patient is a candidate at both at once.
    """
    if not _MIN_CALIPER <= caliper <= 1:
        raise ValueError(f"The caliper must lie between {_MIN_CALIPER} and 1")
    score = F.col("score")
    # The floating-point remainder is exact, unlike the quotient, so rounding cannot misbin a score.
    cell = F.round((score - F.pmod(score, F.lit(caliper))) / caliper).cast("bigint")
    binned_df = patients.withColumn("cell", cell)
    ranked_df = add_row_numbers(
        binned_df, ["cell", "exposed"], ["score", *_pseudorandom_order()]
    )
    # Scores are probabilities, so there are at most 1 / caliper + 1 cells to broadcast.
    pair_counts = ranked_df.groupBy("cell").agg(
        F.expr("least(count_if(exposed), count_if(NOT exposed)) AS pairs")
    )
    # ``taken`` is the running count of an arm's patients matched within the cell.
    # Cast to decimal because the product of two counts can overflow 64 bits.
    running_count_sql = (
        "(CAST({rows} AS DECIMAL(18)) * pairs + group_size DIV 2) DIV group_size"
    )
    matched_df = ranked_df.join(F.broadcast(pair_counts), "cell").selectExpr(
        "*",
        f"{running_count_sql.format(rows='row_no')} AS taken",
        f"{running_count_sql.format(rows='row_no - 1')} AS taken_before",
        "CAST(NULL AS STRING) AS partner_id",
    )
    matched_df = _match_candidate_pairs(
        matched_df, "IF(taken > taken_before, array(cell, taken), NULL)", caliper
    )

    upper_boundary_key = "array(cell, group_size - pairs - (row_no - taken) + 1)"
    lower_boundary_key = "array(cell - 1, row_no - taken)"
    for parity in (0, 1):
        pair_key_sql = (
            f"IF(pmod(cell, 2) = {parity}, {upper_boundary_key}, {lower_boundary_key})"
        )
        matched_df = _match_candidate_pairs(matched_df, pair_key_sql, caliper)
    return matched_df.select(*patients.columns, "partner_id")
