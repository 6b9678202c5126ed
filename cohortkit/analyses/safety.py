"""Drug safety signal detection using self-controlled case series (Farrington, 1995)."""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.analyses.treatment import build_supply_spans
from cohortkit.functions.codes import diagnosis_category
from cohortkit.functions.vectors import constant_vector
from cohortkit.operators.code_lists import with_drug_lists
from cohortkit.operators.demographics import (
    parse_beneficiaries,
    with_latest_demographics,
)
from cohortkit.operators.events import (
    filter_valid_events,
    fill_events,
    slot_events,
    union_all,
    filter_raw_date_between,
)
from cohortkit.operators.joins import join_patients, lookup_join
from cohortkit.operators.ranking import add_row_numbers
from cohortkit.operators.timelines import (
    count_covered_days,
    merge_intervals,
    collect_intervals,
)
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import BENEFICIARY, DRUG_LISTS
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize

# Bisection settings. Covered and uncovered days in a year differ by a factor of less than e^6,
# which bounds the distance between the log rate ratio and the log ratio of the event counts.
# The number of iterations is enough to reach full precision.
_FIRST_STEP, _HALVINGS = 3.0, 46
_QUADRATURE_POINTS = 64


def _collect_diagnosis_days(tables: Tables, study: Study) -> DataFrame:
    """Collect claim ``days`` by patient, year and category. Uncoded claims get a null category."""
    slots = slot_events(tables, every_claim=True)
    return (
        filter_valid_events(
            filter_raw_date_between(slots, study.data_start, study.data_end)
        )
        .groupBy(
            "patient_id",
            F.year("event_date").alias("year"),
            diagnosis_category("code").alias("category"),
        )
        .agg(F.collect_set("event_date").alias("days"))
    )


def _collect_drug_days(tables: Tables, study: Study) -> DataFrame:
    """Return the maximum days of supply per patient, drug list and fill date.

    Fills that match no drug list only contribute to ``seen``, used to find the start of observation.
    """
    event_date = F.col("event_date")
    return (
        with_drug_lists(
            filter_valid_events(fill_events(tables)), tables[DRUG_LISTS], "left"
        )
        .withColumn("seen", F.when(event_date >= study.data_start, event_date))
        .withColumn("event_date", F.when(F.isnotnull("list_name"), event_date))
        .groupBy("patient_id", "list_name", "event_date")
        .agg(F.max("supply_days").alias("supply_days"), F.min("seen").alias("seen"))
    )


def _build_strata(tables: Tables, study: Study, diagnoses: DataFrame) -> DataFrame:
    """Build one stratum per patient, drug list and year with both covered and uncovered days.

    ``odds`` is the ratio of covered to uncovered days.
    """
    drug_days = materialize(_collect_drug_days(tables, study))
    activity_dates = union_all(
        [diagnoses.withColumn("seen", F.array_min("days")), drug_days]
    )
    observation_periods = with_latest_demographics(
        activity_dates.groupBy("patient_id").agg(F.min("seen").alias("first_seen")),
        parse_beneficiaries(tables[BENEFICIARY]),
        "left",
    ).withColumn("last_seen", F.least("death_date", F.lit(study.data_end)))
    keys = ["patient_id", "list_name"]
    coverage = (
        merge_intervals(build_supply_spans(drug_days), keys)
        .groupBy(keys)
        .agg(collect_intervals().alias("spans"))
    )
    return (
        join_patients(coverage, observation_periods.where("last_seen >= first_seen"))
        .withColumn(
            "year", F.expr("explode(sequence(year(first_seen), year(last_seen)))")
        )
        .withColumn("since", F.expr("greatest(make_date(year, 1, 1), first_seen)"))
        .withColumn("until", F.expr("least(make_date(year, 12, 31), last_seen)"))
        .withColumn("days_on", count_covered_days("spans", "since", "until"))
        .withColumn(
            "odds", F.expr("try_divide(days_on, datediff(until, since) + 1 - days_on)")
        )
        .where("odds > 0")
        .select(*keys, "year", "until", "spans", "odds")
    )


def _count_events_by_odds(diagnoses: DataFrame, strata: DataFrame) -> DataFrame:
    """Count covered events, uncovered events and events by stratum odds, per drug list and category.

    Strata with equal odds are equivalent in the likelihood, so they are pooled. The number of days
    in a year limits the distinct odds values, which bounds the size of the ``strata`` array.
    """
    is_covered = "exists(spans, span -> day BETWEEN span.first_day AND span.last_day)"
    coded_diagnoses = diagnoses.where("category IS NOT NULL")
    return (
        lookup_join(
            coded_diagnoses, strata, ["patient_id", "year"], spread_by=["category"]
        )
        .withColumn("days", F.expr("filter(days, day -> day <= until)"))
        .groupBy("list_name", "category", "odds")
        .agg(
            F.expr("sum(size(days)) AS events"),
            F.expr(f"sum(size(filter(days, day -> {is_covered}))) AS covered"),
        )
        .where("events > 0")
        .groupBy("list_name", "category")
        .agg(
            F.expr("sum(covered) AS covered_events"),
            F.expr("sum(events - covered) AS uncovered_events"),
            F.expr("sort_array(collect_list(struct(odds, events))) AS strata"),
        )
    )


def _sum_over_strata(term_fn) -> Column:
    """Sum ``term_fn(odds)`` over the strata, weighted by each stratum's event count."""
    return F.aggregate(
        "strata", F.lit(0.0), lambda acc, s: acc + s["events"] * term_fn(s["odds"])
    )


def _estimate_log_rate_ratio() -> Column:
    """Find the maximum likelihood estimate of the log rate ratio by bisection.

    At the maximum, the expected number of covered events equals the observed number.
    """

    def bisect_step(estimate: Column, step: Column) -> Column:
        expected_events = _sum_over_strata(
            lambda odds: odds / (odds + F.exp(-estimate))
        )
        return estimate + F.signum(F.col("covered_events") - expected_events) * step

    step_sizes = constant_vector(_FIRST_STEP / 2**n for n in range(_HALVINGS))
    initial_estimate = F.log(F.col("covered_events") / F.col("uncovered_events"))
    return F.when(
        F.least("covered_events", "uncovered_events") > 0,
        F.aggregate(step_sizes, initial_estimate, bisect_step),
    )


def two_sided_p_value(z: Column) -> Column:
    """Compute the two-sided p-value of the standard normal score ``z`` using Craig's formula."""
    angles = (
        (n + 0.5) * math.pi / (2 * _QUADRATURE_POINTS)
        for n in range(_QUADRATURE_POINTS)
    )
    scales = constant_vector(-0.5 / math.sin(angle) ** 2 for angle in angles)
    total = F.aggregate(
        scales, F.lit(0.0), lambda acc, scale: acc + F.exp(scale * z * z)
    )
    return total / _QUADRATURE_POINTS


def _benjamini_hochberg_threshold(
    test_results: DataFrame, false_discovery_rate: float
) -> Column:
    """Return the largest ``p_value`` significant under Benjamini-Hochberg, or null if none is."""
    p_values = test_results.select("p_value", F.lit(0).alias("family")).dropna()
    meets_threshold = (
        F.col("p_value") <= F.expr("row_no / group_size") * false_discovery_rate
    )
    ranked = add_row_numbers(p_values, ["family"], ["p_value"])
    return ranked.where(meets_threshold).agg(F.max("p_value")).scalar()


def case_series_screen(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    confidence: float = 0.95,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Estimate the on-drug to off-drug rate ratio for each drug list and diagnosis category.

    Patients are observed from their first record until death or the end of the study's data. Each
    patient is their own control: within each calendar year, days covered by the list's fills are
    compared with uncovered days. An event is a day with a claim in the category. ``rate_ratio``
    maximises the conditional Poisson likelihood and has a Wald interval; the ratio and its bounds
    are null unless there are both covered and uncovered events. ``signal`` flags the ratios that
    are significant after false discovery rate control.
    """
    tables = load_tables(spark, data)
    diagnoses = materialize(_collect_diagnosis_days(tables, study))
    ratio = F.col("rate_ratio")
    fisher_information = _sum_over_strata(
        lambda odds: ratio * odds / F.pow(1 + ratio * odds, 2)
    )
    test_results = materialize(
        _count_events_by_odds(
            diagnoses, materialize(_build_strata(tables, study, diagnoses))
        )
        .withColumn("rate_ratio", F.exp(_estimate_log_rate_ratio()))
        .withColumn("log_error", F.pow(fisher_information, -0.5))
        .withColumn("p_value", two_sided_p_value(F.log(ratio) / F.col("log_error")))
        .drop("strata")
    )
    error_factor = F.exp(
        NormalDist().inv_cdf((1 + confidence) / 2) * F.col("log_error")
    )
    is_signal = F.col("p_value") <= _benjamini_hochberg_threshold(
        test_results, false_discovery_rate
    )
    return test_results.withColumns(
        {
            "ci_low": ratio / error_factor,
            "ci_high": ratio * error_factor,
            "signal": is_signal.eqNullSafe(True),
        }
    ).drop("log_error", "p_value")
