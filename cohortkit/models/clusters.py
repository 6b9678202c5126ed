"""K-means clustering of patients by their diagnosed conditions."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.vectors import (
    constant_vector,
    sparse_dot_product,
    sparse_vector,
)
from cohortkit.operators.code_lists import with_prefix_matches
from cohortkit.operators.events import (
    filter_valid_events,
    filter_by_period,
    slot_events,
)
from cohortkit.operators.joins import small_table_join
from cohortkit.operators.ranking import index_distinct_values
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.session import run_concurrently
from cohortkit.sources.layouts import DIAGNOSIS_LISTS
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize

_NUM_RESTARTS = 3


def _with_condition_indices(
    tables: Tables, study: Study, list_indices: DataFrame
) -> DataFrame:
    """Return the cohort with each patient's sorted diagnosis list indices, in a single scan."""
    code_lists = small_table_join(
        tables[DIAGNOSIS_LISTS], list_indices, "list_name"
    ).drop("list_name")
    slots = with_prefix_matches(
        filter_valid_events(filter_by_period(slot_events(tables), study.period)),
        code_lists,
        "left",
    )
    return study.cohort_with(
        slots, F.sort_array(F.collect_set("list_no")).alias("conditions")
    )


def _condition_sparse_entries() -> Column:
    return F.expr(
        "transform(conditions, list_no -> struct(list_no AS index, 1D AS value))"
    )


def _fit_best_k_means(points: DataFrame, clusters: int) -> KMeansModel:
    """Run k-means to convergence from several seeds and return the lowest-cost model."""

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=clusters, weightCol="count", seed=seed, tol=1e-12, maxIter=300
        )
        return estimator.setPredictionCol("cluster_id").fit(points)

    models = run_concurrently(points.sparkSession, fit, range(_NUM_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)


def _squared_distance(centre: np.ndarray) -> Column:
    """Compute the squared distance as the centre's squared norm plus a term per condition present."""
    corrections = sparse_dot_product(
        _condition_sparse_entries(), constant_vector(1 - 2 * centre)
    )
    return F.greatest(corrections + float(centre @ centre), F.lit(0.0))


def patient_clusters(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    clusters: int = 5,
) -> DataFrame:
    """Return each cohort patient's k-means cluster and squared distance to its centroid.

    Each patient is encoded as a sparse binary vector with one element per diagnosis list. Many
    patients share a vector, so the vectors are deduplicated and weighted by patient count. If there
    are at most ``clusters`` distinct vectors, each forms its own cluster.
    """
    tables = load_tables(spark, data)
    list_indices = index_distinct_values(
        tables[DIAGNOSIS_LISTS], "list_name", "list_no"
    )
    cohort = materialize(_with_condition_indices(tables, study, list_indices))
    points = materialize(cohort.groupBy("conditions").count())
    if points.count() <= clusters:
        cluster_ids = index_distinct_values(points, "conditions", "cluster_id")
        assignments = small_table_join(cohort, cluster_ids, "conditions")
        distance = F.lit(0.0)
    else:
        features = sparse_vector(_condition_sparse_entries(), list_indices.count())
        model = _fit_best_k_means(points.withColumn("features", features), clusters)
        assignments = model.transform(cohort.withColumn("features", features))
        distance = F.get(
            F.array(*map(_squared_distance, model.clusterCenters())), "cluster_id"
        )
    return assignments.select("patient_id", "cluster_id", distance.alias("distance"))
