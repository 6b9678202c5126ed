"""Fingerprints for detecting whether an input has changed since a result was saved."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.files import get_input_paths, escape_glob_paths


def compute_content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash of the distinct rows. Requires a full scan."""
    return str(
        df.distinct().agg(F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))).first()[0]
    )


def compute_source_fingerprint(df: DataFrame) -> str:
    """Hash the query plan of ``df`` and its input files' paths, sizes and modification times.

    No data is read unless there are no input files, in which case the content is hashed instead.
    """
    paths = escape_glob_paths(get_input_paths(df))
    if not paths:
        return compute_content_fingerprint(df)
    file_metadata_df = (
        df.sparkSession.read.format("binaryFile").load(paths).drop("content")
    )
    query_plan = df._jdf.queryExecution().analyzed().canonicalized().toString()
    return (
        compute_content_fingerprint(file_metadata_df)
        + hashlib.sha256(query_plan.encode()).hexdigest()
    )
