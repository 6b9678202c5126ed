"""Running array code inside tasks on pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

MAX_BATCH_BYTES = 2 << 20
MAX_BATCH_ROWS = 10_000


def split_batches(
    batches: Iterable[Batch],
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> Iterator[Batch]:
    """The same rows in pieces within both limits. A single row that is larger comes alone."""
    for batch in batches:
        if len(batch) > 1 and (batch.nbytes > max_bytes or len(batch) > max_rows):
            half = len(batch) // 2
            yield from split_batches([batch[:half], batch[half:]], max_bytes, max_rows)
        elif len(batch):
            yield batch


def batch_udf(
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> Callable[[Column | str], Column]:
    """A column function that hands ``function`` its input in :func:`bounded` Arrow arrays."""

    def in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, split_batches(batches, max_bytes, max_rows))
        # The worker outlives the task, and would keep its peak memory while it idles.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(in_batches, returns)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """All items of a list column without nulls, and for each the row that it came from."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    )


def concat_binary_by_row(
    values: pa.Array, picks: pa.Array | np.ndarray, counts: Sequence[int]
) -> pa.Array:
    """Join the picked binary values into one per row, where the rows take ``counts`` picks each."""
    rows = pa.ListArray.from_arrays(np.cumsum([0, *counts]), values.take(picks))
    return pc.binary_join(rows, pa.scalar(b"", values.type))
