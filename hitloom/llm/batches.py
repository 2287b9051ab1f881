"""Helpers for running NumPy code on columns in size-bounded sub-batches, and for ragged arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hitloom.shipping import ship_package

SUB_BATCH_BYTES = 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the session's Arrow batch size.

    Text batches are copied several times in both the JVM and Python, which is costly at Spark's
    default size. An explicitly configured batch size is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 3 * SUB_BATCH_BYTES)


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    sub_batch_bytes: int = SUB_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF that returns one value per input value.

    Memory use scales with ``sub_batch_bytes`` or the largest single value, not Spark's batch size.
    """
    configure_workers(SparkSession.active())

    @F.arrow_udf(return_type)
    def map_sub_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, pieces(batch, sub_batch_bytes))

    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF in each filter on its result.
    return map_sub_batches.asNondeterministic()(column)


def pieces(batch: pa.Array | pa.RecordBatch, limit: int = SUB_BATCH_BYTES) -> Iterator:
    """Yield consecutive slices of at most ``limit`` bytes. An oversized row is yielded on its own."""
    if len(batch) <= 1 or batch.nbytes <= limit:
        yield batch
    else:
        yield from pieces(batch[: len(batch) // 2], limit)
        yield from pieces(batch[len(batch) // 2 :], limit)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer lists into values and offsets. Null lists become empty and null values -1."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
