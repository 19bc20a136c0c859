"""Helpers for processing size-limited Arrow batches on executors, plus array utilities."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, the two columns that operators read."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a column as a vectorized Arrow UDF with the given return type."""
    _limit_arrow_batch_size(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch of the DataFrame."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size; text processing uses far more memory than its input."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even if the value's class is not importable."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(value: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors. Each worker deserializes it once."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(value))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and positions."""
    lengths = ends - starts
    indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        indices,
        np.arange(len(indices)) + (starts - lengths_to_offsets(lengths)[:-1])[indices],
    )


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def to_list_array(
    lengths: Sequence[int] | np.ndarray, values: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flattened values."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow list array's lengths and flattened values. Inverse of ``to_list_array``."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(
        zero_copy_only=False
    )
