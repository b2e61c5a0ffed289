"""Helpers for running NumPy kernels over texts in Spark's Python workers, in bounded batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.corpus import text_or_empty, with_struct_fields
from wattline.plans.parallel import ship_library

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = "1m"

# A kernel's temporary arrays are tens of times its input size; this keeps them in the CPU cache.
_SLICE_BYTES = 1 << 17


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on executors and cap the Arrow batch size if not already set."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)
    ship_library(spark)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Partition non-null texts into slices of similar byte size, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def apply_text_kernel(
    docs: DataFrame,
    kernel: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the `schema` columns computed by `kernel`. Only the text is sent to Python workers."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(schema)
    def text_results(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(kernel(texts[batch_slice])) for batch_slice in slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return with_struct_fields(docs, text_results(F.make_valid_utf8(text_or_empty())))


def to_list_array(
    values: pa.Array | np.ndarray, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Group flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), values)


def to_numpy_views(lists: pa.ListArray) -> list[np.ndarray]:
    """Return each numeric list as a NumPy view. Null lists become empty arrays."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.split(lists.flatten().to_numpy(), np.cumsum(sizes))[:-1]
