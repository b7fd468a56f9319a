"""Apply vectorized Python functions to size-limited slices of rows to keep worker memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20


def whole_text(text: Column | str = "text") -> Column:
    """Normalize text to the non-null, valid UTF-8 form used by all operators."""
    return make_valid_utf8(coalesce(text, lit(""))).alias("text")


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray | list]],
    schema: str,
    by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df`. It must return the output columns in `schema` order.

    Each slice contains about `size` bytes or list elements of the column `by`. An oversized row gets its own slice.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in iter_slice_bounds(batch[by], size):
                yield pa.record_batch(
                    list(func(batch.slice(start, length))), schema=arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Like `map_slices`, but for a single-column function that returns one output value per input value."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values.slice(*bounds)) for bounds in iter_slice_bounds(values)]
        )

    return arrow_udf(apply, result_type)(column)


def iter_slice_bounds(
    values: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield the start index and length of each slice."""
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = np.concatenate(
        [[0], np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1,
        )
        yield start, end - start
        start = end
