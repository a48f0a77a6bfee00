"""Process array columns as NumPy matrices within a task, with one matrix row per DataFrame row and NaN for null."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

# Small enough for a routine's intermediate matrices to fit in the CPU cache.
_ROWS_PER_MATRIX = 256


def map_matrices(
    df: DataFrame,
    routine: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    inputs: Sequence[str],
    outputs: Sequence[str],
) -> DataFrame:
    """Replace the ``inputs`` columns with the ``outputs`` array columns; ``routine`` returns one matrix per output."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _ROWS_PER_MATRIX):
                chunk = batch.slice(offset, _ROWS_PER_MATRIX)
                for name, result in zip(outputs, routine(chunk), strict=True):
                    chunk = chunk.append_column(name, to_lists(result))
                yield chunk.drop_columns(inputs)

    fields = [StructField(name, ArrayType(DoubleType())) for name in outputs]
    return df.mapInArrow(
        process_batches, StructType([*df.drop(*inputs).schema.fields, *fields])
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix, right-padding shorter rows with NaN."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), lengths.max()), np.nan)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix
