"""Vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this, sums of squared differences over 2,000 components fit 64 bits.
LARGEST = 1 << 25
# Vectors that a task should have, if there are enough of them for all tasks.
_TASK_VECTORS = (1 << 10, 1 << 16)


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null or
    has a component that is null, infinite or no number.  A number too large to
    be multiplied exactly raises an error."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    small = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    error = F.raise_error(F.lit(f"a component is not below {LARGEST / scale}")).cast("array<int>")
    return F.when(usable, F.when(small, scaled.cast("array<int>")).otherwise(error))


def spread(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Deal rows into ranges of ``order`` for work that grows faster than they do."""
    count, usual = rows.count(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fine, coarse = (-(-count // size) for size in _TASK_VECTORS)
    return rows.repartitionByRange(max(1, min(fine, max(usual, coarse))), *order)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``; shorter ones end with zeros."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    table = np.zeros((len(lengths), width), values.dtype)
    table[row[place < width], place[place < width]] = values[place < width]
    return table
