"""Vectors as whole numbers, shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger components are cut to this size, so that sums of products fit 64 bits.
LARGEST = 1 << 22


def whole_vectors(rows: DataFrame, id_col: str, vec_col: str, scale: int, more: dict[str, Column] | None = None) -> DataFrame:
    """(id, v) with ``v`` = floor(scale * x) of each component, and ``more`` columns by name.

    Rows without a vector, or with a NULL or non-finite component, are left
    out, and so are vectors that aren't as long as that of the smallest id.
    """
    vec = F.col(vec_col)
    finite = F.forall(vec, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = rows.where(vec.isNotNull() & (F.size(vec) > 0)).where(finite)
    first = kept.orderBy(F.col(id_col).asc_nulls_last()).select(F.size(vec)).first()
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    return kept.where(F.size(vec) == (first[0] if first else 0)).select(
        F.col(id_col).alias("id"), F.transform(vec, whole).alias("v"), *[column.alias(name) for name, column in (more or {}).items()])


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as rows of 64-bit numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
