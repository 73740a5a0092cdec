"""Shared helpers for the vector operators, which expect an integer `vec_id` and an `embedding`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit


def usable() -> Column:
    """Return a predicate for rows with a non-null id and a finite, non-zero embedding."""
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("embedding", lambda component: component != 0)
    return coalesce(col("vec_id").isNotNull() & is_finite & is_nonzero, lit(False))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().astype(dtype).reshape(len(vectors), -1)
