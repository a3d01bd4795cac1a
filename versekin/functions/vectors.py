"""Vector arithmetic on array columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exists,
    expr,
    from_json,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)

# Norms below this are rounding error, so the vector is treated as zero.
NORM_EPSILON = 1e-12


def constant_array(values: Sequence[float] | np.ndarray, element_type: str) -> Column:
    """Build a numeric array literal, sent to the JVM in one call instead of one per element."""
    return from_json(
        lit(json.dumps(np.asarray(values).tolist())), f"array<{element_type}>"
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def length(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def unit(vector: Column | str) -> Column:
    """L2-normalize a vector. A zero vector stays zero."""
    norms = array_repeat(length(vector), size(vector))
    return zip_with(
        vector, norms, lambda x, n: when(n < NORM_EPSILON, 0.0).otherwise(x / n)
    )


def is_nonzero(vector: Column | str) -> Column:
    """Return whether any element is nonzero."""
    return exists(vector, lambda x: x != 0)


def vector_sum(column: str, dimensions: int) -> Column:
    """Sum vectors element-wise across rows, with partial aggregation before the shuffle."""
    return expr(
        f"array({', '.join(f'sum(`{column}`[{i}])' for i in range(dimensions))})"
    )
