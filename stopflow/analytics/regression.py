"""Per-group least-squares regression using exact arithmetic.

Validation accepts any finite count, and in double precision a single value of 1e8 can round away the contribution
of all other rows. The normal equations are therefore accumulated and solved as fractions. Spark pre-aggregates
rows with identical features, so few rows reach that step.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from stopflow.schemas import DOUBLE, LONG, schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIT_SCHEMA = schema(
    key=LONG, observations=LONG, weights=ArrayType(DOUBLE), rmse=DOUBLE
)


def fit_least_squares(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit a linear model per key and return its `observations`, `weights` (intercept first) and `rmse`.

    The key and target must be integers, and the features must be finite. The weights and RMSE are null if there
    is no unique solution.
    """
    value = F.col(target_col).cast("decimal(19)")
    aggregated_df = df.groupBy(key_col, *feature_cols).agg(
        F.count("*"), F.sum(value), F.sum(value * value)
    )
    sums = aggregated_df.mapInArrow(
        _compute_gram_matrices, "key bigint, products array<string>"
    )
    return (
        sums.groupBy("key")
        .applyInArrow(_solve_normal_equations, _FIT_SCHEMA)
        .withColumnRenamed("key", key_col)
    )


def _compute_gram_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix of [1, *features, target] for each key in each batch."""
    for batch in filter(len, batches):
        matrices = defaultdict(int)
        for key, *features, count, target_sum, target_sum_squares in zip(
            *batch.to_pydict().values(), strict=True
        ):
            terms = np.array(
                [
                    1,
                    *[
                        int(x) if x.is_integer() else Fraction(repr(x))
                        for x in features
                    ],
                    0,
                ],
                object,
            )
            products = np.outer(terms, terms * count)
            products[-1] = products[:, -1] = terms * int(target_sum)
            products[-1, -1] = int(target_sum_squares)
            matrices[key] += products
        yield pa.record_batch(
            {
                "key": list(matrices),
                "products": [
                    list(map(str, matrix.flat)) for matrix in matrices.values()
                ],
            }
        )


def _solve_normal_equations(sums: pa.Table) -> pa.Table:
    products = np.array(
        [
            list(map(Fraction, partial_sum))
            for partial_sum in sums["products"].to_pylist()
        ]
    ).sum(axis=0)
    matrix = products.reshape(math.isqrt(len(products)), -1)
    fit = {"key": sums["key"][0].as_py(), "observations": int(matrix[0, 0])}
    # Gauss-Jordan elimination leaves the weights in the last column, followed by the residual sum of squares.
    for pivot in range(len(matrix) - 1):
        if not matrix[pivot, pivot]:
            return pa.Table.from_pylist([fit], to_arrow_schema(_FIT_SCHEMA))
        pivot_row = matrix[pivot] / matrix[pivot, pivot]
        matrix -= np.outer(matrix[:, pivot], pivot_row)
        matrix[pivot] = pivot_row
    fit |= {
        "weights": list(map(_to_nearest_float, matrix[:-1, -1])),
        "rmse": math.sqrt(matrix[-1, -1] / fit["observations"]),
    }
    return pa.Table.from_pylist([fit], to_arrow_schema(_FIT_SCHEMA))


def _to_nearest_float(value: Fraction) -> float:
    if abs(value) <= sys.float_info.max:
        return float(value)
    return math.inf if value > 0 else -math.inf
