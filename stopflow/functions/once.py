"""Helpers that avoid re-evaluating or rebuilding expensive expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Built = TypeVar("Built")


def with_materialized_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but downstream filters and lambdas reuse the values instead of recomputing them.

    Catalyst inlines a plain projection into every filter it pushes down, which would reparse a page for each
    predicate. A generator acts as a pushdown barrier, even if it yields only one row.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_columns, F.inline(F.array(F.struct(*columns)))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), func)[0]


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the expressions returned by `build` for the lifetime of the Spark context.

    Each expression node takes several JVM calls to build. For a large expression this adds up to nearly a
    second, which a stream would incur on every read. Columns are keyed by their underlying JVM objects,
    because `==` on a Python column builds another expression.
    """

    @lru_cache(maxsize=64)
    def build_cached(context: SparkContext, *args, **kwargs) -> Built:
        return build(
            *[Column(arg) if isinstance(arg, JavaObject) else arg for arg in args],
            **kwargs
        )

    @wraps(build)
    def wrapper(*args, **kwargs) -> Built:
        hashable_args = [arg._jc if isinstance(arg, Column) else arg for arg in args]
        return build_cached(SparkContext.getOrCreate(), *hashable_args, **kwargs)

    return wrapper
