"""Helpers for storing intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopflow.paths import SharedPath

# Folders created for intermediate results in the innermost `scratch` block, or None outside any block.
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="stopflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `materialize` and `stage` created inside the block."""
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            SharedPath(spark, folder).discard()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so several steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (folders := _scratch_folders.get()) is not None:
        folders.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def observe_row_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Return `df` with a row count observation, and a function that gets the count once it has been written.

    If `condition` is given, only matching rows are counted.
    """
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        df.observe(observation, count_expr.alias("rows")),
        lambda: observation.get["rows"],
    )


def stage(df: DataFrame) -> tuple[DataFrame, int]:
    """Write `df` to a staging table and return the table with its row count.

    Use this instead of a checkpoint in loops. A checkpoint inherits the planner's size estimate, which compounds
    with every iteration, whereas a table gives the planner an actual size for choosing the next join strategy.
    """
    folder = new_scratch_folder(df.sparkSession, "stage")
    if (folders := _scratch_folders.get()) is not None:
        folders.append(folder)
    observed_df, get_row_count = observe_row_count(df)
    observed_df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), get_row_count()


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize `df` and return the result, or None if it is empty."""
    checkpointed_df = materialize(df)
    return None if checkpointed_df.isEmpty() else checkpointed_df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Waits for all before raising any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
