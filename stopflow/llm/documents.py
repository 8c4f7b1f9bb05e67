"""Shared helpers for reading and normalizing document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    Spark's default-sized batches are copied several times in transit, and both the JVM and Python retain that memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    normalized_docs = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return normalized_docs.filter(F.col("doc_id").isNotNull())


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 hash of a string or binary column, for use as a join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))
