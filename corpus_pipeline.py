"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>

The corpus folder contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage is written to a table
before the next reads it, so losing an executor only reruns tasks from one stage. Every stage except the last
preserves all input columns, regardless of name. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.llm.decontamination import drop_contaminated
from stopflow.llm.documents import read_table
from stopflow.llm.jaccard import drop_near_duplicates
from stopflow.llm.packing import pack_documents
from stopflow.llm.quality import drop_low_quality
from stopflow.llm.queries import END_OF_DOCUMENT_ID, quality_model
from stopflow.llm.secrets import redact_secrets
from stopflow.llm.tokens import resolve_tokenizer_path
from stopflow.session import get_session
from stopflow.workspace import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group.

    Documents with no words are kept. Null ids are dropped and repeated ids are deduplicated.
    """
    return drop_near_duplicates(docs, threshold=0.75, words=5)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for any id whose text contains a benchmark item.

    Rows with a null id are also dropped. Rows with null text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars` if present. Preserves all rows and null texts."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with a non-null id and pack them into sequences of up to 2,048 tokens.

    Null text produces only the end-of-document token.
    """
    return pack_documents(docs, resolve_tokenizer_path(), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed chunks of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs, _ = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.corpus).write.parquet(arguments.out)
