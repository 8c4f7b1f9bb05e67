"""Queries that run the corpus operators with production parameters on a directory of Parquet tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text) and `embeddings`
(vec_id, embedding). Results contain digests instead of full texts, so runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.llm.attention import AttentionModel
from stopflow.llm.decontamination import find_contamination
from stopflow.llm.documents import read_table
from stopflow.llm.jaccard import jaccard_groups
from stopflow.llm.packing import pack_documents
from stopflow.llm.personal import fit_personal_data_model, with_personal_data
from stopflow.llm.personal_examples import generate_annotated_examples
from stopflow.llm.personal_formats import CUES, STRICT_FORMATS
from stopflow.llm.quality import fit_quality_model, with_quality_scores
from stopflow.llm.repeats import remove_repeats
from stopflow.llm.search import quantize_embeddings, top_k
from stopflow.llm.secrets import BASE_RULES, with_secrets
from stopflow.llm.spans import format_spans
from stopflow.llm.tokens import resolve_tokenizer_path, with_token_counts

END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, after quantizing to steps of 1/1024."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k(vectors, queries=vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Train the quality classifier on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = F.col("quality_score")
    return with_quality_scores(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return per-document removal counts and a digest of the kept bytes."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), min_bytes=100)
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    layout_cols = ["sequence_id", "offset", "window", "step_id"]
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *layout_cols
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and edge count at a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), threshold=0.75, words=5
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of the base-rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    scanned = with_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_spans = F.filter("secrets", lambda span: span.kind.isin(kinds))
    return scanned.select(
        "doc_id",
        *_span_summary(base_spans, kinds),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = with_token_counts(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, ordered by kind, plus counts and a digest of the strict matches."""
    model = fit_personal_data_model(generate_annotated_examples(spark))
    scanned = with_personal_data(read_table(spark, data_dir, "documents"), model)
    sorted_pii = F.sort_array("personal_data")
    spans = F.flatten(
        F.transform(
            F.lit(list(CUES)),
            lambda kind: F.filter(sorted_pii, lambda span: span.kind == kind),
        )
    )
    summary_cols = _span_summary(
        F.filter(spans, lambda span: span.strict), [fmt.kind for fmt in STRICT_FORMATS]
    )
    return scanned.select("doc_id", *summary_cols, format_spans(spans).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, match count and maximum overlap."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    item_ids = F.array_join(
        F.sort_array(F.collect_list("item_id")).cast("array<string>"), ","
    )
    stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("overlap").alias("overlap"),
        item_ids.alias("items"),
    )
    result = (
        docs.select("doc_id")
        .join(stats, "doc_id", "left")
        .fillna({"n_items": 0, "overlap": 0.0, "items": ""})
    )
    return result.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "overlap",
        "items",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _span_summary(spans: Column, kinds: Sequence[str]) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(spans), 256).alias("base_sha256"),
    ]
