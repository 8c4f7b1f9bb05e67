"""Document quality classifier using attention-based multiple-instance learning.

A document is a bag of passages, each with character, word and repetition features. Gated attention, trained only on
document-level labels, pools all the passages into one score.
"""

import math
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
)
from stopflow.llm.attention import AttentionModel
from stopflow.llm.documents import select_docs_with_id, text_or_empty, use_small_batches
from stopflow.llm.hashing import WHITESPACE_TABLE, hash_ngrams, split_words
from stopflow.workspace import materialize, scratch

PASSAGE_WORDS = 64
SCAN_BYTES = 256 << 10
# Approximate text size per training shard, and per-document overhead: even an empty text yields one passage.
SHARD_BYTES, PASSAGE_BYTES = 16 << 20, 512
# Each epoch trains on all shards and averages the resulting weights.
NUM_EPOCHS = 4
WORD_BUCKETS = 64
# Word length thresholds. A word's length class is the number of thresholds it exceeds.
WORD_LENGTHS = (1, 2, 3, 5, 8, 12, 20)
# Classes for the byte histogram. All other bytes share one additional class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int | None = None,
    *,
    steps: int = 1000
) -> AttentionModel:
    """Train on all passages of the documents whose `quality` in `labels` is 0 or 1, using text features only.

    Documents are sharded by a hash of their id. In each epoch, tasks train copies of the model on their shards and
    the weights are averaged. Each shard gets at least `steps` steps in total. The model is independent of the input
    partitioning. Other label values and null ids are ignored; multiple labels for one id are averaged.

    All labelled documents are used unless `max_documents` limits them for a trial run.
    """
    use_small_batches(docs.sparkSession)
    valid_df = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    targets = (
        valid_df.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    if max_documents is not None:
        targets = targets.orderBy("draw").limit(max_documents)

    with scratch(docs.sparkSession):
        shards = _build_feature_shards(select_docs_with_id(docs), targets)
        if shards is None:
            zeros = np.zeros(_feature_count())
            return AttentionModel.untrained(zeros, zeros)
        model = AttentionModel.untrained(
            *np.split(_mean_over_shards(shards, _feature_moments), 2)
        )
        for epoch in range(NUM_EPOCHS):
            train_fn = partial(
                _train_on_shard, model, math.ceil(steps / NUM_EPOCHS), epoch
            )
            model = model.with_weights(_mean_over_shards(shards, train_fn))
    return model


def with_quality_scores(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add `quality_score`, the predicted probability that the full `text` has label 1.

    A null text, or one without words, counts as one empty passage. Rows are scored independently with no shuffle,
    so duplicate rows, null ids and all other columns are preserved, and empty input gives empty output. A model fitted
    without labels returns 0.5.
    """
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        scores = np.zeros(len(column))
        for rows, texts in Ragged.from_bytes(column).slices(SCAN_BYTES):
            scores[rows] = model.forward(extract_passage_features(texts)).scores
        return pa.array(scores.round(9))

    return docs.withColumn("quality_score", score(text_or_empty()))


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `with_quality_scores` scores at or above `threshold`, preserving the input columns."""
    scored = with_quality_scores(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("quality_score") >= threshold).select("row.*")


def extract_passage_features(texts: Ragged) -> Ragged:
    """Split each text evenly into passages of at most PASSAGE_WORDS words and return a feature vector per passage."""
    words = split_words(texts, WHITESPACE_TABLE)
    hashes = words.hashes
    passage_counts = np.maximum(-(-hashes.lengths // PASSAGE_WORDS), 1)
    text_idx = np.repeat(np.arange(len(texts)), passage_counts)
    passage_idx = concat_ranges(0, passage_counts)
    word_offsets = (
        hashes.offsets[text_idx]
        + passage_idx * hashes.lengths[text_idx] // passage_counts[text_idx]
    )
    byte_offsets = np.where(
        passage_idx == 0,
        texts.offsets[text_idx],
        np.append(words.starts, 0)[word_offsets],
    )
    passages = Ragged(hashes.values, np.append(word_offsets, len(hashes.values)))
    word_passage_ids = passages.owners()
    num_passages = len(passages)

    byte_passage_ids = Ragged(
        texts.values, np.append(byte_offsets, len(texts.values))
    ).owners()
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(_BYTE_CLASS), np.uint8
    )
    length_classes = _LENGTH_CLASS[
        np.minimum(words.ends - words.starts, len(_LENGTH_CLASS) - 1)
    ]
    features = [
        np.sqrt(
            _class_frequencies(
                byte_passage_ids, byte_classes, num_passages, len(BYTE_CLASSES) + 1
            )
        ),
        np.sqrt(
            _class_frequencies(
                word_passage_ids, length_classes, num_passages, len(WORD_LENGTHS) + 1
            )
        ),
        _class_frequencies(
            word_passage_ids,
            hashes.values.view(np.int64) & WORD_BUCKETS - 1,
            num_passages,
            WORD_BUCKETS,
        ),
        _repetition_features(passages),
        _class_frequencies(
            word_passage_ids,
            run_starts(hashes.values, word_passage_ids),
            num_passages,
            2,
        )[:, 0],
        _repetition_features(hash_ngrams(hashes, 3))[text_idx],
        np.log1p(passages.lengths),
        np.log(passage_counts)[text_idx],
    ]
    return Ragged(
        np.column_stack(features).astype(np.float32), lengths_to_offsets(passage_counts)
    )


_BYTE_CLASS = bytes(
    sum(n for n, chars in enumerate(BYTE_CLASSES, 1) if chr(byte) in chars)
    for byte in range(256)
)
_LENGTH_CLASS = np.searchsorted(WORD_LENGTHS, np.arange(WORD_LENGTHS[-1] + 2))


def _class_frequencies(
    row_ids: np.ndarray, classes: np.ndarray, rows: int, num_classes: int
) -> np.ndarray:
    counts = np.bincount(
        row_ids * num_classes + classes, minlength=rows * num_classes
    ).reshape(rows, num_classes)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repetition_features(hashes: Ragged) -> np.ndarray:
    """Return each row's duplicate fraction and the square root of the probability that two of its values match."""
    keys = np.sort(
        hashes.owners() << 32 | hashes.values.view(np.int64) >> 32 & 0xFFFFFFFF
    )
    runs = run_offsets(keys)
    rows = keys[runs[:-1]] >> 32
    counts = np.diff(runs)
    lengths = np.maximum(hashes.lengths, 1)
    duplicates, pairs = (
        np.bincount(rows, weights, len(hashes))
        for weights in (counts - 1, counts * (counts - 1))
    )
    return np.column_stack([duplicates / lengths, np.sqrt(pairs) / lengths])


def _feature_count() -> int:
    return extract_passage_features(
        Ragged.from_bytes(pa.array([], pa.string()))
    ).values.shape[1]


def _build_feature_shards(docs: DataFrame, targets: DataFrame) -> DataFrame | None:
    """Return the labelled documents' features, each shard sorted within one partition, or None if there are none."""
    sizes = docs.select(
        "doc_id", (F.octet_length("text").cast("long") + PASSAGE_BYTES).alias("size")
    )
    total_bytes = sizes.join(targets, "doc_id").agg(F.sum("size")).first()[0]
    if not total_bytes:
        return None
    num_shards = math.ceil(total_bytes / SHARD_BYTES)
    # Labels grow with the corpus, so don't broadcast them. A shuffle hash join avoids sorting the texts.
    labelled = docs.join(targets.hint("shuffle_hash"), "doc_id")
    encoded = labelled.mapInArrow(
        _encode_features, "draw long, label double, features binary"
    )
    sharded = encoded.withColumn(
        "shard", F.pmod("draw", F.lit(num_shards))
    ).repartition(num_shards, "shard")
    return materialize(sharded.sortWithinPartitions("shard", "draw", "features"))


def _encode_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in Ragged.from_bytes(batch["text"]).slices(SCAN_BYTES):
            bags = extract_passage_features(texts)
            features = Ragged(
                bags.values.ravel(), bags.offsets * bags.values.shape[1]
            ).to_bytes()
            yield pa.record_batch(
                {
                    "draw": batch["draw"][rows],
                    "label": batch["label"][rows],
                    "features": features,
                }
            )


def _read_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Ragged, np.ndarray]]:
    """Yield the bags and labels of each shard in a partition."""
    num_features = _feature_count()
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["shard"].to_numpy()))
    )
    for _, shard_batches in groupby(runs, lambda run: run["shard"][0].as_py()):
        shard = pa.Table.from_batches(list(shard_batches))
        features = Ragged.from_bytes(shard["features"], np.float32)
        yield Ragged(
            features.values.reshape(-1, num_features), features.offsets // num_features
        ), shard["label"].to_numpy()


def _mean_over_shards(
    shards: DataFrame, func: Callable[[Ragged, np.ndarray], tuple[np.ndarray, int]]
) -> np.ndarray:
    """Apply `func` to each shard to get a (vector, count) pair, and return the count-weighted mean of the vectors."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bags, labels in _read_shards(batches):
            values, count = func(bags, labels)
            indices = np.arange(len(values))
            yield pa.record_batch(
                {
                    "place": indices,
                    "total": values * count,
                    "count": np.full_like(indices, count),
                }
            )

    # Decimal sums are exact, so the result does not depend on task completion order.
    mean = F.sum(F.col("total").cast("decimal(38, 15)")).cast("double") / F.sum("count")
    partial_sums = shards.mapInArrow(
        map_partition, "place long, total double, count long"
    )
    return (
        partial_sums.groupBy("place")
        .agg(mean.alias("mean"))
        .toArrow()
        .sort_by("place")["mean"]
        .to_numpy()
    )


def _feature_moments(bags: Ragged, _: np.ndarray) -> tuple[np.ndarray, int]:
    moments = [
        values.mean(axis=0, dtype=np.float64)
        for values in (bags.values, np.square(bags.values))
    ]
    return np.concatenate(moments), len(bags.values)


def _train_on_shard(
    model: AttentionModel, steps: int, number: int, bags: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, int]:
    return model.trained(bags, labels, steps, number, NUM_EPOCHS).weights.flat(), len(
        bags
    )
