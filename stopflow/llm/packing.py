"""Hierarchical multi-length packing of documents into training sequences.

Follows Yao et al., "Hierarchical Balance Packing" (2025). Each document is routed to the shortest context window
it fits in, so short texts avoid the cost of long-context attention. Tiers are packed longest first, remaining space
is filled from shorter tiers, and sequences with similar attention cost are grouped into training steps.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopflow.llm.arrays import Ragged
from stopflow.llm.documents import select_docs_with_id, use_small_batches
from stopflow.llm.tokens import BATCH_BYTES, BytePairEncoder

INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_id",
)
PIECES_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in INTEGER_COLUMNS], ("token_ids", pa.binary())]
)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    windows: Sequence[int] = (512, 1024, 2048),
    sequences_per_step: int = 8,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenise documents, append `eos_id` and pack them into sequences, returning one row per document piece.

    A piece covers `length` of the document's `doc_tokens` tokens from `start`, stored in `token_ids` as little-endian
    32-bit integers. It is placed at `offset` in sequence `sequence_id`, which has a capacity of `window` tokens and
    belongs to training step `step_id`. All sequences in a step share a window. Every token is in exactly one piece.

    Each partition is packed as a stream, about `pool_tokens` at a time, without a shuffle. Only the final sequences
    and steps of a partition can be incomplete. The layout therefore depends on the partitioning; the token ids do not.

    A null or empty text produces only `eos_id`, and a text longer than the largest window is split. Pieces of equal
    length are placed in LIFO order. Duplicate rows are each packed; rows with a null `doc_id` are dropped. Other
    columns are ignored, and empty input gives empty output.
    """
    if min(*windows, sequences_per_step, pool_tokens) < 1:
        raise ValueError("windows, steps and pools must have positive sizes")
    use_small_batches(docs_df.sparkSession)
    encoder = BytePairEncoder(tokenizer_path)
    tiers = sorted(set(windows))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, batcher = _PiecePool(tiers), None
        for batch in filter(len, batches):
            batcher = batcher or _StepBatcher(
                batch["partition"][0].as_py(), sequences_per_step
            )
            for rows, texts in Ragged.from_bytes(batch["text"]).slices(BATCH_BYTES):
                ids = encoder.encode(texts)
                ids_with_eos = Ragged.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], eos_id).astype("<u4"),
                    ids.lengths + 1,
                )
                for row, doc_id in enumerate(batch["doc_id"][rows].to_pylist()):
                    pool.route(doc_id, ids_with_eos[row])
                if pool.tokens >= pool_tokens:
                    yield batcher.lay_out(pool.full_sequences())
        if batcher:
            yield batcher.lay_out(
                [*pool.full_sequences(), *pool.last_sequence()], last=True
            )

    input_df = select_docs_with_id(docs_df).withColumns(
        {"text": F.make_valid_utf8("text"), "partition": F.spark_partition_id()}
    )
    return input_df.mapInArrow(pack_partition, from_arrow_schema(PIECES_SCHEMA))


class _Piece(NamedTuple):
    doc_id: int
    all_ids: np.ndarray
    start: int
    length: int


class _Sequence(NamedTuple):
    window: int
    pieces: list[_Piece]

    def attention_cost(self) -> int:
        """Return the sum of squared piece lengths, since tokens attend only within their piece."""
        return sum(piece.length**2 for piece in self.pieces)


class _PiecePool:
    """Buffers unpacked pieces by length. A window's tier covers the lengths above the next smaller window."""

    def __init__(self, windows: list[int]):
        self.tokens = 0
        self._windows = windows
        self._lengths: list[int] = []
        self._pieces: dict[int, list[_Piece]] = {}

    def route(self, doc_id: int, token_ids: np.ndarray) -> None:
        max_window = self._windows[-1]
        for start in range(0, len(token_ids), max_window):
            self._put(
                _Piece(
                    doc_id, token_ids, start, min(max_window, len(token_ids) - start)
                )
            )

    def full_sequences(self) -> Iterator[_Sequence]:
        """Yield full sequences, longest tier first, until too few tokens remain to fill the current window."""
        while self._lengths and self.tokens >= (
            window := self._window_for(self._lengths[-1])
        ):
            yield _Sequence(window, self._fill(window))

    def last_sequence(self) -> Iterator[_Sequence]:
        if self.tokens:
            yield _Sequence(self._window_for(self.tokens), self._fill(self.tokens))

    def _window_for(self, length: int) -> int:
        return self._windows[bisect_left(self._windows, length)]

    def _fill(self, capacity: int) -> list[_Piece]:
        """Greedily take the longest piece that fits (best fit), splitting the shortest piece only if none fits."""
        pieces = []
        while capacity:
            piece = self._take(max(bisect_right(self._lengths, capacity) - 1, 0))
            if piece.length > capacity:
                self._put(
                    piece._replace(
                        start=piece.start + capacity, length=piece.length - capacity
                    )
                )
                piece = piece._replace(length=capacity)
            pieces.append(piece)
            capacity -= piece.length
        return pieces

    def _put(self, piece: _Piece) -> None:
        if piece.length not in self._pieces:
            insort(self._lengths, piece.length)
        self._pieces.setdefault(piece.length, []).append(piece)
        self.tokens += piece.length

    def _take(self, length_index: int) -> _Piece:
        bucket = self._pieces[self._lengths[length_index]]
        piece = bucket.pop()
        if not bucket:
            del self._pieces[self._lengths.pop(length_index)]
        self.tokens -= piece.length
        return piece


class _StepBatcher:
    """Groups one partition's sequences into steps. Sequence and step ids hold the partition id in their upper bits."""

    def __init__(self, partition: int, size: int):
        self._size = size
        self._sequence_ids = count(partition << 32)
        self._step_ids = count(partition << 32)
        self._waiting: list[_Sequence] = []

    def lay_out(
        self, sequences: Iterable[_Sequence], last: bool = False
    ) -> pa.RecordBatch:
        """Batch sequences of similar attention cost into steps, since the most expensive one sets a step's runtime.

        Sequences that do not fill a step are buffered for the next call, unless `last` is set.
        """
        by_cost = sorted(
            [*self._waiting, *sequences],
            key=lambda seq: (seq.window, seq.attention_cost()),
        )
        rows, self._waiting = [], []
        for _, tier in groupby(by_cost, key=lambda seq: seq.window):
            while step := list(islice(tier, self._size)):
                if last or len(step) == self._size:
                    rows += self._rows(step)
                else:
                    self._waiting += step
        return pa.record_batch(
            [[row[column] for row in rows] for column in range(len(PIECES_SCHEMA))],
            schema=PIECES_SCHEMA,
        )

    def _rows(self, step: list[_Sequence]) -> Iterator[tuple]:
        step_id = next(self._step_ids)
        for window, pieces in step:
            sequence_id, offset = next(self._sequence_ids), 0
            for doc_id, ids, start, length in pieces:
                token_ids = ids[start : start + length].tobytes()
                yield doc_id, start, length, len(
                    ids
                ), sequence_id, offset, window, step_id, token_ids
                offset += length
