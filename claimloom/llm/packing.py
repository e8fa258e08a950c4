"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset subset-sum over the other lengths
then finds the multiset that leaves the least free space (Gupta and Ho, 1999; Fleszar and Hindi,
2002). Each partition is packed independently, so no shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from claimloom.llm.core.arrays import lengths_to_offsets, lengths_to_parent_indices
from claimloom.llm.core.batches import Batches, Columns, map_batches, iter_text_chunks
from claimloom.llm.core.documents import sanitize_text
from claimloom.llm.core.texts import binary_array
from claimloom.llm.core.tokens import (
    ENCODE_BYTES,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A span of ``length`` tokens in a document, beginning at offset ``start``."""

    document: int
    start: int
    length: int


class _DocumentPool(NamedTuple):
    """Documents that are packed together: their ids, token counts and concatenated tokens."""

    doc_ids: pa.Array
    sizes: np.ndarray
    tokens: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: int = 16,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents, returning one row per piece with its ``sequence_id`` and ``offset``.

    Each document is encoded with the ``tokenizer`` file and terminated with ``end_id``, which counts
    towards ``doc_tokens``, so an empty text has one token. Duplicate rows are packed separately.
    ``ids`` holds the piece's token ids as unsigned little-endian 32-bit integers. Sequence ids are
    unique but not consecutive.

    Documents are packed in pools of about ``pool_tokens`` tokens; see ``plan_sequences``. Only the
    last sequence of a pool can need more than ``max_padding`` padding tokens.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_pools(
            batches, encoder_for(tokenizer_bc.value), end_id, pool_tokens
        ):
            plan = list(plan_sequences(pool.sizes.tolist(), capacity, max_padding))
            for start in range(0, len(plan), _SEQUENCES_PER_BATCH):
                yield _build_piece_rows(
                    plan[start : start + _SEQUENCES_PER_BATCH], next_id + start, pool
                )
            next_id += len(plan)

    # Sort within partitions so that packing is deterministic across task retries.
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to capacity and the piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_sequences(
    sizes: Sequence[int], capacity: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Assign documents of the given sizes to sequences, splitting as few as possible.

    A long document fills whole sequences, and its remainder is packed like a short document. The
    longest pending piece is split to fill a gap only if the best fit exceeds ``max_padding``.
    """
    pending = _PendingPieces()
    for doc_index, size in enumerate(sizes):
        tail_start = size - size % capacity
        yield from (
            [Piece(doc_index, start, capacity)]
            for start in range(0, tail_start, capacity)
        )
        if tail_start < size:
            pending.add(Piece(doc_index, tail_start, size - tail_start))
    while pending.lengths:
        sequence = [pending.take(pending.lengths[-1])]
        slack = capacity - sequence[0].length
        for length, count in solve_subset_sum(pending.stock(slack), slack).items():
            sequence += [pending.take(length) for _ in range(count)]
            slack -= length * count
        if slack > max_padding and pending.lengths:
            doc_index, start, length = pending.take(pending.lengths[-1])
            sequence.append(Piece(doc_index, start, slack))
            pending.add(Piece(doc_index, start + slack, length - slack))
        yield sequence


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many of each ``(length, count)`` to use for the largest total within ``capacity``.

    Bit ``n`` of ``reachable`` is set if a subset sums to ``n``. Earlier lengths are preferred.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        remaining = min(count, capacity // length)
        step = 1
        while remaining:
            step = min(step, remaining)
            reachable |= reachable << step * length & mask
            remaining, step = remaining - step, 2 * step
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] = selected.get(length, 0) + 1
    return selected


class _PendingPieces:
    """Pieces that have not been packed yet, indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if not self._pieces.setdefault(piece.length, []):
            insort(self.lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def take(self, length: int) -> Piece:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._pieces[length].pop()

    def stock(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield ``(length, count)`` up to ``max_length``, longest first to conserve short pieces."""
        for length in reversed(self.lengths[: bisect_right(self.lengths, max_length)]):
            yield length, len(self._pieces[length])


def _iter_pools(
    batches: Batches, encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[_DocumentPool]:
    def flush_buffer() -> _DocumentPool:
        doc_ids, sizes, tokens = zip(*buffer)
        buffer.clear()
        return _DocumentPool(
            pa.concat_arrays(doc_ids), np.concatenate(sizes), np.concatenate(tokens)
        )

    buffer: list[_DocumentPool] = []
    for chunk in iter_text_chunks(batches, min(ENCODE_BYTES, pool_tokens)):
        tokens, offsets = encoder.encode(chunk["text"], end_id)
        buffer.append(_DocumentPool(chunk["doc_id"], np.diff(offsets), tokens))
        if sum(len(part.tokens) for part in buffer) >= pool_tokens:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _build_piece_rows(
    plan: list[list[Piece]], first_id: int, pool: _DocumentPool
) -> Columns:
    doc_indices, starts, lengths = np.array(
        [piece for pieces in plan for piece in pieces]
    ).T
    counts = np.array([len(pieces) for pieces in plan])
    offsets = lengths_to_offsets(lengths)
    spans = zip(
        (lengths_to_offsets(pool.sizes)[doc_indices] + starts).tolist(),
        lengths.tolist(),
    )
    packed = np.concatenate(
        [pool.tokens[start : start + length] for start, length in spans]
    )
    return (
        pool.doc_ids.take(doc_indices),
        starts,
        lengths,
        pool.sizes[doc_indices],
        first_id + lengths_to_parent_indices(counts),
        offsets[:-1] - np.repeat(offsets[lengths_to_offsets(counts)[:-1]], counts),
        binary_array(packed.astype("<u4", copy=False), offsets),
    )
