"""Hierarchical packing of documents into training sequences of several context sizes."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuedex.llm.arrays import lengths_to_offsets
from venuedex.llm.tasks import Columns, WorkerCache, map_partitions, iter_text_chunks
from venuedex.llm.texts import Texts
from venuedex.llm.tokenizer import ID_TYPE, Encoder, make_encoder_factory

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier int, step_id bigint, token_ids binary"
)
# Sequence and step ids hold the partition id in the high bits and a per-partition counter in this many low bits.
_COUNTER_BITS = 33


class _Piece(NamedTuple):
    length: int
    document: int
    start: int

    def split(self, length: int) -> tuple[_Piece, _Piece]:
        remainder = _Piece(self.length - length, self.document, self.start + length)
        return _Piece(length, self.document, self.start), remainder


_Window = list[_Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    tiers: Sequence[int] = (128, 256, 512, 1024),
    end_id: int = 0,
    step_tokens: int = 8192,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and pack the token ids into sequences of the lengths in ``tiers``.

    Returns one row per document piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, the sequence's ``tier`` and ``step_id``,
    and the ``token_ids`` as little-endian 32-bit integers. Sequence and step ids are unique but not consecutive.

    Each task packs pools of ``pool_bytes`` of text, so no shuffle is needed. A document, or its remainder after full
    windows are split off, is assigned to the smallest tier it fits. Tiers are packed longest first using best-fit
    decreasing, and gaps are filled from the shorter tiers. At most one sequence per pool is not full. A step batches up
    to ``step_tokens`` tokens of one tier, using sequences of similar attention cost to balance load across devices.
    Steps can span pools, so only a task's last step in each tier may be incomplete.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple sequences. Every row is packed, even
    with a duplicate or null id. Other columns are ignored, and empty input returns no rows. Rows are sorted within
    each partition and ties are broken by that order, so task retries produce the same sequences.
    """
    if not tiers or min(tiers) < 1 or step_tokens < max(tiers):
        raise ValueError(
            "Tiers must be positive, and a step must hold a sequence of the longest"
        )
    rows = docs.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    ).sortWithinPartitions("doc_id", "text")
    pack_fn = partial(
        _pack_partition,
        encoder=WorkerCache(docs.sparkSession, make_encoder_factory(tokenizer_path)),
        tiers=sorted(set(tiers), reverse=True),
        end_id=end_id,
        step_tokens=step_tokens,
        pool_bytes=pool_bytes,
    )
    return map_partitions(
        rows.withColumn("partition", F.spark_partition_id()), _PIECES_SCHEMA, pack_fn
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: WorkerCache[Encoder],
    tiers: list[int],
    end_id: int,
    step_tokens: int,
    pool_bytes: int,
) -> Iterator[Columns]:
    """Pack each pool, alternating descending and ascending cost order so steps that span two pools stay balanced."""
    sequence_numbers, step_numbers = count(), count()
    steps_by_tier = {
        tier: _assign_step_numbers(step_numbers, step_tokens // tier) for tier in tiers
    }
    for pool_number, pool in enumerate(iter_text_chunks(batches, pool_bytes)):
        encoded = encoder.get().encode(Texts.of(pool["text"]))
        ids = np.insert(
            encoded.data.view(ID_TYPE), encoded.offsets[1:] // ID_TYPE.itemsize, end_id
        )
        doc_tokens = encoded.lengths // ID_TYPE.itemsize + 1

        placements = []
        for tier, windows in _pack_tiers(doc_tokens.tolist(), tiers):
            for window in sorted(
                windows, key=_window_cost, reverse=pool_number % 2 == 0
            ):
                sequence_number = next(sequence_numbers)
                step_number = next(steps_by_tier[tier])
                offset = 0
                for piece in window:
                    placements.append(
                        (*piece, sequence_number, offset, tier, step_number)
                    )
                    offset += piece.length
        yield _build_piece_columns(pool, ids, doc_tokens, np.array(placements))


def _assign_step_numbers(
    step_numbers: Iterator[int], sequences_per_step: int
) -> Iterator[int]:
    """Yield the step number for each sequence in a tier, starting a new step only when the current one is full."""
    for step_number in step_numbers:
        yield from repeat(step_number, sequences_per_step)


def _build_piece_columns(
    pool: pa.Table, ids: np.ndarray, doc_tokens: np.ndarray, placements: np.ndarray
) -> Columns:
    length, document, start, sequence, offset, tier, step = placements.T
    base_id = pool["partition"][0].as_py() << _COUNTER_BITS
    piece_starts = lengths_to_offsets(doc_tokens)[document] + start
    token_ids = [
        ids[begin:end].tobytes()
        for begin, end in zip(piece_starts, piece_starts + length, strict=True)
    ]
    doc_ids = pool["doc_id"].take(document)
    return (
        doc_ids,
        start,
        length,
        doc_tokens[document],
        base_id + sequence,
        offset,
        tier,
        base_id + step,
        token_ids,
    )


def _pack_tiers(
    lengths: list[int], tiers: list[int]
) -> Iterator[tuple[int, list[_Window]]]:
    """Yield each tier with its packed windows, longest tier first. Unplaced pieces are sorted shortest first.

    Pieces that cannot fill a window carry over to the next tier. In the shortest tier they form the only padded window.
    """
    unplaced = [_Piece(length, document, 0) for document, length in enumerate(lengths)]
    for tier, next_tier in pairwise([*tiers, 0]):
        unplaced = sorted(
            part for piece in unplaced for part in _split_to_fit(piece, tier)
        )
        split_index = bisect_left(unplaced, (next_tier + 1,))
        unplaced, tier_pieces = unplaced[:split_index], unplaced[split_index:]
        windows = _fill_gaps(_best_fit_decreasing(tier_pieces, tier), unplaced, tier)
        if next_tier and windows and _size(windows[-1]) < tier:
            unplaced += windows.pop()
        if unplaced and not next_tier:
            windows.append(unplaced)
        yield tier, windows


def _split_to_fit(piece: _Piece, tier: int) -> Iterator[_Piece]:
    while piece.length > tier:
        head, piece = piece.split(tier)
        yield head
    yield piece


def _best_fit_decreasing(pieces: list[_Piece], tier: int) -> list[_Window]:
    """Place each piece, longest first, in the window with the smallest remaining capacity that fits it."""
    windows: list[_Window] = []
    capacities: list[tuple[int, int]] = []
    for piece in reversed(pieces):
        position = bisect_left(capacities, (piece.length,))
        capacity, window_index = (
            capacities.pop(position)
            if position < len(capacities)
            else (tier, len(windows))
        )
        if window_index == len(windows):
            windows.append([])
        windows[window_index].append(piece)
        if capacity > piece.length:
            insort(capacities, (capacity - piece.length, window_index))
    return windows


def _fill_gaps(
    windows: list[_Window], unplaced: list[_Piece], tier: int
) -> list[_Window]:
    """Fill each window with the longest unplaced pieces that fit, then split a piece to close the remaining gap.

    When no unplaced pieces remain, the emptiest window is unpacked to fill the others. Only the last may have a gap.
    """
    for window in windows:
        _take_whole_pieces(window, unplaced, tier)
    pending = deque(sorted(windows, key=_size))
    filled = []
    while pending:
        window = pending.pop()
        while (gap := _take_whole_pieces(window, unplaced, tier)) and (
            unplaced or pending
        ):
            if unplaced:
                head, remainder = unplaced.pop(0).split(gap)
                window.append(head)
                insort(unplaced, remainder)
            else:
                unplaced += sorted(pending.popleft())
        filled.append(window)
    return filled


def _take_whole_pieces(window: _Window, unplaced: list[_Piece], tier: int) -> int:
    """Move the longest pieces that fit from ``unplaced`` to the window, and return the remaining gap."""
    gap = tier - _size(window)
    while num_candidates := bisect_left(unplaced, (gap + 1,)):
        window.append(unplaced.pop(num_candidates - 1))
        gap -= window[-1].length
    return gap


def _size(window: _Window) -> int:
    return sum(piece.length for piece in window)


def _window_cost(window: _Window) -> tuple[int, int]:
    """Return the window's token count and attention cost. Attention does not cross piece boundaries."""
    return _size(window), sum(piece.length**2 for piece in window)
