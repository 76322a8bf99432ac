"""Text batches stored in a single UTF-8 byte buffer, for vectorized splitting, hashing and span removal."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from venuedex.llm.arrays import Spans, mix64, lengths_to_offsets, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 64


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass
class Texts:
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a batch from an Arrow string or binary array, treating nulls as empty texts."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def to_arrow(self, is_valid: np.ndarray | None = None) -> pa.LargeBinaryArray:
        validity = (
            None
            if is_valid is None
            else pa.py_buffer(np.packbits(is_valid, bitorder="little"))
        )
        buffers = [validity, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def translate(self, table: bytes) -> Texts:
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
        """Split each text into maximal runs of the bytes in a ``byte_class``."""
        in_word = self.translate(word_bytes).data.view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Texts:
        """Copy the given byte ranges, which may overlap, into a new batch."""
        return Texts(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack the first eight bytes of each range into an integer, zero-padding shorter ranges."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range."""
        lengths = np.broadcast_to(lengths, starts.shape)
        hashes = mix64(mix64(lengths) ^ self.packed(starts, lengths))
        is_long = lengths > _MAX_VECTORIZED_HASH_BYTES
        pending = np.flatnonzero((lengths > 8) & ~is_long)
        for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.packed(starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in np.flatnonzero(is_long):
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[starts[index] : starts[index] + lengths[index]]
            )
        return hashes

    def without(self, spans: Spans) -> Texts:
        """Return the texts with the given byte spans removed. The spans must already be merged."""
        boundaries = np.concatenate(
            [[0], np.column_stack([spans.start, spans.end]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return Texts(
            self.data[keep_mask],
            lengths_to_offsets(self.lengths - spans.covered(len(self))),
        )


@dataclass
class Words:
    """The byte ranges of words or tokens, grouped by text using ``offsets``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends - self.starts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the array of distinct words."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_gaps = Texts(self.texts.data, boundaries).to_arrow()
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary
