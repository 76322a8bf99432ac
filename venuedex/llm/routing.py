"""Multi-hop shuffle routing that keeps records batched when there are many sources and destinations.

If each source wrote one row per destination, most rows would hold a single value on a large corpus. Instead, values
are routed through intermediate buckets (*stops*), each of which repacks its input into one row per downstream bucket.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard


@dataclass(frozen=True)
class Route:
    """Shuffle keys that route values from sources to destinations, both zero-indexed, in the fewest hops.

    Each source or bucket writes to at most ``fan_out`` buckets. Each hop resolves one more digit of the destination
    and drops one digit of the source, so a bucket handles about as much data as a single source or destination.
    """

    sources: int
    destinations: int
    fan_out: int

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2")

    @property
    def hops(self) -> int:
        return next(
            hops for hops in count(1) if self.fan_out**hops >= self.destinations
        )

    def stops(self, hop: int, sender: int, destinations: np.ndarray) -> np.ndarray:
        """Return a hop's shuffle keys. The first hop's sender is the source; the last has one key per destination."""
        destinations_per_bucket = _root(self.destinations, self.hops) ** (
            self.hops - hop
        )
        sender_group = sender % self.sources // _root(self.sources, self.hops)
        return (
            destinations.astype(np.int64) // destinations_per_bucket * self.sources
            + sender_group
        )


def pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list of fixed-width records to a binary value. Bytes are transposed before compression, so a
    field that is constant within a list takes almost no space.
    """
    matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [
            compressor.compress(matrix[a:b].T.tobytes())
            for a, b in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack``, returning the concatenated records and the length of each list."""
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = [
        np.frombuffer(decompress(value), np.uint8).reshape(dtype.itemsize, -1)
        for value in values.to_pylist()
    ]
    matrix = np.hstack([np.empty((dtype.itemsize, 0), np.uint8), *blocks])
    return matrix.T.ravel().view(dtype), np.array(
        [block.shape[1] for block in blocks], np.int64
    )


def _root(number: int, degree: int) -> int:
    """Return the smallest non-negative integer ``root`` such that ``root**degree >= number``."""
    return bisect_left(range(number + 1), number, key=lambda root: root**degree)
