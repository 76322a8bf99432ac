"""A hash-bucketed Parquet layout whose lookup cost scales with the number of keys rather than the table size.

Rows are bucketed by key hash, and the bucket count doubles whenever the data size does. Each bucket is sorted by that
hash and written with small row groups and smaller pages. A lookup pushes its hashes down as a filter, so Spark's scan
skips the buckets, row groups and pages that contain none of them. The stored hash is rotated to make the bucket bits
the most significant, so the hash ranges of different buckets do not overlap.
"""

from collections.abc import Mapping, Sequence
from ctypes import c_int64
from itertools import batched

from pyspark.sql import DataFrame, DataFrameWriter

from venuedex.operators.joins import FILTER_BLOCKS, key_bucket, prefilter

BUCKET_BYTES = 32 << 20
# Lookups with more keys than this prune only buckets, not row groups or pages.
MAX_LISTED_KEYS = 2048
INDEX_COLUMNS = "key_hash bigint, key_bucket int"

# Avoid 64 KB of read-ahead per page and reading the gaps between pages. A cached client ignores the smaller buffer.
_POINT_READS = {
    "io.file.buffer.size": 1024,
    "fs.file.impl.disable.cache": True,
    "parquet.hadoop.vectored.io.enabled": False,
}
# Capped at the Bloom filter's block count, so that keys that collide in the filter share a bucket.
_MAX_BUCKETS = FILTER_BLOCKS
_MAX_PUSHED_LISTS = 64
_LAYOUT = {
    "parquet.page.row.count.limit": 64,
    "parquet.block.row.count.limit": 4096,
    "parquet.size.statistics.enabled": False,
    # Dictionary encoding would require reading the whole dictionary to decode a single page.
    "parquet.enable.dictionary": False,
}


def compute_bucket_count(size: int) -> int:
    """Return a power-of-two bucket count that fits ``size`` bytes at ``BUCKET_BYTES`` each, up to ``_MAX_BUCKETS``."""
    return min(1 << (size // BUCKET_BYTES).bit_length(), _MAX_BUCKETS)


def create_index_writer(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrameWriter:
    """Return a writer that buckets and sorts rows by key hash. AQE splits a hot key's bucket across tasks and files."""
    hash_expr = _key_hash(keys)
    bits = num_buckets.bit_length() - 1
    rotated = (
        f"shiftrightunsigned({hash_expr}, {bits}) | shiftleft({hash_expr}, {64 - bits})"
    )
    hashed = rows.selectExpr(
        "*", f"{rotated} AS key_hash", f"{key_bucket(keys, num_buckets)} AS key_bucket"
    )
    clustered = hashed.hint("rebalance", "key_bucket").sortWithinPartitions(
        "key_bucket", "key_hash"
    )
    return clustered.write.partitionBy("key_bucket").options(**_LAYOUT)


class KeyLookup:
    """A lookup of the keys in ``keys_df`` that can be reused across tables.

    Results may include a few false-positive keys. These are the same in every table, and all their rows are returned.
    Key hashes are collected only if ``for_index`` is set, since unindexed tables cannot use them for data skipping.
    """

    def __init__(
        self, keys_df: DataFrame, keys: Sequence[str], *, for_index: bool = True
    ) -> None:
        self._wanted = keys_df
        self._keys = keys
        self._hashes = None
        if for_index:
            hashes = (
                keys_df.selectExpr(_key_hash(keys)).distinct().take(MAX_LISTED_KEYS + 1)
            )
            self._hashes = (
                sorted(row[0] for row in hashes)
                if len(hashes) <= MAX_LISTED_KEYS
                else None
            )

    @property
    def read_options(self) -> Mapping:
        """The reader options to use when opening an index for this lookup."""
        return {} if self._hashes is None else _POINT_READS

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the lookup keys without shuffling them."""
        if self._hashes is None:
            return prefilter(rows, self._wanted, self._keys)
        return rows.filter(_build_in_predicate(_key_hash(self._keys), self._hashes))

    def skip(self, indexed: DataFrame, num_buckets: int) -> DataFrame:
        """Add pushdown filters on ``INDEX_COLUMNS`` so that the scan skips data that ``narrow`` would drop."""
        if self._hashes is None:
            bucket_ids = self._wanted.selectExpr(
                key_bucket(self._keys, num_buckets)
            ).distinct()
            return indexed.filter(
                _build_in_predicate(
                    "key_bucket",
                    (
                        [row[0] for row in bucket_ids.collect()]
                        if num_buckets > 1
                        else [0]
                    ),
                )
            )
        indexed = indexed.filter(
            _build_in_predicate(
                "key_bucket", sorted({value % num_buckets for value in self._hashes})
            )
        )
        # Parquet checks each value of a short IN list against a page's range, but only the min and max of a longer one.
        in_threshold = max(
            int(
                indexed.sparkSession.conf.get(
                    "spark.sql.parquet.pushdown.inFilterThreshold"
                )
            ),
            1,
        )
        rotated = (
            _rotate_right(value, num_buckets.bit_length() - 1) for value in self._hashes
        )
        predicates = [
            _build_in_predicate("key_hash", values)
            for values in batched(rotated, in_threshold)
        ]
        return (
            indexed.filter(" OR ".join(predicates))
            if 0 < len(predicates) <= _MAX_PUSHED_LISTS
            else indexed
        )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _rotate_right(value: int, bits: int) -> int:
    """Rotate a signed 64-bit integer right by ``bits``."""
    return c_int64(value % 2**64 >> bits | value << 64 - bits).value


def _build_in_predicate(expr: str, values: Sequence[int]) -> str:
    return f"{expr} IN ({', '.join(map(str, values))})" if values else "false"
