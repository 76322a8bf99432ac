"""Join strategies for skewed keys."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuedex.functions.sql import let
from venuedex.operators.columns import assign, aggregate_by
from venuedex.session import get_shuffle_partitions
from venuedex.sources.scratch import checkpoint

BROADCAST_BYTES = 16 << 20
# Maximum number of rows in a Bloom filter. Each row holds the words for one ``key_bucket``.
FILTER_BLOCKS = 1 << 14

_SALTS_PER_PARTITION = 4
# Maximum number of 64-bit words in a Bloom filter, enough to stay selective up to about 50 million keys.
_FILTER_WORDS = 1 << 22
# Keys per word until that limit is reached, which gives a false positive rate below 1%.
_KEYS_PER_WORD = 4


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    extend: Callable[[DataFrame], DataFrame] = lambda groups: groups,
    how: str = "left",
    **aggregates: str,
) -> DataFrame:
    """Add per-group values to every row, as a salted alternative to a window aggregate or lookup join.

    Each group is reduced to one row of ``aggregates``, which ``extend`` may filter or join to other tables.
    Rows are salted by the ``spread_by`` columns, and a group's values are replicated only to the salts that
    occur in it. Hot keys are thus distributed across all tasks at no extra cost for small groups. Rows with
    a null key match no group. ``rows`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    salted = _with_salt(rows, spread_by)
    groups = extend(
        aggregate_by(salted, keys, _salt="collect_set(_salt)", **aggregates)
    )
    return salted.join(
        assign(groups, _salt="explode(_salt)"), [*keys, "_salt"], how
    ).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not the case for a lookup
    just aggregated by the join key. Adding the key's hash to the join keys forces a separate shuffle.
    The join keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join to a lookup table with unique keys, salting to spread hot keys. ``rows`` should be cheap to read twice."""
    keys = list(keys)
    return with_group_aggregates(
        rows,
        keys,
        spread_by=spread_by,
        extend=lambda groups: groups.join(lookup, keys),
        how=how,
    )


def join_dimension(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join to a typically small dimension table: broadcast it if its measured size allows, else use a salted join."""
    lookup = checkpoint(lookup)
    if (
        lookup.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    ) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how, spread_by=spread_by)


def join_replicated(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    outline: DataFrame,
    rows_per_task: int,
) -> DataFrame:
    """Join like ``join_salted``, but read ``rows`` only once, for inputs that are expensive to compute.

    ``outline`` must be cheap to read and hold the join keys and ``spread_by`` columns for a superset of ``rows``. Each
    lookup row is replicated only to the salts its key has in ``outline``. Neither the lookup nor its replicas are
    broadcast: Spark would estimate their size from the compressed files and ignore the replication. For a large
    ``outline``, the join gets one task per ``rows_per_task`` of its rows, regardless of the session's shuffle partition
    count or how well the data compresses.
    """
    salts = aggregate_by(
        _with_salt(outline, spread_by), keys, _salt="collect_set(_salt)"
    )
    replicated_lookup = assign(
        salts.join(lookup.hint("merge"), list(keys)), _salt="explode(_salt)"
    )
    spark = rows.sparkSession
    salted = _with_salt(rows, spread_by)
    num_partitions = ceil(outline.count() / rows_per_task)
    # Up to one task per core, AQE preserves enough parallelism without an explicit repartition.
    if num_partitions > min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        salted = salted.repartition(num_partitions, *keys, "_salt")
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], *, invert: bool = False
) -> DataFrame:
    """Keep all rows whose key is in ``wanted``, plus all rows of a few false positive keys, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter (see ``build_bloom_filter``). ``invert`` returns the exact complement.
    The keys must have the same types on both sides.
    """
    return apply_filter(rows, build_bloom_filter(wanted, keys), keys, invert=invert)


def build_bloom_filter(wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a blocked Bloom filter as a DataFrame of about two bytes per distinct key, up to a fixed maximum size.

    Broadcasting adds several words of overhead per row, so each row holds a whole block of words, sized for its keys.
    Keys are inserted in hash order, which fills the words sequentially.
    """
    block, key_hash = _bloom_block_and_hash(keys)
    width = f"int(least(ceil(size(_marks) / {_KEYS_PER_WORD}), {max(_FILTER_WORDS // FILTER_BLOCKS, 1)}))"
    word_index, mask = _bloom_word_and_mask("_next", "_width")

    def padded_words_expr(length: str) -> str:
        return f"concat(_built.done, array(_built.open), array_repeat(0L, {length} - size(_built.done) - 1))"

    words_expr = f"""aggregate(
        _marks,
        struct(CAST(array() AS array<bigint>) AS done, 0L AS open),
        (_built, _next) -> IF(
            {word_index} = size(_built.done),
            struct(_built.done AS done, _built.open | {mask} AS open),
            struct({padded_words_expr(word_index)} AS done, {mask} AS open)),
        _built -> {padded_words_expr("_width")})"""
    block_words_expr = let(
        "_marks", "sort_array(collect_set(_mark))", let("_width", width, words_expr)
    )
    return aggregate_by(
        wanted.selectExpr(f"{block} AS _block", f"{key_hash} AS _mark"),
        ["_block"],
        _block_words=block_words_expr,
    )


def apply_filter(
    rows: DataFrame, bloom: DataFrame, keys: Sequence[str], *, invert: bool = False
) -> DataFrame:
    """Filter rows like ``prefilter``, using an existing Bloom filter from ``build_bloom_filter``."""
    block, key_hash = _bloom_block_and_hash(keys)
    word_index, mask = _bloom_word_and_mask(key_hash, "size(_block_words)")
    might_contain = F.expr(
        f"{block} = _block AND ({mask} & ~_block_words[{word_index}]) = 0"
    )
    return rows.join(
        F.broadcast(bloom), might_contain, "left_anti" if invert else "left_semi"
    )


def bloom_anti_join(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join using a Bloom filter to avoid shuffling most of the retained rows. Both inputs are read twice."""
    false_positives = prefilter(rows, excluded, keys).join(
        excluded.select(*keys), list(keys), "left_anti"
    )
    return prefilter(rows, excluded, keys, invert=True).unionByName(false_positives)


def key_bucket(keys: Sequence[str], num_buckets: int) -> str:
    """Build a SQL expression for a key's hash bucket. ``num_buckets`` must be a power of two.

    Keys that collide in ``prefilter`` share a bucket as long as ``num_buckets`` is at most ``FILTER_BLOCKS``.
    """
    return f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"


def filter_from_batch_min(
    existing: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Keep existing rows with ``column`` at or above the batch minimum, which Spark pushes down to skip older files."""
    return existing.filter(F.col(column) >= batch.selectExpr(f"min({column})").scalar())


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return assign(rows, _salt=f"pmod(hash({spread_by}), {num_salts})")


def _bloom_block_and_hash(keys: Sequence[str]) -> tuple[str, str]:
    """Build SQL expressions for a key's Bloom filter block and its 31-bit hash within that block."""
    return (
        key_bucket(keys, min(FILTER_BLOCKS, _FILTER_WORDS)),
        f"shiftrightunsigned(hash({', '.join(keys)}), 1)",
    )


def _bloom_word_and_mask(key_hash: str, width: str) -> tuple[str, str]:
    """Build SQL expressions for the word index (from the hash's upper 13 bits) and three-bit mask (lower 18)."""
    mask = " | ".join(
        f"shiftleft(1L, shiftright({key_hash}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    return f"shiftright(shiftright({key_hash}, 18) * {width}, 13)", f"({mask})"
