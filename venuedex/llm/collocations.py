"""Mine collocations (words that co-occur more often than chance) using only joins (SETM; Houtsma and Swami, 1995).

For each phrase length, a relation lists the ``piece`` (text segment) and ``position`` of every occurrence of a frequent
phrase, and is stored sorted by those columns. A sort-merge self-join on adjacent positions generates candidates that
are one word longer. These are grouped and counted, and the occurrences of the frequent groups form the next relation.

Each phrase has a numeric ID. A longer phrase is keyed by the IDs of its ``head`` (all but the last word) and ``tail``
(all but the first word), so the relations store no text and hash collisions cannot affect the result.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuedex.functions.sql import literal
from venuedex.llm.tasks import choose_partition_count
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import BROADCAST_BYTES, join_salted, prefilter
from venuedex.operators.ranking import top_n_per_group
from venuedex.sources.files import TemporaryFolder
from venuedex.sources.scratch import materialize, get_checkpoint_dir

SCORE_SCALE = 1000

_LANG_EXPR = "coalesce(lang, 'und') AS lang"
_OCCURRENCES_PER_BUCKET = 1_500_000
# The shard is a hash of the document and the bucketing key, so all occurrences in a segment land in the same file.
_POSITION_KEY = ["shard", "piece", "position"]
# Per-entry overhead of a broadcast hash table, excluding the key.
_ENTRY_BYTES = 48
# Let Spark sort-merge join the buckets as stored, even though they are bucketed by only one of the join keys.
_COLOCATED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
}


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    absorb_percent: int = 100,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find and score each ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    A-Z are lowercased. Text is split into segments on line breaks and ``.,;:!?``, then into words on spaces and tabs.
    Phrases never cross a segment boundary. ``a`` is the phrase's occurrence count, including overlaps, and ``n`` is the
    total word count of its language. Splitting the phrase in two gives parts that occur ``l`` and ``r`` times and a
    ``score`` of ``1000 a n / (l r)``, floored using exact arithmetic. The lowest-scoring split is used, and the first
    one on a tie. A phrase is dropped if a longer phrase containing it has at least ``absorb_percent`` percent of its
    occurrences.

    The texts are shuffled once into buckets, and the sort-merge joins are co-located. Occurrences are shuffled only for
    the rarest frequent phrases, and only if the frequent phrases together exceed ``broadcast_bytes``.

    Null text is treated as empty and a null ``lang`` as 'und'. Texts and segments may have any length. Duplicate rows
    are each counted. ``doc_id`` is used only for partitioning and may be null. Other columns are ignored. Empty input
    returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("A phrase needs at least one occurrence and two words")
    spark = docs.sparkSession
    words, totals = _count_words(docs, min_count)
    buckets = min(
        choose_partition_count(
            spark,
            totals.selectExpr("coalesce(sum(n), 0)").first()[0],
            _OCCURRENCES_PER_BUCKET,
        ),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    stats_dfs = [_add_word_stats(words, totals)]
    candidates = _word_occurrences(docs, buckets)
    frequent = words
    keys = ["lang", "word"]
    with _bucketed_relation_writer(spark, buckets) as write_relation:
        for _ in range(2, max_words + 1):
            heads, tails = write_relation(
                _semi_join_frequent_groups(
                    candidates, frequent, keys, buckets, broadcast_bytes
                )
            )
            candidates, keys = heads.join(tails.hint("merge"), _POSITION_KEY), [
                "head",
                "tail",
            ]
            frequent = _assign_phrase_ids(
                aggregate_by(candidates, keys, a="count(*)").filter(f"a >= {min_count}")
            )
            stats_dfs.append(_add_phrase_stats(frequent, stats_dfs[-1]))
            if frequent.isEmpty():
                break
    return _score_phrases(
        _drop_subsumed_phrases(reduce(DataFrame.union, stats_dfs[1:]), absorb_percent)
    )


def top_collocations(phrases: DataFrame, limit: int) -> DataFrame:
    """Return the top-scoring phrases per language with their ``rank``. Ties go to the higher count, then byte order."""
    ranked = top_n_per_group(
        phrases, ["lang"], "score DESC, a DESC, phrase", limit, "rank"
    )
    return ranked.selectExpr("lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)")


def _split_into_segments(docs: DataFrame, *columns: str) -> DataFrame:
    """Lowercase A-Z and explode each text into segments.

    ``lower`` is several times faster than ``translate``, but the two are only equivalent for ASCII text.
    """
    translate_expr = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    lower_expr = f"IF(octet_length(text) = length(text), lower(text), {translate_expr})"
    return docs.selectExpr(
        *columns,
        rf"explode(split(replace({lower_expr}, '\t', ' '), r'[.,;:!?\n-\r]')) AS text",
    )


def _count_words(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Return the frequent words and the total word count per language."""
    words = (
        _split_into_segments(docs, _LANG_EXPR)
        .selectExpr("lang", "explode(split(text, ' ')) AS word")
        .filter("word != ''")
    )
    counts = assign(
        aggregate_by(words, ["lang", "word"], a="count(*)"),
        word=f"IF(a >= {min_count}, word, NULL)",
    )
    counts = _assign_phrase_ids(aggregate_by(counts, ["lang", "word"], a="sum(a)"))
    return counts.filter("word IS NOT NULL"), aggregate_by(counts, ["lang"], n="sum(a)")


def _word_occurrences(docs: DataFrame, buckets: int) -> DataFrame:
    """Return one row per word occurrence. The sort keeps segment IDs deterministic across task retries."""
    sharded = docs.selectExpr(
        "hash(doc_id, text) AS shard", _LANG_EXPR, "text"
    ).repartition(buckets, "shard")
    segments = _split_into_segments(
        sharded.sortWithinPartitions("shard", "lang", "text"), "shard", "lang"
    )
    return assign(segments, piece="monotonically_increasing_id()").selectExpr(
        "shard",
        "piece",
        "lang",
        "posexplode(array_remove(split(text, ' '), '')) AS (position, word)",
    )


def _assign_phrase_ids(groups: DataFrame) -> DataFrame:
    return materialize(assign(groups, phrase="monotonically_increasing_id()"))


def _semi_join_frequent_groups(
    occurrences: DataFrame,
    frequent: DataFrame,
    keys: Sequence[str],
    buckets: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Semi-join occurrences to the frequent groups, replacing the join key with the group's phrase ID.

    The most frequent groups are broadcast, up to ``broadcast_bytes``. They cover most occurrences and every hot key,
    which keeps skew out of the shuffle join used for any remaining groups.
    """
    keys, banded = list(keys), assign(frequent, band="int(4 * log2(a))")
    size_expr = f"sum({_ENTRY_BYTES} + octet_length(concat_ws('', {', '.join(keys)})))"
    bands = sorted(
        aggregate_by(banded, ["band"], size=size_expr).collect(), reverse=True
    )
    overflow_bands = [
        row.band
        for row, total in zip(bands, accumulate(row.size for row in bands))
        if total > broadcast_bytes
    ]
    is_common = F.col("band") > max(overflow_bands, default=-1)
    common, rare = (
        banded.filter(condition).select(*keys, "phrase")
        for condition in (is_common, ~is_common)
    )
    matched = occurrences.join(F.broadcast(common), keys)
    if overflow_bands:
        unmatched = prefilter(
            occurrences.join(F.broadcast(common), keys, "left_anti"), rare, keys
        )
        matched = matched.unionByName(
            unmatched.join(rare.hint("merge"), keys).repartition(buckets, "shard")
        )
    return matched.select(*_POSITION_KEY, "phrase")


@contextmanager
def _bucketed_relation_writer(
    spark: SparkSession, buckets: int
) -> Iterator[Callable[[DataFrame], tuple[DataFrame, DataFrame]]]:
    """Yield a function that writes a bucketed, sorted relation to the checkpoint directory, replacing the previous one.

    The function returns two views of the occurrences: as ``head``, with ``position`` shifted by one, and as ``tail``.
    Both read the same files, which are sorted by either position, so joining them needs no shuffle or sort.
    """
    table_name = f"occurrences_{uuid.uuid4().hex}"
    temp_dirs = []

    def read_and_drop_table(*columns: str) -> DataFrame:
        df = spark.table(table_name).selectExpr("shard", "piece", *columns)
        spark.sql(f"DROP TABLE {table_name}")
        return df

    def write_relation(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        temp_dirs.append(TemporaryFolder(spark, get_checkpoint_dir(spark)))
        path = f"{temp_dirs[-1].path}/rows"
        df = assign(df, following="position + 1")
        writer = df.write.bucketBy(buckets, "shard").sortBy(*_POSITION_KEY)
        writer.saveAsTable(
            table_name, format="parquet", path=path, **_DELTA_ENCODING_OPTIONS
        )
        tails = read_and_drop_table("position", "phrase AS tail")
        bucket_spec = f"CLUSTERED BY (shard) SORTED BY (shard, piece, following) INTO {buckets} BUCKETS"
        schema_ddl = df.schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {literal(path)}"
        )
        if len(temp_dirs) > 1:
            temp_dirs.pop(0).remove()
        return read_and_drop_table("following AS position", "phrase AS head"), tails

    original_conf = {
        setting: spark.conf.get(setting) for setting in _COLOCATED_JOIN_CONF
    }
    try:
        for setting in _COLOCATED_JOIN_CONF.items():
            spark.conf.set(*setting)
        yield write_relation
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def _add_word_stats(words: DataFrame, totals: DataFrame) -> DataFrame:
    with_totals = join_salted(words, totals, ["lang"], spread_by="word")
    return materialize(
        with_totals.selectExpr(
            "phrase",
            "lang",
            "n",
            "array(word) AS words",
            "array(a) AS starts",
            "array(a) AS ends",
        )
    )


def _add_phrase_stats(frequent: DataFrame, prev_stats: DataFrame) -> DataFrame:
    """Add each phrase's ``words`` and the counts of its prefixes (``starts``) and suffixes (``ends``), shortest first."""
    heads = prev_stats.selectExpr("phrase AS head", "lang", "n", "words", "starts")
    tails = prev_stats.selectExpr(
        "phrase AS tail", "element_at(words, -1) AS last_word", "ends"
    )
    joined = join_salted(
        join_salted(frequent, heads, ["head"], spread_by="tail"),
        tails,
        ["tail"],
        spread_by="head",
    )
    extended = assign(
        joined,
        words="array_append(words, last_word)",
        starts="array_append(starts, a)",
        ends="array_append(ends, a)",
    )
    return materialize(extended.drop("last_word"))


def _drop_subsumed_phrases(phrases: DataFrame, absorb_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer one. Counts never rise with length, so checking one-word extensions suffices."""
    subphrases = phrases.selectExpr(
        "a",
        "size(words) - 1 AS length",
        "stack(2, head, element_at(starts, -2), tail, element_at(ends, -2)) AS (phrase, own)",
    )
    subsumed = subphrases.filter(f"100 * a >= {absorb_percent} * own")
    return assign(phrases, length="size(words)").join(
        subsumed, ["length", "phrase"], "left_anti"
    )


def _score_phrases(phrases: DataFrame) -> DataFrame:
    left = "element_at(starts, k)"
    right = "element_at(ends, size(words) - k)"
    score = f"CAST(a AS decimal(38)) * n * {SCORE_SCALE} div (CAST({left} AS decimal(38)) * {right})"
    splits = f"transform(sequence(1, size(words) - 1), k -> struct({score} AS score, k, {left} AS l, {right} AS r))"
    return assign(phrases, cut=f"array_min({splits})").selectExpr(
        "lang",
        "array_join(words, ' ') AS phrase",
        "a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    )
