"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from venuedex.llm.pigeonhole import BITS, to_bit_matrix, find_spanning_edges
from venuedex.llm.tasks import Columns, passthrough_struct, with_text_columns
from venuedex.operators.columns import aggregate_by
from venuedex.operators.graphs import connected_components
from venuedex.operators.joins import prefilter, with_group_aggregates
from venuedex.operators.ranking import first_per_group
from venuedex.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint`` column of the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``shingle_words`` forms a single
    shingle. Null texts and texts with no words get fingerprint 0. An existing ``fingerprint`` column is replaced.
    """
    return with_text_columns(
        docs,
        "fingerprint bigint",
        partial(_compute_fingerprints, shingle_words=shingle_words),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search, and buckets larger than ``max_bucket`` are subdivided, so duplicate groups of any size are found in full.

    Null and empty texts share fingerprint 0 and so form a group. Duplicate rows are preserved and share a group. A row
    with a null id gets its group's ``component_id``, which is null only if all ids in the group are null. Other
    columns are ignored. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"Shingles need a word, and the distance must be from 0 to {BITS - 1}"
        )
    fingerprints = materialize(
        with_fingerprint(docs, shingle_words).select("doc_id", "fingerprint")
    )
    distinct = materialize(
        aggregate_by(fingerprints, ["fingerprint"], first_id="min(doc_id)")
    )
    components = connected_components(
        materialize(find_spanning_edges(distinct, max_distance, max_bucket))
    )
    linked = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    linked = with_group_aggregates(
        linked, ["component"], spread_by="fingerprint", least_id="min(first_id)"
    )
    grouped = with_group_aggregates(
        fingerprints,
        ["fingerprint"],
        spread_by="doc_id",
        extend=lambda groups: groups.join(
            linked.select("fingerprint", "least_id"), "fingerprint", "left"
        ),
        first_id="min(doc_id)",
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "coalesce(least_id, first_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``near_duplicate_groups``, preserving all columns.

    Rows with a null id are dropped. If several rows share a retained id, the one whose text sorts first is kept.
    Dropped and non-unique ids are prefiltered at scan time, so very little other text is shuffled.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    id_stats = aggregate_by(
        groups, ["doc_id"], uses="count(*)", survives="bool_or(doc_id = component_id)"
    )
    duplicate_ids = materialize(id_stats.filter("uses > 1 OR NOT survives"))
    rows = docs.select("doc_id", "text", passthrough_struct(docs, "text")).filter(
        "doc_id IS NOT NULL"
    )
    candidates = first_per_group(
        prefilter(rows, duplicate_ids, ["doc_id"]), ["doc_id"], "text"
    )
    retained_candidates = candidates.join(
        duplicate_ids.filter("NOT survives").hint("merge"), "doc_id", "left_anti"
    )
    deduplicated = prefilter(rows, duplicate_ids, ["doc_id"], invert=True).unionByName(
        retained_candidates
    )
    return deduplicated.select("others.*", "text").to(docs.schema)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    bit_counts = np.zeros((len(texts), BITS), np.int64)
    shingle_counts = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts[row] += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
            shingle_counts[row] += len(batch)
    return [np.packbits(2 * bit_counts > shingle_counts, bitorder="little").view("<i8")]
