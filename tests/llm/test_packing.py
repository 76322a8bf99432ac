import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_overlapping_texts,
    table,
)
from tests.support import records, to_sorted_tuples
from venuedex.llm.packing import pack_documents
from venuedex.llm.queries import packed_sequences
from venuedex.llm.tokenizer import resolve_vocabulary_path


def group_rows(rows: list[dict], key: str, order: str) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]):
        groups[row[key]].append(row)
    return groups


def assert_contiguous(segments: list[dict], position_col: str) -> int:
    ends = np.cumsum([segment["length"] for segment in segments]).tolist()
    assert [segment[position_col] for segment in segments] == [0, *ends[:-1]]
    return ends[-1]


def assert_valid_packing(
    segments: list[dict], texts: dict[int, str | None]
) -> list[int]:
    """Assert that every token of every text is in exactly one segment, and return each sequence's padding length."""
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path()))
    segments_by_doc = group_rows(segments, "doc_id", "start")
    assert segments_by_doc.keys() == texts.keys()
    for doc_id, doc_segments in segments_by_doc.items():
        token_ids = np.array(
            [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert {segment["doc_tokens"] for segment in doc_segments} == {
            assert_contiguous(doc_segments, "start"),
            len(token_ids),
        }
        assert all(
            segment["ids_crc32"]
            == zlib.crc32(token_ids[segment["start"] :][: segment["length"]])
            for segment in doc_segments
        )
    return [
        sequence[0]["tier"] - assert_contiguous(sequence, "offset")
        for sequence in group_rows(segments, "sequence_id", "offset").values()
    ]


def test_query_pads_at_most_one_sequence(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in table(corpus, "documents")}
    *other_padding, max_padding = sorted(
        assert_valid_packing(records(packed_sequences(spark, corpus)), texts)
    )
    assert set(other_padding) == {0} and max_padding < 128


def test_packs_edge_case_and_long_texts_across_many_pools(small_batches):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_long_text(1, 50_000),
                *generate_overlapping_texts(1, 300, 50),
            ]
        )
    )
    docs = documents(small_batches, texts.items(), "tier", "length").repartition(3)
    segments_df = pack_documents(
        docs, tiers=(10, 100, 333), step_tokens=999, pool_bytes=20_000
    )
    padding = assert_valid_packing(
        records(segments_df.selectExpr("*", "crc32(token_ids) AS ids_crc32")), texts
    )
    assert 0 == min(padding) <= max(padding) < 10


def test_small_pools_preserve_all_tokens(spark):
    rng = random.Random(2)
    texts = {doc_id: " a" * int(rng.expovariate(1 / 12)) for doc_id in range(3000)}
    segments_df = pack_documents(
        documents(spark, texts.items()), tiers=(8, 16, 32), pool_bytes=300
    )
    assert (
        min(
            assert_valid_packing(
                records(segments_df.selectExpr("*", "crc32(token_ids) AS ids_crc32")),
                texts,
            )
        )
        == 0
    )


def test_short_documents_fill_long_sequences_before_forming_short_ones(spark):
    lengths = [13, 12, 4, 3, 4, 2, 2]
    docs = documents(
        spark, [(doc_id, " a" * (length - 1)) for doc_id, length in enumerate(lengths)]
    ).coalesce(1)
    sequences = group_rows(
        records(pack_documents(docs, tiers=(4, 16))), "sequence_id", "offset"
    ).values()
    layout = sorted(
        (sequence[0]["tier"], [segment["length"] for segment in sequence])
        for sequence in sequences
    )
    assert layout == [(4, [2, 2]), (4, [4]), (16, [12, 4]), (16, [13, 3])]


def test_steps_have_single_tier_equal_token_counts_and_balanced_cost(spark):
    rng = random.Random(1)
    rows = [(doc_id, " a" * int(rng.expovariate(1 / 15))) for doc_id in range(4000)]
    segments = records(
        pack_documents(
            documents(spark, rows).coalesce(1), tiers=(16, 32, 64), step_tokens=256
        )
    )
    steps = group_rows(segments, "step_id", "offset").values()
    assert all(len({segment["tier"] for segment in step}) == 1 for step in steps)
    assert (
        Counter(sum(segment["length"] for segment in step) for step in steps)[256]
        >= len(steps) - 3
    )
    sequences_by_step = (
        group_rows(step, "sequence_id", "offset").values() for step in steps
    )
    costs = [
        [sum(segment["length"] ** 2 for segment in sequence) for sequence in step]
        for step in sequences_by_step
    ]
    assert sum(map(sum, costs)) > 0.98 * sum(max(step) * len(step) for step in costs)


def test_partial_steps_carry_over_between_pools(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [(doc_id, " a" * int(rng.expovariate(1 / 15))) for doc_id in range(4000)]
    ).coalesce(1)
    segments = records(
        pack_documents(docs, tiers=(16, 32, 64), step_tokens=256, pool_bytes=10_000)
    )
    steps = [
        group_rows(step, "sequence_id", "offset").values()
        for step in group_rows(segments, "step_id", "offset").values()
    ]
    tiers_by_step = [[sequence[0]["tier"] for sequence in step] for step in steps]
    partial_step_tiers = [step[0] for step in tiers_by_step if sum(step) != 256]
    assert len(partial_step_tiers) == len(set(partial_step_tiers))


def test_packing_is_order_independent_and_keeps_duplicate_and_null_ids(spark):
    rows = [
        (None, "b c"),
        (None, "a"),
        (1, "same"),
        (1, "same"),
        (2, None),
        (3, "tie"),
        (4, "tie"),
    ]
    forward_df, reversed_df = (
        pack_documents(documents(spark, input_rows).coalesce(1))
        for input_rows in (rows, rows[::-1])
    )
    assert to_sorted_tuples(forward_df) == to_sorted_tuples(reversed_df)
    assert Counter(row["doc_id"] for row in records(forward_df)) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_empty_table(spark):
    assert to_sorted_tuples(pack_documents(documents(spark, []))) == []
