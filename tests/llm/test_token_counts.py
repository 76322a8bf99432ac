import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_overlapping_texts,
    table,
)
from tests.support import records, to_sorted_tuples
from venuedex.llm.queries import document_token_counts
from venuedex.llm.texts import Texts
from venuedex.llm.token_counts import TokenCountTable, count_tokens
from venuedex.llm.tokenizer import (
    ID_TYPE,
    make_encoder_factory,
    resolve_vocabulary_path,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\x1c\x85\xa0\u2028'sa1!é漢",
        "  ",
        "'ll",
        "'re",
        "<|endoftext|>",
        "\U00011f04",
    ]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=12).map(
        "".join
    ),
    max_size=5,
)


def load_reference_encoder(name: str):
    path = resolve_vocabulary_path().with_name(name)
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders():
    return make_encoder_factory(None, cache_entries=16)(), load_reference_encoder(
        "byte_bpe_50k.json"
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(TEXTS)
def test_pre_tokenization_preserves_token_ids(encoders, texts):
    encoder, reference_encode = encoders
    encoded_texts = (
        encoder.encode(Texts.of(pa.array(texts, pa.string()))).to_arrow().to_pylist()
    )
    assert [
        np.frombuffer(id_bytes, ID_TYPE).tolist() for id_bytes in encoded_texts
    ] == list(map(reference_encode, texts))


def test_token_count_table_matches_only_exact_keys():
    known_keys = [
        b"a",
        b"a\0",
        b"12345678",
        b"123456789012345",
        *(b"key %d" % i for i in range(500)),
    ]
    unknown_keys = [
        b"a\0\0",
        b"1234567",
        b"1234567890123456",
        b"123456789012345" * 20,
        b"key 500",
    ]
    token_counts = np.arange(len(known_keys)) % 15 + 1
    actual = TokenCountTable(pa.array(known_keys), token_counts).look_up(
        pa.array(known_keys + unknown_keys)
    )
    assert actual.tolist() == [*token_counts, *[0] * len(unknown_keys)]


def test_query_matches_reference_tokenizer(spark, corpus):
    reference_encode = load_reference_encoder("byte_bpe_50k.json")
    texts = {row["doc_id"]: row["text"] or "" for row in table(corpus, "documents")}
    expected_counts = sorted(
        (doc_id, len(text.encode()), len(reference_encode(text)))
        for doc_id, text in texts.items()
    )
    assert to_sorted_tuples(document_token_counts(spark, corpus)) == [
        (*row, row[2] > 1024) for row in expected_counts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_rows_across_many_partitions_with_small_lookup_table(
    small_batches, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        *generate_overlapping_texts(1, 50, 100),
    ]
    reference_encode = load_reference_encoder(name)
    docs = documents(
        small_batches, [(None, text) for text in texts], "n_tokens"
    ).repartition(18)
    rows = records(
        count_tokens(
            docs, str(resolve_vocabulary_path().with_name(name)), table_entries=20
        )
    )
    assert len(rows) == len(texts)
    assert [row["n_tokens"] for row in rows] == [
        len(reference_encode(row["text"] or "")) for row in rows
    ]


def test_very_long_text(spark):
    text = generate_long_text(1)
    assert count_tokens(documents(spark, [(1, text)])).first().n_tokens == len(
        load_reference_encoder("byte_bpe_50k.json")(text)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text(spark, rows):
    assert to_sorted_tuples(
        count_tokens(documents(spark, rows)).select("n_tokens")
    ) == [(0,)] * len(rows)
