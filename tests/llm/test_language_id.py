import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_long_text, table
from tests.support import frame, records, to_sorted_tuples
from venuedex.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from venuedex.llm.queries import document_languages, read_table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_language_model(read_table(spark, corpus, "documents"))


def test_held_out_accuracy_and_rejection_rate(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in table(data_dir, "documents")}
    predictions_df = document_languages(spark, data_dir)
    held_out = records(predictions_df.filter("held_out"))
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) >= 0.98
    )
    assert np.mean([row["rejected"] for row in held_out]) <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    relabel_expr = "IF(crc32(string(doc_id)) % 4 = 2, 'leak', lang) AS lang"
    docs = read_table(spark, corpus, "documents").selectExpr(
        "doc_id", "text", relabel_expr
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    relabelled_df, original_df = (
        document_languages(spark, data_dir).drop("score")
        for data_dir in (str(tmp_path), corpus)
    )
    assert to_sorted_tuples(relabelled_df) == to_sorted_tuples(original_df)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Это совсем другой язык",
        "これは別の言語です",
    ]
    rows = records(
        identify_language(
            documents(spark, [(None, text) for text in texts], "score"), model
        )
    )
    assert len(rows) == len(texts) and all(0 <= row["score"] <= 1 for row in rows)
    undetermined = {
        (row["text"], row["score"], row["rejected"])
        for row in rows
        if row["lang_pred"] == "und"
    }
    assert undetermined == {
        (text, 0, True) for text in texts if not any(map(str.isalpha, text or ""))
    }
    assert all(row["rejected"] for row in rows if row["text"] in texts[-2:])


def test_prediction_uses_full_text(spark, corpus, model):
    sample = table(corpus, "documents")
    text_by_lang = {
        lang: " ".join(row["text"] for row in sample if row["lang"] == lang)
        for lang in ("en", "de")
    }
    docs = documents(
        spark, [(1, text_by_lang["en"][:100_000] + text_by_lang["de"] * 20)]
    )
    assert identify_language(docs, model).first().lang_pred == "de"


@pytest.mark.parametrize("languages", [3, 20])
def test_logits_match_reference_implementation(languages):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(1 << 17, 16))
    weights = rng.normal(size=(16, languages + 1))
    texts = [
        "",
        "É, é!",
        "x" * 32_745,
        "across the border",
        "漢字 12 かな",
        generate_long_text(1, 20_000),
        "a",
    ]
    expected = []
    for text in texts:
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        subwords = [
            normalized[start : start + size].ljust(size, b"\xff")
            for start in range(len(normalized))
            for size in (2, 3, 5)
        ]
        buckets = [
            int.from_bytes(subword + b"\x01", "little") * 0x9E3779B97F4A7C15 % 2**64
            >> 47
            for subword in subwords
        ]
        expected.append(embeddings[buckets].mean(axis=0) @ weights)
    model = LanguageModel(tuple(map(str, range(languages))), embeddings, weights)
    np.testing.assert_allclose(model.logits(pa.array(texts)), expected, atol=1e-9)


def test_tie_resolves_to_first_language(spark):
    uniform_model = LanguageModel(
        ("de", "en"), np.ones((1 << 17, 16)), np.ones((16, 3))
    )
    assert (
        identify_language(documents(spark, [(1, "words")]), uniform_model)
        .first()
        .lang_pred
        == "de"
    )


def test_trains_on_mostly_numeric_texts(spark):
    sentences = {
        "en": "The weather was mild throughout the year.",
        "de": "Zwischen Januar und März schneit es häufig.",
    }
    rows = [
        (n, f"{f'{n} ' * 9000}{sentences[lang]}{' 7' * 9000}", lang)
        for n, lang in enumerate(["en", "de"] * 6)
    ]
    docs = frame(spark, LABELLED_SCHEMA, rows)
    predictions_df = identify_language(docs, train_language_model(docs)).select(
        "doc_id", "lang_pred", "rejected"
    )
    assert to_sorted_tuples(predictions_df) == [
        (doc_id, lang, False) for doc_id, _, lang in rows
    ]


def test_more_languages_than_embedding_dimensions(spark):
    rows = [
        (doc_id, f"{letter * 3} {letter * 5}", letter)
        for doc_id, letter in enumerate("abcdefghijklmnopqrst")
    ]
    docs = frame(spark, LABELLED_SCHEMA, rows)
    assert (
        identify_language(docs, train_language_model(docs, min_spans=1000))
        .filter("lang != lang_pred")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(1, "words", None), (2, None, "xx"), (3, "123", "yy")],
            [("und", 0, True)] * 3,
        ),
        ([(None, "words", "xx"), (None, "words", "xx")], [("xx", 1, False)] * 2),
    ],
)
def test_empty_or_minimal_training_data(spark, rows, expected):
    docs = frame(spark, LABELLED_SCHEMA, rows)
    predictions_df = identify_language(docs, train_language_model(docs)).selectExpr(
        "lang_pred", "round(score, 1)", "rejected"
    )
    assert to_sorted_tuples(predictions_df) == expected
