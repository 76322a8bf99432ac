import random

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, keep_known_languages, run
from tests.llm.corpora import documents, generate_long_text, table
from tests.llm.test_packing import assert_valid_packing
from tests.support import arrow_table, records
from venuedex.llm.language_id import train_language_model
from venuedex.llm.queries import read_table
from venuedex.sources.scratch import materialize


def write_corpus(data_dir, docs, benchmark_items) -> str:
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, rejected string"
    pq.write_table(arrow_table(schema, docs), data_dir / "documents.parquet")
    pq.write_table(
        arrow_table("item_id bigint, text string", benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(
    spark, corpus, tmp_path
):
    """Run each stage on synthetic documents generated from the sample corpus vocabulary."""
    rng = random.Random(1)
    sample = table(corpus, "documents")
    words_by_lang = {
        lang: " ".join(row["text"] for row in sample if row["lang"] == lang).split()
        for lang in ("en", "de")
    }

    def generate_text(num_words: int, lang: str = "en") -> str:
        return " ".join(rng.choices(words_by_lang[lang], k=num_words))

    clean_rows = [
        {"doc_id": n, "text": generate_text(80, lang), "lang": lang}
        for n, lang in enumerate(["en", "de"] * 15)
    ]
    long_text = generate_text(20_000)
    passage = generate_text(40)
    question = generate_text(15)
    prefix = generate_text(50)
    suffix = generate_text(50)
    cases = {
        100: None,
        101: "1234 !!",
        102: "Это совсем другой язык",
        200: clean_rows[0]["text"],
        201: long_text,
        202: f"{long_text} the",
        300: f"{prefix} {passage}",
        301: f"{passage} {suffix}",
        302: passage,
        400: f"{generate_text(30)} {question}",
        401: f"{generate_text(900)} {question}",
    }
    rows = [
        *clean_rows,
        clean_rows[1],
        {"text": generate_text(40)},
        *({"doc_id": doc_id, "text": text} for doc_id, text in cases.items()),
    ]
    data_dir = write_corpus(tmp_path, rows, [(1, question)])

    docs, dropped_ids = read_table(spark, data_dir, "documents"), []
    for _, stage in STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        dropped_ids.append(
            {row["doc_id"] for row in records(input_docs)}
            - {row["doc_id"] for row in records(docs)}
        )
    assert dropped_ids == [{100, 101, 102}, {None, 200, 202}, {302}, {400}]

    expected = {row["doc_id"]: row["text"] for row in clean_rows} | {
        201: long_text,
        300: f"{prefix} ",
        301: suffix,
        401: cases[401],
    }
    assert sorted((row["doc_id"], row["text"]) for row in records(docs)) == sorted(
        expected.items()
    )
    assert docs.filter("doc_id = 301").first().n_chars == len(suffix)
    assert_valid_packing(records(run(spark, data_dir)), expected)


def test_empty_corpus(spark, tmp_path):
    assert records(run(spark, write_corpus(tmp_path, [], []))) == []


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [3, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("substring_dedup", [3, 3, 4, None]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, kept_ids
):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a row that is there twice")] * 2,
        (4, generate_long_text(1, 50_000)),
        (None, "No id"),
    ]
    docs = documents(
        spark,
        rows,
        "rejected",
        "fingerprint",
        "n_words",
        "n_removed",
        "contaminated",
        "token_ids",
    )
    docs = docs.selectExpr(
        "*", "'en' AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    output_rows = records(
        dict(STAGES)[name](spark, docs, write_corpus(tmp_path, [], [(1, "no ID")]))
    )
    assert (
        sorted((row["doc_id"] for row in output_rows if not row.get("start")), key=str)
        == kept_ids
    )
    assert name == "packing" or all(
        tuple(row) == DOCUMENT_COLUMNS and tuple(row.values())[:2] in rows
        for row in output_rows
    )


def test_unlabelled_corpus_requires_pretrained_model(spark, corpus):
    labelled_df = read_table(spark, corpus, "documents").filter("lang IS NOT NULL")
    unlabelled_df = labelled_df.selectExpr("* EXCEPT (lang)", "string(NULL) AS lang")
    with pytest.raises(ValueError, match="Label some"):
        keep_known_languages(spark, unlabelled_df, corpus)
    filtered_df = keep_known_languages(
        spark, unlabelled_df, corpus, train_language_model(labelled_df)
    )
    assert filtered_df.count() >= 0.97 * labelled_df.count()
