"""Fixtures for a small corpus with edge-case rows and a Spark session that splits small inputs into many batches."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS

_NAN = float("nan")
# Synthetic test data. Omitted columns are null.
_EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "embeddings": [
        {"vec_id": 10_000},
        {"vec_id": 10_100, "embedding": [_NAN] * 64},
        {"vec_id": 10_101, "embedding": [float("inf"), *[0.5] * 63]},
        {"vec_id": 10_102, "embedding": [None, *[0.5] * 63]},
        *({"vec_id": 10_200 + i, "embedding": [0.25] * 64} for i in range(15)),
    ],
    "benchmark": [
        {"item_id": 1000},
        {"item_id": 1001, "text": "?!"},
        {"item_id": 1002, "text": "TWO, words"},
    ],
    "pages": [
        {"page_id": 10_000},
        {"page_id": 10_001, "url": "example.net/fr/99999999999999999999999"},
    ],
    "labels": [{"doc_id": 10_000}],
    "conversations": [],
}
# Maps a table to an extra column whose name collides with a column on the other side of a join.
_CONFLICTING_COLUMN = {"labels": "url"}


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in _EDGE_CASE_ROWS.items():
        table = pq.read_table(data_root / f"sf0.001/{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        if name in _CONFLICTING_COLUMN:
            table = table.append_column(
                _CONFLICTING_COLUMN[name], pa.repeat("extra", len(table))
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
