"""Tests for the CLI and for task code that must run on executors without this package installed."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from tests.llm.corpora import table
from tests.support import read_parquet_records
from venuedex.llm.__main__ import main
from venuedex.llm.tasks import iter_text_chunks, iter_group_batches
from venuedex.llm.texts import Texts
from venuedex.llm.tokenizer import make_encoder_factory


def test_cli_writes_query_output(spark, corpus, tmp_path):
    main(["chat_examples", "--data", corpus, "--out", str(tmp_path / "rows")], spark)
    written_ids = sorted(
        row["conv_id"] for row in read_parquet_records(tmp_path / "rows")
    )
    assert written_ids == sorted(
        {row["conv_id"] for row in table(corpus, "conversations")}
    )


def test_pickled_task_runs_without_package_installed():
    encoder_factory = make_encoder_factory(None)
    pickled_task = cloudpickle.dumps(
        lambda: encoder_factory().encode(Texts.of(pa.array(["two words"]))).lengths[0]
    )
    script = "import pickle, sys; sys.modules['venuedex'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task
        ).strip()
        == b"8"
    )


def test_text_chunks_are_bounded_and_preserve_all_rows():
    texts = ["a" * 30, None, "b" * 500, *["c" * 30] * 5]
    chunks = iter_text_chunks(pa.table({"text": texts}).to_batches(3), chunk_bytes=100)
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        texts[:2],
        texts[2:3],
        texts[3:5],
        texts[5:7],
        texts[7:],
    ]


def test_groups_are_not_split_across_batches():
    batches = iter_group_batches(
        pa.table({"key": [1, 2, 2, 2, 2, 2, 2, 3, 3, 4]}).to_batches(3), "key"
    )
    assert [batch["key"].to_pylist() for batch in batches] == [[1], [2] * 6, [3, 3, 4]]
