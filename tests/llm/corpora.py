"""Synthetic texts and tables for tests."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame, read_parquet_records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12 345 !!",
    "nul\x00inside and\x00",
    "É é İ ß no\u00a0break\u2003space \u3000 \u0085end",
    "漢字 かな 🙂🙂 ١٢٣ ½ e\u0301",
    "it's they'll 'tis I'VE !'s ''re  x\n\ny \n z\t\tw   ",
    "before <|endoftext|> after<|endoftext|>",
    "x" * 5000,
    "again " * 3000,
]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "others",
    "version",
    "items",
    "bundle",
    "partition",
    "branch",
    "start",
    "_salt",
    "a.b c",
)


def documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding conflicting columns set to the literal 'extra'."""
    docs = frame(spark, "doc_id bigint, text string", rows)
    return docs.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMN_NAMES, *extra_columns), F.lit("extra"))
    )


def generate_overlapping_texts(
    seed: int, count: int, vocab_size: int, longest: int = 60
) -> list[str]:
    """Generate texts that mix random words with passages copied from earlier texts, using varied whitespace."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(4)):
            copied_words = rng.choice(texts) if texts and rng.random() < 0.5 else []
            random_words = [
                f"w{rng.randrange(vocab_size)}é"[: rng.choice([3, 9])]
                for _ in range(longest)
            ]
            words += (copied_words or random_words)[rng.randrange(8) :][
                : rng.randrange(longest)
            ]
        texts.append(words)
    return [
        "".join(word + rng.choice([" "] * 30 + ["\n", " \t "]) for word in words)
        for words in texts
    ]


def generate_long_text(seed: int, num_words: int = 200_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.getrandbits(14):x}" for _ in range(num_words))


def table(corpus_dir: str, name: str) -> list[dict]:
    return read_parquet_records(f"{corpus_dir}/{name}.parquet")


def run_sql(corpus_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for path in Path(corpus_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(query).to_arrow_table().to_pylist()
