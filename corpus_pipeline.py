"""From raw documents to packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages except the last
return the ``documents`` columns. Every stage accepts texts of any length, ignores extra columns regardless of
their names, and returns no rows for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuedex.llm.decontamination import find_contamination
from venuedex.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from venuedex.llm.packing import pack_documents
from venuedex.llm.queries import read_table
from venuedex.llm.simhash import drop_near_duplicates
from venuedex.llm.substring_dedup import remove_repeated_passages
from venuedex.session import build_session
from venuedex.sources.scratch import RollingScratchTable

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Filter out documents rejected by the language ID model, which by default is trained on the labelled documents.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents and duplicate rows are
    classified like any other. If some texts contain letters but the model has no languages, raise ``ValueError``
    instead of dropping them all.
    """
    model = model or train_language_model(docs)
    if not model.languages and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "No document with letters has a lang. Label some, or give a model trained on other documents"
        )
    return (
        identify_language(docs, model).filter("NOT rejected").select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate documents, keeping one row with the lowest ID per cluster.

    Null and empty texts form one cluster. Rows with a null ID are dropped, and ties on ID are broken by keeping
    the text that sorts first.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicate passages of 35 or more words and recompute ``n_chars`` for the modified texts.

    Documents with no remaining words are dropped, including null and empty texts. Duplicate rows count as
    duplicates of each other, and rows with a null ID are processed like any other.
    """
    deduped_df = remove_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS), min_words=35
    ).filter("n_removed < n_words")
    return deduped_df.withColumn(
        "n_chars", F.expr("IF(n_removed > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark passages, leaving the rest unchanged.

    Null and empty texts are kept. Duplicate rows and rows with a null ID are checked like any other.
    """
    flagged_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=13, min_hit_percent=5
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens, returning each segment's token IDs and their checksum.

    A null or empty text produces only the end-of-text token. Duplicate rows and rows with a null ID are all packed.
    """
    segments_df = pack_documents(docs)
    return segments_df.select(
        *segments_df.columns[:3],
        F.crc32("token_ids").alias("ids_crc32"),
        *segments_df.columns[3:]
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, language_model: LanguageModel | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory.

    Each intermediate table is deleted once the next is written, so at most two copies of the corpus are stored there.
    A corpus without language labels requires a ``language_model``.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_table = RollingScratchTable()
    for stage_index, (_, stage) in enumerate(STAGES):
        stage = (
            partial(stage, model=language_model)
            if stage is keep_known_languages
            else stage
        )
        docs = stage(
            spark, scratch_table.advance(docs) if stage_index else docs, sf_dir
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--out", required=True, help="new folder for the packed pieces")
    parser.add_argument(
        "--labelled",
        help="Parquet table of other documents to learn the languages from",
    )
    args, spark = parser.parse_args(), build_session()
    model = (
        train_language_model(spark.read.parquet(args.labelled))
        if args.labelled
        else None
    )
    run(spark, args.data, model).write.parquet(args.out)


if __name__ == "__main__":
    main()
