"""Run one corpus query over a folder of tables and write its rows as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from venuedex.llm import queries
from venuedex.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.nearest_embeddings,
        queries.packed_sequences,
        queries.document_token_counts,
        queries.document_languages,
        queries.chat_examples,
        queries.simhash_groups,
        queries.url_verdicts,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.repeated_bytes,
        queries.filter_interactions,
        queries.frequent_collocations,
        queries.similar_documents,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="venuedex.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--out", required=True, help="new folder for the rows")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
