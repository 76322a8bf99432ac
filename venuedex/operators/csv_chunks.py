"""Parallel splitting of large CSV files into records, with support for multiline quoted fields.

Files are chunked at line boundaries, so a chunk starts either between two records or inside a quoted field. Each chunk
is scanned under both assumptions. A window over the results, one narrow row per chunk, resolves its actual quote state
and record offset. A record that crosses a chunk boundary is then reassembled in the chunk where it starts.

Rows have the ``listing_files`` columns plus ``chunk``, which orders a file's chunks and is null for an unsplit file.
"""

from pyspark.sql import DataFrame

from venuedex.functions import formats
from venuedex.operators.columns import assign, assign_without_pushdown, aggregate_by
from venuedex.operators.joins import join_salted
from venuedex.session import get_shuffle_partitions
from venuedex.sources.scratch import materialize

CHUNK_BYTES = 1 << 20
WHOLE_FILE = "CAST(NULL AS struct<start: bigint, part: bigint>)"

_CHUNK_KEY = ["file_id", "chunk"]
_CHUNK_WINDOW = "PARTITION BY file_id ORDER BY chunk"
_CUMULATIVE_WINDOW = f"OVER ({_CHUNK_WINDOW} ROWS UNBOUNDED PRECEDING)"


def split_into_record_batches(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per batch, whose ``lines`` hold the file's header and the records from offset ``skipped``."""
    is_small = f"chunk IS NULL AND octet_length(content) <= {chunk_bytes}"
    small_files = assign_without_pushdown(
        files.filter(is_small), lines=formats.split_csv_records("content"), skipped="0"
    )
    large_files = files.filter(f"NOT ({is_small})")
    batches = (
        small_files
        if large_files.isEmpty()
        else small_files.unionByName(
            _chunks_to_record_batches(_split_into_chunks(large_files, chunk_bytes))
        )
    )
    return batches.drop("chunk", "content")


def _split_into_chunks(large_files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split files that are not yet chunked at line boundaries, roughly every ``chunk_bytes`` characters."""
    chunks_expr = rf"regexp_extract_all({formats.strip_bom('content')}, r'(?s).{{1,{chunk_bytes}}}+[^\n]*+\n?', 0)"
    chunks = large_files.filter("chunk IS NULL").selectExpr(
        "* EXCEPT (content)", f"posexplode({chunks_expr}) AS (part, content)"
    )
    chunks = assign(
        chunks, chunk="named_struct('start', 0L, 'part', bigint(part))"
    ).drop("part")
    repartitioned = chunks.repartition(
        get_shuffle_partitions(large_files.sparkSession), *_CHUNK_KEY
    )
    return materialize(
        large_files.filter("chunk IS NOT NULL").unionByName(repartitioned)
    )


def _chunks_to_record_batches(chunks: DataFrame) -> DataFrame:
    quote_states = materialize(_with_quote_states(chunks))
    continuations = assign(
        chunks.join(quote_states.filter("is_continued"), _CHUNK_KEY),
        piece=f"substring({_split_records_expr('true')}[0], 2)",
    )
    suffix_expr = "array_join(sort_array(collect_list(struct(chunk, piece))).piece, '')"
    suffixes = aggregate_by(
        continuations, ["file_id", "earlier"], rest=suffix_expr
    ).withColumnRenamed("earlier", "reached")
    batch_metadata = assign(
        quote_states.filter("begun > 0"), reached="earlier + begun"
    ).join(suffixes, ["file_id", "reached"], "left")
    batch_metadata = materialize(batch_metadata)

    records_expr = _split_records_expr("is_continued", "coalesce(rest, '')")
    headers = chunks.join(batch_metadata.filter("earlier = 0"), _CHUNK_KEY).selectExpr(
        "file_id", f"{records_expr}[0] AS header"
    )
    with_header = chunks.join(
        materialize(
            join_salted(batch_metadata, headers, ["file_id"], spread_by="chunk")
        ),
        _CHUNK_KEY,
    )
    batch_records_expr = (
        f"slice({records_expr}, IF(is_continued OR earlier = 0, 2, 1), begun)"
    )
    batches = assign_without_pushdown(
        with_header,
        lines=f"concat(array(header), {batch_records_expr})",
        skipped="int(greatest(earlier - 1, 0))",
    )
    return batches.selectExpr(*chunks.columns, "lines", "skipped")


def _with_quote_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state and record counts.

    ``is_continued`` is true if the chunk starts inside a quoted field. ``begun`` counts the records that start in the
    chunk, and ``earlier`` those that start before it.

    A chunk either preserves the quote state, toggles it, or resets it to a fixed value. Its end state is therefore the
    state after the most recent reset, flipped once for each toggle since.
    """
    transitions = assign_without_pushdown(
        chunks, outside=_split_records_expr("false"), inside=_split_records_expr("true")
    ).selectExpr(
        *_CHUNK_KEY,
        "size(outside) AS begun_outside",
        "size(inside) - 1 AS begun_inside",
        *(
            f"int(size({state}) > 0 AND {formats.parse_csv_fields(f'try_element_at({state}, -1)')} IS NULL) AS from_{state}"
            for state in ("outside", "inside")
        ),
    )
    with_toggles = assign(
        transitions, swaps=f"count_if(from_outside > from_inside) {_CUMULATIVE_WINDOW}"
    )
    last_reset_expr = f"coalesce(last(IF(from_outside = from_inside, from_outside + swaps, NULL), true) {_CUMULATIVE_WINDOW}, 0)"
    with_end_state = assign(
        with_toggles, ends_open=f"({last_reset_expr} + swaps) % 2 = 1"
    )
    with_start_state = assign(
        with_end_state, is_continued=f"lag(ends_open, 1, false) OVER ({_CHUNK_WINDOW})"
    )
    with_counts = assign(
        with_start_state, begun="IF(is_continued, begun_inside, begun_outside)"
    )
    return with_counts.selectExpr(
        *_CHUNK_KEY,
        "is_continued",
        "begun",
        f"sum(begun) {_CUMULATIVE_WINDOW} - begun AS earlier",
    )


def _split_records_expr(starts_in_quotes: str, suffix: str = "''") -> str:
    """Build a SQL expression that splits a chunk into records.

    Prepending a quote starts the parser inside a quoted field; prepending an empty line preserves a leading U+FEFF.
    """
    return formats.split_csv_records(
        f"""concat(IF({starts_in_quotes}, '"', '\\n'), content, {suffix})"""
    )
