"""Bootstrap the free-text search job for user-entered trades, before any of their results have been ingested."""

from functools import partial

from pyspark.sql import DataFrame

from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import join_salted
from venuedex.operators.requests import expand_by_district, request_columns
from venuedex.operators.terms import REJECTION_REASON, resolve_terms
from venuedex.session import run_concurrently
from venuedex.sources.exports import save_table, write_report
from venuedex.sources.scratch import checkpoint
from venuedex.sources.warehouse import Warehouse


def start_trades(warehouse: Warehouse, terms_df: DataFrame, out_dir: str) -> DataFrame:
    """Validate each distinct ``term``, new or previously seen, and generate initial requests for the valid ones.

    Writes ``refused`` (rejection reasons and the model's messages), ``requests`` (page 0 for every searched district),
    and the accepted and refused totals. Returns each term with its label, slug and ``status``. For valid terms,
    ``stored_rows`` is the existing row count of the term's dataset.
    """
    resolved_df = resolve_terms(terms_df, warehouse.optional("term_requests"))
    validated_df = checkpoint(
        assign(resolved_df, status=f"IF(is_valid, 'ok', {REJECTION_REASON})")
    )
    searches_df = assign(
        validated_df.filter("is_valid"),
        query_type="term",
        term="label",
        source="'free'",
        page="0",
    )
    requests_df = expand_by_district(
        searches_df, warehouse["areas"], spread_by="query_type"
    )
    rejected_df = validated_df.filter("NOT is_valid").selectExpr(
        "term", "status AS reason", "message"
    )
    totals_df = validated_df.selectExpr(
        "count_if(is_valid) AS accepted", "count_if(NOT is_valid) AS refused"
    )
    run_concurrently(
        warehouse.spark,
        partial(
            save_table,
            requests_df.selectExpr("query_type", *request_columns(warehouse.city)),
            out_dir,
            "requests",
        ),
        partial(save_table, rejected_df, out_dir, "refused"),
        partial(write_report, totals_df, out_dir, "totals"),
    )
    stored_df = (
        warehouse.optional("web_venues")
        .filter("source = 'free'")
        .withColumnRenamed("dataset", "slug")
    )
    joined_df = join_salted(
        validated_df,
        aggregate_by(stored_df, ["slug"], size="count(*)"),
        ["slug"],
        "left",
        spread_by="term",
    )
    stored_rows_expr = "IF(is_valid, coalesce(size, 0), NULL) AS stored_rows"
    return joined_df.selectExpr(
        "term", "request_run_id", "method", "label", "slug", "status", stored_rows_expr
    )
