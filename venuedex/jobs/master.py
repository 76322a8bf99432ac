"""Merge the stored datasets into the master venue directory, as a full build or incrementally."""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from venuedex import schemas
from venuedex.functions.sql import literal
from venuedex.jobs.directory import JOBS, DirectoryJob, MapJob, SupermarketJob, WebJob
from venuedex.jobs.listing_files import parse_listing_files
from venuedex.operators import listings, master, summaries
from venuedex.operators.columns import assign
from venuedex.operators.counters import RowCounter
from venuedex.operators.ranking import first_per_group
from venuedex.session import run_concurrently
from venuedex.sources import exports
from venuedex.sources.files import HadoopPath
from venuedex.sources.publication import Publication
from venuedex.sources.scratch import materialize
from venuedex.sources.stored_table import SnapshotTable
from venuedex.sources.warehouse import Warehouse

_SEARCH_JOBS = (MapJob, WebJob, SupermarketJob)
_VENUE_KEY = ["name_key", "neighborhood"]
_CHANGES_SCHEMA = f"name_key string, change string, old_source_rank int, old_row_id bigint, {schemas.MASTER_SCHEMA}, revision bigint"
_STORED_ROWS_FIRST = "row_id NULLS LAST, response_id, page_position"

_log = logging.getLogger(__name__)


def load_combined_listings(warehouse: Warehouse) -> DataFrame:
    """Load and union the master's six source datasets. Missing tables are treated as empty."""
    listings_df = listings.union_listings(
        warehouse.optional("map_listings"), warehouse.optional("web_venues")
    )
    return master.align_feeds(listings_df, ["row_id"])


def candidates(warehouse: Warehouse, combined_df: DataFrame | None = None) -> DataFrame:
    """Clean the combined listings and resolve their neighborhoods. Defaults to the stored listings."""
    listings_df = (
        load_combined_listings(warehouse) if combined_df is None else combined_df
    )
    return master.build_candidate_rows(
        listings_df, warehouse.domains_and_areas, warehouse.city
    )


def compute_current_master(warehouse: Warehouse) -> DataFrame:
    """Return the unsorted master rows, for analyses that do not need an export."""
    return master.latest_per_venue(candidates(warehouse))


def build_master(warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Build the master from the stored datasets and export it to ``<out_dir>/master``."""
    return _sort_and_publish(
        *_deduplicate_and_count(warehouse, load_combined_listings(warehouse), "row_id"),
        out_dir,
    )


def build_master_from_files(
    warehouse: Warehouse, files_df: DataFrame, out_dir: str
) -> DataFrame:
    """Build the master from a table of CSV files, writing malformed records to ``<out_dir>/master/quarantine``."""
    records_df = parse_listing_files(
        files_df.filter(master.IS_FEED), f"{out_dir}/master"
    )
    combined_df = master.align_feeds(records_df, ["file_id", "record_no"])
    return _sort_and_publish(
        *_deduplicate_and_count(warehouse, combined_df, "file_id, record_no"), out_dir
    )


def build_master_from_searches(warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Build the master from the search jobs' output in ``out_dir``.

    Stored rows take precedence over new rows on timestamp ties. Empty strings become null, as in the jobs' CSV files.
    """
    venues_df, counter = _load_search_venues(warehouse, out_dir)
    return _sort_and_publish(
        _empty_strings_to_null(venues_df, master.COLUMNS), counter, out_dir
    )


def open_versioned_master(warehouse: Warehouse, out_dir: str) -> SnapshotTable:
    """Open the versioned master table, which resolves each venue to its latest ``revision``.

    A row with a null name is a tombstone. On first use, the table is initialized from the datasets in ``out_dir``.
    """
    keep_latest = partial(first_per_group, keys=_VENUE_KEY, order="revision DESC")
    table = SnapshotTable.empty(
        warehouse.spark,
        f"{out_dir}/master/revisions",
        f"{_CHANGES_SCHEMA}, request string",
        keep_latest,
    )
    if not table.was_written():
        initial_df = assign(
            _add_name_key(_load_search_venues(warehouse, out_dir)[0]), revision="0L"
        )
        table.replace(table.read().unionByName(initial_df, allowMissingColumns=True))
    return table


def refresh_master(
    warehouse: Warehouse, out_dir: str, types_by_source: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rebuild the datasets for the given entity types per source, and merge the changes into the stored master.

    Returns the venues whose surviving row changed. ``change`` is 'inserted', 'deleted', 'promoted' (a stored row
    previously dropped as a duplicate now survives) or 'replaced'. A single atomic write stores and applies the changes
    as a revision, so a failure leaves either the old or the new master. A second commit publishes them together with
    the new CSV and JSON.

    A revision left unpublished by an interrupted run is published first. If it was for the same datasets, its changes
    are returned without another rebuild.
    """
    table = open_versioned_master(warehouse, out_dir)
    request_literal = literal(
        json.dumps(
            {
                source: sorted(entity_types)
                for source, entity_types in types_by_source.items()
            },
            sort_keys=True,
        )
    )
    revision = table.next_number() - 1
    if revision > _get_publication(warehouse.spark, out_dir).journal.latest_note().get(
        "revision", 0
    ):
        changes_df = _publish_revision(
            table,
            revision,
            _load_search_venues(warehouse, out_dir)[1].recount(),
            out_dir,
        )
        if (
            not table.added_by(revision)
            .filter(f"request = {request_literal}")
            .isEmpty()
        ):
            return changes_df
    run_concurrently(
        warehouse.spark,
        *(
            JOBS[source](warehouse, out_dir, entity_types).rebuild
            for source, entity_types in types_by_source.items()
        ),
    )
    venues_df, counter = _load_search_venues(warehouse, out_dir)
    venues_df = materialize(_add_name_key(venues_df))
    rebuilt_ranks = [
        rank
        for rank, (source, dataset) in enumerate(master.FEEDS)
        if dataset in types_by_source.get(source, ())
    ]
    changes_df = _compute_changes(
        table.read().filter("name IS NOT NULL"), venues_df, rebuilt_ranks
    )
    table.add(
        assign(changes_df, revision=f"{revision + 1}L", request=request_literal),
        revision + 1,
    )
    return _publish_revision(table, revision + 1, counter.totals(venues_df), out_dir)


def read_published_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the published change log. Replaying it in ``revision`` order turns the initial master into the latest."""
    return _get_publication(spark, out_dir).history("changes", _CHANGES_SCHEMA)


def search_and_build_master(
    warehouse: Warehouse, out_dir: str, run_name: str
) -> DataFrame:
    """Run the map, web and supermarket jobs concurrently, then build the master from their output.

    Rerunning with the same ``run_name`` skips search jobs that already completed.
    """
    run_concurrently(
        warehouse.spark,
        *(
            partial(_run_unless_completed, job, warehouse, out_dir, run_name)
            for job in _SEARCH_JOBS
        ),
    )
    return build_master_from_searches(warehouse, out_dir)


def open_master_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open a stored master table that keeps the latest row per venue."""
    return SnapshotTable.empty(
        spark, path, schemas.MASTER_SCHEMA, merge=master.latest_per_venue
    )


def upsert_master(table: SnapshotTable, updates_df: DataFrame) -> DataFrame:
    """Upsert cleaned rows with resolved neighborhoods into a stored master, writing only changed venues.

    Returns the merged master with each venue's ``action``: 'inserted', 'updated' or 'kept'.
    """
    existing_df = table.read().selectExpr(
        "lower(name) AS name_key", "neighborhood", f"{master.RECENCY} AS stored"
    )
    action_expr = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN {master.RECENCY} > stored THEN 'updated' ELSE 'kept' END"

    def with_action(df: DataFrame) -> DataFrame:
        joined_df = assign(df, name_key="lower(name)").join(
            existing_df, ["name_key", "neighborhood"], "left"
        )
        return joined_df.selectExpr(*df.columns, f"{action_expr} AS action")

    table.add(
        with_action(master.latest_per_venue(updates_df)).filter("action != 'kept'")
    )
    return with_action(table.read())


def _load_search_venues(
    warehouse: Warehouse, out_dir: str
) -> tuple[DataFrame, RowCounter]:
    """Load the search jobs' tables and deduplicate them to one row per venue."""
    map_df, web_df, supermarket_df = (
        job(warehouse, out_dir).table.read() for job in _SEARCH_JOBS
    )
    listings_df = listings.union_listings(map_df, web_df.unionByName(supermarket_df))
    combined_df = master.align_feeds(
        listings_df, ["row_id", "response_id", "position AS page_position"]
    )
    return _deduplicate_and_count(warehouse, combined_df, _STORED_ROWS_FIRST)


def _deduplicate_and_count(
    warehouse: Warehouse, combined_df: DataFrame, tiebreaker: str
) -> tuple[DataFrame, RowCounter]:
    """Return the latest valid row per venue and a counter of the input and valid rows."""
    lookups = warehouse.domains_and_areas
    counter = RowCounter(
        master.with_rejection_reason(combined_df, lookups),
        combined="true",
        sound="fault IS NULL",
    )
    resolved_df = master.resolve_neighborhoods(
        counter.rows.filter("fault IS NULL"), lookups, warehouse.city
    )
    return (
        master.latest_per_venue(resolved_df.drop("fault", "method"), tiebreaker),
        counter,
    )


def _add_name_key(venues_df: DataFrame) -> DataFrame:
    return assign(
        _empty_strings_to_null(venues_df, [*master.ROW_KEY, *master.COLUMNS]),
        name_key="lower(name)",
    )


def _compute_changes(
    old_df: DataFrame, new_df: DataFrame, rebuilt_ranks: Sequence[int]
) -> DataFrame:
    """Diff two master snapshots. Rows from rebuilt datasets count as changed even if their values are identical."""
    value_columns = ", ".join(
        name for name in (*master.ROW_KEY, *master.COLUMNS) if name not in _VENUE_KEY
    )
    old_df = old_df.selectExpr(*_VENUE_KEY, f"struct({value_columns}) AS old")
    new_df = new_df.selectExpr(*_VENUE_KEY, f"struct({value_columns}) AS new")
    is_rebuilt = " OR ".join(
        ["false", *(f"new.source_rank = {rank}" for rank in rebuilt_ranks)]
    )
    changed_df = old_df.join(new_df, _VENUE_KEY, "full").filter(
        f"old IS DISTINCT FROM new OR {is_rebuilt}"
    )
    return changed_df.selectExpr(
        *_VENUE_KEY,
        """CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'deleted'
            WHEN new.row_id IS NOT NULL THEN 'promoted'
            ELSE 'replaced'
        END AS change""",
        "old.source_rank AS old_source_rank",
        "old.row_id AS old_row_id",
        "new.*",
    )


def _run_unless_completed(
    job: type[DirectoryJob], warehouse: Warehouse, out_dir: str, run_name: str
) -> None:
    success_marker = HadoopPath(
        warehouse.spark, f"{out_dir}/finished/{run_name}/{job.source}"
    )
    if success_marker.exists():
        _log.info(
            "Skipping the %s job, which run %s has finished already",
            job.source,
            run_name,
        )
        return
    job(warehouse, out_dir).run()
    success_marker.touch()


def _empty_strings_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if dtypes[name] == "string" else name
            for name in columns
        )
    )


def _get_publication(spark: SparkSession, out_dir: str) -> Publication:
    return Publication(spark, f"{out_dir}/master")


def _sort_and_publish(
    venues_df: DataFrame, counter: RowCounter, out_dir: str
) -> DataFrame:
    """Sort the venues in directory order and publish them, skipping the write if the input was empty."""
    sorted_df = master.sort_for_directory(venues_df)
    counts = counter.totals(sorted_df)
    if counts["combined"]:
        _publish(sorted_df, counts, out_dir)
    else:
        _log.warning("No dataset has rows, so the master is not written")
    return sorted_df


def _publish_revision(
    table: SnapshotTable, revision: int, counts: Mapping[str, int], out_dir: str
) -> DataFrame:
    changes_df = table.added_by(revision).selectExpr(
        *_VENUE_KEY, f"* EXCEPT ({', '.join(_VENUE_KEY)}, request)"
    )
    sorted_df = master.sort_for_directory(table.read().filter("name IS NOT NULL"))
    _publish(
        sorted_df, counts, out_dir, tables={"changes": changes_df}, revision=revision
    )
    return changes_df.drop("revision")


def _publish(
    sorted_df: DataFrame, counts: Mapping[str, int], out_dir: str, **publish_kwargs
) -> None:
    row_counts_df = sorted_df.selectExpr(
        f"{counts['combined']}L AS combined_rows",
        f"{counts['sound']}L - count(*) AS duplicate_rows",
        "count(*) AS final_rows",
    )
    reports = {
        "row_counts": row_counts_df,
        "top_counts": summaries.top_counts(sorted_df),
    }
    spark = sorted_df.sparkSession
    export_df = sorted_df.selectExpr(*master.COLUMNS)
    publish = partial(
        _get_publication(spark, out_dir).publish, export_df, **publish_kwargs
    )
    run_concurrently(
        spark,
        publish,
        *exports.build_report_write_actions(reports, f"{out_dir}/master"),
    )
