"""Archive superseded home page visits to keep the current table small without changing any site's current links."""

from pyspark.sql import DataFrame, SparkSession

from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import join_salted, prefilter, bloom_anti_join
from venuedex.operators.links import IS_SUCCESSFUL_FETCH, LATEST_FETCH_FIRST
from venuedex.operators.ranking import first_per_group, top_n_per_group
from venuedex.schemas import TABLE_SCHEMAS, create_empty_df
from venuedex.sources.exports import write_report
from venuedex.sources.row_table import MergeOnReadTable
from venuedex.sources.scratch import materialize

_VISIT_ORDER_KEY = "struct(fetched_at, fetch_id)"


class VisitStore:
    """Home page visits, split into a current table and an archive.

    ``current`` holds each URL's last two successful fetches and any failures after the latest one.
    ``archive`` holds all other visits.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.folder = base_dir
        self.current = MergeOnReadTable(
            f"{base_dir}/current",
            create_empty_df(spark, TABLE_SCHEMAS["site_pages"]),
            "fetch_id",
        )
        self.archive = MergeOnReadTable(
            f"{base_dir}/archive",
            create_empty_df(spark, TABLE_SCHEMAS["site_pages"]),
            "fetch_id",
        )

    def file(self, incoming_df: DataFrame) -> None:
        """Ingest visits not yet in either table, archive the visits they supersede, and report both row counts.

        The archive is written first and its inserts are idempotent, so retrying an interrupted run completes it.
        Each run writes only new and newly archived visits. Retained visits are never shuffled, and are rewritten only
        by compaction, once a quarter of the rows in their file have been deleted.
        """
        current_df = self.current.read()
        archived_ids_df = self.archive.read().select("fetch_id")
        existing_ids_df = prefilter(
            archived_ids_df.union(current_df.select("fetch_id")),
            incoming_df,
            ["fetch_id"],
        )
        new_df = materialize(
            first_per_group(
                bloom_anti_join(incoming_df, existing_ids_df, ["fetch_id"]),
                ["fetch_id"],
                "landed_at",
            )
        )
        if not new_df.isEmpty():
            visits_df = current_df.unionByName(new_df)
            superseded_df = materialize(
                _find_superseded_visits(prefilter(visits_df, new_df, ["url"]))
            )
            to_archive_df = materialize(
                superseded_df.join(
                    prefilter(archived_ids_df, superseded_df, ["fetch_id"]),
                    "fetch_id",
                    "anti",
                )
            )
            self.archive.write(
                inserted=prefilter(visits_df, to_archive_df, ["fetch_id"]).join(
                    to_archive_df, "fetch_id", "left_semi"
                )
            )
            self.current.write(
                inserted=bloom_anti_join(new_df, superseded_df, ["fetch_id"]),
                deleted=superseded_df.join(
                    new_df.select("fetch_id"), "fetch_id", "left_anti"
                ),
            )
            self.current.compact()
        write_report(
            aggregate_by(self.read(), ["store"], visits="count(*)"),
            self.folder,
            "visits",
        )

    def vacuum(self) -> list[str]:
        """Delete obsolete files that earlier runs have rewritten. See ``Journal.vacuum``."""
        return self.current.vacuum() + self.archive.vacuum()

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``store`` column naming each row's source table."""
        return assign(self.current.read(), store="'current'").union(
            assign(self.archive.read(), store="'archive'")
        )


def _find_superseded_visits(visits_df: DataFrame) -> DataFrame:
    """Return the IDs of visits older than their URL's latest successful fetch, except the previous successful one."""
    visits_df = materialize(
        visits_df.selectExpr(
            "url", "fetched_at", "fetch_id", f"{IS_SUCCESSFUL_FETCH} AS is_good"
        )
    )
    latest_successes_df = top_n_per_group(
        visits_df.filter("is_good"), ["url"], LATEST_FETCH_FIRST, 2
    )
    retained_keys_df = aggregate_by(
        latest_successes_df,
        ["url"],
        latest=f"max({_VISIT_ORDER_KEY})",
        earlier=f"min({_VISIT_ORDER_KEY})",
    )
    joined_df = join_salted(visits_df, retained_keys_df, ["url"], spread_by="fetch_id")
    return joined_df.filter(
        f"{_VISIT_ORDER_KEY} < latest AND {_VISIT_ORDER_KEY} != earlier"
    ).select("fetch_id")
