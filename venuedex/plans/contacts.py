"""Queries that prepare and audit contact runs. None of them sends a message."""

from pyspark.sql import DataFrame, SparkSession

from venuedex.functions import phones, urls
from venuedex.functions.sql import literal
from venuedex.jobs.contacts import (
    DEFAULT_TEMPLATE,
    log_successes,
    init_sent_log,
    prepare_outbox,
)
from venuedex.operators import contacts, links
from venuedex.operators.columns import assign, assign_without_pushdown, aggregate_by
from venuedex.operators.joins import with_group_aggregates
from venuedex.operators.ranking import with_global_row_number, with_previous_row
from venuedex.sources.exports import save_table
from venuedex.sources.scratch import create_scratch_folder
from venuedex.sources.sent_log import read_log
from venuedex.sources.warehouse import Warehouse

_MENU_IN_PATH = literal(r"(?is)\A(?:[^/]*+/){3}.*menu")


def contact_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every map listing as a contact, with its normalized phone number and screening status."""
    warehouse = Warehouse(spark, data_dir)
    screened = contacts.screen_contacts(
        warehouse["map_listings"], warehouse["sent_log"], warehouse.city
    )
    well_formed = phones.is_well_formed("phone", warehouse.city)
    return screened.selectExpr(
        "row_id",
        "dataset",
        "phone",
        "business_name",
        "status",
        f"{well_formed} AS well_formed",
    )


def contact_run_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    template: str = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Write the outbox, with one message per valid restaurant phone number that has not been contacted."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = out_dir or create_scratch_folder(spark)
    return prepare_outbox(
        _load_restaurants(warehouse),
        template,
        init_sent_log(warehouse, f"{output_dir}/sent_log"),
        output_dir,
    )


def contact_run_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the remaining queue of an interrupted run: due numbers with no successful send, and their attempt counts."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = out_dir or create_scratch_folder(spark)
    numbers = _numbers_with_attempts(warehouse, _load_restaurants(warehouse))
    pending = numbers.filter(
        "status = 'due' AND NOT coalesce(was_sent, false)"
    ).selectExpr(
        "phone",
        "row_id",
        "business_name",
        "coalesce(attempts, 0) AS attempts",
        "last_attempt_at",
    )
    return save_table(
        with_global_row_number(pending, ["row_id"], "queue_no"),
        output_dir,
        "remaining_outbox",
    )


def contact_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts in each dataset by outcome: skip reason, sent, tried without success, or waiting."""
    warehouse = Warehouse(spark, data_dir)
    send_status = "CASE WHEN was_sent THEN 'sent' WHEN attempts > 0 THEN 'tried' ELSE 'waiting' END"
    return contacts.count_outcomes(
        _numbers_with_attempts(warehouse, warehouse["map_listings"]), send_status
    )


def sent_log_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly contacted phone numbers to the sent log and return all entries, flagging the new ones."""
    warehouse = Warehouse(spark, data_dir)
    log_path = init_sent_log(
        warehouse, f"{out_dir or create_scratch_folder(spark)}/sent_log"
    )
    existing_entries = contacts.parse_sent_log(read_log(spark, log_path))
    new_entries = contacts.parse_sent_log(
        log_successes(warehouse["send_attempts"], log_path)
    )
    return assign(existing_entries, is_new="false").union(
        assign(new_entries, is_new="true")
    )


def repeat_contact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful sends to numbers that are already in the sent log or had an earlier successful send."""
    warehouse = Warehouse(spark, data_dir)
    flagged = with_group_aggregates(
        contacts.successful_attempts(warehouse["send_attempts"]),
        ["phone"],
        spread_by="attempt_id",
        extend=lambda groups: groups.join(
            contacts.distinct_logged_phones(warehouse["sent_log"]), "phone"
        ),
    )
    sequenced = with_previous_row(
        flagged, ["phone"], ["attempted_at", "attempt_id"], ["attempted_at"]
    )
    return sequenced.filter("in_log OR sequence_no > 1").selectExpr(
        "attempt_id",
        "phone",
        "attempted_at",
        "coalesce(in_log, false) AS in_log",
        "sequence_no - 1 AS earlier_sends",
        "previous.attempted_at AS previous_at",
    )


def restaurants_without_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurants that have no menu link, with the reason and their contact status."""
    warehouse = Warehouse(spark, data_dir)
    restaurants = _load_restaurants(warehouse)
    enriched = links.fill_map_links(restaurants, warehouse["site_pages"])
    with_link_arrays = assign_without_pushdown(
        enriched, links=urls.split_links("links_on_site")
    )
    without_menu = with_link_arrays.filter(
        f"NOT exists(links, _link -> _link RLIKE {_MENU_IN_PATH})"
    ).selectExpr(
        "row_id",
        f"""CASE
            WHEN NOT {urls.is_http('website')} THEN 'no_website'
            WHEN size(links) = 0 THEN 'no_links'
            ELSE 'no_menu_link'
        END AS reason""",
    )
    screened = contacts.screen_contacts(
        restaurants, warehouse["sent_log"], warehouse.city
    ).join(without_menu, "row_id")
    return screened.selectExpr(
        "row_id", "business_name", "phone", "status AS contact_status", "reason"
    )


def _load_restaurants(warehouse: Warehouse) -> DataFrame:
    return warehouse["map_listings"].filter("dataset = 'restaurants'")


def _numbers_with_attempts(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    attempt_stats = aggregate_by(
        contacts.normalize_attempts(warehouse["send_attempts"])
        .drop("landed_at")
        .distinct(),
        ["phone"],
        attempts="count(*)",
        last_attempt_at="max(attempted_at)",
        was_sent=f"bool_or({contacts.WAS_SENT})",
    )
    return contacts.screen_numbers(
        listings, warehouse["sent_log"], warehouse.city
    ).join(attempt_stats, "phone", "left")
