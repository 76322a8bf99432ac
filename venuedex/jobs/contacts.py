"""Prepare the outbox and maintain the sent log for a contact run. This module does not send messages."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from venuedex.city import City
from venuedex.functions import phones, text
from venuedex.operators import contacts
from venuedex.operators.columns import assign, aggregate_by
from venuedex.session import run_concurrently
from venuedex.sources import exports
from venuedex.sources.files import HadoopPath
from venuedex.sources.scratch import checkpoint
from venuedex.sources.sent_log import append_to_log, read_log
from venuedex.sources.warehouse import Warehouse

DEFAULT_TEMPLATE = "Hello {{restaurant}}, is your menu online?"


def read_contact_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV contact list with a header. All columns are strings, to preserve leading zeros in phone numbers."""
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"No contact list at {path}")
    return spark.read.csv(path, header=True, multiLine=True, escape='"')


def prepare_outbox(
    contacts_df: DataFrame,
    template: str,
    log_path: str,
    out_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write ``outbox`` with one message per valid number not in the sent log, and report due and skipped totals.

    Requires the columns ``name`` and ``phone``. Contacts are deduplicated by number, keeping the first by ``row_id``
    if that column exists, or by file order otherwise. ``strict`` also rejects numbers of the wrong length.
    """
    missing_columns = [
        column for column in ("name", "phone") if column not in contacts_df.columns
    ]
    if missing_columns:
        raise ValueError(f"The contact list lacks the columns {missing_columns}")
    spark = contacts_df.sparkSession
    city = City.from_session(contacts_df.sparkSession)
    is_valid = (
        phones.is_well_formed(phones.to_international("phone", city), city)
        if strict
        else "true"
    )
    row_id = (
        "try_cast(row_id AS bigint)"
        if "row_id" in contacts_df.columns
        else "monotonically_increasing_id()"
    )
    prepared_df = assign(
        contacts_df,
        dataset="'contacts'",
        row_id=row_id,
        phone=f"IF({is_valid}, phone, NULL)",
    )
    screened_df = checkpoint(
        contacts.screen_numbers(prepared_df, read_log(spark, log_path), city)
    )

    due_df = screened_df.filter("status = 'due'").selectExpr(
        "phone", "row_id", "business_name"
    )
    totals_df = contacts.count_outcomes(screened_df).drop("dataset")
    outbox_df, _ = run_concurrently(
        spark,
        partial(
            exports.save_table,
            contacts.with_message(due_df, template),
            out_dir,
            "outbox",
        ),
        partial(exports.write_report, totals_df, out_dir, "totals"),
    )
    return outbox_df


def init_sent_log(warehouse: Warehouse, log_path: str) -> str:
    """Seed the text log from the ``sent_log`` table unless it is already initialized, and return its path."""
    path = HadoopPath(warehouse.spark, log_path)
    if not path.is_file() and not path.subfolders_holding("_SUCCESS"):
        append_to_log(warehouse.optional("sent_log"), log_path)
    return log_path


def log_successes(attempts_df: DataFrame, log_path: str) -> DataFrame:
    """Append successfully contacted numbers that are not yet in the sent log, and return the appended lines.

    Numbers are deduplicated against the log itself, so retries are idempotent.
    """
    sent_df = (
        contacts.normalize_attempts(attempts_df.filter(contacts.WAS_SENT))
        .select("phone")
        .distinct()
    )
    logged_df = contacts.distinct_logged_phones(
        read_log(attempts_df.sparkSession, log_path)
    )
    return append_to_log(sent_df.join(logged_df, "phone", "left_anti"), log_path)


def log_runs(
    spark: SparkSession, log_path: str, runs: Iterable[DataFrame]
) -> DataFrame:
    """Log each run's successful attempts in order, then reread the log and return one row per ``phone``.

    ``lines`` is its number of log lines. ``added_in`` is the 1-based run that added it, or 0 if it was already logged.
    """
    appended_dfs = [
        assign(log_successes(attempts_df, log_path), added_in=str(run_number))
        for run_number, attempts_df in enumerate(runs, 1)
    ]
    lines_df = reduce(
        DataFrame.union, appended_dfs, assign(read_log(spark, log_path), added_in="0")
    )
    phones_df = assign(lines_df, phone=text.trim("line")).filter("phone != ''")
    return aggregate_by(
        phones_df, ["phone"], lines="count_if(added_in = 0)", added_in="max(added_in)"
    )
