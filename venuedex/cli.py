"""Build and maintain a business directory from landed search results and web pages."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from venuedex.catalog import QUERIES, STREAMS
from venuedex.jobs import contacts, master
from venuedex.jobs.directory import JOBS
from venuedex.jobs.listing_files import import_datasets
from venuedex.jobs.trades import start_trades
from venuedex.jobs.visits import VisitStore
from venuedex.operators.master import FEEDS
from venuedex.operators.terms import create_terms_df
from venuedex.schemas import ENTITY_TYPES
from venuedex.session import build_session
from venuedex.sources.exports import save_table
from venuedex.sources.files import HadoopPath
from venuedex.sources.journal import CommitLog
from venuedex.sources.listing_files import read_listing_folder
from venuedex.sources.publication import DatasetExports, Publication
from venuedex.sources.stored_table import find_superseded_commits
from venuedex.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("venuedex").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.action(
            spark
            or build_session(dict(setting.split("=", 1) for setting in args.conf)),
            args,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="venuedex", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    input_parser = argparse.ArgumentParser(add_help=False)
    output_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("--data", required=True, help="folder of input tables")
    output_parser.add_argument("--out", required=True, help="folder for outputs")

    search_parser = subparsers.add_parser(
        "search",
        parents=[input_parser, output_parser],
        help="Run the search job of one source.",
    )
    search_parser.add_argument("source", choices=JOBS)
    search_parser.add_argument(
        "--types",
        nargs="+",
        choices=ENTITY_TYPES,
        help="only these entity types (map and web)",
    )
    search_parser.add_argument(
        "--terms", nargs="+", help="only these trades, typed before or not (free)"
    )
    search_parser.add_argument(
        "--refresh",
        action="store_true",
        help="ignore the stored rows of the chosen datasets",
    )
    search_parser.add_argument(
        "--domains",
        help="Parquet table of domain lists to use instead of the one in --data",
    )
    search_parser.add_argument(
        "--verify",
        action="store_true",
        help="read all exports back, and restore those that differ",
    )
    search_parser.set_defaults(action=_search)

    exports_parser = subparsers.add_parser(
        "exports", parents=[output_parser], help="Tell where the current exports lie."
    )
    exports_parser.add_argument("source", choices=[*JOBS, "master"])
    exports_parser.set_defaults(action=_cmd_exports)

    superseded_parser = subparsers.add_parser(
        "superseded", help="List what a retention job may remove."
    )
    superseded_parser.add_argument(
        "folders",
        nargs="+",
        help="such as OUT/map/table, OUT/map/exports or OUT/visits/current",
    )
    superseded_parser.set_defaults(action=_cmd_superseded)

    start_parser = subparsers.add_parser(
        "start",
        parents=[input_parser, output_parser],
        help="Issue the first requests for typed trades.",
    )
    start_parser.add_argument("terms", nargs="+")
    start_parser.set_defaults(action=_cmd_start)

    master_parser = subparsers.add_parser(
        "master",
        parents=[input_parser, output_parser],
        help="Build the master directory.",
    )
    source_group = master_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--files",
        help="read <files>/<source>/<dataset>/*.csv instead of the stored datasets",
    )
    source_group.add_argument(
        "--search-first",
        metavar="RUN_NAME",
        help="first run the search jobs that this run lacks",
    )
    feeds = ["/".join(feed) for feed in FEEDS]
    source_group.add_argument(
        "--refresh",
        nargs="+",
        choices=feeds,
        help="rebuild these datasets and publish the changes",
    )
    master_parser.set_defaults(action=_cmd_master)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[input_parser, output_parser],
        help="Archive superseded home page visits.",
    )
    compact_parser.set_defaults(action=_cmd_compact)

    import_parser = subparsers.add_parser(
        "import", parents=[output_parser], help="Turn CSV datasets into input tables."
    )
    import_parser.add_argument("files", help="folder holding <source>/<dataset>/*.csv")
    import_parser.set_defaults(action=_cmd_import)

    outbox_parser = subparsers.add_parser(
        "outbox",
        parents=[output_parser],
        help="Prepare a contact run. Nothing is sent.",
    )
    outbox_parser.add_argument("contacts", help="CSV with the columns name and phone")
    outbox_parser.add_argument(
        "--log",
        required=True,
        help="text file or folder with the numbers contacted before",
    )
    outbox_parser.add_argument(
        "--template",
        default=contacts.DEFAULT_TEMPLATE,
        help="{{restaurant}} stands for the name",
    )
    outbox_parser.add_argument(
        "--strict",
        action="store_true",
        help="skip numbers that don't have exactly nine digits",
    )
    outbox_parser.set_defaults(action=_cmd_outbox)

    log_parser = subparsers.add_parser(
        "log",
        parents=[input_parser],
        help="Bring the log of contacted numbers up to date.",
    )
    log_parser.add_argument(
        "--log",
        required=True,
        help="text file or folder with the numbers contacted before",
    )
    log_parser.set_defaults(action=_cmd_log)

    stream_parser = subparsers.add_parser(
        "stream", parents=[input_parser, output_parser], help="Run a streaming job."
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of Parquet files per table",
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--vacuum",
        action="store_true",
        help="remove what this run wrote and has since superseded",
    )
    stream_parser.set_defaults(action=_cmd_stream)

    query_parser = subparsers.add_parser(
        "query", parents=[input_parser], help="Run one query."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--out", help="keep the query's files here, and its rows in <out>/result"
    )
    query_parser.set_defaults(action=_cmd_query)
    return parser


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.types if args.source == "free" else args.terms:
        raise SystemExit(
            "Source 'free' takes --terms, and the other sources take --types"
        )
    table_overrides = (
        {"domain_rules": spark.read.parquet(args.domains)} if args.domains else {}
    )
    job = JOBS[args.source](
        Warehouse(spark, args.data, **table_overrides),
        args.out,
        args.terms or args.types,
    )
    job.run(args.refresh, verify=args.verify)
    _show_reports(spark, job.folder)


def _cmd_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.source == "master":
        print(Publication(spark, f"{args.out}/master").current())
        return
    exports = DatasetExports(spark, f"{args.out}/{args.source}")
    for row in exports.inspect().orderBy("dataset", "format").toLocalIterator():
        print(
            row.dataset,
            row.format,
            row.records,
            row.found,
            f"{exports.journal.path}/{row.folder}",
            sep="\t",
        )


def _cmd_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in args.folders:
        commit_log = CommitLog(spark, folder)
        for entry in (
            commit_log.superseded()
            if commit_log.latest_note()
            else find_superseded_commits(commit_log)
        ):
            print(f"{folder}/{entry}")


def _cmd_start(spark: SparkSession, args: argparse.Namespace) -> None:
    start_trades(
        Warehouse(spark, args.data), create_terms_df(spark, args.terms), args.out
    ).show(MAX_DISPLAY_ROWS)
    _show_reports(spark, args.out)


def _cmd_master(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.data)
    if args.files:
        master.build_master_from_files(
            warehouse, read_listing_folder(spark, args.files), args.out
        )
    elif args.refresh:
        feeds = [feed.split("/") for feed in args.refresh]
        datasets_by_source = {
            source: [dataset for feed_source, dataset in feeds if feed_source == source]
            for source, _ in feeds
        }
        master.refresh_master(warehouse, args.out, datasets_by_source)
    elif args.search_first:
        master.search_and_build_master(warehouse, args.out, args.search_first)
    else:
        master.build_master_from_searches(warehouse, args.out)
    _show_reports(spark, f"{args.out}/master")


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    store = VisitStore(spark, f"{args.out}/visits")
    store.file(Warehouse(spark, args.data)["site_pages"])
    _show_reports(spark, store.folder)


def _cmd_import(spark: SparkSession, args: argparse.Namespace) -> None:
    import_datasets(read_listing_folder(spark, args.files), args.out)


def _cmd_outbox(spark: SparkSession, args: argparse.Namespace) -> None:
    contacts_df = contacts.read_contact_list(spark, args.contacts)
    contacts.prepare_outbox(
        contacts_df, args.template, args.log, args.out, strict=args.strict
    )
    _show_reports(spark, args.out)


def _cmd_log(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.data)
    added_df = contacts.log_successes(
        warehouse["send_attempts"], contacts.init_sent_log(warehouse, args.log)
    )
    print(f"{added_df.count()} numbers added")


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.job](Warehouse(spark, args.data), args.out)
    job.start(
        args.landing, args.every, args.files_per_batch, vacuum=args.vacuum
    ).awaitTermination()


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    writes_files = "out_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data, out_dir=args.out)
        if writes_files
        else query(spark, args.data)
    )
    (save_table(result_df, args.out, "result") if args.out else result_df).show(
        MAX_DISPLAY_ROWS
    )


def _show_reports(spark: SparkSession, output_dir: str) -> None:
    for name in HadoopPath(spark, f"{output_dir}/reports").subfolders_holding(
        "_SUCCESS"
    ):
        print(name)
        for (line,) in spark.read.text(f"{output_dir}/reports/{name}").take(
            MAX_DISPLAY_ROWS
        ):
            print(f"  {line}")
