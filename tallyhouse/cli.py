"""Load daily sales files into a Parquet warehouse, correct it and report on it."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.coercion import TimestampParser, read_time
from tallyhouse.functions.free_form_time import DATE_ORDERS, read_free_form_time
from tallyhouse.operators.registry import build_rule_request
from tallyhouse.plans import corrections, upkeep
from tallyhouse.plans.drill import export_faulty_feed
from tallyhouse.plans.export import export_daily_files
from tallyhouse.plans.load import load_folder
from tallyhouse.plans.setup import full_run, register_rules
from tallyhouse.plans.views import serve_views
from tallyhouse.queries.catalog import all_queries
from tallyhouse.session import build_session
from tallyhouse.sources.snapshot import shallow_clone_snapshot
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.landing import watch_folder
from tallyhouse.tables import CORE_TABLES, FACTS

Arguments = argparse.Namespace
Command = Callable[[Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_arg_parser().parse_args(argv)
    args.spark = SparkSession.getActiveSession() or build_session(args.master)
    if "warehouse" in args:
        args.warehouse = Warehouse(args.spark, args.warehouse)
    result = args.command(args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _run(args: Arguments) -> DataFrame:
    """Initialize the warehouse if needed, load a folder and reconcile line counts."""
    return full_run(args.warehouse, args.folder, _build_timestamp_parser(args))


def _load(args: Arguments) -> DataFrame:
    """Load a folder's pending files and show the outcome for each file."""
    return load_folder(
        args.warehouse, args.folder, _build_timestamp_parser(args)
    ).orderBy("file_name")


def _reload(args: Arguments) -> DataFrame:
    """Reload only files redelivered with a different size, and show the resulting changes."""
    return corrections.reload_resized(
        args.warehouse, args.folder, _build_timestamp_parser(args)
    )


def _watch(args: Arguments) -> None:
    """Continuously load files as they land, polling once a minute."""
    writer = watch_folder(args.warehouse, args.folder, _build_timestamp_parser(args))
    writer.trigger(processingTime="1 minute").start().awaitTermination()


def _back_out(args: Arguments) -> DataFrame:
    """Roll back an incorrectly loaded file from the fact table."""
    earlier_version = args.warehouse.version(args.earlier) if args.earlier else None
    return corrections.roll_back_file(
        args.warehouse, args.file_name, earlier_version, _build_timestamp_parser(args)
    )


def _sql(args: Arguments) -> DataFrame:
    """Run a SQL query over the warehouse's tables and report views."""
    serve_views(args.warehouse)
    return args.spark.sql(args.statement)


def _register(args: Arguments) -> DataFrame:
    """Register a rule that accepts files with the given name pattern and header."""
    request = build_rule_request(args.spark, args.pattern, args.header)
    return register_rules(args.warehouse, request).orderBy("priority")


def _adopt(args: Arguments) -> None:
    """Create a warehouse as a shallow clone of a snapshot of the six core tables."""
    shallow_clone_snapshot(args.warehouse, args.snapshot, *CORE_TABLES)


def _export(args: Arguments) -> DataFrame | None:
    """Write the facts as one feed file per business day."""
    facts = args.warehouse.read(FACTS)
    if args.with_faults:
        return export_faulty_feed(facts, args.folder)
    export_daily_files(facts, args.folder)
    return None


def _release(args: Arguments) -> DataFrame:
    """Fill in missing product names on quarantined lines and load those that pass validation."""
    return corrections.reprocess_missing_name_rejects(args.warehouse)


def _repair(args: Arguments) -> DataFrame:
    """Keep only each file's latest attempt in the run log and the quarantine."""
    return corrections.purge_superseded_attempts(args.warehouse)


def _compact(args: Arguments) -> DataFrame:
    """Compact the tables' small files and list files no longer referenced by recent versions."""
    upkeep.compact(args.warehouse, *CORE_TABLES)
    return upkeep.find_unreferenced_files(args.warehouse)


def _query(args: Arguments) -> DataFrame:
    """Run a named query on a snapshot."""
    return all_queries()[args.name](args.spark, args.snapshot)


def _build_timestamp_parser(args: Arguments) -> TimestampParser:
    if args.free_form:
        return partial(read_free_form_time, zone=args.zone, date_order=args.free_form)
    return partial(read_time, zone=args.zone)


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        subparser.add_argument(
            "--rows", type=int, default=200, help="result rows to show"
        )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        return subparser

    back_out_parser = add_command("back-out", _back_out, "warehouse", "file_name")
    back_out_parser.add_argument(
        "--earlier", type=int, help="a version to restore displaced facts from"
    )
    for command_parser in (
        back_out_parser,
        add_command("run", _run, "warehouse", "folder"),
        add_command("load", _load, "warehouse", "folder"),
        add_command("reload", _reload, "warehouse", "folder"),
        add_command("watch", _watch, "warehouse", "folder"),
    ):
        command_parser.add_argument(
            "--zone", default="UTC", help="the zone of times without offset"
        )
        command_parser.add_argument(
            "--free-form",
            choices=DATE_ORDERS,
            help="also read non-ISO times, in this date order",
        )
    add_command("sql", _sql, "warehouse", "statement")
    add_command("register", _register, "warehouse", "pattern", "header")
    add_command("adopt", _adopt, "warehouse", "snapshot")
    export_parser = add_command("export", _export, "warehouse", "folder")
    export_parser.add_argument(
        "--with-faults", action="store_true", help="plant faults, for a drill"
    )
    add_command("release", _release, "warehouse")
    add_command("repair", _repair, "warehouse")
    add_command("compact", _compact, "warehouse")
    query_parser = add_command("query", _query, "snapshot")
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    return parser
