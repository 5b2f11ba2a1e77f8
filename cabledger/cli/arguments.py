"""Argument parser for the CLI subcommands and their options."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from dataclasses import fields
from datetime import date

from cabledger.cli import commands
from cabledger.operators.rules import RuleThresholds
from cabledger.plans import analyses, predictions, upkeep
from cabledger.reports.standard import TOP_LOCATIONS
from cabledger.sources.monthly import MonthlyFile, checked_month
from cabledger.sources.warehouse import TableNames

_SHOW_DEFAULT = "default %(default)s"


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments hold the command's handler as ``action``."""
    parser = ArgumentParser(
        prog="cabledger",
        description="Load, clean and analyze cab trips. @FILE reads arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable, *option_groups: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in (_warehouse, *option_groups):
            add_options(subparser.add_argument)
        return subparser.add_argument

    _add_core_commands(add_command)
    _add_maintenance_commands(add_command)
    _add_analysis_commands(add_command)
    _add_stream_commands(add_command)
    return parser


def _add_core_commands(add_command: Callable) -> None:
    add = add_command(
        "run",
        commands.run_everything,
        _add_file_args,
        _add_quarantine_args,
        _add_rule_args,
        _add_output_args,
        _add_ranking_args,
    )
    add("--incremental", action="store_true", help="clean only new and changed months")

    add_command("ingest", commands.load_months, _add_file_args, _add_quarantine_args)
    add_command("transform", commands.rebuild_clean_table, _add_rule_args)
    add_command("export", commands.export_reports, _add_output_args, _add_ranking_args)
    add_command("refresh", commands.refresh_clean_table, _add_rule_args)
    add_command("status", commands.show_status, _add_file_args)


def _add_maintenance_commands(add_command: Callable) -> None:
    add_command("inspect", commands.inspect_files, _add_file_args, _add_rule_args)

    add = add_command(
        "reissue", commands.apply_reissue, _add_rule_args, _add_output_args
    )
    add("mode", choices=("diff", "replace", "merge"))
    add("reissued", type=_parse_monthly_file, metavar="MONTH=PATH")

    add = add_command("verify", commands.verify_clean_table, _add_rule_args)
    add("--repair", action="store_true", help="clean the outdated months again")

    add = add_command("compact", commands.compact_tables)
    add(
        "--file-megabytes",
        type=int,
        default=upkeep.TARGET_FILE_BYTES >> 20,
        help=_SHOW_DEFAULT,
    )

    add = add_command("derive", commands.derive_table, _add_rule_args)
    add("table", choices=commands.DERIVED_TABLES)


def _add_analysis_commands(add_command: Callable) -> None:
    add = add_command("sql", commands.export_sql, _add_output_args)
    add("sql_files", nargs="+", metavar="SQL_FILE")
    add(
        "--single-file",
        action="store_true",
        help="write one file; for small results only",
    )

    add = add_command(
        "analyze",
        commands.export_analyses,
        _add_rule_args,
        _add_zone_args,
        _add_output_args,
    )
    add(
        "names",
        nargs="+",
        choices=analyses.NAMES,
        metavar="NAME",
        help="one of %(choices)s",
    )

    add_command(
        "summarize", commands.summarize_month, _add_month_args, _add_output_args
    )
    add_command(
        "balance", commands.export_balanced_routes, _add_month_args, _add_output_args
    )

    add = add_command("forecast", commands.export_forecast, _add_output_args)
    add("start", type=date.fromisoformat, metavar="FIRST_DAY", help="yyyy-MM-dd")

    add = add_command("train", commands.train_model, _add_model_args)
    add(
        "--before",
        type=checked_month,
        metavar="MONTH",
        help="leave out this and later months",
    )
    add_command("score", commands.score_month, _add_model_args, _add_month_args)


def _add_stream_commands(add_command: Callable) -> None:
    add = add_command(
        "stream",
        commands.follow_raw_rows,
        _add_rule_args,
        _add_zone_args,
        _add_batch_args,
    )
    add("stream", choices=commands.STREAMS)
    add(
        "source",
        help="folder in which Parquet files with the raw table's columns arrive",
    )

    add = add_command("stream-month", commands.follow_month, _add_batch_args)
    add("source", type=_parse_monthly_file, metavar="MONTH=FOLDER")


def _warehouse(add: Callable) -> None:
    add("--warehouse", required=True, help="root folder or URI of all tables")
    add(
        "--raw-table",
        default=TableNames.raw,
        metavar="NAMESPACE.TABLE",
        help=_SHOW_DEFAULT,
    )
    add(
        "--clean-table",
        default=TableNames.clean,
        metavar="NAMESPACE.TABLE",
        help=_SHOW_DEFAULT,
    )
    add(
        "--time-zone",
        default="UTC",
        help="whose clock times zoned timestamps are loaded as",
    )
    add(
        "--no-catalog",
        dest="catalog",
        action="store_false",
        help="leave Spark's catalog alone",
    )
    add("--traceback", action="store_true", help="show where an error came from")


def _add_file_args(add: Callable) -> None:
    add(
        "--file",
        dest="files",
        action="append",
        default=[],
        type=_parse_monthly_file,
        metavar="MONTH=PATH",
        help="a month (yyyy-MM) and its Parquet file or folder; may be repeated",
    )
    add(
        "--months",
        nargs=3,
        metavar=("FIRST", "LAST", "PATTERN"),
        help="a range of months, and their path with {month} in it",
    )


def _add_quarantine_args(add: Callable) -> None:
    add(
        "--quarantine-unreadable",
        action="store_true",
        help="set unreadable rows aside instead of refusing their month",
    )


def _add_rule_args(add: Callable) -> None:
    for field in fields(RuleThresholds):
        option = "--" + field.name.replace("_", "-")
        add(option, type=field.type, default=field.default, help=_SHOW_DEFAULT)
    add(
        "--rule",
        dest="rules",
        action="append",
        default=[],
        nargs=3,
        metavar=("NAME", "CONDITION", "REASON"),
        help="a further rule, with the SQL condition that good rows meet; may be repeated",
    )


def _add_output_args(add: Callable) -> None:
    add("--output", help="folder for CSV files; default <warehouse>/reports")


def _add_ranking_args(add: Callable) -> None:
    add("--top-locations", type=int, default=TOP_LOCATIONS, help=_SHOW_DEFAULT)


def _add_zone_args(add: Callable) -> None:
    add("--zones", help="Parquet lookup table of the locations")


def _add_model_args(add: Callable) -> None:
    add("model", choices=predictions.MODELS)


def _add_month_args(add: Callable) -> None:
    add("month", type=checked_month, metavar="MONTH", help="yyyy-MM")


def _add_batch_args(add: Callable) -> None:
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; else stop when done",
    )
    add("--files-per-batch", type=int, help="by default, batches are limited by size")


def _parse_monthly_file(text: str) -> MonthlyFile:
    month, separator, path = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected MONTH=PATH, not {text!r}")
    try:
        return MonthlyFile(month, path)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
