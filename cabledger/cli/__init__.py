"""Command-line interface: ``python -m cabledger <command> --warehouse <folder> ...``."""

import logging
from collections.abc import Sequence

from cabledger.cli.arguments import build_parser
from cabledger.session import build_session
from cabledger.sources.warehouse import TableNames, Warehouse

log = logging.getLogger("cabledger")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        table_names = TableNames(args.raw_table, args.clean_table)
        args.action(
            Warehouse(build_session(), args.warehouse, table_names, args.catalog), args
        )
    except Exception as error:
        log.error("%s", error, exc_info=args.traceback)
        return 1
    return 0
