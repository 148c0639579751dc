"""Run the retail data jobs. Spark's own settings come from spark-submit or spark-defaults.conf."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from tillhouse import catalog
from tillhouse.plans import (
    bronze,
    custom,
    erasure,
    gold,
    refresh,
    run_log,
    sale_types,
    silver,
)
from tillhouse.plans.live import LiveSources
from tillhouse.plans.publish import MART_KEYS, publish
from tillhouse.sale_entry import export, register
from tillhouse.sale_entry.database_sales import register_in_database
from tillhouse.sale_entry.lookups import Lookups
from tillhouse.session import build_session, materialize
from tillhouse.sources import lookup_files
from tillhouse.sources.database import Database
from tillhouse.sources.extract import SCHEMAS, SOURCE_TABLES, Extract, Sources
from tillhouse.storage.lake import AREAS, Lake
from tillhouse.streaming import inputs, layers, runner

Command = Callable[[Namespace], int | None]
AddCommand = Callable[..., argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.run(args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, help_text: str, on_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        if on_lake:
            subparser.add_argument(
                "--lake", required=True, help="root folder of the stored tables"
            )
        return subparser

    _add_refresh_commands(add_command)
    _add_sale_entry_commands(add_command)
    _add_reporting_commands(add_command)
    return parser


def _add_refresh_commands(add_command: AddCommand) -> None:
    parser = add_command(
        "refresh", _cmd_refresh, "run the raw, clean and mart stages in order"
    )
    _add_source_options(parser)
    _add_retry_options(parser)
    parser.add_argument(
        "--repeat",
        action="store_true",
        help="go on refreshing, also after a failed pass",
    )
    parser.add_argument(
        "--pause", type=float, default=refresh.PAUSE_SECONDS, metavar="SECONDS"
    )

    parser = add_command("bronze", _cmd_bronze, "run the raw stage alone")
    _add_source_options(parser)
    _add_retry_options(parser)

    parser = add_command("silver", _cmd_silver, "run the cleaning stage alone")
    parser.add_argument(
        "--strict", action="store_true", help="fail on a sale that cannot be typed"
    )
    _add_retry_options(parser)

    _add_retry_options(add_command("gold", _cmd_gold, "run the mart stage alone"))

    parser = add_command(
        "stream", _cmd_stream, "keep all layers current from files as they land"
    )
    parser.add_argument(
        "--landing",
        required=True,
        help=f"folder with the subfolders {', '.join(SOURCE_TABLES)}",
    )
    _add_interval_options(parser)
    _add_retry_options(parser)

    parser = add_command(
        "compact",
        _cmd_compact,
        "rewrite each table as one folder, and list the paths no longer in use",
    )
    parser.add_argument(
        "--keep-versions",
        type=int,
        default=1000,
        help="versions that must stay readable",
    )

    parser = add_command(
        "erase",
        _cmd_erase,
        "erase customers from all layers, and list the old paths to remove",
    )
    parser.add_argument(
        "--ids", required=True, help="text files with one customer id per line"
    )


def _add_sale_entry_commands(add_command: AddCommand) -> None:
    parser = add_command("register", _cmd_register, "turn sale requests into sales")
    _add_form_input_options(parser)
    _add_sales_database_options(parser)

    parser = add_command(
        "register-stream",
        _cmd_register_stream,
        "register sale requests as their files land",
    )
    _add_form_input_options(parser)
    _add_interval_options(parser)

    parser = add_command(
        "export",
        _cmd_export,
        "export the sales as CSV, newest first, and list the exports it supersedes",
    )
    parser.add_argument("--to", required=True, help="folder for the exports")
    _add_sales_database_options(parser)


def _add_reporting_commands(add_command: AddCommand) -> None:
    parser = add_command(
        "publish",
        _cmd_publish,
        "merge the marts, or the tables of another area, into a relational schema",
    )
    parser.add_argument(
        "--database",
        type=Path,
        required=True,
        help="JSON file with the JDBC url and options",
    )
    parser.add_argument("--area", choices=AREAS, default="gold")
    parser.add_argument("--schema", help="by default the name of the area")

    parser = add_command(
        "sql", _cmd_sql, "store the result of a SQL text over the layers as a mart"
    )
    parser.add_argument("name")
    parser.add_argument("file", type=Path)

    parser = add_command("query", _cmd_query, "run a named query", on_lake=False)
    parser.add_argument("name", choices=catalog.queries(), metavar="name")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--extract", help="folder of Parquet source tables")
    source_group.add_argument(
        "--lake",
        help="a refreshed lake, which will do for most reports, audits and models",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are shown",
    )

    add_command("list", _cmd_list, "list the named queries", on_lake=False)


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--extract", help="folder of Parquet source tables")
    source_group.add_argument(
        "--live", type=Path, help="JSON file that says where the live sources are"
    )


def _add_retry_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--attempts", type=int, default=refresh.Retry.attempts, help="tries per stage"
    )
    parser.add_argument(
        "--retry-pause",
        type=float,
        default=refresh.Retry.pause_seconds,
        metavar="SECONDS",
    )


def _add_interval_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        default=runner.INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--until-caught-up",
        dest="interval",
        action="store_const",
        const=runner.AVAILABLE_NOW,
    )


def _add_form_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="folder of Parquet files with requests"
    )
    parser.add_argument(
        "--customers", required=True, help="CSV files of the customer lookup"
    )
    parser.add_argument("--products", required=True, help="CSV files of the price list")


def _add_sales_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        type=Path,
        help="JSON file with the JDBC url, if the sales are kept there",
    )
    parser.add_argument(
        "--table", default="sales", help="the sales table in that database"
    )


def _cmd_refresh(args: Namespace) -> int | None:
    lake = _lake(args)
    if args.repeat:
        return refresh.refresh_repeatedly(
            lake,
            partial(_read_sources, lake, args),
            _build_retry_policy(args),
            args.pause,
        )
    return int(
        refresh.refresh(
            lake, partial(_read_sources, lake, args), _build_retry_policy(args)
        )[-1].error
        is not None
    )


def _cmd_bronze(args: Namespace) -> int:
    return _run_single_stage(
        args, run_log.BRONZE, lambda lake: bronze.run(lake, _read_sources(lake, args))
    )


def _cmd_silver(args: Namespace) -> int:
    return _run_single_stage(
        args, run_log.SILVER, partial(silver.run, strict=args.strict)
    )


def _cmd_gold(args: Namespace) -> int:
    return _run_single_stage(args, run_log.GOLD, gold.run)


def _run_single_stage(
    args: Namespace, stage_name: str, stage_fn: Callable[[Lake], int]
) -> int:
    lake = _lake(args)
    (result,) = refresh.run_stages(
        lake, {stage_name: partial(stage_fn, lake)}, _build_retry_policy(args)
    )
    return int(result.error is not None)


def _cmd_stream(args: Namespace) -> None:
    lake = _lake(args)
    streams = {
        name: inputs.read_landing_stream(lake.spark, f"{args.landing}/{name}", table)
        for name, table in SOURCE_TABLES.items()
    }
    layers.start_refresh(
        lake, streams, args.interval, _build_retry_policy(args)
    ).awaitTermination()


def _cmd_register(args: Namespace) -> None:
    lake = _lake(args)
    requests = lake.spark.read.schema(SCHEMAS["sale_requests"]).parquet(args.requests)
    if args.database:
        result = register_in_database(
            lake,
            _load_database_config(args),
            args.table,
            requests,
            _load_lookups(lake, args),
        )
    else:
        result = register.register(lake, requests, _load_lookups(lake, args))
    print(
        f"Stored {result.new_sales} new sales and {result.new_rejections} new rejections"
    )


def _cmd_register_stream(args: Namespace) -> None:
    lake = _lake(args)
    requests = inputs.read_landing_stream(lake.spark, args.requests, "sale_requests")
    layers.start_registration(
        lake, requests, _load_lookups(lake, args), args.interval
    ).awaitTermination()


def _cmd_export(args: Namespace) -> None:
    lake = _lake(args)
    if args.database:
        sales = sale_types.cast_sales(
            materialize(
                _load_database_config(args).read(lake.spark, args.table, "sale_id")
            )
        ).strict()
    else:
        sales = register.sales_table(lake).read()
    print("current", export.export_sales(sales, args.to))
    for path in export.superseded_exports(lake.spark, args.to):
        print("superseded", path)


def _cmd_publish(args: Namespace) -> None:
    tables = {
        name: table.read() for name, table in _lake(args).tables(args.area).items()
    }
    publish(
        _load_database_config(args),
        tables,
        args.schema or args.area,
        MART_KEYS if args.area == "gold" else None,
    )


def _cmd_erase(args: Namespace) -> None:
    lake = _lake(args)
    for path in erasure.erase_customers(
        lake, lake.spark.read.csv(args.ids, "customer_id bigint", mode="FAILFAST")
    ):
        print(path)


def _cmd_sql(args: Namespace) -> None:
    custom.store_sql_mart(_lake(args), args.name, args.file.read_text())


def _cmd_compact(args: Namespace) -> None:
    lake = _lake(args)
    for table in [table for area in AREAS for table in lake.tables(area).values()]:
        table.compact()
        for path in table.unused_paths(
            max(table.version() - args.keep_versions + 1, 1)
        ):
            print(path)


def _cmd_query(args: Namespace) -> None:
    result = catalog.queries()[args.name](build_session(), args.extract or args.lake)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _cmd_list(_: Namespace) -> None:
    print(catalog.render_overview())


def _lake(args: Namespace) -> Lake:
    return Lake(build_session(), args.lake)


def _load_database_config(args: Namespace) -> Database:
    return Database(**json.loads(args.database.read_text()))


def _build_retry_policy(args: Namespace) -> refresh.Retry:
    return refresh.Retry(args.attempts, args.retry_pause)


def _load_lookups(lake: Lake, args: Namespace) -> Lookups:
    return Lookups.from_files(
        *[
            lookup_files.read_files(lake.spark, path)
            for path in (args.customers, args.products)
        ]
    )


def _read_sources(lake: Lake, args: Namespace) -> Sources:
    if args.extract:
        return Extract(lake.spark, args.extract).sources()
    return LiveSources.from_settings(json.loads(args.live.read_text())).read(lake)
