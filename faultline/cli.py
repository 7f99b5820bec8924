"""Command-line interface. Exceptions propagate, so a failed job exits with a non-zero code."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from faultline import commands
from faultline.queries import QUERIES
from faultline.session import build_session
from faultline.sources.scratch import scratch_scope
from faultline.sources.warehouse import Warehouse
from faultline.streaming import live

COMMANDS = (
    commands.daily_all,
    commands.daily_sensors,
    commands.daily_equipments,
    commands.load_logs,
    commands.load_relation,
    commands.load_equipments,
    commands.build_assets,
    commands.build_fact,
    commands.convert_registers,
    commands.catch_up,
    commands.upsert_assets,
    commands.refresh_summary,
    commands.compact,
    commands.restate_fact,
    commands.archive_fact,
    commands.archive_deliveries,
    commands.snapshot_relation,
    commands.quarantine,
    commands.audit,
    commands.answer,
    commands.export_top_sensors,
    commands.failures,
    commands.sql,
    commands.register_tables,
    commands.follow_files,
    commands.follow_silver,
    commands.query,
)

_DATE = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}

_POSITIONALS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "the query"},
    "statement": {"help": "the SQL text"},
    "file_job": {"choices": live.FILE_JOBS},
    "silver_job": {"choices": live.SILVER_JOBS},
}

_OPTIONS = {
    "warehouse": {"help": "the root folder of the warehouse"},
    "data": {
        "help": "the root of a warehouse, or a folder with one NAME.parquet per input table"
    },
    "logs": {"help": "the folder in which *.log files land"},
    "relation": {
        "help": "a file, folder or glob of CSV with the header equipment_id,sensor_id"
    },
    "register": {"help": "a file, folder or glob of JSON lines"},
    "arrays": {"help": "a file, folder or glob of JSON array documents"},
    "target": {"help": "the folder to write; an earlier output in it is replaced"},
    "run_id": {
        "help": "give the id of a stopped run to do only what it left undone (default: a new run)"
    },
    "retry_delay": {
        "type": float,
        "metavar": "SECONDS",
        "help": "the wait before a retry (default: %(default)s)",
    },
    "every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running (default: take what has arrived, then stop)",
    },
    "day": _DATE | {"help": "the date of the copy"},
    "keep_from": _DATE | {"help": "the first day that stays in the fact"},
    "first": _DATE | {"help": "the first day, included"},
    "last": _DATE | {"help": "the last day, included"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    num_rows = options.pop("show", None)
    if command is list_queries:
        list_queries()
        return

    scratch_dir = options.pop("scratch")
    spark = build_session(
        settings={"spark.checkpoint.dir": scratch_dir} if scratch_dir else None
    )
    context = (
        Warehouse(spark, options.pop("warehouse")) if "warehouse" in options else spark
    )
    with scratch_scope(spark):
        result_df = command(context, **options)
        if output_path:
            result_df.write.parquet(output_path)
        elif result_df is not None:
            result_df.show(num_rows, truncate=False)


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:32} {_get_docstring_summary(query)}")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in :data:`COMMANDS`. DataFrame results can be saved or shown."""
    parser = argparse.ArgumentParser(
        "faultline", description="Load and analyse the sensor logs of equipment."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*COMMANDS, list_queries):
        name = "list" if command is list_queries else _to_kebab_case(command.__name__)
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        _add_command_arguments(subparser, inspect.signature(command))
        if command is not list_queries:
            subparser.add_argument(
                "--scratch",
                help="a shared working folder (default: spark.checkpoint.dir)",
            )
    return parser


def _add_command_arguments(
    parser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    for name, parameter in signature.parameters.items():
        if name in _POSITIONALS:
            parser.add_argument(name, **_POSITIONALS[name])
        elif name != "spark":
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                required=required,
                default=parameter.default,
                **_OPTIONS[name],
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many to print without --output",
        )


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
