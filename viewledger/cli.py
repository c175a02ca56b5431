"""Command-line interface that exposes each job in ``viewledger.commands`` as a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from viewledger.commands import COMMANDS, UPDATE_MODES
from viewledger.queries.catalog import get_all_queries

_MAX_DISPLAY_ROWS = 50


def month(text: str) -> str:
    """Validate a ``yyyy-MM`` argument and return it unchanged."""
    date.fromisoformat(f"{text}-01")
    return text


# argparse settings for each job parameter. Parameters with a default become optional flags.
_ARGUMENTS = {
    "logs": {"help": "the folder of daily YYYYMMDD.json files"},
    "file_name": {"help": "the name of one daily file"},
    "warehouse": {"help": "the folder that holds the tables"},
    "mode": {
        "choices": list(UPDATE_MODES),
        "help": "add missing days, replace delivered days whole, or merge by contract and day",
    },
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "name",
        "help": "see the command 'list'",
    },
    "data_dir": {"help": "the folder that holds the input tables as <name>.parquet"},
    "apps": {
        "help": "a Parquet table of app_name and category, in place of the built-in one"
    },
    "months": {
        "nargs": "+",
        "type": month,
        "metavar": "yyyy-MM",
        "help": "the months to cover",
    },
    "load_id": {"help": "names the run; repeating it only completes what is missing"},
    "database": {
        "help": "a TOML file that puts the daily and monthly tables in a database"
    },
    "target": {"help": "the folder that gets one CSV folder per export"},
    "wording": {"help": "a TOML file with the tables [headers] and [labels]"},
    "single_csv_file": {
        "action": "store_true",
        "help": "export as one file, for small data",
    },
    "every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewledger", description="Viewing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for command, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        signature = inspect.signature(job)
        for name, parameter in list(signature.parameters.items())[1:]:
            is_required = parameter.default is parameter.empty
            arg_name = name if is_required else f"--{name.replace('_', '-')}"
            subparser.add_argument(arg_name, **_ARGUMENTS[name])
        if signature.return_annotation is not None:
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, memory and other Spark settings come from the launcher."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    output_path = args.pop("output", None)
    if command == "list":
        print(
            "\n".join(
                f"{name:33} {_get_docstring_summary(query)}"
                for name, query in get_all_queries().items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewledger").setLevel(logging.INFO)
    spark_conf = {
        "spark.app.name": f"viewledger {command}",
        "spark.ui.enabled": "false",
    }
    spark = SparkSession.builder.config(map=spark_conf).getOrCreate()
    result_df = COMMANDS[command](spark, **args)
    if output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
