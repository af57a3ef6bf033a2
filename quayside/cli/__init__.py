"""The `quayside` command-line interface.

Each command is a function. Its `spark` parameter receives the SparkSession. Other parameters become
positional arguments, or options if they have a default.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.cli import files, landing, messages, queries, warehouse
from quayside.errors import JobFailed
from quayside.session import build_session

COMMANDS = [
    command
    for module in (files, messages, landing, warehouse, queries)
    for command in module.COMMANDS
]

_MAX_DISPLAY_ROWS = 100

# Streaming errors are truncated at this header because the query plan after it obscures the cause.
_STREAMING_PLAN_HEADER = "\n=== Streaming Query ==="

log = logging.getLogger("quayside")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 1 if the job reported a failure, otherwise 0."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Land raw data in tables."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), command
        )
    kwargs = vars(parser.parse_args(argv))
    command = kwargs.pop("command")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        kwargs["spark"] = build_session(f"quayside {command.__name__}")
    try:
        _finish(command(**kwargs))
    except (JobFailed, AnalysisException, StreamingQueryException) as exc:
        log.error("%s", str(exc).partition(_STREAMING_PLAN_HEADER)[0])
        return 1
    return 0


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    parameters = inspect.signature(command).parameters
    for parameter in (parameters[name] for name in parameters if name != "spark"):
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            is_list = parameter.annotation == list[str]
            parser.add_argument(parameter.name, nargs="+" if is_list else None)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            arg_type = int if parameter.annotation is int else str
            parser.add_argument(option, type=arg_type, default=parameter.default)


def _finish(result: DataFrame | StreamingQuery | str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)
