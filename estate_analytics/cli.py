"""Command-line interface: one subcommand per report, job and stream, with parameters as options."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from decimal import Decimal
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import Column

from estate_analytics.catalog import QUERIES, Query
from estate_analytics.session import build_session

ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    time: time.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and show its result or write it as Parquet."""
    args = vars(build_parser().parse_args(argv))
    query = QUERIES[args["query"]]
    result = query(build_session(), args["source"], **_build_query_kwargs(query, args))
    if args["output"]:
        result.write.parquet(args["output"])
    else:
        result.show(args["show"], truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the query signatures, so that the two stay in sync."""
    parser = argparse.ArgumentParser(prog="estate-analytics", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("source", help="folder of input tables")
        command.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for parameter in _get_keyword_parameters(query):
            if _is_option_group(parameter):
                for field, hint in get_type_hints(parameter.annotation).items():
                    _add_option(command, field, hint, getattr(parameter.default, field))
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_keyword_parameters(query: Query) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _is_option_group(parameter: inspect.Parameter) -> bool:
    """Check for a named tuple, such as a schedule, whose fields become separate options."""
    return hasattr(parameter.default, "_fields")


def _add_option(
    command: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    if get_origin(hint) is UnionType:
        (hint,) = set(get_args(hint)) - {NoneType, Column}
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(hint) is Literal:
        kwargs = {"choices": get_args(hint)}
    elif get_origin(hint) is Sequence:
        kwargs = {"nargs": "+"}
    elif get_origin(hint) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        kwargs = {"type": ARGUMENT_PARSERS[hint]}
    flag = "--" + name.replace("_", "-").lower()
    command.add_argument(
        flag, dest=name, default=default, help=f"default: {default}", **kwargs
    )


def _build_query_kwargs(query: Query, args: dict[str, object]) -> dict[str, object]:
    return {
        parameter.name: (
            parameter.annotation(*[args[field] for field in parameter.default._fields])
            if _is_option_group(parameter)
            else args[parameter.name]
        )
        for parameter in _get_keyword_parameters(query)
    }
