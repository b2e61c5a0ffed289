"""Build argparse arguments from command function signatures."""

import inspect
import re
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from types import UnionType
from typing import Literal, Union, get_args, get_origin

from wattline.periods import DAY, HOUR, MINUTE, SECOND, WEEK

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY, "w": WEEK}


def span(text: str) -> timedelta:
    """A duration such as `2s`, `15m`, `3h`, `1d` or `1w`."""
    if not (match := re.fullmatch(rf"([0-9]+)([{''.join(_DURATION_UNITS)}])", text)):
        raise ValueError(f"not a duration: {text!r}")
    return int(match[1]) * _DURATION_UNITS[match[2]]


def instant(text: str) -> datetime:
    """An ISO 8601 date or timestamp. UTC is assumed if no offset is given."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def resolve_as_of(as_of: datetime | None) -> datetime:
    """Return `as_of`, defaulting to the current UTC time."""
    return as_of or datetime.now(UTC)


def add_command(subparsers, handler: Callable) -> None:
    """Register a function as a subcommand.

    The first parameter receives the SparkSession. Of the rest, keyword-only parameters become
    options and the others become positional arguments.
    """
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        _to_kebab_case(handler.__name__),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(run=handler)
    _, *parameters = inspect.signature(handler).parameters.values()
    for parameter in parameters:
        options = _get_argparse_options(parameter.annotation)
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, **options)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", required=True, **options
            )
        else:
            options["default"] = parameter.default
            parser.add_argument(f"--{_to_kebab_case(parameter.name)}", **options)


def _get_argparse_options(annotation) -> dict:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin in (UnionType, Union):
        return _get_argparse_options(type_args[0])
    if origin is list:
        return {"nargs": "+", **_get_argparse_options(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": "store_true"}
    if converter := {timedelta: span, datetime: instant}.get(annotation):
        return {"type": converter, "help": converter.__doc__}
    return {"type": annotation}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
