"""Command-line interface: `python -m hearthline <job> <data_dir> [options]`.

Arguments are derived from each job's signature: required parameters are positional, and the rest are options.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException

from hearthline import jobs
from hearthline.errors import InputError
from hearthline.functions.dates import DateFormat
from hearthline.functions.months import Period
from hearthline.plans.reports.profiles import Profile, get_profile
from hearthline.session import build_session
from hearthline.sources.csv_files import publish_csv
from hearthline.sources.notation import ParseOptions
from hearthline.sources.store import SnapshotTable
from hearthline.streaming.runner import TriggerConfig

_PARSERS = {
    date: date.fromisoformat,
    Period: Period.parse,
    Profile: get_profile,
    DateFormat: DateFormat.parse,
}

# Dataclass parameters whose fields are exposed as individual CLI options.
_OPTION_GROUPS = {"pace": TriggerConfig, "notation": ParseOptions}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthline", description="Reports on homeless-services enrollments."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the result there instead of showing it",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="the format for --save",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    name, output_dir, file_format, num_rows = (
        arguments.pop(key) for key in ("job", "save", "format", "show")
    )
    for group in (
        _OPTION_GROUPS.keys() & inspect.signature(getattr(jobs, name)).parameters.keys()
    ):
        cls = _OPTION_GROUPS[group]
        arguments[group] = cls(
            **{
                field.name: arguments.pop(field.name)
                for field in dataclasses.fields(cls)
            }
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)

    spark = build_session(f"hearthline {name}")
    try:
        result_df = getattr(jobs, name)(spark, **arguments)
    except (InputError, AnalysisException) as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 2
    if output_dir is None:
        result_df.show(num_rows, truncate=False)
    elif file_format == "csv":
        print(publish_csv(result_df, output_dir))
    else:
        print(SnapshotTable(spark, output_dir).save(result_df.write.format("parquet")))
    return 0


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add CLI arguments from the signature of `function`, skipping keyword-only parameters as they hold secrets."""
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "spark" or parameter.kind is parameter.KEYWORD_ONLY:
            continue
        arg_type = (get_args(hints[name]) or [hints[name]])[0]
        option = "--" + name.replace("_", "-")
        if name in _OPTION_GROUPS:
            _add_parameters(parser, arg_type)
            parser.set_defaults(**vars(parameter.default or arg_type()))
        elif parameter.default is parameter.empty:
            parser.add_argument(name, type=_make_argument_converter(arg_type))
        else:
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": _make_argument_converter(arg_type)}
            )
            if get_origin(hints[name]) is Sequence:
                kwargs["nargs"] = "*"
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _make_argument_converter(kind: type) -> Callable[[str], object]:
    def convert(text: str) -> object:
        try:
            return _PARSERS.get(kind, kind)(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert
