"""Command-line interface: ``python -m daybook JOB --data-dir FOLDER [settings]``.

A job's keyword-only settings are exposed as options. Pass lists as space-separated values, and
mappings and databases as JSON. ``--config`` loads settings from a JSON file; options override it.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import NoneType, UnionType

from daybook.jobs import Job, all_jobs
from daybook.runs import log
from daybook.session import build_session

# Required because the defaults would make a scheduled run reprocess an old date or lose its output.
REQUIRED_SETTINGS = (
    "run_date",
    "run_dates",
    "last_day",
    "batch_starts",
    "copied_on",
    "predict_from",
    "output_dir",
)

# JSON type tags for settings annotated as ``object``, e.g. {"date": "2024-12-15"}.
_TAGGED_TYPES = {"date": date, "timestamp": datetime}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result."""
    jobs = all_jobs()
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    job = jobs[options.job]
    try:
        settings = job_settings(job, options)
    except (ValueError, TypeError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    warning_counter = _WarningCounter()
    log.addHandler(warning_counter)
    result_df = job(
        build_session(f"daybook {options.job}"), options.data_dir, **settings
    )
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show(truncate=False)
    if options.fail_on_alert and warning_counter.count:
        sys.exit(
            f"{options.job} finished, but raised {warning_counter.count} alert(s)."
        )


def job_settings(job: Job, options: argparse.Namespace) -> dict[str, object]:
    """Merge the config file and CLI options into validated, typed job settings."""
    types = _setting_types(job)
    provided = json.loads(Path(options.config).read_text()) if options.config else {}
    provided |= {name: value for name, value in vars(options).items() if name in types}
    if unknown := sorted(provided.keys() - types.keys()):
        raise ValueError(f"{job.__name__} has no settings {unknown}")
    if missing := [
        name for name in REQUIRED_SETTINGS if name in types and name not in provided
    ]:
        raise ValueError(f"{job.__name__} needs {', '.join(map(_option, missing))}")
    return {name: _coerce_value(value, types[name]) for name, value in provided.items()}


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--config", help="JSON file of settings")
        subparser.add_argument("--save-to", help="new folder for the result as Parquet")
        subparser.add_argument(
            "--fail-on-alert",
            action="store_true",
            help="exit with an error after any alert",
        )
        for setting, kind in _setting_types(job).items():
            nargs = "*" if typing.get_origin(kind) is Sequence else None
            default = json.dumps(job.__kwdefaults__[setting], default=str).replace(
                "%", "%%"
            )
            help_text = (
                "required" if setting in REQUIRED_SETTINGS else f"default: {default}"
            )
            subparser.add_argument(
                _option(setting), nargs=nargs, default=argparse.SUPPRESS, help=help_text
            )
    return parser


class _WarningCounter(logging.Handler):
    """Logging handler that counts a run's alerts, which are logged as warnings."""

    def __init__(self) -> None:
        super().__init__(logging.WARNING)
        self.count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1


def _option(setting: str) -> str:
    return "--" + setting.replace("_", "-")


def _setting_types(job: Job) -> dict[str, type]:
    hints = typing.get_type_hints(job)
    return {
        name: _unwrap_optional(hints[name])
        for name in inspect.getfullargspec(job).kwonlyargs
    }


def _unwrap_optional(kind: type) -> type:
    if typing.get_origin(kind) in (UnionType, typing.Union):
        return next(
            type_arg for type_arg in typing.get_args(kind) if type_arg is not NoneType
        )
    return kind


def _coerce_value(value: object, kind: type) -> object:
    """Coerce a CLI argument or JSON value to the setting's declared type."""
    kind = _unwrap_optional(kind)
    origin = typing.get_origin(kind)
    type_args = typing.get_args(kind)
    if value is None or kind is str:
        return value
    if kind is object:
        return _decode_tagged_value(value)
    if kind in (date, datetime):
        return kind.fromisoformat(value)
    if isinstance(value, str):
        value = json.loads(value)
    if origin is Sequence:
        return [_coerce_value(item, type_args[0]) for item in value]
    if origin is Mapping:
        return {key: _coerce_value(item, type_args[1]) for key, item in value.items()}
    return kind(**value) if dataclasses.is_dataclass(kind) else kind(value)


def _decode_tagged_value(value: object) -> object:
    if isinstance(value, list):
        return [_decode_tagged_value(item) for item in value]
    if isinstance(value, dict):
        if len(value) != 1 or not value.keys() <= _TAGGED_TYPES.keys():
            raise ValueError(f"{value} is not tagged with one of {list(_TAGGED_TYPES)}")
        [(tag, text)] = value.items()
        return _TAGGED_TYPES[tag].fromisoformat(text)
    return value
