"""Run any job or query from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from batchgauge.analytics import queries as analytics
from batchgauge.models import queries as models
from batchgauge.plans import archiving, ingest, maintenance, quality, refresh, staging
from batchgauge.session import build_session
from batchgauge.settings import parse_settings
from batchgauge.sources.database import Database, DatabaseReport
from batchgauge.sources.historian import DEFAULT_FETCH, http_source
from batchgauge.streaming import queries as streaming
from batchgauge.streaming.files import DEFAULT_FILE_SOURCE, Arrivals

_JOB_MODULES = (
    refresh,
    archiving,
    staging,
    ingest,
    quality,
    maintenance,
    streaming,
    analytics,
    models,
)
_CREDENTIAL_ENV_VARS = {
    "user": "BATCHGAUGE_DB_USER",
    "password": "BATCHGAUGE_DB_PASSWORD",
}
_HISTORIAN_HEADERS_ENV_VAR = "BATCHGAUGE_HISTORIAN_HEADERS"
_OPTION_DEFAULTS = {
    **dict.fromkeys(
        (
            "output",
            "settings",
            "end",
            "now",
            "historian",
            "database",
            "archive",
            "landing",
        )
    ),
    "strict": False,
    "compact": False,
    "standards_in_database": False,
    "connections": DEFAULT_FETCH.connections,
    "files_per_increment": DEFAULT_FILE_SOURCE.files_per_increment,
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command line, run the job, and write or show its result."""
    options = _build_parser(modules).parse_args(argv)
    spark = build_session(options.master)
    result_df = options.job(spark, options.data, **_build_job_arguments(spark, options))
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="batchgauge", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).partition("\n\nArgs:")[0]
        job_params = inspect.signature(job).parameters.keys()
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job, **_OPTION_DEFAULTS)
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--result",
            help="new folder for the returned rows; without it, the first are shown",
        )
        command.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        if "output_dir" in job_params:
            command.add_argument(
                "--output",
                help="folder of the job's tables; use the same one for every run",
            )
        if job_params & {"settings", "resume"}:
            command.add_argument(
                "--settings",
                type=Path,
                help="TOML file with [report] and [resume] settings",
            )
        if "strict" in job_params:
            command.add_argument(
                "--strict",
                action="store_true",
                help="fail on bad input instead of setting it aside",
            )
        if "compact" in job_params:
            command.add_argument(
                "--compact",
                action="store_true",
                help="also gather the small files of closed dates",
            )
        if "resume" in job_params:
            command.add_argument(
                "--end",
                type=_moment,
                help="exclusive end of the run, if before the present",
            )
            command.add_argument(
                "--now",
                type=_moment,
                help="the present, to repeat a run; by default the clock",
            )
        if "archive_dir" in job_params:
            command.add_argument(
                "--archive",
                help="folder of the dated archives, to read only the needed days",
            )
        if "arrivals" in job_params:
            command.add_argument(
                "--landing",
                help="folder in which files arrive; by default the input table",
            )
            command.add_argument(
                "--files-per-increment",
                type=int,
                help="most files that one increment takes",
            )
        if "historian" in job_params:
            command.add_argument(
                "--historian",
                help="URL to fetch from, with {line}, {tags}, {start} and {end}",
            )
            command.add_argument(
                "--connections",
                type=int,
                help="requests to the historian in flight at once",
            )
        if job_params & {"target", "database"}:
            env_vars = " and ".join(_CREDENTIAL_ENV_VARS.values())
            required = job is refresh.refresh_in_database
            command.add_argument(
                "--database",
                required=required,
                help=f"JDBC URL; logs in with {env_vars}",
            )
        if "standards" in job_params:
            command.add_argument(
                "--standards-in-database",
                action="store_true",
                help="read the standards there too",
            )
    return parser


def _moment(text: str) -> datetime:
    return (
        datetime.now(UTC).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )


def _build_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    job_params = inspect.signature(options.job).parameters
    settings, resume = parse_settings(
        options.settings.read_text(encoding="utf-8") if options.settings else ""
    )
    kwargs = {
        "output_dir": options.output,
        "archive_dir": options.archive,
        "settings": settings,
        "resume": replace(
            resume, end=options.end or resume.end, now=options.now or resume.now
        ),
        "strict": options.strict,
        "compact": options.compact,
        "fetch": replace(
            DEFAULT_FETCH, connections=options.connections, plant_zone=resume.plant_zone
        ),
        "arrivals": Arrivals(options.landing, options.files_per_increment),
    }
    if options.historian:
        kwargs["historian"] = http_source(
            options.historian,
            json.loads(os.environ.get(_HISTORIAN_HEADERS_ENV_VAR, "{}")),
        )
    if options.database:
        credentials = {
            name: os.environ[env_var]
            for name, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        database = Database(spark, options.database, credentials)
        kwargs |= {"database": database, "target": DatabaseReport(database)}
        kwargs["standards"] = database if options.standards_in_database else None
    return {name: value for name, value in kwargs.items() if name in job_params}
