"""Build a project, or run a ready-made job, from the command line."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.index import all_jobs
from tablewright.plans.project import BuildFailed
from tablewright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    run_cmd = commands.add_parser(
        "run", parents=[common_parser], help="run a ready-made job"
    )
    run_cmd.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from 'list'"
    )
    run_cmd.add_argument(
        "folder", help="the folder that holds one <table>.parquet per input table"
    )
    run_cmd.set_defaults(command=_run_job)
    build_cmd = commands.add_parser(
        "build", parents=[common_parser], help="build a project"
    )
    build_cmd.add_argument(
        "project", help="where the Project is defined, as module:variable"
    )
    build_cmd.add_argument("schema", help="the schema to build it in")
    build_cmd.add_argument(
        "--full-refresh", action="store_true", help="rebuild incremental models"
    )
    build_cmd.set_defaults(command=_build_project)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    _write_or_show(
        all_jobs()[options.job](_create_session(options), options.folder),
        options.output,
    )


def _build_project(options: argparse.Namespace) -> None:
    project = pkgutil.resolve_name(options.project)
    try:
        build = project.build(
            _create_session(options), options.schema, full_refresh=options.full_refresh
        )
    except BuildFailed as exc:
        _write_or_show(exc.build.report(), options.output)
        raise SystemExit(str(exc)) from exc
    _write_or_show(build.report(), options.output)


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
