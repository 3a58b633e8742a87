"""Run the recommender on a table store, or run a single job on a data directory."""

import argparse
import inspect
import json
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import datetime
from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from reelrank.errors import InputError
from reelrank.models.settings import AlsSettings
from reelrank.operators.catalog import BadLinePolicy
from reelrank.plans.index import discover_jobs
from reelrank.session import start_session
from reelrank.sources.inputs import read_inputs
from reelrank.sources.table import new_label
from reelrank.streaming.service import Service
from reelrank.streaming.text_intake import ingest_new_text_files
from reelrank.workflows.adoption import bootstrap_store
from reelrank.workflows.build import build
from reelrank.workflows.catalog import apply_feed_files
from reelrank.workflows.lookups import export_documents, get_user_reports
from reelrank.workflows.ratings import ingest_files
from reelrank.workflows.store import Store

Arguments = argparse.Namespace

# Exit code for invalid input.
EXIT_BAD_INPUT = 1


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    try:
        return (
            arguments.command(spark or start_session(arguments.master), arguments) or 0
        )
    except (InputError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        print(error, file=sys.stderr)
    return EXIT_BAD_INPUT


def _init_store(spark: SparkSession, arguments: Arguments) -> None:
    """Initialize a store from a data directory's movies, stored ratings and recommendations."""
    tables = ("movies", "stored_ratings", "stored_recommendations")
    bootstrap_store(
        Store(spark, arguments.store), *read_inputs(spark, arguments.data_dir, *tables)
    )


def _ingest_ratings(spark: SparkSession, arguments: Arguments) -> None:
    """Append ratings files to the log, quarantining malformed records."""
    ingest_files(
        Store(spark, arguments.store),
        arguments.files,
        arguments.label,
        arguments.strict,
    )


def _upload_catalog(spark: SparkSession, arguments: Arguments) -> int:
    """Apply catalog feed files in the order given, and print the result for each file."""
    store = Store(spark, arguments.store)
    results_df = apply_feed_files(
        store, arguments.files, arguments.label, arguments.on_bad_line
    )
    results = sorted(results_df.collect())
    for result in results:
        print(json.dumps(result.asDict()))
    return 0 if all(result["status"] == "ok" for result in results) else EXIT_BAD_INPUT


def _ingest_inbox(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest new text files from the inbox's ratings and feeds directories."""
    ingest_new_text_files(Store(spark, arguments.store), arguments.inbox)


def _build(spark: SparkSession, arguments: Arguments) -> None:
    """Train on the full rating log, store the recommendations, and print the run's counts."""
    store = Store(spark, arguments.store)
    events = store.rating_log.read()
    movies = store.catalog.read()
    run = build(
        store, events, movies, _parse_settings(arguments), keep_old=arguments.keep_old
    )
    print(json.dumps(run.asDict()))


def _lookup(spark: SparkSession, arguments: Arguments) -> int:
    """Print each user's rated and recommended titles as JSON, or an error message."""
    report_rows = get_user_reports(
        Store(spark, arguments.store), arguments.users
    ).collect()
    reports_by_user = {report["user_id"]: report for report in report_rows}
    for report in map(reports_by_user.get, arguments.users):
        payload = {name: report[name] for name in ("rated", "recommended")}
        print(report["message"] or json.dumps(payload, ensure_ascii=False))
    return (
        0 if all(report["status"] == "ok" for report in report_rows) else EXIT_BAD_INPUT
    )


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Export every servable user's response to a new directory."""
    export_documents(Store(spark, arguments.store), arguments.folder)


def _serve(spark: SparkSession, arguments: Arguments) -> None:
    """Watch an inbox for lines, uploads and lookups, rebuilding periodically until stopped."""
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    store = Store(spark, arguments.store)
    settings = _parse_settings(arguments)
    options = {"text_files": arguments.text_files, "keep_old": arguments.keep_old}
    with Service(store, arguments.inbox, settings, **options) as service:
        service.run(arguments.rebuild_every, stop_event)


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run one job on a data directory, and write its result or show its first rows."""
    job_params = inspect.signature(arguments.job).parameters
    options = {
        name: value for name, value in vars(arguments).items() if name in job_params
    }
    if "settings" in job_params:
        options["settings"] = _parse_settings(arguments)
    result = arguments.job(spark, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("store", help="folder of the application's tables")
        return subparser

    add_command("adopt", _init_store).add_argument(
        "data_dir", help="folder of the input tables"
    )
    ingest = _add_file_arguments(add_command("ingest-ratings", _ingest_ratings))
    ingest.add_argument(
        "--strict", action="store_true", help="log nothing if any record is bad"
    )
    upload = _add_file_arguments(add_command("upload-catalog", _upload_catalog))
    upload.add_argument(
        "--on-bad-line",
        type=BadLinePolicy,
        choices=BadLinePolicy,
        default=BadLinePolicy.STOP,
    )
    add_command("take-text", _ingest_inbox).add_argument("inbox")
    rebuild = _add_settings_arguments(add_command("build", _build), AlsSettings())
    add_command("lookup", _lookup).add_argument("users", type=int, nargs="+")
    add_command("export", _export).add_argument("folder")
    serve = _add_settings_arguments(add_command("serve", _serve), AlsSettings())
    serve.add_argument("inbox", help="data folder into which new files are delivered")
    serve.add_argument("--rebuild-every", type=float, default=3600, metavar="SECONDS")
    serve.add_argument(
        "--text-files", action="store_true", help="follow ratings/ and feeds/"
    )
    for cmd_parser in (rebuild, serve):
        cmd_parser.add_argument(
            "--keep-old", action="store_true", help="keep earlier runs' rows"
        )

    run = commands.add_parser("run", help=_run.__doc__)
    jobs = run.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        summary = job.__doc__.splitlines()[0]
        _add_job_arguments(
            jobs.add_parser(name, help=summary, description=job.__doc__), job
        )
    return parser


def _add_file_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("files", nargs="+", help="UTF-8 files, folders or patterns")
    parser.add_argument(
        "--label",
        default=new_label("files"),
        help="name of this load; repeating a named load adds nothing twice",
    )
    return parser


def _add_settings_arguments(
    parser: argparse.ArgumentParser, defaults: AlsSettings
) -> argparse.ArgumentParser:
    add = parser.add_argument_group("model").add_argument
    add("--iterations", type=int, help="times that movies and users are refitted")
    add(
        "--lambda", dest="reg_lambda", type=float, help="strength of the regularization"
    )
    add("--rank", type=int, help="length of the vectors")
    add("--user-blocks", type=int, help="tasks that share the users")
    add("--movie-blocks", type=int, help="tasks that share the movies")
    add(
        "--implicit",
        action="store_true",
        help="read ratings as confidence in likes and dislikes",
    )
    add("--seed", type=int, help="picks the random start")
    parser.set_defaults(**asdict(defaults))
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI flag for each optional job parameter, inferring its type from the default."""
    parser.set_defaults(command=_run, job=job)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("--output", help="new folder for the result, as Parquet")
    for name, parameter in inspect.signature(job).parameters.items():
        if isinstance(parameter.default, AlsSettings):
            _add_settings_arguments(parser, parameter.default)
        elif parameter.default is not parameter.empty:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, **_argument_options(parameter.default)
            )


def _argument_options(default: object) -> dict:
    match default:
        case None:
            return {}
        case False:
            return {"action": "store_true"}
        case datetime():
            return {"type": datetime.fromisoformat, "help": "such as 2025-01-01T00:00Z"}
        case tuple():
            return {"nargs": "+", "type": type(default[0]) if default else str}
        case _:
            return {"type": type(default)}


def _parse_settings(arguments: Arguments) -> AlsSettings:
    return AlsSettings(
        **{f.name: getattr(arguments, f.name) for f in fields(AlsSettings)}
    )
