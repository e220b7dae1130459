"""The command line, for a scheduler or a person. Spark's own settings come from spark-submit."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopmart.catalog import JOBS, STREAMS
from hoopmart.plans import daily, ingest, publish, questions, revisions, star_load
from hoopmart.quality.stored import count_violations
from hoopmart.reports import dashboard
from hoopmart.season import SEASON, Season
from hoopmart.session import build_session
from hoopmart.sources.feeds import FORMATS, Feeds
from hoopmart.warehouse import star
from hoopmart.warehouse.database import CONNECTIONS, Database
from hoopmart.warehouse.store import Warehouse

MAX_DISPLAY_ROWS = 50

# The database login is taken from these variables, to keep it out of the process list.
CREDENTIAL_ENV_VARS = {"user": "HOOPMART_DB_USER", "password": "HOOPMART_DB_PASSWORD"}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is None:
        print(options.text())
        return
    if options.command is _run:
        if not (options.feeds or options.warehouse):
            parser.error("a job needs --feeds, --warehouse or both")
        root = [f"root={options.warehouse}"] if options.warehouse else []
        try:
            options.parameters = parse_job_parameters(
                JOBS[options.job], options.set + root
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hoopmart").setLevel(logging.INFO)
    try:
        result = options.command(build_session(), options)
    except questions.RejectedDraft as error:
        parser.exit(1, f"rejected: {error}\n")
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def parse_job_parameters(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Read ``name=value`` texts into the types of the job's optional parameters."""
    readers = {
        int: int,
        float: float,
        bool: lambda text: bool(("false", "true").index(text.lower())),
        date: date.fromisoformat,
        date | None: date.fromisoformat,
        Sequence[str]: lambda text: text.split(","),
        Sequence[date]: _dates,
        Season: _season,
    }
    optional = dict(list(inspect.signature(job).parameters.items())[2:])
    parameters = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in optional:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}, only {list(optional)}"
            )
        try:
            parameters[name] = readers.get(optional[name].annotation, str)(text)
        except ValueError as error:
            raise ValueError(f"{text!r} is no value for {name}") from error
    return parameters


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the feeds whole and add to the star what it lacks: all five steps, or the ones named."""
    feeds = _create_feeds(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    if options.step:
        daily.DailyLoad(feeds, warehouse, options.season).run(options.step)
    else:
        daily.load_star(feeds, warehouse, options.season)


def _revise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry trades and revised box scores into the star."""
    revisions.revise_star(
        _create_feeds(spark, options), _require_loaded_warehouse(spark, options)
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the dashboard's data from the star, and print the folder of each data set."""
    for name, export in dashboard.refresh(
        _require_loaded_warehouse(spark, options), options.game
    ).items():
        print(name, export.folder())


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a season into the normalised tables and load the star from them."""
    warehouse = Warehouse(spark, options.warehouse)
    return star_load.rebuild(_create_feeds(spark, options), warehouse, options.season)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the records of all six feeds in flat tables."""
    return ingest.ingest(
        _create_feeds(spark, options), Warehouse(spark, options.warehouse)
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep the star or live tables current: take in what is new, once or at an interval."""
    feeds = _create_feeds(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    stream = STREAMS[options.stream](
        feeds, warehouse, options.season, options.batch_bytes
    )
    stream.start(options.every).awaitTermination()
    return stream.result()


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the stored star rows that break a key, a reference or a required column."""
    return count_violations(_require_loaded_warehouse(spark, options), star.TABLES)


def _ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check a SQL query and run it on the warehouse."""
    return questions.QuestionDesk(_require_loaded_warehouse(spark, options)).execute(
        options.sql
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the star's new rows to a relational database."""
    login = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    database = Database(spark, options.url, login, options.connections)
    return publish.publish(_require_loaded_warehouse(spark, options), database)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the listed jobs. A report reads the star if it is given a warehouse."""
    if not options.feeds:
        _require_loaded_warehouse(spark, options)
    return JOBS[options.job](spark, options.feeds, **options.parameters)


def _job_list() -> str:
    return "\n".join(
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )


def _create_feeds(spark: SparkSession, options: argparse.Namespace) -> Feeds:
    return Feeds(spark, options.feeds, options.format)


def _require_loaded_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    """Absent tables read as empty ones, so a mistyped path would pass every check."""
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.last_run(*star.TABLES):
        raise SystemExit(f"nothing has been loaded into {warehouse.root}")
    return warehouse


def _dates(text: str) -> list[date]:
    return [date.fromisoformat(day) for day in text.split(",")]


def _season(text: str) -> Season:
    start, as_of = _dates(text)
    return Season(start, as_of)


def _build_parser() -> argparse.ArgumentParser:
    source, target, result = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    source.add_argument(
        "--feeds", required=True, help="the folder in which the feeds land"
    )
    source.add_argument("--format", choices=FORMATS, default="parquet")
    source.add_argument("--season", type=_season, default=SEASON, metavar="START,AS_OF")
    target.add_argument(
        "--warehouse", required=True, help="the root folder of the tables"
    )
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(
        prog="hoopmart", description="A basketball data warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        return added

    load = add(_load, source, target)
    load.add_argument("--step", action="append", choices=daily.STEPS)
    add(_revise, source, target)
    charts = add(_dashboard, target)
    charts.add_argument(
        "--game", action="append", default=[], help="refresh only this game"
    )
    add(_rebuild, source, target, result)
    add(_ingest, source, target, result)
    stream = add(_stream, source, target, result)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("--every", help='an interval such as "10 minutes"')
    stream.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of this size"
    )
    add(_check, target, result)
    add(_ask, target, result).add_argument("sql")
    database = add(_publish, target, result)
    database.add_argument("--url", required=True, help="a JDBC address")
    database.add_argument("--connections", type=int, default=CONNECTIONS)
    run = add(_run, result)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--feeds", help="the folder of Parquet feeds")
    run.add_argument(
        "--warehouse", help="the root folder of the tables that the job uses"
    )
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    for name, text in {"jobs": _job_list, "tables": questions.describe_tables}.items():
        commands.add_parser(name, help=f"List the {name}.").set_defaults(
            command=None, text=text
        )
    return parser
