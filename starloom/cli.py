"""Build and query a marketplace star schema on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from starloom import catalog, files, schemas
from starloom.errors import JobError
from starloom.plans import staging
from starloom.plans.bootstrap import bootstrap as bootstrap_sources
from starloom.plans.from_csv import build_from_csv
from starloom.plans.refresh import DATABASE_NAMES, Refresh
from starloom.quality.checks import require_passed
from starloom.quality.profiles import load_reviews_strictly
from starloom.session import build_session
from starloom.sources.csv_files import load_inbox, raise_on_rejected_files
from starloom.sources.jdbc import Database
from starloom.sources.tables import TableFolder, read_table
from starloom.streaming import order_feed, source_feeds
from starloom.warehouse.inferred import infer_members

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

STREAMS = {
    job.__name__: job
    for job in (
        order_feed.order_states,
        order_feed.status_transitions,
        order_feed.feed_health,
        source_feeds.daily_seller_revenue,
        source_feeds.latest_reviews,
        source_feeds.order_payment_match,
    )
}


def bootstrap(spark: SparkSession, arguments: Arguments) -> None:
    """Load an inbox of CSV files into nine cleansed source tables; fail if a file was refused."""
    target = TableFolder(spark, arguments.target)
    bootstrap_sources(arguments.inbox, target).show()
    raise_on_rejected_files(target.read("csv_files"))


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Load some layouts of an inbox, without cleansing; fail if a file was refused."""
    sources = [schemas.SOURCES[layout] for layout in arguments.layouts]
    raise_on_rejected_files(
        load_inbox(arguments.inbox, TableFolder(spark, arguments.target), sources)
    )


def ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Append the CSV files of one layout that arrived since the last run, each exactly once."""
    source = schemas.SOURCES[arguments.layout]
    source_feeds.csv_ingest(
        arguments.inbox, TableFolder(spark, arguments.target), source
    ).catch_up()


def strict_reviews(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the landed reviews typed; fail, publishing nothing, if any value does not convert."""
    load_reviews_strictly(
        read_table(spark, arguments.source, "raw_reviews"),
        TableFolder(spark, arguments.target),
    )


def stage(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the nine sources into a staging area."""
    staged = staging.stage_sources(
        _create_source_reader(spark, arguments.source),
        TableFolder(spark, arguments.target),
    )
    staging.build_staging_report(staged).show()


def refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild staging and the warehouse, validate, and publish if asked; fail, naming every failed check."""
    job = Refresh(TableFolder(spark, arguments.target), arguments.retry_delay)
    report = job.run(_create_source_reader(spark, arguments.source), arguments.resume)
    if arguments.database:
        database, names = _load_database_config(spark, arguments.database)
        job.publish(database, names=names)
    require_passed(report)


def from_csv(spark: SparkSession, arguments: Arguments) -> None:
    """Build and validate the warehouse straight from an inbox of CSV files; fail, naming every failed check."""
    job = Refresh(TableFolder(spark, arguments.target))
    build_from_csv(arguments.inbox, job).show(len(DATABASE_NAMES))
    require_passed(job.report())


def infer(spark: SparkSession, arguments: Arguments) -> None:
    """Give unknown ids placeholders in a refreshed warehouse and check it again; fail, naming every failed check."""
    job = Refresh(TableFolder(spark, arguments.target))
    infer_members(job.staging, job.warehouse).groupBy("table_name").count().show()
    require_passed(job.validate())


def validate(spark: SparkSession, arguments: Arguments) -> None:
    """Check a refreshed warehouse again; fail, naming every failed check."""
    require_passed(Refresh(TableFolder(spark, arguments.target)).validate())


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the tables of a SQL database with those of a refreshed warehouse and its staging."""
    database, names = _load_database_config(spark, arguments.database)
    Refresh(TableFolder(spark, arguments.target)).publish(
        database, arguments.tables, names
    )


def merge(spark: SparkSession, arguments: Arguments) -> None:
    """Apply the change feed of a source folder to a stored table; a new target is loaded first."""
    reload = arguments.reload or not files.exists(spark, arguments.target)
    catalog.get_all_queries()[arguments.name](
        spark, arguments.source, arguments.target, reload
    )


def stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep tables current from Parquet files in an inbox: once, or at an interval until stopped."""
    make_job = STREAMS[arguments.name]
    inputs = [arguments.inbox, TableFolder(spark, arguments.target)]
    if catalog.has_parameter(make_job, "orders"):
        if not arguments.source:
            raise JobError(f"{arguments.name} needs --source to look orders up in")
        inputs.append(read_table(spark, arguments.source, "src_orders"))
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    make_job(*inputs).start(**trigger).awaitTermination()


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query and show its first rows, or write all of them."""
    function = catalog.get_all_queries()[arguments.name]
    stored_under = (
        {"target": arguments.output}
        if catalog.has_parameter(function, "target")
        else {}
    )
    rows = function(spark, arguments.source, **stored_under)
    if arguments.output:
        TableFolder(spark, arguments.output).replace("result", rows)
    else:
        rows.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        arguments.command(build_session(arguments.master), arguments)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _create_source_reader(spark: SparkSession, source: str) -> staging.SourceReader:
    if source.endswith(".json"):
        return staging.make_database_reader(*_load_database_config(spark, source))
    return staging.make_folder_reader(TableFolder(spark, source))


def _load_database_config(
    spark: SparkSession, connection_file: str
) -> tuple[Database, dict[str, str]]:
    """A database and its table names. They come from a file to keep passwords off the command line."""
    settings = json.loads(Path(connection_file).read_text(encoding="utf-8"))
    names = settings.pop("tables", {})
    return Database(spark, **settings), names


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    commands = parser.add_subparsers(required=True, metavar="command")
    places = {
        "inbox": "folder in which CSV files arrive",
        "source": "folder of source tables; stage and refresh also take a .json connection file",
        "target": "folder that holds the job's tables",
        "database": ".json connection file",
    }

    def add(
        command: Callable[..., None], *positional: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for name in positional:
            subparser.add_argument(name, help=places[name])
        return subparser

    add(bootstrap, "inbox", "target")
    add(load, "inbox", "target").add_argument(
        "--layouts", nargs="+", choices=schemas.SOURCES, default=schemas.SOURCES
    )
    add(ingest, "inbox", "target").add_argument(
        "--layout", choices=schemas.SOURCES, required=True
    )
    add(strict_reviews, "source", "target")
    add(stage, "source", "target")
    refreshing = add(refresh, "source", "target")
    refreshing.add_argument(
        "--resume", action="store_true", help="continue a refresh that was stopped"
    )
    refreshing.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed task's second try",
    )
    refreshing.add_argument(
        "--database",
        help=".json connection file of a database to publish all tables to",
    )
    add(from_csv, "inbox", "target")
    add(infer, "target")
    add(validate, "target")
    publishing = add(publish, "target", "database")
    publishing.add_argument(
        "--tables", nargs="+", choices=DATABASE_NAMES, default=DATABASE_NAMES
    )

    queries = catalog.get_all_queries()
    merging = add(
        merge,
        "source",
        "target",
        names=[
            name for name in queries if catalog.has_parameter(queries[name], "reload")
        ],
    )
    merging.add_argument(
        "--reload", action="store_true", help="start over from the source's full tables"
    )
    streaming = add(stream, "inbox", "target", names=list(STREAMS))
    streaming.add_argument(
        "--source", help="folder of source tables, for streams that look orders up"
    )
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "5 minutes", say',
    )

    querying = add(query)
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}: {catalog.get_query_summary(function)}"
        for name, function in queries.items()
    )
    querying.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    querying.add_argument("source", help="folder of source tables")
    querying.add_argument(
        "--output",
        help="folder for result.parquet and for any tables that the query stores",
    )
    return parser
