"""The command line: `python -m wakeline --help`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.cleaning import get_cleaned_table
from wakeline.plans.clustering import SUMMARY_DIR
from wakeline.plans.compaction import compact
from wakeline.plans.merging import merge_into
from wakeline.plans.profiling import inspect_cleaned
from wakeline.plans.publishing import publish_clusters, publish_tables
from wakeline.plans.totals import refresh_reports
from wakeline.plans.workflow import STAGES, Layout, Workflow
from wakeline.queries import (
    clusters,
    dashboards,
    files,
    fleet,
    maintenance,
    maps,
    quality,
    tracks,
    traffic,
)
from wakeline.session import create_spark_session
from wakeline.sources.deliveries import (
    CompressedInboxSource,
    DownloadFolderSource,
    LineTableSource,
)
from wakeline.sources.raw_files import stream_raw_reports
from wakeline.sources.tables import (
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    RESENT_SCHEMA,
    stream_reports,
)
from wakeline.storage.catalog import quote_identifier
from wakeline.storage.folders import Folder
from wakeline.storage.tables import read_parquet
from wakeline.streaming.cleaning import LiveCleanedTable
from wakeline.streaming.ingest import RawIngest
from wakeline.streaming.positions import LivePositions
from wakeline.streaming.scoring import LiveClusterLabels
from wakeline.streaming.sessions import LiveSessions
from wakeline.streaming.traffic_map import LiveTrafficMap
from wakeline.streaming.windows import LiveTrafficWindows

QUERY_MODULES = (
    files,
    quality,
    traffic,
    maps,
    fleet,
    dashboards,
    clusters,
    tracks,
    maintenance,
)

STREAM_JOBS = {
    "raw": RawIngest,
    "cleaned": LiveCleanedTable,
    "windows": LiveTrafficWindows,
    "map": LiveTrafficMap,
    "positions": LivePositions,
    "sessions": LiveSessions,
    "clusters": LiveClusterLabels,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. What it returns is printed, or stored as Parquet with `--output`."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is _run and bool(options.deliveries) != bool(
        options.inbox or options.lines
    ):
        parser.error("--deliveries goes together with --inbox or --lines")
    result = options.command(spark or create_spark_session(), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made queries by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land, profile, clean, cluster, report and export."""
    deliveries = source = None
    if options.deliveries:
        deliveries = read_parquet(spark, options.deliveries, DELIVERY_SCHEMA)
    if options.inbox:
        source = CompressedInboxSource(spark, options.inbox)
    elif options.lines:
        source = LineTableSource(read_parquet(spark, options.lines, LINE_SCHEMA))
    elif options.downloads:
        source = DownloadFolderSource(spark, options.downloads)
        deliveries = source.deliveries()
    Workflow(
        spark,
        options.root,
        deliveries,
        source,
        exact_vessel_counts=options.exact,
        take_revisions=options.revisions,
        rebuild=options.rebuild,
    ).run(options.stages)


def _inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile the cleaned table exactly."""
    return inspect_cleaned(get_cleaned_table(spark, options.root.cleaned))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge resent reports into the cleaned table."""
    resent = read_parquet(spark, options.resent, RESENT_SCHEMA)
    merge_into(get_cleaned_table(spark, options.root.cleaned), resent)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the reports up to date, reading only the dates that have changed."""
    layout = options.root
    refresh_reports(
        get_cleaned_table(spark, layout.cleaned), layout.totals, layout.analytics
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the small files of the cleaned table."""
    return compact(get_cleaned_table(spark, options.root.cleaned))


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Register the cleaned table, the reports and any clusters as SQL tables."""
    layout = options.root
    publish_tables(
        get_cleaned_table(spark, layout.cleaned),
        layout.analytics,
        options.database,
        layout.warehouse,
    )
    if Folder(spark, layout.ml).exists(SUMMARY_DIR):
        publish_clusters(spark, layout.ml, options.database, layout.warehouse)
    if not options.sql:
        return None
    spark.sql(f"USE {quote_identifier(options.database)}")
    return spark.sql(options.sql)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a result current from the files that appear in a folder."""
    read = stream_reports if options.parquet else stream_raw_reports
    job = STREAM_JOBS[options.job](spark, options.folder)
    job.start(read(spark, options.source), options.every).awaitTermination()
    return job.result()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return get_named_queries()[options.name](spark, options.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Vessel-traffic analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--output", help="a new folder to store the result in, instead of printing it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, on_root: bool = True) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        if on_root:
            subparser.add_argument(
                "root", type=Layout, help="the folder that holds raw/, processed/, ..."
            )
        return subparser

    run = add(_run)
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.add_argument(
        "--exact", action="store_true", help="count vessels instead of estimating"
    )
    run.add_argument(
        "--revisions",
        action="store_true",
        help="let a file's last delivery replace its first",
    )
    run.add_argument(
        "--rebuild",
        action="store_true",
        help="clean raw/ anew; discards corrections and history",
    )
    run.add_argument("--deliveries", help="Parquet listing of the file transfers")
    content = run.add_mutually_exclusive_group()
    content.add_argument(
        "--downloads", help="folder of .csv.zst, .csv.gz or .csv.bz2 files"
    )
    content.add_argument(
        "--inbox", help="folder with a subfolder delivery_id=<id> per transfer"
    )
    content.add_argument("--lines", help="Parquet table with the delivered lines")

    add(_inspect)
    add(_merge).add_argument("resent", help="Parquet table of resent reports")
    add(_refresh)
    add(_compact)

    publish = add(_publish)
    publish.add_argument("--database", default="wakeline")
    publish.add_argument("--sql", help="a statement to run on the published tables")

    stream = add(_stream, on_root=False)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("source", help="the folder to watch for daily CSV files")
    stream.add_argument(
        "folder", help="where the job keeps its tables and its checkpoint"
    )
    stream.add_argument(
        "--parquet",
        action="store_true",
        help="watch for typed reports in Parquet instead",
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "10 minutes"'
    )

    query = add(_query, on_root=False)
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="the folder of input tables")
    return parser
