"""Command-line interface. Run ``python -m surebook --help`` for a list of commands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from surebook.audit.evidence import export_evidence
from surebook.audit.log import search
from surebook.catalogue import all_queries
from surebook.feed.history import build_version_history, get_versions_as_of
from surebook.feed.merges import MonthlyGoldRefresh, list_received_months
from surebook.ingest.loading import ErrorThresholds, load_accepted_files, load_bronze
from surebook.intake.conforming import DRAW_SEED
from surebook.intake.fault_drill import FAULT_SHARE
from surebook.plans.dashboard import Extracts, search_corrections
from surebook.plans.full_run import Destinations, run_flow
from surebook.plans.source_preparation import prepare_source, read_upstream_csv
from surebook.policy.gold import VALUATION_DATE
from surebook.session import start_session
from surebook.sources.csv_files import write_csv
from surebook.sources.stores import PathTable, create_schema
from surebook.sources.tables import SCHEMAS
from surebook.sources.text_lines import read_lines
from surebook.streaming.appends import AuditStream, BronzeStream, GateRouter
from surebook.streaming.gold import GoldStream
from surebook.streaming.monitors import LiveLapseRates, QualityWindows
from surebook.streaming.spells import BlockedSpells

_PREVIEW_ROWS = 50

_STREAM_JOBS = {
    "bronze": BronzeStream,
    "routing": GateRouter,
    "audit": AuditStream,
    "gold": GoldStream,
    "quality": QualityWindows,
    "lapse-rates": LiveLapseRates,
    "blocked-spells": BlockedSpells,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the Spark session configured by ``spark-submit`` or the environment."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("surebook").setLevel(logging.INFO)
    args.perform(args)


def _run(args: argparse.Namespace) -> None:
    """Run the full pipeline: Bronze, quality gate, Gold, audit log and serving extracts."""
    spark = start_session()
    if args.schema:
        create_schema(spark, args.schema)
        destinations = Destinations.in_catalog(
            args.schema, f"{args.folder}/runs", args.format
        )
    else:
        destinations = Destinations.in_folder(args.folder, args.format)
    run_flow(
        spark,
        _resolve_source(spark, args),
        destinations,
        args.valuation_date,
        args.run_id,
        **_csv_options(args),
    )


def _ingest(args: argparse.Namespace) -> None:
    """Overwrite Bronze without running the downstream stages."""
    spark = start_session()
    bronze = PathTable(f"{args.folder}/bronze", format=args.format)
    load_bronze(spark, _resolve_source(spark, args), bronze, **_csv_options(args))


def _validate(args: argparse.Namespace) -> None:
    """Validate each CSV file and load the accepted files into Bronze."""
    lines = read_lines(start_session(), args.source)
    bronze, results = (
        PathTable(f"{args.folder}/{name}") for name in ("bronze", "verdicts")
    )
    _show(
        load_accepted_files(
            lines,
            bronze,
            results,
            ErrorThresholds(args.most_malformed, args.most_blocked),
        )
    )


def _prepare(args: argparse.Namespace) -> None:
    """Convert an upstream CSV extract into a policy source with injected faults."""
    upstream = read_upstream_csv(start_session(), args.source, args.multi_line)
    prepare_source(upstream, args.folder, args.seed, args.fault_share)


def _refresh(args: argparse.Namespace) -> None:
    """Merge each completed month of a Parquet change feed into Gold, including late-arriving files."""
    spark = start_session()
    extract = spark.read.parquet(args.extract)
    changes = spark.read.parquet(args.source)
    current_month = datetime.now(UTC).date().replace(day=1)
    completed_months = [
        month for month in list_received_months(changes) if month < current_month
    ]
    MonthlyGoldRefresh(spark, args.folder).run(extract, changes, completed_months)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    spark = start_session()
    job = _STREAM_JOBS[args.job](spark, args.folder)
    if args.extract:
        job.start_from(spark.read.parquet(args.extract))
    source_stream = spark.readStream.schema(SCHEMAS[job.source_table]).parquet(
        args.source
    )
    job.start(source_stream, args.every).awaitTermination()
    _show(job.result())


def _export_evidence(args: argparse.Namespace) -> None:
    """Export a Parquet audit log as monthly CSV folders, and verify them."""
    _show(
        export_evidence(start_session().read.parquet(args.source), args.folder).orderBy(
            "log_month"
        )
    )


def _dashboard(args: argparse.Namespace) -> None:
    """Preview the dashboard from a run's extracts, or export its panels in full."""
    extracts = Extracts.read(start_session(), f"{args.folder}/extracts")
    corrections = search(extracts.corrections, args.search)
    panels = {
        "figures": extracts.figures(),
        "durations": extracts.duration_profile(),
        "corrections": corrections,
    }
    for name, panel in panels.items():
        if args.output:
            write_csv(panel, f"{args.output}/{name}")
        else:
            _show(panel)


def _search(args: argparse.Namespace) -> None:
    """Search a folder of extracts for corrections whose policy id matches a pattern, and write them as CSV."""
    search_corrections(start_session(), args.source, args.text, args.folder)


def _build_history(args: argparse.Namespace) -> None:
    """Write the policy version history (SCD Type 2) from a Parquet change feed and its initial extract."""
    read_parquet = start_session().read.parquet
    PathTable(args.folder).replace(
        build_version_history(read_parquet(args.extract), read_parquet(args.source))
    )


def _snapshot_as_of(args: argparse.Namespace) -> None:
    """Write a point-in-time snapshot of the policy book from a stored version history."""
    PathTable(args.folder).replace(
        get_versions_as_of(PathTable(args.source).read(start_session()), args.moment)
    )


def _run_query(args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    result = all_queries()[args.name](start_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _list_queries(_args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:30} {inspect.getdoc(query)}")


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> str | DataFrame:
    return spark.read.parquet(args.source) if args.parquet else args.source


def _csv_options(args: argparse.Namespace) -> dict[str, bool]:
    return {"multi_line": args.multi_line, "by_header": args.by_header}


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _show(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="surebook", description="Validate, enrich and audit a policy book."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(perform=handler)
        return subparser

    def add_job(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("source", help="a file, folder or glob to read")
        subparser.add_argument("folder", help="the folder to write to")
        return subparser

    run = add_job("run", _run)
    ingest = add_job("ingest", _ingest)
    prepare = add_job("prepare", _prepare)
    for job_parser in (run, ingest, prepare):
        job_parser.add_argument(
            "--multi-line",
            action="store_true",
            help="quoted values may hold line breaks",
        )
    for job_parser in (run, ingest):
        job_parser.add_argument(
            "--by-header",
            action="store_true",
            help="take columns by name, and keep extra ones",
        )
        job_parser.add_argument(
            "--parquet",
            action="store_true",
            help="the source is a typed Parquet extract, not CSV",
        )
        job_parser.add_argument(
            "--format",
            default="parquet",
            help="the data source in which layers are stored",
        )
    run.add_argument(
        "--schema",
        help="store the layers as tables in this catalog schema, not in the folder",
    )
    run.add_argument(
        "--valuation-date", type=date.fromisoformat, default=VALUATION_DATE
    )
    run.add_argument(
        "--run-id", help="a name for the run; use it again to resume after a failure"
    )
    prepare.add_argument("--seed", type=int, default=DRAW_SEED)
    prepare.add_argument(
        "--fault-share", type=float, default=FAULT_SHARE, metavar="SHARE"
    )

    validate = add_job("validate", _validate)
    validate.add_argument(
        "--most-malformed",
        type=float,
        default=ErrorThresholds.malformed,
        metavar="SHARE",
    )
    validate.add_argument(
        "--most-blocked", type=float, default=ErrorThresholds.blocked, metavar="SHARE"
    )

    refresh = add_job("refresh", _refresh)
    stream = add_job("stream", _stream)
    for job_parser in (refresh, add_job("history", _build_history)):
        job_parser.add_argument(
            "--extract",
            required=True,
            help="the Parquet extract from which the feed starts",
        )
    stream.add_argument(
        "--extract",
        help="the Parquet extract from which the gold and lapse-rates jobs start",
    )
    stream.add_argument("--job", required=True, choices=_STREAM_JOBS)
    stream.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without one, stop when caught up",
    )

    add_job("as-of", _snapshot_as_of).add_argument(
        "--moment",
        required=True,
        type=_parse_utc_time,
        help="an ISO time; UTC by default",
    )
    add_job("evidence", _export_evidence)
    add_job("search", _search).add_argument(
        "--text", default="", help="a regular expression; without one, all match"
    )

    dashboard = add_command("dashboard", _dashboard)
    dashboard.add_argument("folder", help="the folder that a run wrote to")
    dashboard.add_argument(
        "--search",
        default="",
        help="show only corrections whose policy id matches this pattern",
    )
    dashboard.add_argument(
        "--output", help="a folder to write each panel to, in full and as CSV"
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument("data", help="the folder of input tables")
    query.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of printing it",
    )

    add_command("list", _list_queries)
    return parser
