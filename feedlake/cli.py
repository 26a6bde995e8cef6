"""The command line: the pipeline's steps for a scheduler to call, and the ready-made jobs."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from feedlake.catalog import StreamCatalog
from feedlake.config import Run
from feedlake.errors import FeedlakeError
from feedlake.jobs import discover_jobs
from feedlake.plans.fetch import fetch_pages
from feedlake.plans.gold import build_gold
from feedlake.plans.ingest import plan_requests, with_outcome
from feedlake.plans.maintenance import compact_lake
from feedlake.plans.pipeline import run_pipeline
from feedlake.plans.polling import Poller
from feedlake.plans.scheduled import clean_stream, land_stream
from feedlake.session import build_session
from feedlake.sources.lake import Lake
from feedlake.sources.tables import SCHEMAS
from feedlake.sources.workspace import create_local_dataframe, save_table
from feedlake.streaming.refresh import LakeRefresh


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A refusal ends the process with its message and status 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FeedlakeError, AnalysisException) as error:
        raise SystemExit(f"feedlake: {error}") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], None], *positionals: str
    ) -> ArgumentParser:
        sub = commands.add_parser(action.__name__.strip("_"), help=action.__doc__)
        sub.set_defaults(command=action)
        for name in positionals:
            sub.add_argument(name)
        if "config" in positionals:
            sub.add_argument(
                "--run-id", help="stamped on the rows; a new one by default"
            )
        return sub

    whole_lake = [command(_run, "config"), command(_poll, "config")]
    for landing in (*whole_lake, command(_bronze, "config", "source", "tag")):
        landing.add_argument(
            "--responses", help="Parquet of responses to use instead of fetching"
        )
    silver = command(_silver, "config", "source", "tag")
    silver.add_argument(
        "--hour", type=_utc_time, help="as 2026-02-12T09, in UTC; now by default"
    )
    gold = command(_gold, "config", "source")
    gold.add_argument(
        "--day", type=date.fromisoformat, action="append", help="today by default"
    )
    refresh = command(_refresh, "config")
    refresh.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    refresh.add_argument(
        "--watch-folders",
        action="store_true",
        help="also list bronze for files of other writers",
    )
    compact = command(_compact, "config")
    compact.add_argument("--before", type=date.fromisoformat, help="today by default")
    command(_jobs)
    job = command(_job, "name", "tables")
    job.add_argument("--out", help="where to write; else rows are shown")
    return parser


def _run(options: Namespace) -> None:
    """Take all streams through bronze and silver to gold."""
    lake, run = _init_lake_and_run(options)
    responses = _load_responses(lake, lake.catalog, run, options)
    report = run_pipeline(lake, responses, run)
    if not report.documents and not _has_unchanged_pages(lake, responses):
        raise FeedlakeError(f"run {run.run_id} got no page of any stream")
    print(report.row_counts())


def _poll(options: Namespace) -> None:
    """Fetch the pages that are due, and take those that have changed to gold."""
    lake, run = _init_lake_and_run(options)
    poller = Poller(lake)
    if options.responses:
        responses = _load_responses(lake, lake.catalog, run, options)
    else:
        responses = fetch_pages(
            poller.due_requests(run.as_of.replace(tzinfo=None)), run.run_id
        )
    print(
        dict(sorted(poller.take(responses, run).groupBy("outcome").count().collect()))
    )


def _bronze(options: Namespace) -> None:
    """Land one run of one stream."""
    lake, run = _init_lake_and_run(options)
    stream = StreamCatalog([lake.catalog.stream(options.source, options.tag)])
    responses = _load_responses(lake, stream, run, options)
    pages = land_stream(lake, responses, options.source, options.tag, run.run_id)
    if not pages and not _has_unchanged_pages(lake, responses):
        raise FeedlakeError(
            f"run {run.run_id} got no page of {options.source}/{options.tag}"
        )
    print(pages, "pages landed")


def _silver(options: Namespace) -> None:
    """Clean one hour of one stream."""
    lake, run = _init_lake_and_run(options)
    print(
        clean_stream(lake, options.source, options.tag, run, options.hour or run.as_of)
    )


def _gold(options: Namespace) -> None:
    """Merge some days of one source."""
    lake, run = _init_lake_and_run(options)
    report = build_gold(lake, options.source, run, options.day or [run.as_of.date()])
    print(report.rows, "gold rows written")


def _refresh(options: Namespace) -> None:
    """Bring silver and gold up to date with new bronze files."""
    lake, run = _init_lake_and_run(options)
    refresh = LakeRefresh(lake, run if options.run_id else None, options.watch_folders)
    if options.every:
        refresh.start(processingTime=options.every).awaitTermination()
    else:
        refresh.catch_up()


def _compact(options: Namespace) -> None:
    """Merge the small silver and audit files of closed days."""
    lake, run = _init_lake_and_run(options)
    for table, days in compact_lake(lake, options.before or run.as_of.date()).items():
        print(f"{table}: {len(days)} days of streams rewritten")


def _jobs(_: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _job(options: Namespace) -> None:
    """Run a ready-made job on a folder of input tables."""
    job = discover_jobs().get(options.name)
    if job is None:
        raise FeedlakeError(
            f"there is no job {options.name!r}; `feedlake jobs` lists them"
        )
    where = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(build_session(), options.tables, **where)
    if options.out:
        print(
            save_table(result, f"{options.out}/results/{options.name}").count(),
            "rows written",
        )
    else:
        result.show()


def _init_lake_and_run(options: Namespace) -> tuple[Lake, Run]:
    run = Run(options.run_id) if options.run_id else Run()
    return Lake.from_file(build_session(), options.config), run


def _load_responses(
    lake: Lake, streams: StreamCatalog, run: Run, options: Namespace
) -> DataFrame:
    schema = SCHEMAS["api_responses"]
    if options.responses:
        return lake.spark.read.schema(schema).parquet(options.responses)
    first_pages = plan_requests(
        streams, create_local_dataframe(lake.spark, [], schema), lake.settings
    )
    return fetch_pages(first_pages, run.run_id)


def _has_unchanged_pages(lake: Lake, responses: DataFrame) -> bool:
    """Whether a run that landed nothing did so because its pages were unchanged."""
    successes = with_outcome(responses).where("outcome = 'success'")
    return lake.settings.skip_unchanged and not successes.isEmpty()


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC) if time.tzinfo else time
