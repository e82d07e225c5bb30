"""Run a query, a batch job or a streaming job on the tables in a data directory."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from airtally.config import Rules
from airtally.jobs import (
    consolidate,
    endings,
    exports,
    imports,
    merge,
    profiles,
    refresh,
    sketches,
    video_catalog,
    video_snapshot,
    work_lists,
)
from airtally.plans import get_named_queries
from airtally.session import build_session
from airtally.sources.curated import FORMATS, write_curated
from airtally.sources.day_files import SCHEMAS_BY_KIND
from airtally.sources.inputs import read_table_stream
from airtally.streaming import collector, curation, monitoring, sessions, watermarked

BATCH_JOBS = {
    "import-day-files": imports.import_day_files,
    "read-day-files": imports.load_day_files,
    "import-lookups": imports.import_lookups,
    "import-stream-pages": imports.import_stream_pages,
    "consolidate-streams": consolidate.consolidate_stream_files,
    "consolidate-videos": consolidate.consolidate_video_files,
    "refresh": refresh.refresh_curated_tables,
    "study": refresh.run_study,
    "backfill": endings.backfill_endings,
    "append-daily": endings.append_new_file_days,
    "merge-day-files": merge.merge_day_files,
    "upsert-videos": merge.upsert_videos,
    "upsert-accounts": merge.upsert_accounts,
    "profiles": profiles.rebuild_profiles,
    "video-snapshot": video_snapshot.take_video_snapshots,
    "video-catalog": video_catalog.update_video_catalog,
    "list-broadcasters": work_lists.list_broadcasters,
    "list-pending": work_lists.list_pending_broadcasters,
    "list-lookups": work_lists.list_lookup_batches,
    "sketch-broadcasters": sketches.sketch_active_broadcasters,
    "export-streams": exports.export_streams,
    "export-videos": exports.export_videos,
    "export-profiles": exports.export_profiles,
}

# Maps each command name to its streaming job and the input tables it reads.
STREAMING_JOBS = {
    "endings": (collector.collect_endings, ["stream_pages"]),
    "sightings": (collector.stream_sightings, ["stream_pages"]),
    "prompt-endings": (watermarked.follow_endings, ["sightings", "polls"]),
    "starts": (sessions.announce_starts, ["sightings"]),
    "sessions": (sessions.close_sessions, ["sightings", "polls"]),
    "status": (monitoring.report_poll_status, ["sightings", "polls"]),
    "audience": (monitoring.track_hourly_audience, ["sightings"]),
    "streams": (curation.curate_streams, ["ended_streams"]),
    "broadcasters": (curation.register_broadcasters, ["sightings"]),
    "archive-links": (curation.link_archives, ["ended_streams", "video_snapshots"]),
}


def utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# A command exposes an option if its function accepts it, as a parameter or as a field of `rules`.
OPTIONS = {
    "tag_id": {"help": "the platform's id of the tag"},
    "word": {"help": "the tag as a word, in any case"},
    "language": {"help": "the language of the streams to follow"},
    "miss_limit": {"type": int, "help": "missed polls after which a stream has ended"},
    "status_every": {"type": int, "help": "report on one poll in this many"},
    "cohort": {"help": "the cohort to work on"},
    "cohorts": {"nargs": "+", "help": "the cohorts to rebuild"},
    "min_duration_s": {
        "type": int,
        "help": "ignore archives of at most this many seconds",
    },
    "day": {"type": date.fromisoformat, "help": "the one snapshot to fold in"},
    "kind": {
        "choices": list(SCHEMAS_BY_KIND),
        "required": True,
        "help": "what the day files hold",
    },
    "after": {"type": utc_time, "help": "only streams that started after this time"},
    "before": {"type": utc_time, "help": "only streams that started before this time"},
    "step_s": {"type": int, "help": "the seconds in a bucket"},
    "size": {"type": int, "help": "ids per lookup request"},
    "late_polls": {"type": int, "help": "polls to wait for late sightings"},
    "every": {"help": "an interval like '2 minutes'; without one, stop once caught up"},
}
_RULE_FIELDS = [field.name for field in dataclasses.fields(Rules)]


def _add_subcommand(
    subparsers: argparse._SubParsersAction,
    name: str,
    function: Callable,
    needs_output: bool,
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.add_argument("--data", required=True, help="the folder with the input")
    command.add_argument(
        "--output", required=needs_output, help="the folder to write to"
    )
    command.set_defaults(function=function)
    parameters = list(inspect.signature(function).parameters)
    for option in OPTIONS:
        if option in parameters or ("rules" in parameters and option in _RULE_FIELDS):
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[option])
    return command


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command_group(
        group_name: str, summary: str, action: Callable
    ) -> argparse._SubParsersAction:
        group_parser = subparsers.add_parser(group_name, help=summary)
        group_parser.set_defaults(action=action)
        return group_parser.add_subparsers(required=True, metavar="NAME")

    queries = add_command_group(
        "query", "show or save the result of a named query", _query
    )
    for name, query in get_named_queries().items():
        command = _add_subcommand(queries, name, query, needs_output=False)
        command.add_argument("--format", choices=FORMATS, default="parquet")
    batch_jobs = add_command_group("run", "run a batch job", _run)
    for name, job in BATCH_JOBS.items():
        _add_subcommand(batch_jobs, name, job, needs_output=True)
    streaming_jobs = add_command_group("follow", "run a streaming job", _follow)
    for name, (job, inputs) in STREAMING_JOBS.items():
        command = _add_subcommand(streaming_jobs, name, job, needs_output=True)
        command.add_argument(
            "--files-per-batch", type=int, help="take at most this many at a time"
        )
        command.add_argument(
            "--landed-as", choices=("parquet", "json"), default="parquet"
        )
        command.set_defaults(inputs=inputs)
    return parser


def _get_job_options(args: argparse.Namespace) -> dict:
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    if "rules" in inspect.signature(args.function).parameters:
        options["rules"] = Rules(
            **{name: options.pop(name) for name in _RULE_FIELDS if name in options}
        )
    return options


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.function(spark, args.data, **_get_job_options(args))
    if args.output:
        write_curated(result, f"{args.output}/{args.function.__name__}", args.format)
    else:
        result.show(truncate=40)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    args.function(spark, args.data, args.output, **_get_job_options(args)).show(
        truncate=40
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    input_streams = [
        read_table_stream(spark, args.data, name, args.files_per_batch, args.landed_as)
        for name in args.inputs
    ]
    args.function(
        *input_streams, args.output, **_get_job_options(args)
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
