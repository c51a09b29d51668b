"""Subcommand registration helpers and shared CLI arguments."""

from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.datasets import stream_dataset
from tickloom.streaming.job import StreamJob

Argument = tuple[str, dict[str, Any]]
CommandHandler = Callable[[SparkSession, Namespace], int | None]


class Commands:
    """Decorator that registers a subcommand handler. Its docstring is the help text; it returns the exit status."""

    def __init__(self) -> None:
        self.declared: list[tuple[CommandHandler, tuple[Argument, ...]]] = []

    def __call__(
        self, *arguments: Argument
    ) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self.declared.append((handler, arguments))
            return handler

        return register


def argument(name: str, help_text: str, **options: Any) -> Argument:
    """Define an ``argparse`` argument. A default, if given, determines the type and is shown in the help text."""
    if "default" in options:
        help_text, options["type"] = f"{help_text} (default: %(default)s)", type(
            options["default"]
        )
    return name, {"help": help_text, **options}


def flag(name: str, help_text: str) -> Argument:
    """Define a boolean flag that defaults to ``False``."""
    return argument(name, help_text, action="store_true")


DATA_DIR = argument("data_dir", "folder of the input datasets")
OUTPUT = argument(
    "output", "folder for the job's tables; a later run goes on from there"
)
TRIGGER_ARGS = (
    argument(
        "--interval", "seconds between looks for new input (mostly 60)", type=float
    ),
    flag("--once", "catch up with the input and stop"),
)
STREAMING_ARGS = (
    *TRIGGER_ARGS,
    argument(
        "--max-batch-bytes",
        "work off a backlog of files in batches of this size",
        type=int,
    ),
)


def run_stream(job: StreamJob, args: Namespace, *streams: DataFrame) -> None:
    """Run a streaming job with the trigger configured by ``TRIGGER_ARGS``."""
    if args.once:
        job.catch_up(*streams)
    else:
        job.start(*streams, interval_seconds=args.interval).awaitTermination()


def source_options(args: Namespace) -> dict[str, str]:
    """Return the Spark file source options configured by ``STREAMING_ARGS``."""
    return (
        {"maxBytesPerTrigger": str(args.max_batch_bytes)}
        if args.max_batch_bytes
        else {}
    )


def stream_datasets(job: StreamJob, args: Namespace, *names: str) -> None:
    """Run a streaming job on files arriving in the named datasets under ``DATA_DIR``."""
    streams = (
        stream_dataset(
            job.spark, args.data_dir, name, job.folder, **source_options(args)
        )
        for name in names
    )
    run_stream(job, args, *streams)
