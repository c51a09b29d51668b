"""Subcommands for training forecasting models and running inference."""

import time
from argparse import Namespace

from pyspark.sql import SparkSession

from tickloom import defaults
from tickloom.cli.arguments import (
    DATA_DIR,
    OUTPUT,
    STREAMING_ARGS,
    TRIGGER_ARGS,
    Commands,
    argument,
    flag,
    stream_datasets,
)
from tickloom.jobs.file_training import FileTrainer
from tickloom.jobs.forest_advice import ForestAdviser
from tickloom.models.descent import GradientDescent
from tickloom.models.forest import ForestTrainer
from tickloom.models.indicator import IndicatorTrainer
from tickloom.models.linear import LinearTrainer
from tickloom.models.scoring import TickScorer
from tickloom.models.sequence import SequenceTrainer
from tickloom.operators.signals import build_next_close_recommendations
from tickloom.session import releasing
from tickloom.sources.data_folder import read_folder
from tickloom.sources.datasets import read_dataset, read_datasets
from tickloom.sources.table import Table
from tickloom.streaming.continuous import ContinuousTrainer
from tickloom.streaming.linear_update import LinearUpdater
from tickloom.streaming.scoring import LiveScorer
from tickloom.streaming.sequence_update import SequenceUpdater
from tickloom.streaming.signals import SignalPipeline

command = Commands()

_OTHER_TRAINERS = {
    "linear": (LinearTrainer, "daily_bars"),
    "forest": (ForestTrainer, "ticks"),
    "indicator": (IndicatorTrainer, "ticks"),
}
_MODELS = argument("models", "folder of the saved models")
_FORCE = flag("--force", "train symbols that have a saved model too")
_THRESHOLD = argument(
    "--threshold", "forecast move in percent", default=defaults.SIGNAL_THRESHOLD_PCT
)
_SEQUENCE_LENGTH = argument(
    "--sequence-length",
    "bars that a sequence model sees",
    default=defaults.SEQUENCE_LENGTH,
)
_MIN_NEW_SAMPLES = argument(
    "--min-new-samples", "rows that an update waits for", default=defaults.MIN_NEW_ROWS
)
_GRADIENT_DESCENT_ARGS = (
    argument(
        "--epochs", "most passes over a symbol's sequences", default=defaults.EPOCHS
    ),
    argument(
        "--batch-size", "sequences per step of the descent", default=defaults.BATCH_SIZE
    ),
)


def _build_sequence_trainer(
    spark: SparkSession, args: Namespace, descent: GradientDescent = GradientDescent()
) -> SequenceTrainer:
    return SequenceTrainer(spark, args.models, descent, args.sequence_length)


@command(
    DATA_DIR,
    _MODELS,
    argument(
        "--model",
        "the forecaster",
        choices=["sequence", *_OTHER_TRAINERS],
        default="sequence",
    ),
    _FORCE,
    _SEQUENCE_LENGTH,
    *_GRADIENT_DESCENT_ARGS,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a model for each symbol."""
    if args.model == "sequence":
        trainer = _build_sequence_trainer(
            spark, args, GradientDescent(args.epochs, args.batch_size)
        )
        dataset = "daily_bars"
    else:
        trainer_cls, dataset = _OTHER_TRAINERS[args.model]
        trainer = trainer_cls(spark, args.models)
    trainer.train(read_dataset(spark, args.data_dir, dataset), force=args.force)
    trainer.statuses.read().groupBy("status").count().show()


@command(DATA_DIR, _MODELS)
def retrain_due(spark: SparkSession, args: Namespace) -> None:
    """Retrain the indicator model for each symbol with enough new ticks, low accuracy or a stale model."""
    ticks, training_log = read_datasets(spark, args.data_dir, "ticks", "training_log")
    print(
        f"{IndicatorTrainer(spark, args.models).retrain_due(ticks, training_log).count()} symbols retrained"
    )


@command(
    DATA_DIR,
    _MODELS,
    argument(
        "--model",
        "the forecaster",
        choices=["sequence", "linear", "next-move"],
        default="next-move",
    ),
    _MIN_NEW_SAMPLES,
    _SEQUENCE_LENGTH,
    *_GRADIENT_DESCENT_ARGS,
    *STREAMING_ARGS,
)
def train_continuously(spark: SparkSession, args: Namespace) -> None:
    """Update each symbol's model whenever enough new bars have arrived."""
    history = read_dataset(spark, args.data_dir, "daily_bars")
    if args.model == "next-move":
        job = ContinuousTrainer(spark, args.models, args.min_new_samples).start_from(
            history
        )
    elif args.model == "linear":
        job = LinearUpdater(spark, args.models, args.min_new_samples).start_from(
            history
        )
    else:
        trainer = _build_sequence_trainer(
            spark, args, GradientDescent(args.epochs, args.batch_size)
        )
        job = SequenceUpdater(trainer, args.min_new_samples).start_from(history)
    stream_datasets(job, args, "bar_updates")


@command(
    argument("data_folder", "folder whose raw/ area holds the price files"),
    _MODELS,
    _MIN_NEW_SAMPLES,
    *TRIGGER_ARGS,
)
def train_on_files(spark: SparkSession, args: Namespace) -> None:
    """Poll a data folder and update each symbol's model from its new price files."""
    trainer = FileTrainer(spark, args.models, args.min_new_samples)
    while True:
        with releasing(spark):
            trainer.update(read_folder(spark, args.data_folder)).groupBy(
                "status"
            ).count().show()
        if args.once:
            return
        time.sleep(defaults.POLL_SECONDS if args.interval is None else args.interval)


@command(
    DATA_DIR,
    _MODELS,
    OUTPUT,
    argument(
        "--model", "the forecaster", choices=["sequence", "forest"], default="sequence"
    ),
    _SEQUENCE_LENGTH,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Write a recommendation per symbol from the next-close (sequence model) or latest-tick (forest) forecast."""
    if args.model == "forest":
        adviser = ForestAdviser(ForestTrainer(spark, args.models))
        adviser.advise(read_dataset(spark, args.data_dir, "ticks"))
        recommendations = adviser.advice.read()
    else:
        trainer = _build_sequence_trainer(spark, args)
        close_forecasts = trainer.forecast_next(
            read_dataset(spark, args.data_dir, "daily_bars")
        )
        recommendations = build_next_close_recommendations(
            close_forecasts, trainer.log.read()
        )
    table = Table(spark, args.output)
    table.replace(recommendations)
    table.read().show()


@command(DATA_DIR, _MODELS, _FORCE)
def score(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate any missing models, then write a forecast for each unscored tick."""
    ticks, metrics = read_datasets(spark, args.data_dir, "ticks", "metrics_log")
    scorer = TickScorer(spark, args.models)
    scorer.train(ticks, args.force)
    scorer.evaluate(ticks)
    print(
        f"{scorer.score(ticks, metrics).count()} forecasts, {scorer.untrained.read().count()} symbols not trained"
    )


@command(DATA_DIR, _MODELS, OUTPUT, _THRESHOLD, *STREAMING_ARGS)
def advise(spark: SparkSession, args: Namespace) -> None:
    """Generate a recommendation for each incoming tick using the models saved by the score command."""
    metrics = read_dataset(spark, args.data_dir, "metrics_log")
    job = LiveScorer(
        spark, args.output, TickScorer(spark, args.models), metrics, args.threshold
    )
    stream_datasets(job, args, "ticks")


@command(DATA_DIR, OUTPUT, _THRESHOLD, *STREAMING_ARGS)
def signal(spark: SparkSession, args: Namespace) -> None:
    """Generate trading signals from incoming quote polls."""
    pipeline = SignalPipeline(spark, args.output, args.threshold).fit(
        read_dataset(spark, args.data_dir, "ticks")
    )
    stream_datasets(pipeline, args, "quote_polls")
