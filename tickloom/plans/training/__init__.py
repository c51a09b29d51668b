"""Queries for forecast model training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.file_training import FileTrainer
from tickloom.models import returns, trend
from tickloom.models.forest import ForestTrainer
from tickloom.models.indicator import IndicatorTrainer
from tickloom.models.linear import LinearTrainer
from tickloom.models.scoring import TickScorer
from tickloom.models.sequence import SequenceTrainer
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.monitoring import assign_model_versions
from tickloom.operators.series import Series
from tickloom.operators.signals import build_next_close_recommendations
from tickloom.schemas import BAR_ORDER
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset, read_datasets, stream_dataset
from tickloom.streaming.continuous import ContinuousTrainer
from tickloom.streaming.linear_update import LinearUpdater
from tickloom.streaming.sequence_update import SequenceUpdater


def train_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a linear model per symbol on five-day sequences, and return its forecasts.

    Returns one row per sequence, with its split in ``part``. Training stops early after 15 epochs without improvement
    in validation loss and keeps the best weights. Test bars are not used to fit the scaler or the weights.
    """
    return SequenceTrainer(spark, new_workspace_path(spark)).train(
        read_dataset(spark, data_dir, "daily_bars")
    )


def update_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sequence models on the history, then fine-tune them on the bar updates using the saved scalers.

    Returns one row per new training sequence, with the forecast from an evaluation run that held out the last
    sequences. An update requires an existing model and five new bars; an initial model requires 30 bars in total.
    """
    history_df, updates_df = read_datasets(spark, data_dir, "daily_bars", "bar_updates")
    return (
        SequenceUpdater(SequenceTrainer(spark, new_workspace_path(spark)))
        .start_from(history_df)
        .update(updates_df)
    )


def update_models_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each symbol's saved next-price model from unprocessed price files, then record them in the ledger.

    Returns one row per symbol with price files: its new files and rows, whether it was updated, trained or skipped,
    and the forecast from its last row before and after. A failed or skipped update leaves the files for the next run.
    """
    trainer = FileTrainer(spark, new_workspace_path(spark))
    trainer.ledger.append(read_dataset(spark, data_dir, "processed_files"))
    return trainer.update(read_dataset(spark, data_dir, "data_files"))


def stream_sequence_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the sequence models from the bar stream, and return each version's test MSE and change in MSE.

    Version 1 is trained once a symbol has 30 bars. Each later version is warm-started from the saved weights once
    five new bars are pending.
    """
    trainer = SequenceTrainer(spark, new_workspace_path(spark))
    updater = SequenceUpdater(trainer).start_from(
        read_dataset(spark, data_dir, "daily_bars")
    )
    updater.catch_up(stream_dataset(spark, data_dir, "bar_updates"))
    return assign_model_versions(trainer.log.read()).select(
        "symbol", "version", "is_current", "test_mse", "mse_change"
    )


def forecast_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sequence models, forecast each symbol's next close with its saved model, and add a recommendation.

    Returns one row per symbol with a model. Confidence is derived from the model's test metrics.
    """
    bars_df = read_dataset(spark, data_dir, "daily_bars")
    trainer = SequenceTrainer(spark, new_workspace_path(spark))
    trainer.train(bars_df)
    return build_next_close_recommendations(
        trainer.forecast_next(bars_df), trainer.log.read()
    )


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the ticks, and return its forecasts for training and held-out rows.

    Returns one row per valid tick that has a next price, for symbols with at least 30. A random 20% of each symbol's
    rows is held out when fitting both the scaler and the model.
    """
    return ForestTrainer(spark, new_workspace_path(spark)).train(
        read_dataset(spark, data_dir, "ticks")
    )


def train_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save each symbol's linear price model.

    The model predicts a day's close from its previous close, open, high and low. Returns one row of weights and
    errors per symbol with at least 30 complete bars, using the last 20% as the test split.
    """
    return LinearTrainer(spark, new_workspace_path(spark)).train(
        read_dataset(spark, data_dir, "daily_bars")
    )


def retrain_due_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an indicator model for each symbol that is due for retraining.

    Returns one row per retrained symbol, with the triggers that fired and the new model's train and test metrics. A
    symbol needs at least 30 ticks with all six indicators.
    """
    ticks_df, runs_df = read_datasets(spark, data_dir, "ticks", "training_log")
    return IndicatorTrainer(spark, new_workspace_path(spark)).retrain_due(
        ticks_df, runs_df
    )


def continuous_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train next-close models on the history, update them from the bar stream, and return each symbol's status.

    A symbol's first model is trained at 30 valid bars. It is updated, with the same scaling, whenever five more bars
    are pending.
    """
    trainer = ContinuousTrainer(spark, new_workspace_path(spark)).start_from(
        read_dataset(spark, data_dir, "daily_bars")
    )
    return trainer.catch_up(stream_dataset(spark, data_dir, "bar_updates")).read()


def stream_linear_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the linear price models from the bar stream, with the same result as a full refit.

    Each bar is read only once, because each model is saved with the moments of its training data. Returns one row per
    symbol trained on at least 30 bars.
    """
    updater = LinearUpdater(spark, new_workspace_path(spark)).start_from(
        read_dataset(spark, data_dir, "daily_bars")
    )
    return updater.catch_up(stream_dataset(spark, data_dir, "bar_updates")).read()


def score_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model per symbol, then store its forecast and confidence for every tick.

    A symbol needs at least 30 valid prices, and its model is fitted on the first 80%. Each forecast depends only on
    the tick's own values, and a rerun scores only new ticks.
    """
    ticks_df, metrics_df = read_datasets(spark, data_dir, "ticks", "metrics_log")
    scorer = TickScorer(spark, new_workspace_path(spark))
    scorer.train(ticks_df)
    return scorer.score(ticks_df, metrics_df)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of each symbol's close on its previous close, and forecast the next close.

    Returns one row per symbol with at least 30 valid closes. A slope near 1 indicates a random walk, and a lower
    slope indicates mean reversion.
    """
    closes = Series.of(
        filter_valid_prices(read_dataset(spark, data_dir, "daily_bars")), BAR_ORDER
    )
    return trend.fit_trends(closes).drop("is_flat")


def walk_forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest that retrains every 30 ticks and forecasts each price from earlier data only.

    The model is a linear regression of each price on the previous one. There is no look-ahead bias, so the errors
    match those that a live service would have produced.
    """
    return trend.walk_forward(read_dataset(spark, data_dir, "ticks"))


def tune_sequence_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and save the number of lagged returns that best predicts the next return.

    Returns one row per length from 1 to 10, each fitted on the same examples pooled across symbols. The best length
    is selected on the validation split, and only that model is evaluated on the test split.
    """
    model_store = returns.ReturnModelStore(spark, new_workspace_path(spark))
    return returns.search_sequence_length(
        read_dataset(spark, data_dir, "daily_bars"), model_store
    )


def early_stopping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the shared return model with early stopping, and return the losses after each epoch.

    The model is saved whenever validation loss improves, so the final model comes from the best epoch rather than the
    last.
    """
    model_store = returns.ReturnModelStore(spark, new_workspace_path(spark))
    return returns.train_with_early_stopping(
        read_dataset(spark, data_dir, "daily_bars"), model_store
    )
