"""Queries that prepare model training data: features, scaling, splits and sequences."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import SEED, SEQUENCE_LENGTH
from tickloom.jobs.bar_history import BarFeatures
from tickloom.operators import features, sequences
from tickloom.operators.cleaning import filter_valid_prices
from tickloom.operators.indicators import price_series
from tickloom.operators.scaling import fit_scalers, standardize
from tickloom.operators.splits import split_at_random, split_by_time
from tickloom.schemas import BAR_INPUTS, TICK_VALUES
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import read_dataset, read_datasets
from tickloom.sources.table import Table

_TICK_Z_SCORE_COLUMNS = dict(
    zip(TICK_VALUES, ("z_price", "z_open", "z_high", "z_low", "z_volume"))
)
_BAR_Z_SCORE_COLUMNS = dict(
    zip(BAR_INPUTS, ("z_prev_close", "z_open", "z_high", "z_low"))
)


def tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes, moving averages, volatility and momentum for every tick.

    Each symbol's ticks form one series across days, including empty quotes and duplicates. A feature is null until
    its lookback window is full, and whenever a required price is missing.
    """
    return features.tick_features(read_dataset(spark, data_dir, "ticks"))


def bar_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table: twelve features and the close of every complete daily bar.

    Incomplete bars are dropped only after contributing to the features of neighbouring bars. A symbol's first nine
    bars lack a full lookback window, so they never appear.
    """
    matrix = Table(spark, new_workspace_path(spark))
    matrix.replace(
        features.build_feature_matrix(read_dataset(spark, data_dir, "daily_bars"))
    )
    return matrix.read()


def refresh_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features for the daily history, then upsert the days added or affected by bar updates.

    Returns one row per symbol and day. A corrected close also updates the nine days whose lookback windows include
    it; nothing else is rewritten.
    """
    table = BarFeatures(spark, new_workspace_path(spark))
    table.upsert(read_dataset(spark, data_dir, "daily_bars"))
    table.upsert(read_dataset(spark, data_dir, "bar_updates"))
    return table.read()


def standardize_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a per-symbol scaler for the five tick value columns, and return the z-scores.

    Z-scores make symbols comparable across price levels. Returns one row per tick with a valid price; a column with
    zero variance gets a z-score of zero.
    """
    ticks = filter_valid_prices(read_dataset(spark, data_dir, "ticks"))
    scalers = Table(spark, new_workspace_path(spark))
    scalers.replace(fit_scalers(ticks, _TICK_Z_SCORE_COLUMNS))
    return standardize(ticks, scalers.read(), _TICK_Z_SCORE_COLUMNS).select(
        "tick_id", "symbol", *_TICK_Z_SCORE_COLUMNS.values()
    )


def scale_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize bar updates with scalers fitted on the history, so they match the scale of the training data.

    Returns one row per bar update. For a symbol without history, the z-scores are null and ``has_scaler`` is false.
    """
    history, updates = read_datasets(spark, data_dir, "daily_bars", "bar_updates")
    scalers = Table(spark, new_workspace_path(spark))
    scalers.replace(fit_scalers(history, _BAR_Z_SCORE_COLUMNS))
    scaled = standardize(updates, scalers.read(), _BAR_Z_SCORE_COLUMNS)
    return scaled.select(
        "update_id", "symbol", "has_scaler", *_BAR_Z_SCORE_COLUMNS.values()
    )


def training_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each symbol has enough bars to train, evaluate and update a model.

    Feature lookback, the test split and sequence building each reduce the available rows, so a trainable symbol may
    still have no test sequences. The counts show what remains at each stage.
    """
    return sequences.check_eligibility(
        *read_datasets(spark, data_dir, "daily_bars", "bar_updates")
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's ticks with valid prices chronologically into train, validation and test sets.

    The last 20% is the test set and the last 20% of the remainder is the validation set, so a model is never
    evaluated on ticks older than its training data.
    """
    split = split_by_time(
        price_series(read_dataset(spark, data_dir, "ticks")), validation=True
    )
    return split.rows.select("tick_id", "symbol", "position", "part")


def random_holdout(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Flag a reproducible random 20% of each symbol's ticks with valid prices as the test set.

    The fraction is exact for every symbol, rounded up. The sample depends only on the seed and tick IDs, not on the
    file layout or cluster.
    """
    split = split_at_random(
        filter_valid_prices(read_dataset(spark, data_dir, "ticks")), "tick_id", seed
    )
    return split.withColumnRenamed("length", "symbol_ticks").select(
        "tick_id", "symbol", "symbol_ticks", "is_test"
    )


def training_sequences(
    spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build daily feature sequences with the next close as the target, without crossing the train/test boundary.

    ``inputs`` holds the twelve unscaled features of the ``length`` complete bars before the target, oldest first. The
    last 20% of a symbol's bars form the test split.
    """
    return sequences.training_sequences(
        read_dataset(spark, data_dir, "daily_bars"), length
    )


def update_sequences(
    spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build sequences for a model update from the history and bar updates, then split them into train and test.

    Splitting last loses no bars at the boundary, which matters when few are new. Symbols need at least five sequences.
    """
    return sequences.build_update_sequences(
        *read_datasets(spark, data_dir, "daily_bars", "bar_updates"), length
    )
